"""Input strings for row hashes. Values are given as column names or SQL expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Null placeholder and delimiter for the surrogate key format used by stored row hashes.
NULL_TOKEN = "_dbt_utils_surrogate_key_null_"
SEPARATOR = "-"


def surrogate_text(values: Sequence[str]) -> Column:
    """Concatenate the values as hyphen-separated strings, keeping nulls distinct from empty strings.

    The format is ambiguous: ("a-b", "c") and ("a", "b-c") produce the same string.
    """
    parts = ", ".join(f"coalesce(string({value}), '{NULL_TOKEN}')" for value in values)
    return expr(f"concat_ws('{SEPARATOR}', {parts})")


def unambiguous_text(values: Sequence[str]) -> Column:
    """Like `surrogate_text`, but length-prefix each value so that different inputs never collide."""
    return surrogate_text(
        [f"octet_length(string({value})) || ':' || string({value})" for value in values]
    )
