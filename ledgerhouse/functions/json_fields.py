"""Lossless extraction of top-level fields from JSON objects.

Spark's JSON functions rewrite numbers (`1.50` becomes `1.5`, long amounts lose precision), return
nested objects as strings, and ignore text after the closing brace. This is unsafe for monetary
data, so before parsing, a single regex replacement wraps every scalar in a string tagged with its
type: the string `"abc"` becomes `"=abc"`, and the unquoted `1.50` becomes `"1.50="`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    lit,
    regexp_replace,
    substr,
    substring_index,
    when,
)

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_UNQUOTED_SCALAR_PATTERN = (
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false"
)
_SCALAR_PREFIX_PATTERN = (
    rf'(?:[^":]++|"{_STRING_BODY_PATTERN}"|:(?=\s*+[\[{{n]))*+:\s*+'
)
_NEXT_SCALAR_PATTERN = rf'\G({_SCALAR_PREFIX_PATTERN})(?:"({_STRING_BODY_PATTERN})"|({_UNQUOTED_SCALAR_PATTERN}))'

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_json_fields(df: DataFrame, payload_column: str = "json_payload") -> DataFrame:
    """Add `fields`, a map of the payload's top-level values, or null if the payload is not a valid JSON object.

    For duplicate keys, a lookup returns the first value. Decode the tagged values with the functions below.
    """
    tagged = regexp_replace(payload_column, _NEXT_SCALAR_PATTERN, '$1"$3=$2"')
    # Append an untagged sentinel, which no payload can contain. Finding it at index 1 rules out trailing content.
    wrapped = concat(lit("["), tagged, lit(',{"end":""}]'))
    # Filters cannot be pushed below a generator, so each payload is parsed once.
    parsed = explode(
        array(from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS))
    )
    fields = when(get("_parsed", 1)["end"] == "", get("_parsed", 0))
    return df.withColumn("_parsed", parsed).withColumn("fields", fields).drop("_parsed")


def is_string(value: Column) -> Column:
    """Check whether a value from `fields` was a JSON string."""
    return value.startswith("=")


def is_number(value: Column) -> Column:
    """Check whether a value from `fields` was a JSON number."""
    return value.rlike("^[-0-9]")


def scalar_text(value: Column) -> Column:
    """Return the unescaped string, or the raw text of a number or boolean. Nulls, objects and arrays yield null."""
    return when(is_string(value), substr(value, lit(2))).when(
        value.endswith("="), substring_index(value, "=", 1)
    )
