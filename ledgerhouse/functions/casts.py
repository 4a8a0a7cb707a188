"""Strict casts from strings. Invalid values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_replace, when

MONEY_TYPE = "decimal(18,2)"

_NUMBER_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_OUTER_WHITESPACE_PATTERN = (
    r"^\p{javaWhitespace}++|(?<!\p{javaWhitespace})\p{javaWhitespace}++\z"
)


def trim_whitespace(text: Column) -> Column:
    """Strip spaces, tabs and line breaks from both ends. Non-breaking spaces are preserved."""
    return regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")


def try_date(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format. Spark's cast would also accept `2024` or `2024-1-5`."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def try_double(text: Column) -> Column:
    """Parse decimal or scientific notation as a double. Spark's cast would also accept `NaN` or `1d`."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def try_money(text: Column) -> Column:
    """Cast a numeric string directly to decimal, rounding to cents with ties away from zero.

    The magnitude is checked first, because rounding `1e-999999999` exactly would stall a task.
    """
    magnitude = F.abs(text.try_cast("double"))
    rounded = when(magnitude < 0.001, lit(0).cast(MONEY_TYPE)).when(
        magnitude < 1e17, text.try_cast(MONEY_TYPE)
    )
    return when(text.rlike(_NUMBER_PATTERN), rounded)
