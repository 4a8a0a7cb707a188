"""Helpers for business dates, month arithmetic and date literals."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, trunc

from ledgerhouse.functions.quoting import quoted_name

# Sentinel valid_to for open-ended versions.
OPEN_END_DATE = date(9999, 12, 31)

# Month column shared by all monthly tables and reports. Holds the first day of the month.
MONTH_PARTITION_COLUMN = "snp_dt_mth_prtn"

ONE_DAY = timedelta(days=1)


def parse_date(value: date | str | None) -> date:
    """Return a date unchanged or parse a strict yyyy-MM-dd string. Raise ValueError for anything else."""
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    if isinstance(value, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
        return date.fromisoformat(value)
    raise ValueError(f"expected a date written yyyy-MM-dd, got {value!r}")


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month that is `month_offset` months after `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def month_end(day: date) -> date:
    """Return the last day of the month containing `day`."""
    return month_start(day, 1) - ONE_DAY


def month_starts_in_year(year: int) -> list[date]:
    """Return the first day of each month in `year`."""
    return [date(year, month, 1) for month in range(1, 13)]


def date_sql(day: date | None) -> str:
    """Format a SQL date literal. Dates are passed as strings to avoid calendar and time zone shifts."""
    return f"DATE '{day.isoformat()}'" if day else "CAST(NULL AS DATE)"


def date_lit(day: date | None) -> Column:
    """Return a date literal as a Column."""
    return expr(date_sql(day))


def date_array(days: Iterable[date]) -> Column:
    """Return an array literal of the distinct `days` in ascending order."""
    return expr(f"CAST(array({_format_sql_dates(days)}) AS ARRAY<DATE>)")


def in_dates(column: str, days: Iterable[date]) -> Column:
    """Check whether `column` is in `days`. Supports Parquet predicate pushdown."""
    date_literals = _format_sql_dates(days)
    return expr(
        f"{quoted_name(column)} IN ({date_literals})" if date_literals else "false"
    )


def between_dates(column: str, start: date | None, end: date | None) -> Column:
    """Check whether `column` is between `start` and `end`, inclusive. Supports Parquet predicate pushdown."""
    return expr(
        f"{quoted_name(column)} >= {date_sql(start)} AND {quoted_name(column)} <= {date_sql(end)}"
    )


def in_year(column: str, year: int) -> Column:
    """Check whether `column` falls in `year`."""
    return between_dates(column, date(year, 1, 1), date(year, 12, 31))


def truncate_to_month(column: Column | str) -> Column:
    """Truncate `column` to the first day of its month, as a date."""
    return trunc(column, "month")


def month_index(column: Column | str) -> Column:
    """Return a month index for `column` that increases by one each month, across years."""
    return F.year(column) * 12 + F.month(column)


def _format_sql_dates(days: Iterable[date]) -> str:
    return ", ".join(map(date_sql, sorted(set(days))))
