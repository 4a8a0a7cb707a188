"""Operators for validity periods, which run from valid_from to valid_to inclusive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    row_number,
    struct,
)

from ledgerhouse.functions.dates import OPEN_END_DATE, date_lit
from ledgerhouse.functions.nulls import all_not_null
from ledgerhouse.operators.dedupe import deduplicate_daily
from ledgerhouse.operators.skew import lookup_join, skew_join


def build_delivery_periods(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key and record_date, valid until the day before that key's next record_date."""
    next_date = lead("record_date").over(
        Window.partitionBy(*keys).orderBy("record_date")
    )
    return deduplicate_daily(rows, keys).withColumns(
        {"valid_from": col("record_date"), "valid_to": end_before(next_date)}
    )


def end_before(next_start: Column) -> Column:
    """Return a period's valid_to: the day before `next_start`, or `OPEN_END_DATE` if that is null."""
    return coalesce(date_sub(next_start, 1), date_lit(OPEN_END_DATE))


def merge_periods(periods: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Merge each key's contiguous periods with equal `value`, keeping the first period's other columns.

    Adds `merged_periods`, the number of periods merged, and `ends_in_gap`, whether the key is absent the next day.
    A key's periods must not overlap. This limits it to one per calendar day, which bounds the window size.
    """
    window = Window.partitionBy(*keys).orderBy("valid_from")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    helper_cols = {
        "_position": row_number().over(window),
        "_previous_end": lag("valid_to").over(window),
        "_previous_value": lag("_value").over(window),
        "_key_periods": count("*").over(unbounded_window),
        "_key_end": F.max("valid_to").over(unbounded_window),
    }
    is_contiguous = date_add("_previous_end", 1).eqNullSafe(col("valid_from"))
    continues_run = is_contiguous & col("_value").eqNullSafe(col("_previous_value"))
    run_starts = (
        periods.withColumn("_value", value)
        .withColumns(helper_cols)
        .filter(~continues_run)
    )

    # A run ends with the period immediately before the start of the next run.
    run_end = coalesce(lead("_previous_end").over(window), col("_key_end"))
    next_position = coalesce(lead("_position").over(window), col("_key_periods") + 1)
    runs = run_starts.withColumns(
        {
            "_run_end": run_end,
            "merged_periods": next_position - col("_position"),
            "ends_in_gap": run_end != end_before(lead("valid_from").over(window)),
        }
    )
    return runs.withColumn("valid_to", col("_run_end")).drop(
        "_run_end", "_value", *helper_cols
    )


def intersect_periods(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join on `keys`, keeping the overlap of the two validity periods."""
    right = right.withColumnsRenamed(
        {"valid_from": "_right_from", "valid_to": "_right_to"}
    )
    overlap = {
        "valid_from": greatest("valid_from", "_right_from"),
        "valid_to": least("valid_to", "_right_to"),
    }
    joined = (
        skew_join(left, right, keys)
        .withColumns(overlap)
        .drop("_right_from", "_right_to")
    )
    return joined.filter(col("valid_from") <= col("valid_to"))


def point_in_time_join(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    event_date_col: str,
    columns: Sequence[Column | str],
) -> DataFrame:
    """Add `columns` to each event from its key's latest version on or before `event_date_col`, or nulls if none.

    `columns` may reference valid_from, the version's record_date. A range join would compare each event with every
    version of its key. Instead, event dates are unioned with the versions and the latest version is forward-filled
    per key. This yields at most one row per input row, which is equi-joined back to the events.
    """
    value_cols = [name for name in versions.columns if name not in keys]
    version_rows = versions.select(
        *keys,
        col("record_date").alias(event_date_col),
        struct(*value_cols).alias("_delivery"),
    )
    event_dates = events.select(*keys, event_date_col, lit(True).alias("_asked"))
    timeline = (
        version_rows.unionByName(event_dates, allowMissingColumns=True)
        .filter(all_not_null(*keys, event_date_col))
        .groupBy(*keys, event_date_col)
        .agg(F.max("_delivery").alias("_delivery"), F.max("_asked").alias("_asked"))
    )
    effective_version = last("_delivery", ignorenulls=True).over(
        Window.partitionBy(*keys).orderBy(event_date_col)
    )
    lookup = (
        timeline.withColumn("_delivery", effective_version)
        .filter("_asked AND _delivery IS NOT NULL")
        .select(*keys, col(event_date_col).alias("_day"), "_delivery.*")
        .withColumn("valid_from", col("record_date"))
        .select(*keys, "_day", *columns)
    )
    joined = lookup_join(
        events.withColumn("_day", col(event_date_col)), lookup, [*keys, "_day"]
    )
    return joined.select(*events.columns, *lookup.columns[len(keys) + 1 :])
