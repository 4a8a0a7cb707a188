"""Data quality checks for SCD2 history tables and their source snapshots."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    inline,
    isnull,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    when,
)

from ledgerhouse.defaults import YEAR
from ledgerhouse.functions.banking import sum_or_zero
from ledgerhouse.functions.dates import (
    MONTH_PARTITION_COLUMN,
    in_dates,
    date_lit,
    month_end,
    month_start,
    month_starts_in_year,
)
from ledgerhouse.functions.nulls import all_not_null
from ledgerhouse.operators.dedupe import deduplicate_daily
from ledgerhouse.operators.scd2 import HistorySpec, is_open
from ledgerhouse.operators.snapshots import SnapshotCalendar
from ledgerhouse.plans.history_loads import dim_accounts_daily_load
from ledgerhouse.plans.history_table import (
    DIM_ACCOUNTS,
    DIM_CUSTOMERS,
    HistoryDefinition,
)
from ledgerhouse.quality.audit import Audit
from ledgerhouse.session import run_in_parallel, create_literal_df
from ledgerhouse.sources.feeds import MASTER_FEEDS, Feed

# A snapshot is flagged as possibly truncated if more than 1/divisor of the previous snapshot's keys are missing.
TRUNCATION_THRESHOLD_DIVISOR = 10


def valid_history(history_df: DataFrame, table_name: str, keys: Sequence[str]) -> Audit:
    """Find keys with multiple open versions, a validity period that ends before it starts, or overlapping periods.

    Versions with identical periods are aggregated first. Overlaps are then detected in one pass over each
    key's periods, avoiding a self-join.
    """
    periods_df = history_df.groupBy(*keys, "valid_from", "valid_to").agg(
        count("*").alias("versions")
    )
    periods_df = periods_df.withColumn(
        "covers_days", col("valid_from") <= col("valid_to")
    )
    period_window = Window.partitionBy(*keys, "covers_days").orderBy(
        "valid_from", "valid_to"
    )
    overlaps_previous = F.max("valid_to").over(
        period_window.rowsBetween(Window.unboundedPreceding, -1)
    ) >= col("valid_from")
    overlaps_next = lead("valid_from").over(period_window) <= col("valid_to")
    has_overlap = col("covers_days") & (
        (col("versions") > 1) | overlaps_previous | overlaps_next
    )
    count_conditions = {
        "version_count": lit(True),
        "open_versions": is_open(),
        "reversed_versions": ~col("covers_days"),
        "overlapping_versions": col("overlaps"),
    }
    findings_df = (
        periods_df.withColumn("overlaps", has_overlap)
        .groupBy(*keys)
        .agg(
            *[
                sum_or_zero(when(condition, col("versions"))).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
        .filter(
            "open_versions > 1 OR reversed_versions > 0 OR overlapping_versions > 0"
        )
    )
    return Audit(f"{table_name}_invariants", findings_df, lit(table_name), [table_name])


def find_undetected_changes(rows: DataFrame, spec: HistorySpec) -> DataFrame:
    """Count changed keys per snapshot and those with an unchanged row hash, reporting the smallest such key."""
    state = struct(
        spec.row_hash(rows).alias("row_hash"), struct(*spec.tracked).alias("tracked")
    )
    previous_state = lag("new").over(
        Window.partitionBy(*spec.keys).orderBy("record_date")
    )
    changes_df = (
        deduplicate_daily(rows, spec.keys)
        .withColumn("new", state)
        .withColumn("old", previous_state)
        .filter("new != old")
    )
    is_hash_collision = col("new.row_hash") == col("old.row_hash")
    return changes_df.groupBy("record_date").agg(
        count("*").alias("changed_keys"),
        count_if(is_hash_collision).alias("hidden_keys"),
        F.min(when(is_hash_collision, concat_ws(", ", *spec.keys))).alias(
            "first_hidden_key"
        ),
    )


def key_sightings(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count keys by record_date and `last_seen`, the date of each key's previous occurrence."""
    last_seen = lag("record_date").over(
        Window.partitionBy(*keys).orderBy("record_date")
    )
    occurrences_df = deduplicate_daily(
        rows.select(*keys, "record_date"), keys
    ).withColumn("last_seen", last_seen)
    return occurrences_df.groupBy("record_date", "last_seen").count()


def measure_completeness(key_counts_df: DataFrame) -> DataFrame:
    """Count total, new, returning and missing keys per table_name and snapshot, and flag possible truncation."""
    daily_counts_df = key_counts_df.groupBy("table_name", "record_date").agg(
        F.sum("count").alias("key_count"),
        sum_or_zero(when(isnull("last_seen"), col("count"))).alias("new_keys"),
        F.max(struct("last_seen", "count")).alias("freshest"),
    )
    # Only one row per snapshot date remains, so each window partition is small.
    date_window = Window.partitionBy("table_name").orderBy("record_date")
    previous_date = lag("record_date").over(date_window)
    previous_count = lag("key_count", default=0).over(date_window)
    retained_count = when(
        col("freshest.last_seen") == previous_date, col("freshest.count")
    ).otherwise(0)
    return daily_counts_df.select(
        "table_name",
        "record_date",
        previous_date.alias("previous_date"),
        "key_count",
        "new_keys",
        (col("key_count") - col("new_keys") - retained_count).alias("returned_keys"),
        (previous_count - retained_count).alias("missing_keys"),
        (
            (previous_count - retained_count) * TRUNCATION_THRESHOLD_DIVISOR
            > previous_count
        ).alias("suspect"),
    )


def find_month_end_gaps(
    rows: DataFrame, keys: Sequence[str], months: Sequence[date]
) -> DataFrame:
    """Count lost and stale keys in each month-end snapshot of the history after its initial load.

    A key is lost if it has a row on the first day of the next month, because its version then ends exactly
    on the month end. A key is stale if it is retained but absent from the source snapshot in effect.
    """
    rows = rows.filter(all_not_null(*keys, "record_date"))
    calendar = SnapshotCalendar.of(rows)
    month_boundaries = [
        (month, month_start(month, 1), calendar.in_force_on(month_end(month)))
        for month in months
    ]
    is_boundary_date = in_dates(
        "record_date", [day for _, *days in month_boundaries for day in days if day]
    )
    # Reduce each key to its first date and at most two dates per month, then group keys with identical dates.
    seen_on = sort_array(collect_set(when(is_boundary_date, col("record_date"))))
    key_dates_df = rows.groupBy(*keys).agg(
        F.min("record_date").alias("first_seen"), seen_on.alias("seen_on")
    )
    zero_count_df = create_literal_df(
        rows.sparkSession,
        [(None, [], 0)],
        "first_seen date, seen_on array<date>, count bigint",
    )
    date_patterns_df = (
        key_dates_df.groupBy("first_seen", "seen_on").count().union(zero_count_df)
    )

    exploded_boundaries = inline(
        array(*[struct(*map(date_lit, boundary)) for boundary in month_boundaries])
    )
    is_known = col("first_seen") < col("next_month")
    is_lost = array_contains("seen_on", col("next_month"))
    count_conditions = {
        "known_keys": is_known,
        "lost_keys": is_known & is_lost,
        "kept_keys": is_known & ~is_lost,
        "stale_keys": is_known & ~is_lost & ~array_contains("seen_on", col("in_force")),
    }
    return (
        date_patterns_df.select(
            "*",
            exploded_boundaries.alias(MONTH_PARTITION_COLUMN, "next_month", "in_force"),
        )
        .groupBy(MONTH_PARTITION_COLUMN)
        .agg(
            *[
                sum_or_zero(when(condition, col("count"))).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
    )


def dq_history_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that violate SCD2 invariants after an initial load and one daily load."""
    history_df = dim_accounts_daily_load(spark, data_dir)
    return (
        valid_history(history_df, DIM_ACCOUNTS.name, DIM_ACCOUNTS.spec.keys)
        .report()
        .findings
    )


def dq_hidden_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer and account changes per snapshot, and those a daily load misses due to hash collisions."""

    def count_changes(history: HistoryDefinition) -> DataFrame:
        change_counts_df = find_undetected_changes(
            history.feed.read(spark, data_dir), history.spec
        )
        return change_counts_df.select(lit(history.name).alias("table_name"), "*")

    return reduce(
        DataFrame.union,
        run_in_parallel(spark, count_changes, (DIM_CUSTOMERS, DIM_ACCOUNTS)),
    )


def dq_feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect truncated master snapshots before a daily load treats their missing keys as deletions."""
    return measure_completeness(_measure_master_feeds(spark, data_dir, key_sightings))


def dq_month_end_gaps(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Count keys dropped by the month-end rule and stale keys retained, per master feed and month."""
    return _measure_master_feeds(
        spark,
        data_dir,
        lambda rows, keys: find_month_end_gaps(rows, keys, month_starts_in_year(year)),
    )


def _measure_master_feeds(
    spark: SparkSession,
    data_dir: str,
    compute_metrics: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    def measure_feed(feed: Feed) -> DataFrame:
        return compute_metrics(feed.read(spark, data_dir), feed.key).select(
            lit(feed.name).alias("table_name"), "*"
        )

    return reduce(DataFrame.union, run_in_parallel(spark, measure_feed, MASTER_FEEDS))
