"""Daily ingestion entry point: load each business date's snapshot into the history tables."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, date_sub, explode, lit, when

from ledgerhouse.defaults import YEAR, YEAR_END
from ledgerhouse.functions.banking import sum_or_zero
from ledgerhouse.functions.dates import (
    ONE_DAY,
    in_dates,
    date_array,
    date_lit,
    parse_date,
)
from ledgerhouse.operators.snapshots import SnapshotCalendar, get_snapshot
from ledgerhouse.plans.bronze import read_bronze
from ledgerhouse.plans.history_table import HISTORIES, HistoryTable
from ledgerhouse.plans.steps import LoadHook
from ledgerhouse.plans.warehouse import Warehouse
from ledgerhouse.session import run_in_parallel, create_literal_df, utc_now
from ledgerhouse.sources.feeds import MASTER_FEEDS, Sources

log = logging.getLogger(__name__)

CLOSING_DAYS = (date(YEAR, 12, 27), date(YEAR, 12, 30), YEAR_END)


def run_daily_ingestion(
    warehouse: Warehouse,
    sources: Sources,
    business_dates: Iterable[date | str],
    tables: Iterable[str] = tuple(HISTORIES),
    before_load: Sequence[LoadHook] = (),
    after_load: Sequence[LoadHook] = (),
    without_deletes: Collection[str] = (),
    reapply: bool = False,
) -> DataFrame:
    """Apply each date's snapshot to each of `tables` in date order, and return a report of the changes per date.

    Tables are independent and load in parallel. Each table tracks its loaded dates, including those from a monthly
    close, so an interrupted run can be resumed by calling this again. Hooks run before and after every table and date,
    even if the date is already loaded, so interrupted hooks get to complete. Hooks should therefore be idempotent.
    For tables in `without_deletes`, keys missing from a batch stay open. With `reapply`, a table's
    latest date is reloaded instead of skipped, which is needed after a snapshot is resent.

    Nothing is written if a date is missing or malformed, a table is unknown, or a table has already advanced
    past one of the dates without loading it.
    """
    spark, run_time = warehouse.spark, utc_now()
    days = sorted(set(map(parse_date, business_dates or ())))
    table_names = list(dict.fromkeys(tables))
    if not days:
        raise ValueError("at least one business date is required")
    if not table_names or not HISTORIES.keys() >= set(table_names):
        raise ValueError(
            f"tables must be chosen from {sorted(HISTORIES)}, got {table_names}"
        )
    history_tables = [
        HistoryTable(warehouse, HISTORIES[name], run_time) for name in table_names
    ]
    for table in history_tables:
        table.refuse_late_dates(set(days) - set(table.calendar().dates))

    def load_table(table: HistoryTable) -> DataFrame:
        feed_df = read_bronze(warehouse, table.history.feed, sources)
        for day in days:
            for hook in before_load:
                hook(table, day)
            loaded_dates = table.calendar().dates
            if day in (loaded_dates[:-1] if reapply else loaded_dates):
                log.info("%s already holds %s", table.history.name, day)
            else:
                table.daily_load(
                    feed_df,
                    day,
                    detect_deletes=table.history.name not in without_deletes,
                )
            table.publish()
            for hook in after_load:
                hook(table, day)
        report_df = build_load_report(table.read(touching=days[0]), feed_df, days)
        return report_df.select(lit(table.history.name).alias("table_name"), "*")

    with warehouse.run():
        return reduce(
            DataFrame.union, run_in_parallel(spark, load_table, history_tables)
        )


def make_snapshot_completeness_check(
    sources: Sources, max_missing_ratio: float = 0.1
) -> LoadHook:
    """Create a pre-load hook that raises if a master snapshot is missing too many keys from the previous snapshot.

    Without this check, a truncated or missing delivery would close all of those keys as deleted.
    """

    def check_completeness(table: HistoryTable, business_date: date) -> None:
        if table.history.feed not in MASTER_FEEDS:
            return
        keys = table.spec.keys
        feed_df = read_bronze(table.warehouse, table.history.feed, sources)
        previous_date = SnapshotCalendar.of(feed_df).in_force_on(
            business_date - ONE_DAY
        )
        if previous_date is None:
            return
        expected_df = get_snapshot(feed_df, keys, previous_date).select(*keys)
        actual_df = get_snapshot(
            feed_df.select(*keys, "record_date"), keys, business_date
        )
        expected_count, matched_count = (
            expected_df.join(actual_df, list(keys), "left")
            .agg(count("*"), count("record_date"))
            .first()
        )
        if expected_count - matched_count > max_missing_ratio * expected_count:
            raise ValueError(
                f"{table.history.name}: the snapshot of {business_date} holds {matched_count} of {expected_count} keys"
            )

    return check_completeness


def build_load_report(
    history_df: DataFrame, feed_df: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Return the batch size and the number of versions added, closed and left open for each business date.

    Version counts are derived from the stored history, so interrupted and resumed loads produce the same report.
    """
    day = col("business_date")
    is_closed = col("valid_to") == date_sub(day, 1)
    metric_conditions = {
        "added": col("valid_from") == day,
        "closed_changed": is_closed & (col("delete_flag") == 0),
        "closed_deleted": is_closed & (col("delete_flag") == 1),
        "open_rows": day.between(coalesce("valid_from", day), col("valid_to")),
    }
    periods_df = history_df.filter(col("valid_to") >= date_sub(date_lit(min(days)), 1))
    periods_df = periods_df.groupBy("valid_from", "valid_to", "delete_flag").count()
    version_counts_df = periods_df.withColumn(
        "business_date", explode(date_array(days))
    ).select(
        day,
        *[
            when(condition, col("count")).alias(name)
            for name, condition in metric_conditions.items()
        ],
    )
    batches_df = feed_df.filter(in_dates("record_date", days)).select(
        col("record_date").alias("business_date"), lit(1).alias("batch_rows")
    )
    date_spine_df = create_literal_df(
        feed_df.sparkSession,
        [(business_date, 0) for business_date in days],
        "business_date date, batch_rows int",
    )
    combined_df = batches_df.union(date_spine_df).unionByName(
        version_counts_df, allowMissingColumns=True
    )
    return combined_df.groupBy(day).agg(
        *[sum_or_zero(name).alias(name) for name in ("batch_rows", *metric_conditions)]
    )


def daily_ingestion_run(
    spark: SparkSession, data_dir: str, business_dates: Sequence[date] = CLOSING_DAYS
) -> DataFrame:
    """Run daily ingestion for all four history tables in an empty scratch warehouse."""
    return run_daily_ingestion(Warehouse.scratch(spark), data_dir, business_dates)
