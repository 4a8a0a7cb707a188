"""Monthly close entry point, from ingesting new JSON to publishing the customer mart."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.defaults import YEAR
from ledgerhouse.functions.dates import month_start, parse_date
from ledgerhouse.plans.history_table import HISTORIES, HistoryTable
from ledgerhouse.plans.mart import publish_mart
from ledgerhouse.plans.monthly import MONTHLY_MASTERS, MONTHLY_TABLES, MonthlyTable
from ledgerhouse.plans.rebuild import run_rebuild
from ledgerhouse.plans.steps import LoadHook
from ledgerhouse.plans.warehouse import Warehouse
from ledgerhouse.session import run_in_parallel, utc_now
from ledgerhouse.sizing import bounded_tasks
from ledgerhouse.sources.feeds import LANDING_LINES, Sources

log = logging.getLogger(__name__)


def run_monthly_close(
    warehouse: Warehouse,
    sources: Sources,
    json_stream: DataFrame,
    run_date: date | str,
    reset_bookmark: bool = False,
    before_load: Sequence[LoadHook] = (),
    after_load: Sequence[LoadHook] = (),
) -> DataFrame:
    """Close the month before `run_date` and return the mart for all loaded months.

    `json_stream` is the stream of incoming JSON lines, and `sources` locates the feeds' existing Parquet files.
    Load hooks run before and after each history rebuild, with the first day of the month as their business date.

    A failing stage raises before the next one starts. Every stage is idempotent, so an interrupted close
    can be resumed by rerunning it; the landing bookmark prevents files from being ingested twice.
    """
    month = month_start(parse_date(run_date), -1)
    run_time = utc_now()
    with warehouse.run():
        run_rebuild(
            warehouse,
            sources,
            json_stream,
            HISTORIES,
            before_load,
            after_load,
            reset_bookmark,
            run_time,
            month,
        )
        log.info("loading the monthly tables for %s", month)
        load_months(warehouse, [month], run_time)
    return warehouse.spark.table(publish_mart(warehouse))


def load_months(
    warehouse: Warehouse,
    months: Sequence[date],
    run_time: datetime | None = None,
    corrected: bool = False,
) -> None:
    """Load and publish the four monthly tables for `months`, in a single pass over each history table."""
    run_time = run_time or utc_now()

    def load_and_publish(monthly: MonthlyTable) -> None:
        versions_df = HistoryTable(warehouse, monthly.history).read(
            min(months) if monthly in MONTHLY_MASTERS else None
        )
        with bounded_tasks(warehouse.spark, versions_df.count()):
            monthly.load(
                warehouse,
                monthly.from_history(versions_df, months, corrected),
                months,
                run_time,
            )
        monthly.publish(warehouse)

    run_in_parallel(warehouse.spark, load_and_publish, MONTHLY_TABLES)


def build_warehouse(
    warehouse: Warehouse, sources: Sources, months: Sequence[date]
) -> None:
    """Build bronze, the history tables, the gold tables for `months`, and the mart from the Parquet feeds only."""
    run_rebuild(warehouse, sources)
    load_months(warehouse, months)
    publish_mart(warehouse)


def monthly_close_run(
    spark: SparkSession, data_dir: str, run_date: date = date(YEAR + 1, 1, 6)
) -> DataFrame:
    """Run the monthly close in an empty scratch warehouse, ingesting the JSON lines in `data_dir`."""
    return run_monthly_close(
        Warehouse.scratch(spark),
        data_dir,
        LANDING_LINES.stream(spark, data_dir),
        run_date,
    )
