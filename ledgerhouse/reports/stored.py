"""Reporting entry point: write the mart reports from a stored warehouse, without reading any source feeds."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from ledgerhouse.defaults import YEAR
from ledgerhouse.functions.banking import finite_or_null, sum_or_zero
from ledgerhouse.functions.dates import MONTH_PARTITION_COLUMN, month_starts_in_year
from ledgerhouse.plans.mart import count_mart_source_rows, read_mart
from ledgerhouse.plans.monthly_close import build_warehouse, load_months
from ledgerhouse.plans.warehouse import REPORTS, VIEWS, Warehouse
from ledgerhouse.quality.reconciliation import reconcile_stored_mart
from ledgerhouse.reports.customers import compute_debit_trend, get_top_customers
from ledgerhouse.session import cached, checkpoint, run_in_parallel
from ledgerhouse.sizing import bounded_tasks

# Prune the mart to the columns the reports use. Its distinct account count alone would add another shuffle.
_REPORTED_COLUMNS = (
    MONTH_PARTITION_COLUMN,
    "cust_id",
    "cust_name",
    "debit_trans_count",
    "debit_amount",
)


class MartReport(NamedTuple):
    """A report definition: a builder that takes a warehouse and its mart, and the column for the control total."""

    make: Callable[[Warehouse, DataFrame], DataFrame]
    control_column: str


MART_REPORTS = {
    "top_customers_by_month": MartReport(
        lambda _, mart: get_top_customers(mart), "debit_amount"
    ),
    "customer_debit_trend": MartReport(
        lambda _, mart: compute_debit_trend(mart), "debit_amount"
    ),
    "mart_reconciliation": MartReport(
        lambda warehouse, _: reconcile_stored_mart(warehouse), "mart_amount"
    ),
}


def run_reports(
    warehouse: Warehouse, reports: Iterable[str] = tuple(MART_REPORTS)
) -> DataFrame:
    """Write and publish each report for all loaded months, overwriting the previous run's output.

    Returns the row count and control total (finite amounts only) per report and month, read from the written table.
    """
    report_names = list(dict.fromkeys(reports))
    if not report_names or not MART_REPORTS.keys() >= set(report_names):
        raise ValueError(
            f"reports must be chosen from {sorted(MART_REPORTS)}, got {report_names}"
        )

    def write_report(name: str) -> DataFrame:
        report = MART_REPORTS[name]
        table = warehouse.table(REPORTS, name)
        table.overwrite(
            report.make(warehouse, mart).sortWithinPartitions(MONTH_PARTITION_COLUMN)
        )
        table.publish(warehouse.schema_of(VIEWS), name)
        totals = count("*").alias("row_count"), sum_or_zero(
            finite_or_null(report.control_column)
        ).alias("control_total")
        return (
            table.read()
            .groupBy(lit(name).alias("report_name"), MONTH_PARTITION_COLUMN)
            .agg(*totals)
        )

    mart = read_mart(warehouse).select(*_REPORTED_COLUMNS)
    with bounded_tasks(warehouse.spark, count_mart_source_rows(warehouse)), cached(
        mart
    ):
        return checkpoint(
            reduce(
                DataFrame.union,
                run_in_parallel(warehouse.spark, write_report, report_names),
            )
        )


def mart_reports_run(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Run the reports on a scratch warehouse loaded with January to November, then load December and rerun them."""
    warehouse, (*earlier_months, december) = Warehouse.scratch(
        spark
    ), month_starts_in_year(year)
    with warehouse.run():
        build_warehouse(warehouse, data_dir, earlier_months)
        first_run = run_reports(warehouse).select(lit(1).alias("run_no"), "*")
        load_months(warehouse, [december])
        return first_run.union(run_reports(warehouse).select(lit(2), "*"))
