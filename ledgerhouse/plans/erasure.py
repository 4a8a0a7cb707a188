"""Customer erasure entry point: delete customers from every storage layer, including closed versions and past months."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from ledgerhouse.defaults import YEAR
from ledgerhouse.functions.banking import sum_or_zero
from ledgerhouse.functions.dates import (
    MONTH_PARTITION_COLUMN,
    date_lit,
    truncate_to_month,
    month_starts_in_year,
)
from ledgerhouse.operators.merge import get_affected_partitions
from ledgerhouse.operators.skew import broadcast_if_small
from ledgerhouse.plans.bronze import copy_deliveries, read_managed_bronze
from ledgerhouse.plans.history_table import HistoryTable
from ledgerhouse.plans.mart import MART, count_mart_source_rows, read_mart
from ledgerhouse.plans.monthly import MONTHLY_CUSTOMERS, MONTHLY_LINKS, MONTHLY_TABLES
from ledgerhouse.plans.monthly_close import build_warehouse
from ledgerhouse.plans.warehouse import Warehouse
from ledgerhouse.session import checkpoint, run_in_parallel, create_literal_df
from ledgerhouse.sizing import bounded_tasks
from ledgerhouse.sources.feeds import CUSTOMERS
from ledgerhouse.sources.table import StoredTable

_REPORT_KEYS = ("table_name", "month_start")


def run_erasure(warehouse: Warehouse, customers_df: DataFrame) -> DataFrame:
    """Delete the given customers' rows from every warehouse table that has a `cust_id` column.

    Only affected partitions are rewritten, with one atomic commit per table, so an interrupted erasure can be
    resumed by calling this again. Returns the number of customers and rows erased by this call and the number of
    rows remaining, per month, for the bronze, history and monthly tables and the mart.

    Source files are never modified: call `copy_deliveries` first, or a rebuild will restore the customers. Replaced
    files are deleted if the current `Warehouse.run` wrote them. Those from earlier runs are listed by
    `find_folders_to_purge`, and the erasure is complete once the retention job has removed them.
    """
    customer_ids_df = broadcast_if_small(
        customers_df.select("cust_id").dropna().distinct()
    )

    def erase_from_table(table: StoredTable) -> None:
        matched_df = table.read().join(customer_ids_df, "cust_id", "left_semi")
        if affected_partitions := get_affected_partitions(table, matched_df):
            table.replace(
                affected_partitions,
                table.read(affected_partitions).join(
                    customer_ids_df, "cust_id", "left_anti"
                ),
            )

    grouped_matches = (
        _read_reported_rows(warehouse)
        .join(customer_ids_df, "cust_id", "left_semi")
        .groupBy(*_REPORT_KEYS)
    )
    count_exprs = count_distinct("cust_id").alias("erased_customers"), count("*").alias(
        "rows_erased"
    )
    with bounded_tasks(warehouse.spark, count_mart_source_rows(warehouse)):
        erased_counts_df = checkpoint(grouped_matches.agg(*count_exprs))
        with warehouse.run():
            run_in_parallel(
                warehouse.spark, erase_from_table, _find_customer_tables(warehouse)
            )
        remaining_counts_df = (
            _read_reported_rows(warehouse)
            .groupBy(*_REPORT_KEYS)
            .agg(count("*").alias("rows_left"))
        )
        combined_df = erased_counts_df.unionByName(
            remaining_counts_df, allowMissingColumns=True
        )
        return checkpoint(
            combined_df.groupBy(*_REPORT_KEYS).agg(
                *[sum_or_zero(name).alias(name) for name in combined_df.columns[2:]]
            )
        )


def find_folders_to_purge(warehouse: Warehouse) -> list[str]:
    """Return folders from earlier runs that no table references but that may still contain erased customers' rows."""
    table_folders = [
        folder
        for table in _find_customer_tables(warehouse)
        for folder in table.retired_folders()
    ]
    return warehouse.landing_zone().retired_folders() + table_folders


def find_departed_customers(customers_df: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the IDs of customers whose latest record_date is before `cutoff_date`."""
    last_seen_df = customers_df.groupBy("cust_id").agg(
        F.max("record_date").alias("last_seen")
    )
    return (
        last_seen_df.filter(col("last_seen") < date_lit(cutoff_date))
        .select("cust_id")
        .dropna()
    )


def customer_erasure_run(
    spark: SparkSession, data_dir: str, departed_before: date = date(YEAR, 7, 1)
) -> DataFrame:
    """Build a scratch warehouse with a managed bronze copy and a year of monthly data, then erase departed customers."""
    warehouse = Warehouse.scratch(spark)
    with warehouse.run():
        copy_deliveries(warehouse, data_dir)
        build_warehouse(warehouse, data_dir, month_starts_in_year(departed_before.year))
        return run_erasure(
            warehouse,
            find_departed_customers(CUSTOMERS.read(spark, data_dir), departed_before),
        )


def _find_customer_tables(warehouse: Warehouse) -> list[StoredTable]:
    landed = warehouse.landing_zone().current()
    tables = [*warehouse.stored_tables(), *(landed.tables.values() if landed else [])]
    return [table for table in tables if "cust_id" in table.schema().names]


def _read_reported_rows(warehouse: Warehouse) -> DataFrame:
    """Return the table name, month and customer ID of every row covered by the erasure report."""
    dfs = [
        create_literal_df(
            warehouse.spark, [], "table_name string, month_start date, cust_id string"
        )
    ]
    for name, df in _iter_reported_tables(warehouse):
        dfs.append(
            df.select(
                lit(name),
                (
                    MONTH_PARTITION_COLUMN
                    if MONTH_PARTITION_COLUMN in df.columns
                    else truncate_to_month("record_date")
                ),
                "cust_id",
            )
        )
    return reduce(DataFrame.union, dfs)


def _iter_reported_tables(warehouse: Warehouse) -> Iterator[tuple[str, DataFrame]]:
    for monthly in (MONTHLY_CUSTOMERS, MONTHLY_LINKS):
        history = monthly.history
        for df in read_managed_bronze(warehouse, history.feed):
            yield history.feed.name, df
        for name, table in (
            (history.name, HistoryTable(warehouse, history)),
            (monthly.name, monthly.table(warehouse)),
        ):
            if table.exists():
                yield name, table.read()
    if all(monthly.table(warehouse).exists() for monthly in MONTHLY_TABLES):
        yield MART, read_mart(warehouse)
