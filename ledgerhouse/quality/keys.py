"""Uniqueness and not-null checks on the primary keys of warehouse tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit, when

from ledgerhouse.defaults import LAST_MONTH
from ledgerhouse.functions.banking import sum_or_zero
from ledgerhouse.functions.dates import MONTH_PARTITION_COLUMN, month_start
from ledgerhouse.functions.nulls import all_not_null
from ledgerhouse.plans.history_table import HISTORIES, HistoryTable
from ledgerhouse.plans.mart import MART, count_mart_source_rows, read_mart
from ledgerhouse.plans.monthly import MONTHLY_TABLES
from ledgerhouse.plans.monthly_close import build_warehouse, load_months
from ledgerhouse.plans.warehouse import Warehouse
from ledgerhouse.quality.audit import Audit
from ledgerhouse.session import checkpoint, run_in_parallel
from ledgerhouse.sizing import bounded_tasks

_MONTHLY_TABLES_BY_NAME = {
    monthly_table.name: monthly_table for monthly_table in MONTHLY_TABLES
}
TABLE_KEYS = {
    **{name: (*history.spec.keys, "valid_from") for name, history in HISTORIES.items()},
    **{
        name: (MONTH_PARTITION_COLUMN, *monthly_table.keys)
        for name, monthly_table in _MONTHLY_TABLES_BY_NAME.items()
    },
    MART: (MONTH_PARTITION_COLUMN, "cust_id"),
}


def summarize_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row counting total rows, null-key rows, duplicate non-null keys and their rows, plus `passed`."""
    row_count = col("count")
    is_key_not_null = all_not_null(*keys)
    is_duplicate = is_key_not_null & (row_count > 1)
    summary_df = (
        df.groupBy(*keys)
        .count()
        .agg(
            sum_or_zero(row_count).alias("row_count"),
            sum_or_zero(when(~is_key_not_null, row_count)).alias("null_key_rows"),
            count_if(is_duplicate).alias("repeated_keys"),
            sum_or_zero(when(is_duplicate, row_count)).alias("repeated_rows"),
        )
    )
    return summary_df.withColumn(
        "passed", expr("null_key_rows = 0 AND repeated_keys = 0")
    )


def run_key_tests(
    warehouse: Warehouse, tables: Iterable[str] = tuple(TABLE_KEYS)
) -> DataFrame:
    """Return the `summarize_keys` result for each of the given tables without modifying them.

    Every table is checked even if another fails its check. Each result is logged and stored in the audit tables.
    """
    names = list(dict.fromkeys(tables))
    if not names or not TABLE_KEYS.keys() >= set(names):
        raise ValueError(
            f"tables must be chosen from {sorted(TABLE_KEYS)}, got {names}"
        )
    table_summaries = [
        summarize_keys(_read_table(warehouse, name), TABLE_KEYS[name]).select(
            lit(name).alias("table_name"), "*"
        )
        for name in names
    ]
    shuffle_row_counts = run_in_parallel(
        warehouse.spark, lambda name: _count_shuffle_rows(warehouse, name), names
    )
    with bounded_tasks(warehouse.spark, max(shuffle_row_counts)):
        summary_df = checkpoint(reduce(DataFrame.union, table_summaries))
    Audit("keys", summary_df.filter("NOT passed"), col("table_name"), names).report(
        warehouse
    )
    return summary_df


def _read_table(warehouse: Warehouse, name: str) -> DataFrame:
    if name in HISTORIES:
        return HistoryTable(warehouse, HISTORIES[name]).read()
    return (
        read_mart(warehouse)
        if name == MART
        else _MONTHLY_TABLES_BY_NAME[name].table(warehouse).read()
    )


def _count_shuffle_rows(warehouse: Warehouse, name: str) -> int:
    return (
        count_mart_source_rows(warehouse)
        if name == MART
        else _read_table(warehouse, name).count()
    )


def dq_warehouse_keys(
    spark: SparkSession, data_dir: str, reloaded: date = LAST_MONTH
) -> DataFrame:
    """Build a scratch warehouse with two months, reload the second, and check the keys of all its tables."""
    warehouse = Warehouse.scratch(spark)
    with warehouse.run():
        build_warehouse(warehouse, data_dir, [month_start(reloaded, -1), reloaded])
        load_months(warehouse, [reloaded])
    return run_key_tests(warehouse)
