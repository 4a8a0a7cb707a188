"""Predefined SCD2 loads. Each runs in a scratch warehouse and returns the resulting table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ledgerhouse.defaults import LAST_MONTH, YEAR, YEAR_END
from ledgerhouse.functions.dates import ONE_DAY, date_lit
from ledgerhouse.operators.snapshots import get_snapshot
from ledgerhouse.plans.history_table import (
    BRIDGE_CUST_ACCT,
    DIM_ACCOUNTS,
    DIM_CUSTOMERS,
    FACT_TRANSACTIONS,
    HistoryDefinition,
    HistoryTable,
)
from ledgerhouse.plans.warehouse import Warehouse
from ledgerhouse.sources.feeds import CUSTOMER_CORRECTIONS


def dim_customers_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the customer history from all snapshots, with one version per source row."""
    return _run_initial_load(spark, data_dir, DIM_CUSTOMERS)


def dim_accounts_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the account history from all snapshots, with one version per source row."""
    return _run_initial_load(spark, data_dir, DIM_ACCOUNTS)


def bridge_cust_acct_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the customer-account link history from all snapshots, with one version per source row."""
    return _run_initial_load(spark, data_dir, BRIDGE_CUST_ACCT)


def fact_transactions_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the transaction history from all batches. Each resend closes the previous version."""
    return _run_initial_load(spark, data_dir, FACT_TRANSACTIONS)


def dim_customers_daily_load(
    spark: SparkSession, data_dir: str, business_date: date = YEAR_END
) -> DataFrame:
    """Apply one day's customer snapshot on top of an initial load of the earlier dates."""
    return _run_daily_load(spark, data_dir, DIM_CUSTOMERS, business_date)


def dim_accounts_daily_load(
    spark: SparkSession, data_dir: str, business_date: date = YEAR_END
) -> DataFrame:
    """Apply one day's account snapshot on top of an initial load of the earlier dates."""
    return _run_daily_load(spark, data_dir, DIM_ACCOUNTS, business_date)


def bridge_cust_acct_daily_load(
    spark: SparkSession, data_dir: str, business_date: date = YEAR_END
) -> DataFrame:
    """Apply one day's link snapshot on top of an initial load of the earlier dates."""
    return _run_daily_load(spark, data_dir, BRIDGE_CUST_ACCT, business_date)


def fact_transactions_daily_load(
    spark: SparkSession, data_dir: str, business_date: date = YEAR_END
) -> DataFrame:
    """Apply one day's transactions to the history as if they were a full snapshot.

    This soft-deletes every transaction missing from that day's batch; `fact_transactions_delta_load` does not.
    """
    return _run_daily_load(spark, data_dir, FACT_TRANSACTIONS, business_date)


def dim_customers_replay(
    spark: SparkSession, data_dir: str, through: date = YEAR_END
) -> DataFrame:
    """Replay the customer snapshots, comparing column values to catch changes that the row hash misses."""
    return _run_replay(spark, data_dir, DIM_CUSTOMERS.comparing_values(), through)


def dim_accounts_replay(
    spark: SparkSession, data_dir: str, through: date = YEAR_END
) -> DataFrame:
    """Replay the account snapshots as if loaded daily, capturing updates, deletes and reinserts."""
    return _run_replay(spark, data_dir, DIM_ACCOUNTS, through)


def bridge_cust_acct_replay(
    spark: SparkSession, data_dir: str, through: date = YEAR_END
) -> DataFrame:
    """Replay the link snapshots as if loaded daily, with one version per continuous holding period."""
    return _run_replay(spark, data_dir, BRIDGE_CUST_ACCT, through)


def dim_customers_same_day_resend(
    spark: SparkSession,
    data_dir: str,
    business_date: date = YEAR_END - ONE_DAY,
    resend_date: date = YEAR_END,
) -> DataFrame:
    """Apply the customer snapshot for `resend_date` under a business date that is already loaded.

    Customers with a version starting on that business date keep it; the resend only affects the others.
    """
    table, source_df = _prepare_scratch_load(
        spark, data_dir, DIM_CUSTOMERS.comparing_values()
    )
    with table.warehouse.run():
        table.replay(_filter_through_date(source_df, business_date))
        table.apply_snapshot(
            get_snapshot(source_df, table.spec.keys, resend_date), business_date
        )
    return _read_versions(table).drop("row_hash")


def dim_customers_late_snapshot_repair(
    spark: SparkSession,
    data_dir: str,
    late_date: date = date(YEAR, 6, 14),
    through: date = YEAR_END,
) -> DataFrame:
    """Merge a late-arriving snapshot into the customer history and return the versions removed and added."""
    table, source_df = _prepare_scratch_load(
        spark, data_dir, DIM_CUSTOMERS.comparing_values()
    )
    is_late = col("record_date").eqNullSafe(date_lit(late_date))
    table.replay(_filter_through_date(source_df, through).filter(~is_late))
    before_df = table.read()
    if not source_df.filter(is_late & col("cust_id").isNotNull()).isEmpty():
        table.insert_late_snapshot(source_df, late_date)
    return diff_versions(
        *(
            df.drop("record_date", "row_hash", "updated_at")
            for df in (before_df, table.read())
        )
    )


def dim_customers_corrected_snapshot(
    spark: SparkSession, data_dir: str, through: date = YEAR_END
) -> DataFrame:
    """Return the customer history after replacing loaded snapshots with their latest corrections."""
    table, source_df = _prepare_scratch_load(
        spark, data_dir, DIM_CUSTOMERS.comparing_values()
    )
    with table.warehouse.run():
        table.replay(_filter_through_date(source_df, through))
        table.apply_corrections(
            _filter_through_date(CUSTOMER_CORRECTIONS.read(spark, data_dir), through)
        )
    return _read_versions(table).drop("record_date", "row_hash")


def diff_versions(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the versions that differ between two histories, with change_type `removed` or `added`."""
    signed_df = before_df.withColumn("_sign", lit(-1)).unionByName(
        after_df.withColumn("_sign", lit(1))
    )
    changed_df = (
        signed_df.groupBy(*before_df.columns)
        .agg(F.sum("_sign").alias("_sign"))
        .filter("_sign != 0")
    )
    change_type = when(col("_sign") > 0, "added").otherwise("removed")
    return changed_df.select(change_type.alias("change_type"), *before_df.columns)


def fact_transactions_delta_load(
    spark: SparkSession, data_dir: str, delta_from: date = LAST_MONTH
) -> DataFrame:
    """Merge transactions received on or after `delta_from` into a base load of the earlier ones."""
    table, source_df = _prepare_scratch_load(spark, data_dir, FACT_TRANSACTIONS)
    table.delta_load(_filter_through_date(source_df, delta_from - ONE_DAY), "base")
    table.delta_load(
        source_df.filter(col("record_date") >= date_lit(delta_from)), "delta"
    )
    return _read_versions(table).drop("record_date", "row_hash")


def dim_customers_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial customer load, then merge consecutive versions with identical values."""
    table, source_df = _prepare_scratch_load(
        spark, data_dir, DIM_CUSTOMERS.comparing_values()
    )
    table.initial_load(source_df)
    return table.collapse().select(
        "cust_id", *table.spec.tracked, "valid_from", "valid_to", "merged_versions"
    )


def _run_initial_load(
    spark: SparkSession, data_dir: str, history: HistoryDefinition
) -> DataFrame:
    table, source_df = _prepare_scratch_load(spark, data_dir, history)
    table.initial_load(source_df)
    return _read_versions(table)


def _run_daily_load(
    spark: SparkSession, data_dir: str, history: HistoryDefinition, business_date: date
) -> DataFrame:
    table, source_df = _prepare_scratch_load(spark, data_dir, history)
    with table.warehouse.run():
        table.initial_load(
            source_df.filter(col("record_date") < date_lit(business_date))
        )
        table.daily_load(source_df, business_date)
    return _read_versions(table)


def _run_replay(
    spark: SparkSession, data_dir: str, history: HistoryDefinition, through: date
) -> DataFrame:
    table, source_df = _prepare_scratch_load(spark, data_dir, history)
    table.replay(_filter_through_date(source_df, through))
    return _read_versions(table)


def _prepare_scratch_load(
    spark: SparkSession, data_dir: str, history: HistoryDefinition
) -> tuple[HistoryTable, DataFrame]:
    return HistoryTable(Warehouse.scratch(spark), history), history.feed.read(
        spark, data_dir
    )


def _filter_through_date(df: DataFrame, end_date: date) -> DataFrame:
    """Keep rows dated on or before `end_date`, plus rows with a null date so the load can quarantine them."""
    return df.filter(
        (col("record_date") <= date_lit(end_date)) | col("record_date").isNull()
    )


def _read_versions(table: HistoryTable) -> DataFrame:
    return table.read().drop("updated_at")
