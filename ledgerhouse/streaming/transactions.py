"""Streaming jobs for typed transaction deliveries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerhouse.defaults import YEAR_END
from ledgerhouse.functions.banking import (
    FLOW_COLUMNS,
    flow_aggregates,
    is_active_retail,
    is_debit_or_credit,
    sums,
)
from ledgerhouse.functions.dates import MONTH_PARTITION_COLUMN, truncate_to_month
from ledgerhouse.operators.merge import LAYER, IncrementalAggregateTable
from ledgerhouse.operators.skew import skew_join
from ledgerhouse.operators.snapshots import get_snapshot
from ledgerhouse.plans.monthly import aggregate_transactions
from ledgerhouse.plans.warehouse import GOLD, SILVER, Warehouse
from ledgerhouse.session import checkpoint
from ledgerhouse.sources.feeds import ACCOUNTS, LINKS, TRANSACTIONS
from ledgerhouse.streaming.batches import MicroBatch
from ledgerhouse.streaming.jobs import StreamJob


class LiveMonthlyTotals(StreamJob):
    """Incrementally maintains counts and totals per month, account and type. Late data is always included."""

    def __init__(
        self,
        warehouse: Warehouse,
        deliveries_df: DataFrame,
        name: str = "live_monthly_transactions",
    ):
        posted_df = deliveries_df.filter(col("tran_date").isNotNull()).drop(
            "record_date"
        )
        keys = [MONTH_PARTITION_COLUMN, "acct_id", "tran_type"]
        measures = ["total_trans_count", "total_amount"]
        table = IncrementalAggregateTable(
            warehouse.table(GOLD, name, LAYER), keys, summed=measures
        )
        table.create_if_missing(aggregate_transactions(posted_df).schema)
        super().__init__(warehouse, GOLD, name, posted_df, table)

    def apply(self, batch: MicroBatch) -> None:
        batch.add_once(self.table, aggregate_transactions(batch.rows))


class LiveCustomerFlows(StreamJob):
    """Incrementally maintains monthly debits and credits per customer, given a static cust_id-to-acct_id mapping.

    Each micro-batch is pre-aggregated before the join, so a high-volume account contributes only one row per month.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        deliveries_df: DataFrame,
        holdings_df: DataFrame,
        name: str = "live_cust_agg",
    ):
        filtered_df = deliveries_df.filter(
            col("tran_date").isNotNull() & is_debit_or_credit()
        ).drop("record_date")
        self.holdings = holdings_df.select("cust_id", "acct_id")
        table = IncrementalAggregateTable(
            warehouse.table(GOLD, name, LAYER),
            [MONTH_PARTITION_COLUMN, "cust_id"],
            summed=FLOW_COLUMNS,
        )
        table.create_if_missing(self._per_customer(filtered_df).schema)
        super().__init__(warehouse, GOLD, name, filtered_df, table)

    def apply(self, batch: MicroBatch) -> None:
        batch.add_once(self.table, self._per_customer(batch.rows))

    def _per_customer(self, deliveries_df: DataFrame) -> DataFrame:
        flows_df = deliveries_df.groupBy(
            truncate_to_month("tran_date").alias(MONTH_PARTITION_COLUMN), "acct_id"
        ).agg(*flow_aggregates(col("amount")))
        return (
            skew_join(self.holdings, flows_df, ["acct_id"])
            .groupBy(MONTH_PARTITION_COLUMN, "cust_id")
            .agg(*sums(*FLOW_COLUMNS))
        )


class CurrentTransactions(StreamJob):
    """Maintains the latest version and delivery count of each transaction, regardless of arrival order."""

    def __init__(
        self,
        warehouse: Warehouse,
        deliveries_df: DataFrame,
        name: str = "current_transactions",
    ):
        updates_df = deliveries_df.select(
            *TRANSACTIONS.columns, lit(1).cast("bigint").alias("delivery_count")
        )
        version_columns = [
            column for column in TRANSACTIONS.columns if column != "tran_id"
        ]
        table = IncrementalAggregateTable(
            warehouse.table(SILVER, name, LAYER),
            ["tran_id"],
            version_columns,
            summed=["delivery_count"],
        )
        table.create_if_missing(updates_df.schema)
        super().__init__(warehouse, SILVER, name, updates_df, table)
        self.set_aside = warehouse.table(SILVER, f"{name}_set_aside")

    def apply(self, batch: MicroBatch) -> None:
        batch.append_once(
            self.set_aside,
            batch.rows.filter("tran_id IS NULL").select(*TRANSACTIONS.columns),
        )
        batch.add_once(self.table, batch.rows.filter("tran_id IS NOT NULL"))


def stream_monthly_transactions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream deliveries into monthly counts and totals per account and type."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return LiveMonthlyTotals(warehouse, TRANSACTIONS.stream(spark, data_dir)).catch_up()


def stream_cust_agg(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    snapshot_date: date = YEAR_END,
) -> DataFrame:
    """Stream deliveries into monthly aggregates for holders of retail accounts active as of `snapshot_date`."""
    warehouse = warehouse or Warehouse.scratch(spark)
    accounts_df = get_snapshot(
        ACCOUNTS.read(spark, data_dir), ACCOUNTS.key, snapshot_date
    ).filter(is_active_retail())
    links_df = get_snapshot(LINKS.read(spark, data_dir), LINKS.key, snapshot_date)
    holdings_df = checkpoint(skew_join(links_df, accounts_df, ["acct_id"], "left_semi"))
    return LiveCustomerFlows(
        warehouse, TRANSACTIONS.stream(spark, data_dir), holdings_df
    ).catch_up()


def stream_current_transactions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream deliveries into a table holding the latest version of each transaction."""
    warehouse = warehouse or Warehouse.scratch(spark)
    current_df = CurrentTransactions(
        warehouse, TRANSACTIONS.stream(spark, data_dir)
    ).catch_up()
    return current_df.select(
        "tran_id",
        "acct_id",
        "tran_type",
        "amount",
        "tran_date",
        "record_date",
        "delivery_count",
    )
