"""Customer reports: rankings and trends from the mart, and account ownership history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, least, struct

from ledgerhouse.defaults import YEAR
from ledgerhouse.functions.banking import is_active_retail, is_finite
from ledgerhouse.functions.dates import MONTH_PARTITION_COLUMN, date_lit, month_index
from ledgerhouse.operators.periods import intersect_periods, merge_periods
from ledgerhouse.operators.ranking import top_n_per_group
from ledgerhouse.operators.snapshots import SnapshotCalendar, build_snapshot_periods
from ledgerhouse.plans.mart import get_mart_for_year
from ledgerhouse.plans.warehouse import Warehouse
from ledgerhouse.session import checkpoint, run_in_parallel
from ledgerhouse.sources.feeds import ACCOUNTS, CUSTOMERS, LINKS, MASTER_FEEDS, Feed


def get_top_customers(mart: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's top customers, ranked by debits rounded to cents, with their share of total debits."""
    rounded_debit = F.round("debit_amount", 2)
    columns = ("cust_id", "cust_name", "debit_trans_count", "debit_amount")
    customer_debits = checkpoint(
        mart.filter(is_finite("debit_amount") & (rounded_debit > 0)).select(
            MONTH_PARTITION_COLUMN, *columns
        )
    )
    monthly_totals = customer_debits.groupBy(MONTH_PARTITION_COLUMN).agg(
        F.sum("debit_amount").alias("total")
    )
    ranked = top_n_per_group(
        customer_debits,
        [MONTH_PARTITION_COLUMN],
        [rounded_debit.desc(), col("cust_id")],
        top_n,
    ).join(monthly_totals, MONTH_PARTITION_COLUMN)
    return ranked.select(
        MONTH_PARTITION_COLUMN,
        "rank_no",
        *columns,
        (col("debit_amount") / col("total")).alias("debit_share"),
    )


def compute_debit_trend(mart: DataFrame) -> DataFrame:
    """Return each mart row's debits with the prior calendar month's, a 3-month moving average and the YTD total."""
    customer_window = Window.partitionBy("cust_id").orderBy("month_no")
    ytd_window = Window.partitionBy("cust_id", F.year(MONTH_PARTITION_COLUMN)).orderBy(
        "month_no"
    )
    return mart.withColumn("month_no", month_index(MONTH_PARTITION_COLUMN)).select(
        MONTH_PARTITION_COLUMN,
        "cust_id",
        "debit_amount",
        F.sum("debit_amount")
        .over(customer_window.rangeBetween(-1, -1))
        .alias("previous_debit"),
        avg("debit_amount")
        .over(customer_window.rangeBetween(-2, 0))
        .alias("mean_debit_3m"),
        F.sum("debit_amount").over(ytd_window).alias("year_to_date_debit"),
    )


def top_customers_by_month(
    spark: SparkSession,
    data_dir: str,
    year: int = YEAR,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return the top ten customers by debits for each month of a year, reading from `warehouse` if provided."""
    return get_top_customers(get_mart_for_year(spark, data_dir, year, warehouse))


def customer_debit_trend(
    spark: SparkSession,
    data_dir: str,
    year: int = YEAR,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return each customer's monthly debit trend for a year, reading from `warehouse` if provided."""
    return compute_debit_trend(get_mart_for_year(spark, data_dir, year, warehouse))


def customer_account_timeline(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Return the maximal periods in a year during which a customer held an active retail account of one product.

    Each feed's contiguous periods are merged first. Their intersections are then also maximal,
    which avoids exploding to one row per day.
    """
    start_date = date(year, 1, 1)
    end_date = date(year, 12, 31)

    def read_periods(feed: Feed) -> DataFrame:
        df = feed.read(spark, data_dir)
        return build_snapshot_periods(
            df, feed.key, SnapshotCalendar.of(df).covering(start_date, end_date)
        )

    def merge_feed_periods(df: DataFrame, feed: Feed, *value_columns: str) -> DataFrame:
        merged = merge_periods(df, feed.key, struct(*value_columns))
        return merged.select(*feed.key, *value_columns, "valid_from", "valid_to")

    customers, accounts, links = run_in_parallel(spark, read_periods, MASTER_FEEDS)
    active_retail_periods = merge_feed_periods(
        accounts.filter(is_active_retail()), ACCOUNTS, "product"
    )
    ownership_periods = intersect_periods(
        merge_feed_periods(links, LINKS), active_retail_periods, ACCOUNTS.key
    )
    return intersect_periods(
        ownership_periods, merge_feed_periods(customers, CUSTOMERS), CUSTOMERS.key
    ).select(
        "cust_id",
        "acct_id",
        "product",
        greatest("valid_from", date_lit(start_date)).alias("from_date"),
        least("valid_to", date_lit(end_date)).alias("to_date"),
    )
