"""Reports on transactions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    explode,
    greatest,
    grouping_id,
    last_day,
    least,
    lit,
    md5,
)

from ledgerhouse.defaults import YEAR
from ledgerhouse.functions.banking import (
    CREDIT,
    DEBIT,
    FLOW_COLUMNS,
    finite_or_null,
    flow_aggregates,
    is_debit_or_credit,
    when_tran_type,
    sum_or_zero,
    sums,
)
from ledgerhouse.functions.casts import MONEY_TYPE
from ledgerhouse.functions.dates import (
    MONTH_PARTITION_COLUMN,
    date_array,
    date_lit,
    in_year,
    month_end,
    truncate_to_month,
    month_starts_in_year,
)
from ledgerhouse.operators.periods import build_delivery_periods, point_in_time_join
from ledgerhouse.operators.ranking import top_n_per_group
from ledgerhouse.operators.scd2 import as_of_month_ends
from ledgerhouse.plans.transactions import read_debits_and_credits
from ledgerhouse.sources.feeds import ACCOUNTS, TRANSACTIONS

# Amounts of this magnitude or more are data errors, and too large for a double to represent to the cent.
IMPLAUSIBLE_AMOUNT = 1e15


def transactions_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every delivered transaction row to its account attributes as of the posting date."""
    columns = [
        col("valid_from").alias("acct_valid_from"),
        "product",
        "sub_product",
        "is_actv",
        "retail_acct",
    ]
    transactions = TRANSACTIONS.read(spark, data_dir)
    accounts = ACCOUNTS.read(spark, data_dir)
    return point_in_time_join(
        transactions, accounts, ACCOUNTS.key, "tran_date", columns
    )


def monthly_totals_as_reported(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Return each month's debit and credit totals as of its own month end and every later one in the year.

    Versions are aggregated by the range of month ends at which they were current. Only those
    aggregates, not the individual transactions, are then exploded across month ends.
    """
    deliveries = TRANSACTIONS.read(spark, data_dir).filter(
        col("record_date") <= date_lit(date(year, 12, 31))
    )
    versions = build_delivery_periods(deliveries, TRANSACTIONS.key).filter(
        is_debit_or_credit() & in_year("tran_date", year)
    )
    period_totals = versions.groupBy(
        last_day("valid_from").alias("first_known"),
        date_sub(truncate_to_month(date_add("valid_to", 1)), 1).alias("last_known"),
        truncate_to_month("tran_date").alias(MONTH_PARTITION_COLUMN),
        "tran_type",
    ).agg(
        count("*").alias("total_trans_count"),
        sum_or_zero(finite_or_null("amount")).alias("total_amount"),
    )
    return (
        period_totals.withColumn(
            "known_on", explode(date_array(map(month_end, month_starts_in_year(year))))
        )
        .filter(
            col("known_on").between(
                greatest("first_known", MONTH_PARTITION_COLUMN), col("last_known")
            )
        )
        .groupBy("known_on", MONTH_PARTITION_COLUMN, "tran_type")
        .agg(*sums("total_trans_count", "total_amount"))
    )


def account_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's daily credits, daily debits and running net flow, exact to the cent.

    The window runs over daily totals, so even the highest-volume account has at most one row per calendar day.
    """
    transactions = read_debits_and_credits(spark, data_dir).dropna(
        subset=["acct_id", "tran_date"]
    )
    decimal_amount = col("amount").try_cast(MONEY_TYPE)
    daily_totals = (
        transactions.filter(F.abs("amount") < IMPLAUSIBLE_AMOUNT)
        .groupBy("acct_id", "tran_date")
        .agg(
            sum_or_zero(when_tran_type(CREDIT, decimal_amount)).alias("credit_amount"),
            sum_or_zero(when_tran_type(DEBIT, decimal_amount)).alias("debit_amount"),
        )
    )
    running_net = F.sum(col("credit_amount") - col("debit_amount")).over(
        Window.partitionBy("acct_id").orderBy("tran_date")
    )
    return daily_totals.withColumn("running_net", running_net.cast("decimal(28,2)"))


def product_month_rollup(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Roll up debits, credits and transacting accounts by month, product and sub-product, with subtotals.

    rollup_level is the number of those three dimensions that a row is grouped by.
    """
    flows = (
        read_debits_and_credits(spark, data_dir, year)
        .groupBy(MONTH_PARTITION_COLUMN, "acct_id")
        .agg(*flow_aggregates(finite_or_null("amount")))
    )
    versions = build_delivery_periods(ACCOUNTS.read(spark, data_dir), ACCOUNTS.key)
    month_end_accounts = as_of_month_ends(
        versions, month_starts_in_year(year), inclusive_end=True, include_deleted=True
    )
    dimensions = (MONTH_PARTITION_COLUMN, "product", "sub_product")
    return (
        flows.join(month_end_accounts, [MONTH_PARTITION_COLUMN, "acct_id"], "left")
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("rollup_level"),
            count_distinct("acct_id").alias("transacting_accounts"),
            *sums(*FLOW_COLUMNS),
        )
        .select("rollup_level", *dimensions, "transacting_accounts", *FLOW_COLUMNS)
    )


def audit_sample(
    spark: SparkSession, data_dir: str, year: int = YEAR, per_stratum: int = 50
) -> DataFrame:
    """Return a stratified sample of each month's debits and credits, with sampling weights.

    Rows are selected in MD5 order of the transaction ID, so an auditor can reproduce the sample with any tool.
    """
    transactions = read_debits_and_credits(spark, data_dir, year)
    stratum_keys = [MONTH_PARTITION_COLUMN, "tran_type"]
    stratum_sizes = transactions.groupBy(*stratum_keys).agg(
        count("*").alias("stratum_size")
    )
    sample = top_n_per_group(
        transactions, stratum_keys, [md5("tran_id"), col("tran_id")], per_stratum
    )
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    return sample.join(stratum_sizes, stratum_keys).select(
        *stratum_keys,
        "tran_id",
        "acct_id",
        "amount",
        "tran_date",
        "stratum_size",
        weight.alias("sample_weight"),
    )
