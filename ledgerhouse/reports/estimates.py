"""Sketch-based approximate aggregations: a single scan, with a shuffle size independent of the row count."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    percentile_approx,
    struct,
    trunc,
    when,
    xxhash64,
)

from ledgerhouse.functions.banking import is_debit_or_credit, is_finite
from ledgerhouse.functions.dates import MONTH_PARTITION_COLUMN, truncate_to_month
from ledgerhouse.functions.nulls import all_not_null
from ledgerhouse.plans.warehouse import GOLD, Warehouse
from ledgerhouse.sources.feeds import BRONZE_FEEDS, TRANSACTIONS

# 2^14 HyperLogLog buckets: 16 KB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Minimum estimated share of a month's rows for an account to be a heavy hitter. This many counters keep the
# error below 0.04% of those rows, so every account above 0.2% is detected and none below 0.1% is.
HEAVY_HITTER_SHARE = 0.0015
HEAVY_HITTER_COUNTERS = 10_000


def _distinct_sketch(column: str) -> Column:
    # Hash the values first, because hll_sketch_agg supports few types and ignores empty strings.
    return hll_sketch_agg(when(all_not_null(column), xxhash64(column)), SKETCH_BITS)


def build_monthly_account_sketches(transactions: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of transacting accounts for each posting month."""
    valid_transactions = transactions.filter(all_not_null("acct_id", "tran_date"))
    return valid_transactions.groupBy(
        truncate_to_month("tran_date").alias(MONTH_PARTITION_COLUMN)
    ).agg(count("*").alias("row_count"), _distinct_sketch("acct_id").alias("accounts"))


def estimate_accounts_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct accounts per month, quarter and year by merging the monthly sketches."""
    periods = [
        struct(
            lit(period_type).alias("period_type"),
            trunc(MONTH_PARTITION_COLUMN, period_type).alias("period_start"),
        )
        for period_type in ("month", "quarter", "year")
    ]
    estimate = hll_sketch_estimate(hll_union_agg("accounts"))
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("period_type", "period_start")
        .agg(F.sum("row_count").alias("row_count"), estimate.alias("approx_accounts"))
    )


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return each column's non-null and approximate distinct counts, plus empty count and max length for strings."""
    profiles = []
    for column, dtype in df.dtypes:
        empty_count = lit(None).cast("bigint")
        max_length = lit(None).cast("int")
        if dtype == "string":
            empty_count = count_if(col(column) == "")
            max_length = F.max(length(column))
        profiles.append(
            struct(
                lit(column).alias("column_name"),
                count(column).alias("value_count"),
                hll_sketch_estimate(_distinct_sketch(column)).alias("approx_distinct"),
                empty_count.alias("empty_count"),
                max_length.alias("max_length"),
            )
        )
    return df.agg(array(*profiles).alias("all")).select(
        lit(table_name).alias("table_name"), inline("all")
    )


def approx_transacting_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches to a table and use them to estimate distinct transacting accounts per period."""
    table = Warehouse.scratch(spark).table(GOLD, "monthly_account_sketches")
    table.overwrite(build_monthly_account_sketches(TRANSACTIONS.read(spark, data_dir)))
    return estimate_accounts_per_period(table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of debit and credit amounts per month."""
    valid_transactions = TRANSACTIONS.read(spark, data_dir).filter(
        all_not_null("tran_date") & is_debit_or_credit() & is_finite("amount")
    )
    percentiles = percentile_approx(
        "amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return valid_transactions.groupBy(
        truncate_to_month("tran_date").alias(MONTH_PARTITION_COLUMN), "tran_type"
    ).agg(
        count("*").alias("amount_count"),
        *[percentiles[index].alias(name) for index, name in enumerate(QUANTILES)],
    )


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's heavy-hitter accounts with their estimated transaction row counts."""
    valid_transactions = TRANSACTIONS.read(spark, data_dir).filter(
        all_not_null("acct_id", "tran_date")
    )
    top_k = call_function(
        "approx_top_k",
        col("acct_id"),
        lit(HEAVY_HITTER_COUNTERS),
        lit(HEAVY_HITTER_COUNTERS),
    )
    monthly_top_k = valid_transactions.groupBy(
        truncate_to_month("tran_date").alias(MONTH_PARTITION_COLUMN)
    ).agg(top_k.alias("top"), count("*").alias("month_rows"))
    estimates = monthly_top_k.select(
        MONTH_PARTITION_COLUMN,
        inline("top").alias("acct_id", "approx_rows"),
        "month_rows",
    )
    return estimates.filter(
        col("approx_rows") >= col("month_rows") * HEAVY_HITTER_SHARE
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the bronze feeds."""
    return reduce(
        DataFrame.union,
        [
            profile_columns(feed.read(spark, data_dir), feed.name)
            for feed in BRONZE_FEEDS
        ],
    )
