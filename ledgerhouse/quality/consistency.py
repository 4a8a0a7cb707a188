"""Consistency checks for issues that column-level checks miss: conflicting feeds and late-arriving data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    last_day,
    lit,
    when,
)

from ledgerhouse.defaults import YEAR, YEAR_END
from ledgerhouse.functions.banking import (
    JOINT,
    SINGLE,
    finite_or_null,
    is_active,
    is_debit_or_credit,
    sum_or_zero,
)
from ledgerhouse.functions.dates import (
    MONTH_PARTITION_COLUMN,
    in_year,
    truncate_to_month,
)
from ledgerhouse.operators.periods import point_in_time_join
from ledgerhouse.operators.snapshots import get_snapshot
from ledgerhouse.plans.transactions import read_debits_and_credits
from ledgerhouse.session import checkpoint
from ledgerhouse.sources.feeds import ACCOUNTS, LINKS, TRANSACTIONS


def dq_account_holders(
    spark: SparkSession, data_dir: str, day: date = YEAR_END
) -> DataFrame:
    """Find active accounts whose holder count on `day` is inconsistent with their holding type.

    The mart omits accounts with no holder and double-counts those with an extra holder.
    """
    accounts_df = get_snapshot(
        ACCOUNTS.read(spark, data_dir), ACCOUNTS.key, day
    ).filter(is_active())
    holder_counts_df = (
        get_snapshot(LINKS.read(spark, data_dir), LINKS.key, day)
        .groupBy("acct_id")
        .count()
    )
    holder_count = coalesce("count", lit(0))
    holding_type = col("holding_type")
    problem = (
        when(holder_count == 0, "no_holder")
        .when((holding_type == SINGLE) & (holder_count > 1), "single_but_shared")
        .when((holding_type == JOINT) & (holder_count == 1), "joint_but_alone")
    )
    invalid_df = accounts_df.join(holder_counts_df, "acct_id", "left").filter(
        problem.isNotNull()
    )
    return invalid_df.select(
        "acct_id",
        "holding_type",
        holder_count.alias("holders"),
        problem.alias("problem"),
    )


def dq_misdated_postings(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Summarize the debits and credits posted while each account was not flagged active or not yet open.

    Postings before an account's first snapshot cannot be validated and are excluded.
    """
    grouped_postings = read_debits_and_credits(spark, data_dir, year).groupBy(
        "acct_id", "tran_date"
    )
    daily_totals_df = checkpoint(
        grouped_postings.agg(
            count("*").alias("count"),
            sum_or_zero(finite_or_null("amount")).alias("amount"),
        )
    )
    account_columns = ["valid_from", "acct_open_date", "is_actv"]
    joined_df = point_in_time_join(
        daily_totals_df,
        ACCOUNTS.read(spark, data_dir),
        ACCOUNTS.key,
        "tran_date",
        account_columns,
    )
    is_before_opening = col("tran_date") < col("acct_open_date")
    is_inactive = ~is_active().eqNullSafe(True)
    return (
        joined_df.filter(
            col("valid_from").isNotNull() & (is_before_opening | is_inactive)
        )
        .groupBy(
            "acct_id",
            when(is_before_opening, "before_opening")
            .otherwise("not_active")
            .alias("problem"),
        )
        .agg(
            F.sum("count").alias("total_trans_count"),
            F.sum("amount").alias("total_amount"),
            F.min("tran_date").alias("first_posted"),
            F.max("tran_date").alias("last_posted"),
        )
    )


def dq_late_deliveries(
    spark: SparkSession, data_dir: str, year: int = YEAR, closing_day: int = 6
) -> DataFrame:
    """Summarize the debits and credits delivered after each month's close, which require a restatement.

    The monthly close includes deliveries through `closing_day` of the following month.
    """
    transactions_df = TRANSACTIONS.read(spark, data_dir).filter(
        in_year("tran_date", year) & is_debit_or_credit()
    )
    is_late = col("record_date") > date_add(last_day("tran_date"), closing_day)
    return transactions_df.groupBy(
        truncate_to_month("tran_date").alias(MONTH_PARTITION_COLUMN), "tran_type"
    ).agg(
        count("*").alias("row_count"),
        count_if(is_late).alias("late_rows"),
        sum_or_zero(when(is_late, finite_or_null("amount"))).alias("late_amount"),
        F.max("record_date").alias("last_delivered"),
    )
