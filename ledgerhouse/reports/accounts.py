"""Account lifecycle reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from ledgerhouse.defaults import YEAR, YEAR_END
from ledgerhouse.functions.banking import is_active, is_active_retail
from ledgerhouse.functions.dates import (
    MONTH_PARTITION_COLUMN,
    in_dates,
    date_lit,
    in_year,
    month_starts_in_year,
)
from ledgerhouse.operators.dedupe import deduplicate_daily
from ledgerhouse.operators.snapshots import (
    SnapshotCalendar,
    get_month_end_snapshots,
    get_snapshot,
)
from ledgerhouse.plans.history_table import DIM_ACCOUNTS
from ledgerhouse.plans.transactions import read_debits_and_credits
from ledgerhouse.sources.feeds import ACCOUNTS


def build_change_log(
    snapshots: DataFrame, keys: Sequence[str], tracked_columns: Sequence[str]
) -> DataFrame:
    """Return one row per key, date and tracked column whose value changed since the key's previous snapshot."""
    previous_values = lag(struct("record_date", *tracked_columns)).over(
        Window.partitionBy(*keys).orderBy("record_date")
    )
    with_previous = deduplicate_daily(snapshots, keys).withColumn(
        "old", previous_values
    )
    changed_rows = with_previous.filter(
        col("old").dropFields("record_date") != struct(*tracked_columns)
    )
    change_structs = [
        struct(
            lit(column).alias("column_name"),
            col("old.record_date").alias("previous_date"),
            col("old")[column].cast("string").alias("old_value"),
            col(column).cast("string").alias("new_value"),
        )
        for column in tracked_columns
    ]
    unpivoted = changed_rows.select(
        *keys, col("record_date").alias("changed_on"), inline(array(*change_structs))
    )
    return unpivoted.filter(~col("old_value").eqNullSafe(col("new_value")))


def account_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit log of all changes to account attributes, with old and new values."""
    return build_change_log(
        ACCOUNTS.read(spark, data_dir), ACCOUNTS.key, DIM_ACCOUNTS.spec.tracked
    )


def daily_active_accounts(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Count accounts by product for every day of a year, using the snapshot in effect on that day.

    Each snapshot is aggregated once, so only the small set of counts is exploded to daily rows.
    """
    accounts = ACCOUNTS.read(spark, data_dir)
    start_date = date(year, 1, 1)
    end_date = date(year, 12, 31)
    calendar = SnapshotCalendar.of(accounts).covering(start_date, end_date)
    counts = (
        deduplicate_daily(
            accounts.filter(in_dates("record_date", calendar.dates)), ACCOUNTS.key
        )
        .groupBy("record_date", "product")
        .agg(
            count("*").alias("account_count"),
            count_if(is_active()).alias("active_accounts"),
            count_if(is_active_retail()).alias("active_retail_accounts"),
        )
    )
    effective_dates = sequence(
        greatest("record_date", date_lit(start_date)),
        least("valid_to", date_lit(end_date)),
    )
    period_counts = counts.join(broadcast(calendar.periods(spark)), "record_date")
    return period_counts.select(
        explode(effective_dates).alias("as_of_date"), *counts.columns[1:]
    )


def account_month_movements(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Count account state transitions between `active`, `inactive` and `absent`, by month and product."""
    months = [date(year - 1, 12, 1), *month_starts_in_year(year)]
    account_state = struct(
        when(is_active(), "active").otherwise("inactive").alias("state"), "product"
    )
    # Emit each snapshot twice: as its month's closing state and as the next month's opening state.
    exploded_months = posexplode(
        array(MONTH_PARTITION_COLUMN, add_months(MONTH_PARTITION_COLUMN, 1))
    ).alias("opens", MONTH_PARTITION_COLUMN)
    transitions = (
        get_month_end_snapshots(ACCOUNTS.read(spark, data_dir), ACCOUNTS.key, months)
        .select("acct_id", account_state.alias("standing"), exploded_months)
        .filter(in_year(MONTH_PARTITION_COLUMN, year))
        .groupBy("acct_id", MONTH_PARTITION_COLUMN)
        .agg(
            F.max(when(col("opens") == 1, col("standing"))).alias("opening"),
            F.max(when(col("opens") == 0, col("standing"))).alias("closing"),
        )
    )
    return transitions.groupBy(
        MONTH_PARTITION_COLUMN,
        coalesce("closing", "opening")["product"].alias("product"),
        _get_state("opening").alias("from_state"),
        _get_state("closing").alias("to_state"),
    ).agg(count("*").alias("account_count"))


def _get_state(column: str) -> Column:
    return coalesce(col(column)["state"], lit("absent"))


def dormant_accounts(
    spark: SparkSession, data_dir: str, day: date = YEAR_END, idle_days: int = 90
) -> DataFrame:
    """Return accounts flagged active on `day` that have had no debit or credit for at least `idle_days`.

    Accounts with no debits or credits count as idle since their open date, and are included if that date is null.
    """
    active_accounts = get_snapshot(
        ACCOUNTS.read(spark, data_dir), ACCOUNTS.key, day
    ).filter(is_active())
    transactions = read_debits_and_credits(spark, data_dir).filter(
        col("tran_date") <= date_lit(day)
    )
    last_activity = transactions.groupBy("acct_id").agg(
        F.max("tran_date").alias("last_tran_date")
    )
    days_since_activity = datediff(
        date_lit(day), coalesce("last_tran_date", "acct_open_date")
    )
    dormant = active_accounts.join(last_activity, "acct_id", "left").filter(
        days_since_activity.isNull() | (days_since_activity >= idle_days)
    )
    return dormant.select(
        "acct_id", "product", "last_tran_date", days_since_activity.alias("idle_days")
    )
