"""Reconciliation checks: the transaction feed against the mart, and JSON messages against the typed feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from ledgerhouse.defaults import YEAR
from ledgerhouse.functions.banking import (
    finite_or_null,
    is_active_retail,
    is_debit_or_credit,
    sum_or_zero,
    sums,
)
from ledgerhouse.functions.dates import (
    MONTH_PARTITION_COLUMN,
    date_lit,
    in_year,
    truncate_to_month,
)
from ledgerhouse.operators.dedupe import get_latest_rows
from ledgerhouse.operators.skew import skew_join
from ledgerhouse.plans.history_table import FACT_TRANSACTIONS, HistoryTable
from ledgerhouse.plans.mart import compute_monthly_tables
from ledgerhouse.plans.monthly import (
    MONTHLY_MASTERS,
    MONTHLY_TRANSACTIONS,
    filter_by_posting_month,
)
from ledgerhouse.plans.staging import (
    rename_to_feed_columns,
    landed_before,
    get_latest_messages,
)
from ledgerhouse.plans.warehouse import Warehouse
from ledgerhouse.sources.feeds import MESSAGES, TRANSACTIONS

AMOUNT_TOLERANCE = 0.005


def reconcile_mart(
    transactions: DataFrame, customers: DataFrame, accounts: DataFrame, links: DataFrame
) -> DataFrame:
    """Return monthly transaction counts and amounts by outcome: reported in the mart, or the exclusion reason.

    The master data inputs come from the monthly tables. mart_amount counts each amount once per holder, as the
    mart does. Transactions are pre-aggregated by account, so the aggregation and the joins share one shuffle.
    """
    join_keys = [MONTH_PARTITION_COLUMN, "acct_id"]
    account_status = accounts.select(
        *join_keys, is_active_retail().eqNullSafe(True).alias("active_retail")
    )
    valid_links = skew_join(
        links, customers, [MONTH_PARTITION_COLUMN, "cust_id"], "left_semi"
    )
    holder_counts = valid_links.groupBy(*join_keys).agg(count("*").alias("holders"))
    outcome = (
        when(~col("reported_type"), "other_type")
        .when(isnull("active_retail"), "unknown_account")
        .when(~col("active_retail"), "not_active_retail")
        .when(isnull("holders"), "no_holder")
        .otherwise("reported")
    )
    mart_amount = when(
        col("outcome") == "reported", col("total_amount") * col("holders")
    )
    return (
        _aggregate_by_account(transactions)
        .join(account_status, join_keys, "left")
        .join(holder_counts, join_keys, "left")
        .withColumn("outcome", outcome)
        .groupBy(MONTH_PARTITION_COLUMN, "outcome")
        .agg(
            *sums("row_count", "total_amount"),
            sum_or_zero(mart_amount).alias("mart_amount"),
        )
    )


def _aggregate_by_account(transactions: DataFrame) -> DataFrame:
    """Count rows and sum finite amounts by month, account and `reported_type`, shuffling on month and account only."""

    def build_totals_struct(is_reported_type: bool) -> Column:
        matches_type = is_debit_or_credit().eqNullSafe(True) == is_reported_type
        return struct(
            lit(is_reported_type).alias("reported_type"),
            count_if(matches_type).alias("row_count"),
            sum_or_zero(when(matches_type, finite_or_null("amount"))).alias(
                "total_amount"
            ),
        )

    grouped = transactions.groupBy(
        truncate_to_month("tran_date").alias(MONTH_PARTITION_COLUMN), "acct_id"
    )
    account_totals = grouped.agg(
        array(build_totals_struct(True), build_totals_struct(False)).alias("totals")
    )
    return account_totals.select(
        MONTH_PARTITION_COLUMN, "acct_id", inline("totals")
    ).filter("row_count > 0")


def reconcile_stored_mart(warehouse: Warehouse) -> DataFrame:
    """Run `reconcile_mart` on all loaded months, using the stored transaction versions in place of the feed."""
    versions = HistoryTable(warehouse, FACT_TRANSACTIONS).read()
    months = MONTHLY_TRANSACTIONS.loaded_months(warehouse)
    return reconcile_mart(
        filter_by_posting_month(versions, months),
        *[master.table(warehouse).read() for master in MONTHLY_MASTERS],
    )


def find_mismatches(messages: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return transactions that are missing from one input or differ between them. Expects one row per ID in each."""
    fields = ("acct_id", "tran_type", "amount", "tran_date")
    joined = messages.select("tran_id", struct(*fields).alias("json")).join(
        deliveries.select("tran_id", struct(*fields).alias("parquet")),
        "tran_id",
        "full",
    )
    json, parquet = col("json"), col("parquet")
    field_matches = {field: json[field].eqNullSafe(parquet[field]) for field in fields}
    field_matches["amount"] = coalesce(
        F.abs(json["amount"] - parquet["amount"]) < AMOUNT_TOLERANCE,
        field_matches["amount"],
    )
    differing_fields = concat_ws(
        ",", *[when(~is_match, field) for field, is_match in field_matches.items()]
    )
    outcome = (
        when(parquet.isNull(), "json_only")
        .when(json.isNull(), "parquet_only")
        .when(differing_fields != "", "differs")
    )
    return joined.select(
        "tran_id",
        outcome.alias("outcome"),
        when(json.isNotNull() & parquet.isNotNull(), differing_fields).alias(
            "differing_fields"
        ),
        json["amount"].alias("json_amount"),
        parquet["amount"].alias("parquet_amount"),
    ).filter(col("outcome").isNotNull())


def mart_reconciliation(
    spark: SparkSession,
    data_dir: str,
    year: int = YEAR,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Reconcile all of a year's transaction rows against the mart, reading from `warehouse` if provided."""
    if warehouse:
        return reconcile_stored_mart(warehouse).filter(
            in_year(MONTH_PARTITION_COLUMN, year)
        )
    transactions = TRANSACTIONS.read(spark, data_dir).filter(in_year("tran_date", year))
    return reconcile_mart(
        transactions, *compute_monthly_tables(spark, data_dir, year, MONTHLY_MASTERS)
    )


def json_parquet_reconciliation(
    spark: SparkSession, data_dir: str, since: date = date(YEAR, 10, 1)
) -> DataFrame:
    """Compare each transaction's latest JSON message with its latest Parquet delivery, both on or after `since`."""
    messages = get_latest_messages(
        MESSAGES.read(spark, data_dir).filter(~landed_before(since))
    )
    deliveries = TRANSACTIONS.read(spark, data_dir).filter(
        col("record_date") >= date_lit(since)
    )
    return find_mismatches(
        rename_to_feed_columns(messages), get_latest_rows(deliveries, TRANSACTIONS.key)
    )
