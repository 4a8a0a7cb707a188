"""Column-level checks: uniqueness, not null, accepted values and referential integrity."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    translate,
    trim,
    when,
    xxhash64,
)

from ledgerhouse.functions.banking import CREDIT, DEBIT, NO, YES
from ledgerhouse.functions.nulls import all_not_null
from ledgerhouse.operators.skew import broadcast_if_small, skew_join
from ledgerhouse.quality.audit import Audit
from ledgerhouse.session import run_in_parallel
from ledgerhouse.sources.feeds import (
    ACCOUNTS,
    BRONZE_FEEDS,
    CUSTOMERS,
    LINKS,
    TRANSACTIONS,
    Feed,
)

FeedRows = Mapping[Feed, DataFrame]


def unique(
    df: DataFrame, check_name: str, column: str, second_column: str | None = None
) -> Audit:
    """Find duplicate values, or pairs of values, within each record_date.

    Rows with a null in a checked column are skipped. distinct_rows is 1 if the rows are exact duplicates.
    The first pass shuffles only a hash per row; full rows are compared only for duplicate hashes.
    """
    df = _ensure_record_date(df)
    key_columns = [column, second_column] if second_column else [column]
    hashed_df = df.filter(all_not_null(*key_columns)).withColumn(
        "_hash", xxhash64("record_date", *key_columns)
    )
    duplicate_hashes_df = broadcast_if_small(
        hashed_df.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    candidates_df = (
        skew_join(hashed_df, duplicate_hashes_df, ["_hash"], "left_semi")
        .groupBy(*df.columns)
        .count()
    )
    key_counts_df = candidates_df.groupBy("record_date", *key_columns).agg(
        F.sum("count").alias("row_count"), count("*").alias("distinct_rows")
    )
    findings_df = key_counts_df.filter("row_count > 1").select(
        lit(check_name).alias("check_name"),
        "record_date",
        col(column).cast("string").alias("key_value"),
        (col(second_column) if second_column else lit(None))
        .cast("string")
        .alias("key_value_2"),
        "row_count",
        "distinct_rows",
    )
    return Audit("unique", findings_df, col("check_name"), [check_name])


def not_null(
    df: DataFrame, table_name: str, columns: Sequence[str] | None = None
) -> Audit:
    """Find the record_dates on which a column contains nulls. All columns are checked in one scan."""
    columns, df = columns or df.columns, _ensure_record_date(df)
    null_counts = [
        struct(
            lit(column).alias("column_name"),
            count_if(isnull(column)).alias("null_count"),
        )
        for column in columns
    ]
    daily_counts_df = df.groupBy("record_date").agg(
        array(*null_counts).alias("counts"), count("*").alias("row_count")
    )
    findings_df = (
        daily_counts_df.select("record_date", "row_count", inline("counts"))
        .filter("null_count > 0")
        .select(
            lit(table_name).alias("table_name"),
            "column_name",
            "record_date",
            "null_count",
            "row_count",
        )
    )
    subjects = [f"{table_name}.{column}" for column in columns]
    return Audit(
        "not_null", findings_df, concat_ws(".", "table_name", "column_name"), subjects
    )


def accepted_values(df: DataFrame, column: str, allowed_values: Sequence[str]) -> Audit:
    """Find values, including null, that do not exactly match any of `allowed_values`.

    likely_value is the allowed value that matches after trimming spaces and ignoring ASCII case.
    """
    invalid_df = df.filter(isnull(column) | ~col(column).isin(*allowed_values))
    normalized_value = _ascii_lower(trim("found_value"))
    likely_value = coalesce(
        *[
            when(normalized_value == _ascii_lower(lit(value)), value)
            for value in allowed_values
        ]
    )
    findings_df = _count_occurrences(
        invalid_df, col(column).alias("found_value")
    ).select(lit(column).alias("column_name"), "*", likely_value.alias("likely_value"))
    return Audit("accepted_values", findings_df, col("column_name"), [column])


def no_orphans(
    df: DataFrame, check_name: str, column: str, parent_df: DataFrame
) -> Audit:
    """Find foreign keys in `column` that never appear in `parent_df`.

    Uses a union and one aggregation instead of a join, so each id is shuffled once per task.
    """
    foreign_keys_df = _ensure_record_date(df).select(
        col(column).alias("missing_id"), "record_date", lit(False).alias("known")
    )
    all_keys_df = foreign_keys_df.union(
        parent_df.select(column, lit(None), lit(True))
    ).filter(all_not_null("missing_id"))
    orphans_df = _count_occurrences(
        all_keys_df, col("missing_id"), bool_or("known").alias("known")
    ).filter("NOT known")
    findings_df = orphans_df.select(lit(check_name).alias("check_name"), "*").drop(
        "known"
    )
    return Audit("orphans", findings_df, col("check_name"), [check_name])


def _ensure_record_date(df: DataFrame) -> DataFrame:
    """Add a null record_date if the column is missing, so the table is checked as one undated delivery."""
    return (
        df
        if "record_date" in df.columns
        else df.withColumn("record_date", lit(None).cast("date"))
    )


def _count_occurrences(
    df: DataFrame, group_column: Column, *extra_aggs: Column
) -> DataFrame:
    date_aggs = [
        F.min("record_date").alias("first_seen"),
        F.max("record_date").alias("last_seen"),
    ]
    return (
        _ensure_record_date(df)
        .groupBy(group_column)
        .agg(count("*").alias("row_count"), *date_aggs, *extra_aggs)
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def unique_audit(feeds: FeedRows) -> Audit:
    """Check that ids, customer and account numbers, and link keys are unique within each delivery date."""
    unique_columns = [
        (CUSTOMERS, "cust_id"),
        (CUSTOMERS, "cust_no"),
        (ACCOUNTS, "acct_id"),
        (ACCOUNTS, "acct_no"),
        (TRANSACTIONS, "tran_id"),
    ]
    checks = [
        (feeds[feed], f"{feed.name}.{column}", column)
        for feed, column in unique_columns
    ]
    checks.append((feeds[LINKS], f"{LINKS.name}.link", *LINKS.key))
    return Audit.together(
        run_in_parallel(feeds[LINKS].sparkSession, lambda check: unique(*check), checks)
    )


def not_null_audit(feeds: FeedRows) -> Audit:
    """Check that no bronze column contains nulls."""
    return Audit.together(not_null(feeds[feed], feed.name) for feed in BRONZE_FEEDS)


def accepted_values_audit(feeds: FeedRows) -> Audit:
    """Check that transaction types and account flags exactly match the values the mart expects."""
    rules = [
        (TRANSACTIONS, "tran_type", (DEBIT, CREDIT)),
        (ACCOUNTS, "is_actv", (YES, NO)),
        (ACCOUNTS, "retail_acct", (YES, NO)),
    ]
    return Audit.together(
        accepted_values(feeds[feed], column, values) for feed, column, values in rules
    )


def orphans_audit(feeds: FeedRows) -> Audit:
    """Check referential integrity from transactions to accounts, and from links to accounts and customers."""
    foreign_keys = [
        (TRANSACTIONS, "acct_id", ACCOUNTS),
        (LINKS, "acct_id", ACCOUNTS),
        (LINKS, "cust_id", CUSTOMERS),
    ]
    return Audit.together(
        no_orphans(feeds[feed], f"{feed.name}.{column}", column, feeds[parent_feed])
        for feed, column, parent_feed in foreign_keys
    )


def _read_bronze_feeds(spark: SparkSession, data_dir: str) -> FeedRows:
    return {feed: feed.read(spark, data_dir) for feed in BRONZE_FEEDS}


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ids, customer and account numbers, and link keys duplicated within a delivery date."""
    return unique_audit(_read_bronze_feeds(spark, data_dir)).report().findings


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze columns that contain nulls, by delivery date."""
    return not_null_audit(_read_bronze_feeds(spark, data_dir)).report().findings


def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction types and account flags that the mart does not recognise."""
    return accepted_values_audit(_read_bronze_feeds(spark, data_dir)).findings


def dq_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return referenced account and customer ids that are missing from the master feeds."""
    return orphans_audit(_read_bronze_feeds(spark, data_dir)).report().findings
