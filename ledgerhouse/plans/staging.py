"""Stage transactions from JSON messages and the typed feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, when

from ledgerhouse.defaults import LAST_MONTH, YEAR
from ledgerhouse.functions.casts import trim_whitespace, try_date, try_money
from ledgerhouse.functions.dates import date_lit
from ledgerhouse.functions.json_fields import scalar_text, with_json_fields
from ledgerhouse.functions.nulls import drop_row_if_null
from ledgerhouse.operators.dedupe import get_max_rows
from ledgerhouse.operators.merge import LAYER, IncrementalAggregateTable
from ledgerhouse.plans.warehouse import SILVER, Warehouse
from ledgerhouse.session import cached
from ledgerhouse.sources.feeds import MESSAGES, TRANSACTIONS

# Maps each staging column to its source JSON key and conversion function.
_STAGING_MAPPING = {
    "transaction_id": ("tran_id", trim_whitespace),
    "account_id": ("acct_id", trim_whitespace),
    "transaction_type": ("tran_type", trim_whitespace),
    "amount": ("amount", try_money),
    "transaction_date": ("tran_date", try_date),
}
STAGED_COLUMNS = tuple(_STAGING_MAPPING)

_ARRIVAL_ORDER = ("landed_at", "file_name", "line_no")


def has_content() -> Column:
    """Check that the payload is longer than an empty `{}` or `[]`. Never evaluates to null."""
    return coalesce(length("json_payload") > 2, lit(False))


def is_non_empty(column: str) -> Column:
    """Check that a string column is neither null nor empty. Never evaluates to null."""
    return coalesce(col(column) != "", lit(False))


def landed_before(cutoff_date: date) -> Column:
    """Check whether a message's source file landed before the start of `cutoff_date`."""
    return col("landed_at") < date_lit(cutoff_date).cast("timestamp_ntz")


def landing_day() -> Column:
    """Return the date on which a message's source file landed."""
    return col("landed_at").cast("date")


def parse_messages(raw_df: DataFrame) -> DataFrame:
    """Add `is_object` and the staging columns to a batch or streaming DataFrame.

    Missing, nested or unparseable values become null.
    """
    string_columns = [
        scalar_text(col("fields")[key]).alias(name)
        for name, (key, _) in _STAGING_MAPPING.items()
    ]
    parsed_df = with_json_fields(raw_df).select(
        *raw_df.columns, col("fields").isNotNull().alias("is_object"), *string_columns
    )
    return parsed_df.withColumns(
        {name: convert(col(name)) for name, (_, convert) in _STAGING_MAPPING.items()}
    )


def stage_messages(raw_df: DataFrame) -> DataFrame:
    """Return one typed row per non-empty message, without deduplicating."""
    return parse_messages(raw_df.filter(has_content())).select(*STAGED_COLUMNS)


def parse_for_merging(raw_df: DataFrame) -> DataFrame:
    """Parse non-empty messages, keeping the payload only for rows to quarantine for a missing transaction id."""
    parsed_df = parse_messages(raw_df.filter(has_content()))
    return parsed_df.withColumn(
        "json_payload", when(~is_non_empty("transaction_id"), col("json_payload"))
    )


def get_latest_messages(raw_df: DataFrame) -> DataFrame:
    """Return the latest staged row for each transaction id, by arrival order."""
    keyed_df = (
        parse_messages(raw_df)
        .filter(is_non_empty("transaction_id"))
        .select(*STAGED_COLUMNS, *_ARRIVAL_ORDER)
    )
    return get_max_rows(keyed_df, ["transaction_id"], _ARRIVAL_ORDER).drop(
        *_ARRIVAL_ORDER
    )


def get_rejected_messages(raw_df: DataFrame) -> DataFrame:
    """Return messages that staging drops or leaves incomplete, each with its first matching rejection reason."""
    reason = (
        when(~has_content(), "empty")
        .when(~col("is_object"), "malformed")
        .when(~is_non_empty("transaction_id"), "no_transaction_id")
        .when(~is_non_empty("account_id"), "no_account_id")
        .when(~is_non_empty("transaction_type"), "no_transaction_type")
        .when(col("amount").isNull(), "bad_amount")
        .when(col("transaction_date").isNull(), "bad_date")
    )
    return parse_messages(raw_df).select(
        "file_name", "line_no", drop_row_if_null(reason).alias("reason"), "json_payload"
    )


def upsert_messages(warehouse: Warehouse, raw_df: DataFrame, load_no: int) -> DataFrame:
    """Upsert the latest message per transaction and return the updated table.

    A stored row is only replaced by a later message, so loads are idempotent and may run out of order.
    Messages without a transaction id are quarantined under `load_no`.
    """
    value_columns = [name for name in STAGED_COLUMNS if name != "transaction_id"]
    # If the same message appears in two loads, the earlier load takes precedence.
    target_table = warehouse.table(SILVER, "stg_transactions_current", LAYER)
    aggregate_table = IncrementalAggregateTable(
        target_table,
        ["transaction_id"],
        greatest=[*_ARRIVAL_ORDER, "precedence", "load_no", *value_columns],
    )
    quarantine_table = warehouse.table(SILVER, "stg_transactions_set_aside", "load_no")
    with cached(
        parse_for_merging(raw_df).withColumn("load_no", lit(load_no))
    ) as parsed_df:
        quarantine_table.replace(
            [load_no],
            parsed_df.filter(~is_non_empty("transaction_id")).select(
                *raw_df.columns, "load_no"
            ),
        )
        aggregate_table.add(
            parsed_df.filter(is_non_empty("transaction_id")).withColumn(
                "precedence", lit(-load_no)
            )
        )
    return aggregate_table.read().select(*STAGED_COLUMNS, "load_no", *_ARRIVAL_ORDER)


def stg_transactions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append the JSON messages to a staging table as typed, trimmed rows."""
    table = (warehouse or Warehouse.scratch(spark)).table(SILVER, "stg_transactions")
    table.append(stage_messages(MESSAGES.read(spark, data_dir)))
    return table.read()


def stg_transactions_upsert(
    spark: SparkSession, data_dir: str, second_load_from: date = LAST_MONTH
) -> DataFrame:
    """Upsert the messages in two loads and return one row per transaction with its load number."""
    warehouse = Warehouse.scratch(spark)
    raw_df = MESSAGES.read(spark, data_dir)
    upsert_messages(
        warehouse, raw_df.filter(landed_before(second_load_from)), load_no=1
    )
    current_df = upsert_messages(
        warehouse, raw_df.filter(~landed_before(second_load_from)), load_no=2
    )
    return current_df.select(*STAGED_COLUMNS, "load_no")


def stg_transactions_rejects(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write rejected messages to a quarantine table partitioned by reason."""
    table = (warehouse or Warehouse.scratch(spark)).table(
        SILVER, "stg_transactions_quarantine", "reason"
    )
    table.overwrite(get_rejected_messages(MESSAGES.read(spark, data_dir)))
    return table.read()


def typed_transactions_append(
    spark: SparkSession, data_dir: str, first_run: date = date(YEAR, 7, 1)
) -> DataFrame:
    """Append the typed feed to a staging table twice: rows delivered before `first_run`, then the full feed.

    No unique key is enforced, so rows included in both runs are duplicated.
    """
    table = Warehouse.scratch(spark).table(SILVER, "typed_transactions")
    feed_df = TRANSACTIONS.read(spark, data_dir)
    for batch_df in (feed_df.filter(col("record_date") < date_lit(first_run)), feed_df):
        table.append(batch_df.drop("record_date"))
    return table.read()


def rename_to_feed_columns(staged_df: DataFrame) -> DataFrame:
    """Select the staging columns, renamed to match the typed feed."""
    return staged_df.select(
        *[col(name).alias(key) for name, (key, _) in _STAGING_MAPPING.items()]
    )


def transactions_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the typed feed and staged messages, tagged by origin, without matching or deduplicating rows."""
    messages_df = rename_to_feed_columns(stage_messages(MESSAGES.read(spark, data_dir)))
    messages_df = messages_df.withColumn("amount", col("amount").cast("double"))
    typed_df = TRANSACTIONS.read(spark, data_dir).withColumn("origin", lit("parquet"))
    return messages_df.select(lit("json").alias("origin"), "*").unionByName(
        typed_df, allowMissingColumns=True
    )
