"""The latest version of each transaction, after all resends and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.functions.banking import is_debit_or_credit
from ledgerhouse.functions.dates import (
    MONTH_PARTITION_COLUMN,
    in_year,
    truncate_to_month,
)
from ledgerhouse.operators.dedupe import get_latest_rows
from ledgerhouse.sources.feeds import TRANSACTIONS


def read_debits_and_credits(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Read the latest record per transaction, filtered to debits and credits and optionally to a posting year.

    Filters run after deduplication because a correction may change the type or the posting date.
    """
    latest_df = get_latest_rows(
        TRANSACTIONS.read(spark, data_dir), TRANSACTIONS.key
    ).filter(is_debit_or_credit())
    if year is not None:
        latest_df = latest_df.filter(in_year("tran_date", year))
    return latest_df.withColumn(MONTH_PARTITION_COLUMN, truncate_to_month("tran_date"))
