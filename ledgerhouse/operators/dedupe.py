"""Deduplicate identical, conflicting and corrected records.

The maximum row is always kept: columns are compared in order, with nulls lowest, NaN highest
and strings by code point. The result is therefore deterministic regardless of input order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, struct

from ledgerhouse.functions.nulls import all_not_null
from ledgerhouse.operators.skew import HotKeys, find_hot_keys


def get_max_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the maximum row per key, comparing `order_by` first and breaking ties on the other columns.

    Rows are partially aggregated before the shuffle, so key skew does not matter.
    """
    max_row = F.max(struct(*_get_ranking_columns(df, keys, order_by))).alias("_winner")
    return df.groupBy(*keys).agg(max_row).select(*keys, "_winner.*").select(*df.columns)


def get_latest_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key, dropping keys that contain a null. A null `record_date` ranks lowest."""
    df = _deduplicate_hot_keys(df.filter(all_not_null(*keys)), keys, "record_date")
    window = Window.partitionBy(*keys).orderBy(
        *_get_ranking_columns(df, keys, ["record_date"])
    )
    return (
        df.withColumn("_last", lead(lit(False), default=True).over(window))
        .filter("_last")
        .drop("_last")
    )


def deduplicate_daily(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str = "record_date",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Keep one row per key and `date_col`, dropping rows with a null in either.

    The result is partitioned by key and sorted by date, so windows over a key's dates, which hold at
    most one row per calendar day, need no further shuffle.
    """
    df = _deduplicate_hot_keys(
        df.filter(all_not_null(*keys, date_col)), keys, date_col, hot
    )
    window = Window.partitionBy(*keys).orderBy(
        *_get_ranking_columns(df, keys, [date_col])
    )
    is_last_of_day = ~lead(date_col).over(window).eqNullSafe(col(date_col))
    return df.withColumn("_last", is_last_of_day).filter("_last").drop("_last")


def _get_ranking_columns(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[str]:
    return [
        *order_by,
        *(column for column in df.columns if column not in (*keys, *order_by)),
    ]


def _deduplicate_hot_keys(
    df: DataFrame, keys: Sequence[str], date_col: str, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Pre-aggregate hot keys to one row per day before shuffling by key.

    Other keys have few duplicates per day, so pre-aggregating them would add a sort for no benefit.
    """
    is_hot = find_hot_keys(df, keys, hot_keys)
    if is_hot is None:
        return df
    return df.filter(~is_hot).unionByName(
        get_max_rows(df.filter(is_hot), [*keys, date_col])
    )
