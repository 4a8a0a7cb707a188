"""Operators for feeds where each record_date is a full snapshot, effective until the next one."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, isnull, rand, when

from ledgerhouse.functions.dates import (
    MONTH_PARTITION_COLUMN,
    ONE_DAY,
    OPEN_END_DATE,
    in_dates,
    between_dates,
    date_lit,
    month_end,
)
from ledgerhouse.functions.nulls import all_not_null
from ledgerhouse.operators.dedupe import deduplicate_daily, get_max_rows
from ledgerhouse.operators.skew import (
    MAX_HOT_KEYS,
    HotKeys,
    get_hot_key_sampling_params,
    key_hash,
)
from ledgerhouse.session import create_literal_df

_DAYS_IN_A_CENTURY = 36_525


@dataclass(frozen=True)
class SnapshotCalendar:
    """The snapshot dates of a feed, in ascending order.

    There is at most one snapshot per calendar day regardless of feed size, so the dates can be
    held in memory, broadcast, and pushed down as filters to skip unneeded snapshots.
    """

    dates: tuple[date, ...]

    @classmethod
    def of(cls, df: DataFrame) -> SnapshotCalendar:
        """Build a calendar from the distinct record_date values in `df`."""
        date_rows = df.select("record_date").dropna().distinct().collect()
        return cls(tuple(sorted(row.record_date for row in date_rows)))

    def in_force_on(self, day: date) -> date | None:
        """Return the latest snapshot date on or before `day`."""
        position = bisect_right(self.dates, day)
        return self.dates[position - 1] if position else None

    def in_force_until(self, day: date) -> date:
        """Return the day before the first snapshot after `day`, or `OPEN_END_DATE` if there is none."""
        position = bisect_right(self.dates, day)
        return (
            self.dates[position] - ONE_DAY
            if position < len(self.dates)
            else OPEN_END_DATE
        )

    def covering(self, start_date: date, end_date: date) -> SnapshotCalendar:
        """Return a calendar of the snapshots effective on any day from `start_date` to `end_date`."""
        earliest = self.in_force_on(start_date) or start_date
        return SnapshotCalendar(
            tuple(day for day in self.dates if earliest <= day <= end_date)
        )

    def periods(self, spark: SparkSession) -> DataFrame:
        """Return one row per snapshot with its record_date and valid_to (its last effective day)."""
        rows = [(day, self.in_force_until(day)) for day in self.dates]
        return create_literal_df(spark, rows, "record_date date, valid_to date")


def get_calendar_and_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[SnapshotCalendar, HotKeys]:
    """Collect a feed's snapshot calendar and hot keys in one scan. Rescans only if it has over a century of dates."""
    fraction, min_sample_count = get_hot_key_sampling_params(df)
    sampled_key_hash = when(rand(seed=0) < fraction, key_hash(keys)).alias("key_hash")
    count_rows = (
        df.select("record_date", sampled_key_hash)
        .groupingSets([["record_date"], ["key_hash"]], "record_date", "key_hash")
        .count()
        .filter(
            f"record_date IS NOT NULL OR key_hash IS NOT NULL AND count >= {min_sample_count}"
        )
        .orderBy(isnull("record_date"), desc("count"))
        .take(_DAYS_IN_A_CENTURY + MAX_HOT_KEYS)
    )
    dates = sorted(row.record_date for row in count_rows if row.record_date)
    if len(dates) > _DAYS_IN_A_CENTURY:
        return SnapshotCalendar.of(df), HotKeys.of(df, keys)
    return SnapshotCalendar(tuple(dates)), HotKeys(
        keys, [row.key_hash for row in count_rows[len(dates) :][:MAX_HOT_KEYS]]
    )


def get_snapshot(df: DataFrame, keys: Sequence[str], day: date) -> DataFrame:
    """Return the snapshot for `day`, deduplicated by key and excluding keys that contain a null."""
    return get_max_rows(
        df.filter((col("record_date") == date_lit(day)) & all_not_null(*keys)), keys
    )


def get_labelled_snapshots(
    df: DataFrame, label_col: str, snapshot_dates: Mapping[date, date | None]
) -> DataFrame:
    """Return the snapshot rows for each entry in `snapshot_dates`, with the entry's key in `label_col`."""
    pairs = [
        (day, snapshot_date)
        for day, snapshot_date in snapshot_dates.items()
        if snapshot_date
    ]
    labels_df = create_literal_df(
        df.sparkSession, pairs, f"{label_col} date, record_date date"
    )
    filtered_df = df.filter(
        in_dates("record_date", [snapshot_date for _, snapshot_date in pairs])
    )
    return filtered_df.join(broadcast(labels_df), "record_date").select(
        label_col, *df.columns
    )


def get_month_end_snapshots(
    df: DataFrame, keys: Sequence[str], months: Sequence[date]
) -> DataFrame:
    """Return the snapshot effective at each month end, deduplicated by key and excluding keys that contain a null."""
    calendar = SnapshotCalendar.of(df)
    snapshot_dates = {month: calendar.in_force_on(month_end(month)) for month in months}
    return get_max_rows(
        get_labelled_snapshots(
            df.filter(all_not_null(*keys)), MONTH_PARTITION_COLUMN, snapshot_dates
        ),
        [*keys, MONTH_PARTITION_COLUMN],
    )


def build_snapshot_periods(
    df: DataFrame,
    keys: Sequence[str],
    calendar: SnapshotCalendar,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return one row per key and snapshot in `calendar`, with that snapshot's validity period."""
    start_date = min(calendar.dates, default=None)
    end_date = max(calendar.dates, default=None)
    filtered_df = df.filter(between_dates("record_date", start_date, end_date))
    periods_df = deduplicate_daily(filtered_df, keys, hot=hot_keys).join(
        broadcast(calendar.periods(df.sparkSession)), "record_date"
    )
    return periods_df.withColumn("valid_from", col("record_date"))
