"""Definitions and load operations for the four SCD2 history tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, lit, when
from pyspark.sql.types import StructType

from ledgerhouse.functions.dates import (
    ONE_DAY,
    date_lit,
    truncate_to_month,
    month_start,
)
from ledgerhouse.functions.hashing import unambiguous_text
from ledgerhouse.functions.nulls import all_not_null
from ledgerhouse.operators import merge, scd2
from ledgerhouse.operators.scd2 import HistorySpec
from ledgerhouse.operators.snapshots import SnapshotCalendar, get_calendar_and_hot_keys
from ledgerhouse.plans.warehouse import SILVER, Warehouse
from ledgerhouse.session import checkpoint, utc_now
from ledgerhouse.sizing import bounded_tasks
from ledgerhouse.sources.feeds import ACCOUNTS, CUSTOMERS, LINKS, TRANSACTIONS, Feed
from ledgerhouse.sources.table import Progress

_SEGMENT = "segment"
_OPEN = "open"
_CLOSED = "closed"
_MAX_RECENT_LOADS = 64
_VERSION_COLUMNS = """
    row_hash string COMMENT 'MD5 over the tracked columns',
    valid_from date COMMENT 'First day of the version',
    valid_to date COMMENT 'Last day of the version, 9999-12-31 while it is open',
    delete_flag int COMMENT '1 if the version ended because its key vanished',
    updated_at timestamp COMMENT 'Time of the run that last wrote the version',
    segment string COMMENT 'Partition: open, closed, closed-<month of the last day> or recent-<number of the load>'
"""


@dataclass(frozen=True)
class HistoryDefinition:
    """Definition of a history table. `searched_by` is the event date column that monthly loads filter on."""

    name: str
    feed: Feed
    spec: HistorySpec
    searched_by: str | None = None

    def comparing_values(self) -> HistoryDefinition:
        """Return a copy that detects changes by comparing column values instead of row hashes."""
        return replace(self, spec=replace(self.spec, compare_values=True))

    def schema(self) -> StructType:
        """Return the table schema: source columns followed by SCD2 metadata columns."""
        source_fields = [self.feed.schema[name] for name in self.spec.source_columns]
        return StructType([*source_fields, *StructType.fromDDL(_VERSION_COLUMNS)])


# Order matters: tracked columns are hashed in the order listed.
DIM_CUSTOMERS = HistoryDefinition(
    "dim_customers",
    CUSTOMERS,
    HistorySpec(CUSTOMERS.key, ("cust_no", "cust_name", "cust_join_date")),
)
DIM_ACCOUNTS = HistoryDefinition(
    "dim_accounts",
    ACCOUNTS,
    HistorySpec(
        ACCOUNTS.key,
        (
            "acct_no",
            "product",
            "sub_product",
            "is_actv",
            "retail_acct",
            "holding_type",
            "acct_open_date",
        ),
    ),
)
BRIDGE_CUST_ACCT = HistoryDefinition(
    "bridge_cust_acct", LINKS, HistorySpec(LINKS.key, LINKS.key)
)
FACT_TRANSACTIONS = HistoryDefinition(
    "fact_transactions",
    TRANSACTIONS,
    HistorySpec(
        TRANSACTIONS.key,
        ("acct_id", "tran_type", "amount", "tran_date"),
        hash_text=unambiguous_text,
    ),
    searched_by="tran_date",
)

HISTORIES = {
    history.name: history
    for history in (DIM_CUSTOMERS, DIM_ACCOUNTS, BRIDGE_CUST_ACCT, FACT_TRANSACTIONS)
}


class HistoryTable:
    """A stored SCD2 table. Each load commits atomically, so an interrupted load can be rerun safely.

    Open versions share one partition, and closed versions are partitioned by the month of `valid_to`. A daily
    load rewrites the open versions and appends the newly closed ones without scanning older partitions.
    The table tracks its loaded dates, which determine the partitions each load needs to read.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        history: HistoryDefinition,
        run_time: datetime | None = None,
    ):
        self.warehouse = warehouse
        self.history = history
        self.spec = history.spec
        self.run_time = run_time or utc_now()
        self.table = warehouse.table(SILVER, history.name, _SEGMENT)
        self.set_aside = warehouse.table(
            SILVER, f"{history.name}_set_aside", "load_name"
        )

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self.table.exists()

    def read(self, touching: date | None = None) -> DataFrame:
        """Read all versions, optionally pruning partitions that end earlier than the day before `touching`."""
        partitions = None if touching is None else self._segments_touching(touching)
        return merge.read_current_rows(self.table, self.spec.keys, partitions).drop(
            _SEGMENT
        )

    def calendar(self) -> SnapshotCalendar:
        """Return the dates loaded so far, across all load types."""
        return SnapshotCalendar(
            tuple(map(date.fromisoformat, self.table.progress().get("snapshots", [])))
        )

    def publish(self) -> str:
        """Register the table in the catalog and return its qualified name. Later loads appear automatically."""
        query = merge.build_current_rows_query(self.table, self.spec.keys)
        return self.table.publish(
            self.warehouse.schema_of(SILVER), self.history.name, query
        )

    def initial_load(self, source_df: DataFrame) -> None:
        """Create or replace the table, with one version per source row.

        Source dates are marked as loaded unless they fall after the run date. All closed versions share one
        partition. Events are sorted by event date so that monthly loads can skip the pages of other months.
        Snapshots are sorted by key so that repeated values are adjacent and compress well.
        """
        calendar, hot_keys = get_calendar_and_hot_keys(source_df, self.spec.keys)
        versions_df = self._segmented(
            scd2.initial_load(source_df, self.spec, self.run_time, hot_keys),
            by_month=False,
        )
        post_dated = {day for day in calendar.dates if day > self.run_time.date()}
        dates = {
            "snapshots": _to_iso_dates(set(calendar.dates) - post_dated),
            "post_dated": _to_iso_dates(post_dated),
        }
        sort_columns = filter(
            None, [_SEGMENT, self.history.searched_by, *self.spec.keys, "valid_from"]
        )
        with bounded_tasks(source_df.sparkSession, source_df.count()):
            self.table.overwrite(
                versions_df.sortWithinPartitions(*sort_columns),
                {"initial_load": True, **dates},
            )

    def daily_load(
        self, df: DataFrame, business_date: date, detect_deletes: bool = True
    ) -> None:
        """Apply the source rows for `business_date` as a full snapshot."""
        self.apply_snapshot(
            df.filter(col("record_date") == date_lit(business_date)),
            business_date,
            detect_deletes,
        )

    def apply_snapshot(
        self, snapshot_df: DataFrame, business_date: date, detect_deletes: bool = True
    ) -> None:
        """Merge `snapshot_df` as of `business_date`, creating the table if needed. Out-of-order dates are rejected.

        Closed versions only matter if they started on that date, so they are only read when it is reloaded.
        """
        self.refuse_late_dates([business_date])
        self.create_if_missing()
        self.fold_recent_loads()
        progress = self.table.progress()
        is_new_date = business_date.isoformat() not in progress.get(
            "snapshots", []
        ) + progress.get("post_dated", [])
        target_df = self.table.read(
            self._open_segments()
            if is_new_date
            else self._segments_touching(business_date)
        )
        merged_df = scd2.merge_snapshot(
            target_df,
            snapshot_df,
            self.spec,
            business_date,
            self.run_time,
            detect_deletes,
        )
        self.table.replace(
            self._open_segments(),
            self._segmented(merged_df),
            self._having_applied(business_date),
        )

    def refuse_late_dates(self, dates: Iterable[date]) -> None:
        """Raise if any date precedes the last loaded date, as applying it would create duplicate open versions."""
        last_date = max(self.calendar().dates, default=date.min)
        if late_dates := _to_iso_dates(day for day in dates if day < last_date):
            hint = (
                "repeat the initial load"
                if self._is_initial_load()
                else "use insert_late_snapshot"
            )
            raise ValueError(
                f"{self.history.name} is loaded up to {last_date}; to work in {late_dates}, {hint}"
            )

    def replay(self, source_df: DataFrame) -> None:
        """Create or replace the table as if every snapshot had been applied by a daily load."""
        valid_df = self._usable(source_df, "replay")
        calendar, hot_keys = get_calendar_and_hot_keys(valid_df, self.spec.keys)
        versions_df = scd2.replay(
            valid_df, self.spec, calendar, self.run_time, hot_keys
        )
        self.table.overwrite(
            self._gathered(versions_df), {"snapshots": _to_iso_dates(calendar.dates)}
        )

    def replay_from(self, source_df: DataFrame, calendar: SnapshotCalendar) -> None:
        """Replay from the calendar's first date. If it is after all loaded dates, only open versions are read."""
        self._prepare_repair()
        is_in_order = all(day < calendar.dates[0] for day in self.calendar().dates)
        partitions = (
            self._open_segments()
            if is_in_order
            else self._segments_touching(calendar.dates[0])
        )
        versions_df = scd2.replay_snapshots(
            self.table.read(partitions), source_df, self.spec, calendar, self.run_time
        )
        self.table.replace(
            partitions,
            self._gathered(versions_df),
            self._having_applied(*calendar.dates),
        )

    def insert_late_snapshot(
        self, df: DataFrame, day: date, progress: Progress = None
    ) -> None:
        """Merge a late-arriving or corrected snapshot for `day` after later snapshots have been applied.

        Partitions for earlier months are untouched, and only the versions around that date are shuffled.
        """
        self._prepare_repair()
        end_date = self.calendar().in_force_until(day)
        partitions = self._segments_touching(day)
        target_df = self.table.read(partitions)
        affected = scd2.overlaps_or_adjoins(day, end_date)
        repaired_df = scd2.insert_late_snapshot(
            target_df.filter(affected), df, self.spec, day, end_date, self.run_time
        )
        versions_df = self._gathered(repaired_df).unionByName(
            target_df.filter(~affected)
        )
        self.table.replace(
            partitions, versions_df, {**self._having_applied(day), **(progress or {})}
        )

    def apply_corrections(self, corrections_df: DataFrame) -> None:
        """Replace or insert each date's full snapshot using its rows with the highest `resend_no`.

        Each date commits atomically with its `resend_no`, so corrections are idempotent, can resume after an
        interruption, and may arrive in any order. Rows with a null key or date are quarantined.
        """
        valid_df = self._usable(corrections_df, "corrections")
        for day, resend_no in sorted(
            valid_df.groupBy("record_date").agg(F.max("resend_no")).collect()
        ):
            resends = self.table.progress().get("resends", {})
            if resend_no > resends.get(day.isoformat(), resend_no - 1):
                snapshot_df = valid_df.filter(col("resend_no") == resend_no)
                self.insert_late_snapshot(
                    snapshot_df,
                    day,
                    {"resends": {**resends, day.isoformat(): resend_no}},
                )

    def delta_load(self, source_df: DataFrame, load_name: str) -> None:
        """Upsert new and corrected rows without treating missing keys as deletes.

        In an incremental feed, most versions stay open indefinitely and corrections can affect very old rows.
        Each load therefore writes only the versions for its own keys, to a recent partition that supersedes their
        older rows (merge-on-read). Recent partitions are compacted once their count or size exceeds a threshold.
        """
        self.create_if_missing()
        changes_df = self._usable(source_df, load_name)
        progress = self._having_applied(*SnapshotCalendar.of(changes_df).dates)

        def merge_changes(target_df: DataFrame, changes_df: DataFrame) -> DataFrame:
            return scd2.apply_changes(target_df, changes_df, self.spec, self.run_time)

        if not self.table.partitions():
            self.table.append(
                self._segmented(merge_changes(self.read(), changes_df), by_month=False),
                progress,
            )
            return
        merge.upsert_by_key(
            self.table, changes_df, self.spec.keys, merge_changes, progress
        )
        recent = merge.get_recent_partitions(self.table)
        recent_rows, total_rows = (
            self.table.read()
            .agg(count_if(col(_SEGMENT).isin(recent)), count("*"))
            .first()
        )
        if (
            len(recent) > _MAX_RECENT_LOADS
            or recent_rows > merge.MAX_RECENT_FRACTION * total_rows
        ):
            self.fold_recent_loads()

    def fold_recent_loads(self) -> None:
        """Compact the table if it has recent partitions, dropping rows superseded by delta loads."""
        if merge.get_recent_partitions(self.table):
            self.table.replace(
                self.table.partitions(), self._segmented(self.read(), by_month=False)
            )

    def collapse(self) -> DataFrame:
        """Rewrite the table, merging adjacent versions with identical values.

        Returns the new versions with `merged_versions`, the number of original versions merged into each.
        """
        merged_df = checkpoint(scd2.collapse(self.read(), self.spec, self.run_time))
        self.table.replace(
            self.table.partitions(),
            self._segmented(merged_df.drop("merged_versions"), by_month=False),
        )
        return merged_df

    def create_if_missing(self) -> None:
        """Create an empty table if it does not exist."""
        self.table.create_if_missing(self.history.schema())

    def _usable(self, df: DataFrame, load_name: str) -> DataFrame:
        """Return valid rows and quarantine those with a null key or date, overwriting any previous attempt's rows."""
        is_valid = all_not_null(*self.spec.keys, "record_date")
        invalid_df = df.filter(~is_valid).select(
            *self.history.feed.columns, lit(load_name).alias("load_name")
        )
        self.set_aside.replace([load_name], invalid_df)
        return df.filter(is_valid)

    def _is_initial_load(self) -> bool:
        return bool(self.table.progress().get("initial_load"))

    def _prepare_repair(self) -> None:
        if self._is_initial_load():
            raise ValueError(
                f"{self.history.name} comes from an initial load; repeat that, or replay it first"
            )
        self.create_if_missing()
        self.fold_recent_loads()

    def _open_segments(self) -> list[str]:
        return [
            partition
            for partition in self.table.partitions()
            if partition.startswith(_OPEN)
        ]

    def _segments_touching(self, day: date) -> list[str]:
        """Return all partitions except those for months that end earlier than the day before `day`."""
        lower_bound = f"{_CLOSED}-{month_start(max(day, date.min + ONE_DAY) - ONE_DAY).isoformat()}"
        return [
            partition
            for partition in self.table.partitions()
            if partition == _CLOSED or partition >= lower_bound
        ]

    def _having_applied(self, *dates: date) -> dict[str, list[str]]:
        return {"snapshots": _to_iso_dates({*self.calendar().dates, *dates})}

    def _segmented(self, df: DataFrame, by_month: bool = True) -> DataFrame:
        """Add the partition column and apply the table schema, including types and column comments."""
        closed = (
            concat_ws("-", lit(_CLOSED), truncate_to_month("valid_to"))
            if by_month
            else _CLOSED
        )
        return df.withColumn(
            _SEGMENT, when(scd2.is_open(), _OPEN).otherwise(closed)
        ).to(self.history.schema())

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Apply `_segmented` and rebalance, so tasks do not each write a small file to every monthly partition."""
        return self._segmented(df).hint("rebalance", _SEGMENT)


def _to_iso_dates(dates: Iterable[date]) -> list[str]:
    return sorted(day.isoformat() for day in dates)
