"""Slowly changing dimension (SCD) Type 2 operators.

A history table has one row per version: the key, the tracked columns and the source record_date, followed by

    row_hash      MD5 of the tracked columns
    valid_from    first day the version is valid
    valid_to      last day the version is valid, 9999-12-31 while it is open
    delete_flag   1 if the version was closed because the key was deleted from the source, else 0
    updated_at    timestamp of the run that last wrote the version

Each load returns the updated history as a DataFrame. The input is shuffled once, by key; only rows with
hot keys need an extra step.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    date_add,
    date_sub,
    explode,
    expr,
    greatest,
    isnull,
    lag,
    last_day,
    lead,
    least,
    lit,
    md5,
    struct,
    when,
)

from ledgerhouse.functions.dates import (
    MONTH_PARTITION_COLUMN,
    ONE_DAY,
    OPEN_END_DATE,
    date_array,
    date_lit,
    date_sql,
    month_end,
)
from ledgerhouse.functions.hashing import surrogate_text
from ledgerhouse.functions.nulls import all_not_null
from ledgerhouse.functions.quoting import format_column_list, quoted_name
from ledgerhouse.operators.dedupe import deduplicate_daily
from ledgerhouse.operators.periods import end_before, merge_periods
from ledgerhouse.operators.skew import (
    HotKeys,
    find_hot_keys,
    with_key_totals,
    with_salt,
)
from ledgerhouse.operators.snapshots import (
    SnapshotCalendar,
    get_snapshot,
    build_snapshot_periods,
)

_IS_OPEN = f"valid_to <=> {date_sql(OPEN_END_DATE)}"


@dataclass(frozen=True)
class HistorySpec:
    """The business key of an entity and the tracked columns whose changes create a new version.

    By default, change detection is based on the row hash. Set `compare_values` to compare column by
    column instead, which also detects changes where text only shifts across the hash separator.
    """

    keys: Sequence[str] | str
    tracked: Sequence[str]
    hash_text: Callable[[Sequence[str]], Column] = surrogate_text
    compare_values: bool = False

    def __post_init__(self):
        object.__setattr__(
            self,
            "keys",
            (self.keys,) if isinstance(self.keys, str) else tuple(self.keys),
        )
        if not self.keys or not self.tracked:
            raise ValueError(
                "a history needs at least one key column and one tracked column"
            )

    @property
    def source_columns(self) -> list[str]:
        """The columns copied from the source row into each version."""
        return list(dict.fromkeys([*self.keys, *self.tracked, "record_date"]))

    @property
    def columns(self) -> list[str]:
        """All columns of the history table."""
        return [
            *self.source_columns,
            "row_hash",
            "valid_from",
            "valid_to",
            "delete_flag",
            "updated_at",
        ]

    def source(self, df: DataFrame) -> DataFrame:
        """Select the source columns from `df`, preserving column order because it is used to break ties."""
        return df.select(
            *[column for column in df.columns if column in self.source_columns]
        )

    def row_hash(self, df: DataFrame) -> Column:
        """Return the lowercase hex MD5 of the tracked columns."""
        return md5(self.hash_text(self._values(df)))

    def fingerprint(self, df: DataFrame) -> Column:
        """Return a non-null change detection value that is equal for unchanged rows."""
        return (
            struct(*self.tracked)
            if self.compare_values
            else self.hash_text(self._values(df))
        )

    def _values(self, df: DataFrame) -> list[str]:
        # Add zero to normalize -0.0 to 0.0: they are equal but have different string representations.
        dtypes = dict(df.dtypes)
        return [
            quoted_name(name) + (" + 0" if dtypes[name] == "double" else "")
            for name in self.tracked
        ]


def is_open() -> Column:
    """Return a predicate that matches open (current) versions."""
    return expr(_IS_OPEN)


def initial_load(
    df: DataFrame,
    spec: HistorySpec,
    run_time: datetime,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Create one version per source row, valid until the next row for the same key.

    Unchanged rows are not merged and deletes are not detected. A row followed by another with the same date
    gets valid_to < valid_from. Rows with a null date stay open and close no other version. Null is a regular key value.
    """
    next_date_df = _with_next_date(spec.source(df), spec.keys, hot_keys)
    return _to_versions(
        next_date_df, spec, col("record_date"), end_before(col("_next_date")), run_time
    )


def _to_versions(
    df: DataFrame,
    spec: HistorySpec,
    valid_from: Column,
    valid_to: Column,
    run_time: datetime,
) -> DataFrame:
    """Convert source rows to new versions with the given validity period."""
    return df.select(
        *spec.source_columns,
        spec.row_hash(df).alias("row_hash"),
        valid_from.alias("valid_from"),
        valid_to.alias("valid_to"),
        lit(0).alias("delete_flag"),
        lit(run_time).alias("updated_at"),
    )


def _with_next_date(
    df: DataFrame, keys: Sequence[str], hot_keys: HotKeys | None
) -> DataFrame:
    """Add the record_date of the next row for each key, without sorting a hot key in a single task.

    Hot keys are salted. A row followed by another with the same date in its salt bucket is resolved
    within that bucket. Only the last row per bucket and date is compared across buckets.
    """
    order_cols = [
        asc_nulls_last("record_date"),
        *(c for c in df.columns if c not in (*keys, "record_date")),
    ]

    def get_next_date(*partition_cols: str) -> Column:
        return lead("record_date").over(
            Window.partitionBy(*keys, *partition_cols).orderBy(*order_cols)
        )

    is_hot = find_hot_keys(df, keys, hot_keys)
    if is_hot is None:
        return df.withColumn("_next_date", get_next_date())
    salted_df = (
        with_salt(df.filter(is_hot), [*keys, "record_date"], "_slice")
        .withColumn("_settled", get_next_date("_slice").eqNullSafe(col("record_date")))
        .withColumn("_group", when(col("_settled"), col("_slice")))
        .withColumn(
            "_next_date",
            when(col("_settled"), col("record_date")).otherwise(
                get_next_date("_group")
            ),
        )
    )
    return (
        df.filter(~is_hot)
        .withColumn("_next_date", get_next_date())
        .union(salted_df.select(*df.columns, "_next_date"))
    )


def apply_snapshot(
    history_df: DataFrame,
    batch_df: DataFrame,
    spec: HistorySpec,
    business_date: date,
    run_time: datetime,
    detect_deletes: bool = True,
) -> DataFrame:
    """Apply a daily snapshot and return the full history. See `merge_snapshot` for the merge rules."""
    merged_df = merge_snapshot(
        history_df, batch_df, spec, business_date, run_time, detect_deletes
    )
    return history_df.filter(~is_open()).select(*spec.columns).union(merged_df)


def merge_snapshot(
    history_df: DataFrame,
    batch_df: DataFrame,
    spec: HistorySpec,
    business_date: date,
    run_time: datetime,
    detect_deletes: bool = True,
) -> DataFrame:
    """Merge a daily snapshot and return the previously open versions (unchanged or closed) plus the new ones.

    - A key's open versions are closed on the previous day if one that started before the business date differs
      from any of the key's batch rows or, with `detect_deletes`, if the key is missing from the batch.
    - Batch rows are then inserted, including duplicates, unless they match the versions that remain open.
    - If a key already has a version starting on the business date, nothing is inserted: the first write wins.
    - Keys containing a null never match: their versions are never closed and their rows are always inserted.

    Dates should be applied in order. Use `insert_late_snapshot` for late-arriving snapshots.
    """
    day = date_lit(business_date)
    existing_df = history_df.filter(is_open() | (col("valid_from") == day)).select(
        *spec.columns
    )
    incoming_df = _to_versions(batch_df, spec, day, date_lit(OPEN_END_DATE), run_time)
    combined_df = existing_df.withColumn("_new", lit(False)).union(
        incoming_df.withColumn("_new", lit(True))
    )
    close_updates = {
        "valid_to": date_lit(business_date - ONE_DAY),
        "delete_flag": expr("int(_vanished)"),
        "updated_at": lit(run_time),
    }
    should_close = expr("_key_closes AND NOT _new")
    return (
        _with_change_flags(combined_df, spec, business_date, detect_deletes)
        .filter(f"if(_new, _added, {_IS_OPEN})")
        .withColumns(
            {
                name: when(should_close, value).otherwise(col(name))
                for name, value in close_updates.items()
            }
        )
        .select(*spec.columns)
    )


def _with_change_flags(
    df: DataFrame, spec: HistorySpec, business_date: date, detect_deletes: bool
) -> DataFrame:
    """Compare existing and `_new` rows by key, adding `_vanished`, `_key_closes` and, for new rows, `_added`.

    Versions are never joined to batch rows. The min and max of each side are enough to determine
    whether any row on one side differs from any row on the other.
    """
    day = date_sql(business_date)
    compare_expr = (
        f"struct({format_column_list(spec.tracked)})"
        if spec.compare_values
        else "row_hash"
    )
    side_filters = {
        "batch": "_new",
        "open": f"NOT _new AND {_IS_OPEN}",
        "earlier": f"{_IS_OPEN} AND valid_from < {day}",
    }
    aggregates = {"_loaded": expr(f"bool_or(NOT _new AND valid_from <=> {day})")}
    for side, condition in side_filters.items():
        aggregates[f"_{side}_min"] = expr(
            f"min(CASE WHEN {condition} THEN {compare_expr} END)"
        )
        aggregates[f"_{side}_max"] = expr(
            f"max(CASE WHEN {condition} THEN {compare_expr} END)"
        )

    changed = "_batch_min != _earlier_max OR _batch_max != _earlier_min"
    still_current = f"NOT _key_closes AND {compare_expr} <=> _open_min AND {compare_expr} <=> _open_max"
    should_close_key = f"_keyed AND _earlier_min IS NOT NULL AND if(_vanished, {bool(detect_deletes)}, {changed})"
    return (
        with_key_totals(df, spec.keys, aggregates)
        .withColumns(
            {"_keyed": all_not_null(*spec.keys), "_vanished": isnull("_batch_min")}
        )
        .withColumn("_key_closes", expr(should_close_key))
        .withColumn("_added", expr(f"NOT _keyed OR NOT (_loaded OR ({still_current}))"))
    )


def replay(
    snapshots_df: DataFrame,
    spec: HistorySpec,
    calendar: SnapshotCalendar,
    run_time: datetime,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Build the history in a single pass, as if the calendar's snapshots were applied day by day.

    Each version spans a maximal run of consecutive snapshots in which the key is present and unchanged. Each
    snapshot is deduplicated to the maximum row per key. Rows with a null key or date are dropped.
    """
    return _periods_to_versions(
        _mark_as_new(
            build_snapshot_periods(
                spec.source(snapshots_df), spec.keys, calendar, hot_keys
            )
        ),
        spec,
        run_time,
    )


def replay_snapshots(
    history_df: DataFrame,
    snapshots_df: DataFrame,
    spec: HistorySpec,
    calendar: SnapshotCalendar,
    run_time: datetime,
) -> DataFrame:
    """Roll `history_df` back to the day before the calendar's first snapshot, then replay the snapshots."""
    replayed_df = _mark_as_new(
        build_snapshot_periods(spec.source(snapshots_df), spec.keys, calendar)
    )
    return _periods_to_versions(
        _truncate_periods(
            _to_stored_periods(history_df, spec), calendar.dates[0]
        ).unionByName(replayed_df),
        spec,
        run_time,
    )


def insert_late_snapshot(
    history_df: DataFrame,
    snapshots_df: DataFrame,
    spec: HistorySpec,
    day: date,
    effective_until: date,
    run_time: datetime,
) -> DataFrame:
    """Backfill the late-arriving snapshot for `day` as if it had arrived on time, without rereading other snapshots.

    The range from `day` to `effective_until` is removed from every version and filled from the snapshot.
    As in `replay`, duplicate versions are merged. Versions with a null in the key are left unchanged.
    Only versions matching `overlaps_or_adjoins` for that range can change, so `history_df` may be limited to those.
    """
    existing_df = _to_stored_periods(history_df, spec)
    end_date = date_lit(effective_until)
    resume_date = greatest("valid_from", date_add(end_date, 1))
    subsequent_df = existing_df.filter(col("valid_to") > end_date).withColumns(
        {"valid_from": resume_date, "record_date": greatest("record_date", resume_date)}
    )
    late_df = get_snapshot(spec.source(snapshots_df), spec.keys, day).withColumns(
        {"valid_from": date_lit(day), "valid_to": end_date}
    )
    periods_df = (
        _truncate_periods(existing_df, day)
        .unionByName(_mark_as_new(late_df))
        .unionByName(subsequent_df)
    )
    # A later version that was not deleted has a successor, even if that successor is not in the input.
    superseded_valid_to = when(
        (col("valid_to") > end_date) & (col("_stored.delete_flag") == 0),
        col("valid_to"),
    )
    periods_df = deduplicate_daily(periods_df, spec.keys, "valid_from")
    periods_df = periods_df.withColumn(
        "_succeeded", F.max(superseded_valid_to).over(Window.partitionBy(*spec.keys))
    )
    merged_df = merge_periods(periods_df, spec.keys, spec.fingerprint(periods_df))
    is_deleted = col("ends_in_gap") & ~col("valid_to").eqNullSafe(col("_succeeded"))
    backfilled_df = _with_audit_columns(
        merged_df.withColumn("delete_flag", is_deleted.cast("int")), spec, run_time
    )
    return backfilled_df.union(
        history_df.filter(~all_not_null(*spec.keys)).select(*spec.columns)
    )


def overlaps_or_adjoins(start_date: date, end_date: date) -> Column:
    """Return a non-null predicate that matches versions overlapping or adjacent to the inclusive date range."""
    return expr(
        f"(valid_to >= {date_sql(start_date)} - 1 AND valid_from <= {date_sql(end_date)} + 1) IS TRUE"
    )


def apply_changes(
    history_df: DataFrame, changes_df: DataFrame, spec: HistorySpec, run_time: datetime
) -> DataFrame:
    """Merge an incremental feed of inserts and updates spanning any number of days. Missing keys are not deleted.

    Unchanged resent rows create no version, so the merge is idempotent. They are not recorded either,
    so loads should be applied in record_date order to a history built by this function.
    """
    changes_df = spec.source(changes_df)
    existing_df = _to_stored_periods(history_df, spec).select(
        *changes_df.columns, "_stored"
    )
    key_window = Window.partitionBy(*spec.keys).orderBy("record_date")
    tracked_values = struct(*spec.tracked)
    deduplicated_df = deduplicate_daily(
        existing_df.union(_mark_as_new(changes_df)), spec.keys
    )
    version_starts_df = deduplicated_df.withColumn(
        "_resent", tracked_values.eqNullSafe(lag(tracked_values).over(key_window))
    ).filter("NOT _resent")
    valid_to = end_before(lead("record_date").over(key_window))
    versions_df = version_starts_df.withColumns(
        {"valid_from": col("record_date"), "valid_to": valid_to, "delete_flag": lit(0)}
    )
    return _with_audit_columns(versions_df, spec, run_time)


def collapse(history_df: DataFrame, spec: HistorySpec, run_time: datetime) -> DataFrame:
    """Merge adjacent versions with equal tracked values and count them in `merged_versions`.

    Duplicate versions count once. Versions with an empty validity period or a null in the key are dropped.
    """
    periods_df = deduplicate_daily(
        _to_stored_periods(history_df.filter("valid_from <= valid_to"), spec),
        spec.keys,
        "valid_from",
    )
    return _periods_to_versions(
        periods_df, spec, run_time, col("merged_periods").alias("merged_versions")
    )


def _to_stored_periods(history_df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Convert versions to periods, keeping their original validity and audit columns in `_stored`."""
    stored_metadata = struct(
        "valid_from", "valid_to", "delete_flag", "updated_at"
    ).alias("_stored")
    return history_df.select(
        *spec.source_columns, "valid_from", "valid_to", stored_metadata
    )


def _mark_as_new(df: DataFrame) -> DataFrame:
    stored_type = (
        "struct<valid_from:date,valid_to:date,delete_flag:int,updated_at:timestamp>"
    )
    return df.withColumn("_stored", lit(None).cast(stored_type))


def _truncate_periods(periods_df: DataFrame, day: date) -> DataFrame:
    previous_day = date_sub(date_lit(day), 1)
    return periods_df.filter(col("valid_from") <= previous_day).withColumn(
        "valid_to", least("valid_to", previous_day)
    )


def _periods_to_versions(
    periods_df: DataFrame, spec: HistorySpec, run_time: datetime, *extra_cols: Column
) -> DataFrame:
    """Merge periods into versions. A gap after a version means that its key was deleted."""
    merged_df = merge_periods(periods_df, spec.keys, spec.fingerprint(periods_df))
    return _with_audit_columns(
        merged_df.withColumn("delete_flag", col("ends_in_gap").cast("int")),
        spec,
        run_time,
        *extra_cols,
    )


def _with_audit_columns(
    versions_df: DataFrame, spec: HistorySpec, run_time: datetime, *extra_cols: Column
) -> DataFrame:
    """Add `row_hash` and `updated_at`. Unchanged versions keep their original timestamp."""
    validity_cols = ("valid_from", "valid_to", "delete_flag")
    is_unchanged = struct(*validity_cols) == struct(
        *[f"_stored.{name}" for name in validity_cols]
    )
    updated_at = when(is_unchanged, col("_stored.updated_at")).otherwise(lit(run_time))
    result_df = versions_df.withColumns(
        {"row_hash": spec.row_hash(versions_df), "updated_at": updated_at}
    )
    return result_df.select(*spec.columns, *extra_cols)


def as_of(
    history_df: DataFrame,
    day: date,
    inclusive_end: bool = False,
    include_deleted: bool = False,
) -> DataFrame:
    """Return the versions that the monthly tables treat as current on `day`.

    By default this excludes versions that end on `day` and versions closed by a delete, even one after
    `day`. Set both flags to include them and get the true point-in-time state.
    """
    return history_df.filter(
        _is_current(date_lit(day), date_lit(day), inclusive_end, include_deleted)
    )


def as_of_month_ends(
    history_df: DataFrame,
    business_dates: Sequence[date],
    inclusive_end: bool = False,
    include_deleted: bool = False,
) -> DataFrame:
    """Evaluate `as_of` at each business date's month end in a single scan, labelling rows with the business date."""
    start_date, end_date = (
        date_lit(month_end(agg_func(business_dates))) for agg_func in (min, max)
    )
    candidates_df = history_df.filter(
        _is_current(start_date, end_date, inclusive_end, include_deleted)
    )
    monthly_df = candidates_df.withColumn(
        MONTH_PARTITION_COLUMN, explode(date_array(business_dates))
    )
    return monthly_df.filter(
        _is_current(
            last_day(MONTH_PARTITION_COLUMN),
            last_day(MONTH_PARTITION_COLUMN),
            inclusive_end,
            include_deleted,
        )
    )


def _is_current(
    start_date: Column, end_date: Column, inclusive_end: bool, include_deleted: bool
) -> Column:
    valid_to = col("valid_to")
    not_expired = (valid_to >= start_date) if inclusive_end else (valid_to > start_date)
    in_range = (col("valid_from") <= end_date) & (not_expired | valid_to.isNull())
    return in_range if include_deleted else in_range & (col("delete_flag") == 0)
