"""Tests for the SCD Type 2 operators against row-by-row reference implementations."""

import hashlib
import random
from dataclasses import astuple, dataclass
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, lit

from ledgerhouse.functions.dates import ONE_DAY, OPEN_END_DATE
from ledgerhouse.functions.hashing import NULL_TOKEN, unambiguous_text
from ledgerhouse.operators import scd2
from ledgerhouse.operators.scd2 import HistorySpec
from ledgerhouse.operators.skew import HOT_KEY_ROWS, HOT_KEY_ROWS_SETTING
from ledgerhouse.operators.snapshots import SnapshotCalendar
from ledgerhouse.session import checkpoint, create_literal_df
from tests.comparison import assert_same_rows

SPEC = HistorySpec(("k", "j"), ["v"])
COMPARED_COLUMNS = (
    "k",
    "j",
    "v",
    "record_date",
    "valid_from",
    "valid_to",
    "delete_flag",
)
SNAPSHOT_DATES = [
    date(2024, 1, 1) + timedelta(days=offset) for offset in (0, 1, 10, 30, 31, 60)
]
VALUES = ["a", "a", "b", None]
EARLIER, LATER = (datetime(2025, 1, day, tzinfo=timezone.utc) for day in (1, 2))


@dataclass
class Version:
    k: int | None
    j: int | None
    v: str | None
    record_date: date
    valid_from: date
    valid_to: date = OPEN_END_DATE
    delete_flag: int = 0


def apply_reference_batch(history, batch, snapshot_date, detect_deletes=True):
    def get_versions(k, j):
        return [
            version
            for version in history
            if (version.k, version.j) == (k, j) and None not in (k, j)
        ]

    for key in {(version.k, version.j) for version in history}:
        current_versions = [
            version
            for version in get_versions(*key)
            if version.valid_to == OPEN_END_DATE
        ]
        incoming_values = [row[2] for row in batch if row[:2] == key]
        prior_values = [
            version.v
            for version in current_versions
            if version.valid_from < snapshot_date
        ]
        if prior_values and (
            any(old != new for old in prior_values for new in incoming_values)
            if incoming_values
            else detect_deletes
        ):
            for version in current_versions:
                version.valid_to, version.delete_flag = snapshot_date - ONE_DAY, int(
                    not incoming_values
                )

    def should_insert(k, j, v, _):
        current_values = [
            version.v
            for version in get_versions(k, j)
            if version.valid_to == OPEN_END_DATE
        ]
        return set(current_values) != {v} and all(
            version.valid_from != snapshot_date for version in get_versions(k, j)
        )

    history.extend(
        [Version(*row, snapshot_date) for row in batch if should_insert(*row)]
    )


def feed(spark, rows):
    return create_literal_df(spark, rows, "k int, j int, v string, record_date date")


def generate_clean_snapshots(seed):
    rng = random.Random(seed)
    return [
        (k, k % 2, rng.choice(VALUES), day)
        for day in SNAPSHOT_DATES
        for k in range(150)
        if rng.random() < 0.75
    ]


def build_reference_history(rows, detect_deletes=True):
    history = []
    for day in sorted({row[3] for row in rows}):
        apply_reference_batch(
            history, [row for row in rows if row[3] == day], day, detect_deletes
        )
    return map(astuple, history)


def replayed(spark, rows):
    return checkpoint(
        scd2.replay(
            feed(spark, rows), SPEC, SnapshotCalendar.of(feed(spark, rows)), EARLIER
        )
    )


@pytest.mark.parametrize(
    ("hot_rows", "detect_deletes"),
    [(HOT_KEY_ROWS, True), (3, True), (HOT_KEY_ROWS, False)],
)
def test_daily_loads_handle_duplicates_null_keys_reruns_and_late_snapshots(
    spark, configure, hot_rows, detect_deletes
):
    configure({HOT_KEY_ROWS_SETTING: hot_rows})
    rng, expected = random.Random(2), []
    keys = [(k, j) for k in [*range(120), None] for j in (0, 1, None)]
    history_df = scd2.initial_load(feed(spark, []), SPEC, EARLIER)
    for day in [SNAPSHOT_DATES[n] for n in (0, 1, 1, 3, 2, 4, 5, 0)]:
        batch = [
            (*key, rng.choice(VALUES), day)
            for key in keys
            for _ in range(rng.choice([0, 1, 1, 2]))
        ]
        apply_reference_batch(expected, batch, day, detect_deletes)
        history_df = checkpoint(
            scd2.apply_snapshot(
                history_df, feed(spark, batch), SPEC, day, EARLIER, detect_deletes
            )
        )
        assert_same_rows(history_df.select(*COMPARED_COLUMNS), map(astuple, expected))


@pytest.mark.parametrize("hot_rows", [HOT_KEY_ROWS, 50])
def test_initial_load_closes_each_version_before_the_next_starts(
    spark, configure, hot_rows
):
    configure({HOT_KEY_ROWS_SETTING: hot_rows})
    rng = random.Random(3)
    keys = [*range(40), *[0] * 40, *[None] * 20]
    rows = [
        (
            rng.choice(keys),
            0,
            rng.choice(["a", "b", "c", None]),
            rng.choice([*SNAPSHOT_DATES, None]),
        )
        for _ in range(900)
    ]
    expected = [(*row, None, OPEN_END_DATE, 0) for row in rows if row[3] is None]
    for key in set(keys):
        sorted_rows = sorted(
            (row for row in rows if row[0] == key and row[3]),
            key=lambda row: (row[3], row[2] or ""),
        )
        end_dates = [row[3] - ONE_DAY for row in sorted_rows[1:]] + [OPEN_END_DATE]
        expected += [
            (*row, row[3], end_date, 0) for row, end_date in zip(sorted_rows, end_dates)
        ]
    source_df = checkpoint(feed(spark, rows))
    assert_same_rows(
        scd2.initial_load(source_df, SPEC, EARLIER).select(*COMPARED_COLUMNS), expected
    )


def test_replay_equals_daily_loads(spark):
    rows = generate_clean_snapshots(4)
    assert_same_rows(
        replayed(spark, rows * 2).select(*COMPARED_COLUMNS),
        build_reference_history(rows),
    )


@pytest.mark.parametrize(
    "late",
    [SNAPSHOT_DATES[0], SNAPSHOT_DATES[1], SNAPSHOT_DATES[3], SNAPSHOT_DATES[-1]],
)
def test_late_arriving_snapshot_matches_in_order_load(spark, late):
    rows = generate_clean_snapshots(5)
    stored_df = replayed(spark, [row for row in rows if row[3] != late])
    effective_end_date = SnapshotCalendar(tuple(SNAPSHOT_DATES)).in_force_until(late)
    repaired_df = checkpoint(
        scd2.insert_late_snapshot(
            stored_df, feed(spark, rows), SPEC, late, effective_end_date, LATER
        )
    )
    assert_same_rows(
        repaired_df.select(*COMPARED_COLUMNS), build_reference_history(rows)
    )
    updated_df = repaired_df.filter(col("updated_at") == lit(LATER))
    assert_same_rows(
        updated_df.select(*COMPARED_COLUMNS),
        repaired_df.select(*COMPARED_COLUMNS).subtract(
            stored_df.select(*COMPARED_COLUMNS)
        ),
    )


def test_corrected_snapshot_repairs_history_with_duplicates_and_null_keys(spark):
    correct_rows = generate_clean_snapshots(10)
    incorrect_rows = [
        (k, j, "wrong" if day == SNAPSHOT_DATES[2] else v, day)
        for k, j, v, day in correct_rows
    ]
    null_key_df = scd2.initial_load(
        feed(spark, [(None, 0, "a", day) for day in SNAPSHOT_DATES]), SPEC, EARLIER
    )
    stored_df = replayed(spark, incorrect_rows)
    stored_df = stored_df.union(stored_df).union(null_key_df)
    repaired_df = scd2.insert_late_snapshot(
        stored_df,
        feed(spark, correct_rows),
        SPEC,
        SNAPSHOT_DATES[2],
        SNAPSHOT_DATES[3] - ONE_DAY,
        LATER,
    )
    assert_same_rows(
        repaired_df.select(*COMPARED_COLUMNS),
        [
            *build_reference_history(correct_rows),
            *null_key_df.select(*COMPARED_COLUMNS).collect(),
        ],
    )


def test_replay_snapshots_overwrites_history_for_replayed_dates(spark):
    incorrect_rows = generate_clean_snapshots(6)
    correct_rows = generate_clean_snapshots(7)
    replay_calendar = SnapshotCalendar(tuple(SNAPSHOT_DATES[3:]))
    history_df = scd2.replay_snapshots(
        replayed(spark, incorrect_rows),
        feed(spark, correct_rows),
        SPEC,
        replay_calendar,
        LATER,
    )
    expected = [row for row in incorrect_rows if row[3] < SNAPSHOT_DATES[3]] + [
        row for row in correct_rows if row[3] >= SNAPSHOT_DATES[3]
    ]
    assert_same_rows(
        history_df.select(*COMPARED_COLUMNS), build_reference_history(expected)
    )


@pytest.mark.parametrize("split", [SNAPSHOT_DATES[1], SNAPSHOT_DATES[4]])
def test_apply_changes_is_idempotent_and_independent_of_batch_boundaries(spark, split):
    rows = generate_clean_snapshots(8)
    first_batch = [row for row in rows if row[3] < split]
    second_batch = [row for row in rows if row[3] >= split]
    history_df = scd2.initial_load(feed(spark, []), SPEC, EARLIER)
    for changes in (first_batch, second_batch):
        history_df = checkpoint(
            scd2.apply_changes(history_df, feed(spark, changes), SPEC, EARLIER)
        )
    assert_same_rows(
        history_df.select(*COMPARED_COLUMNS),
        build_reference_history(rows, detect_deletes=False),
    )
    assert_same_rows(
        scd2.apply_changes(history_df, feed(spark, rows), SPEC, LATER), history_df
    )


def test_collapse_preserves_deletions(spark):
    history_df = replayed(spark, generate_clean_snapshots(9))
    assert_same_rows(
        scd2.collapse(history_df, SPEC, LATER).drop("merged_versions"), history_df
    )


@pytest.mark.parametrize(
    ("flags", "expected"),
    [
        ({}, {"stays"}),
        ({"inclusive_end": True}, {"stays", "ends"}),
        ({"include_deleted": True}, {"stays", "leaves"}),
    ],
)
def test_as_of_month_end(spark, flags, expected):
    january, february, march = (date(2024, month, 1) for month in (1, 2, 3))
    rows = [(1, 0, "stays", day) for day in (january, february, march)]
    rows += [
        (2, 0, "ends", january),
        (2, 0, "new", february),
        (3, 0, "leaves", january),
        (3, 0, "leaves", february),
    ]
    assert {
        row.v
        for row in scd2.as_of(
            replayed(spark, rows), date(2024, 1, 31), **flags
        ).collect()
    } == expected


@pytest.mark.parametrize(
    ("options", "versions"),
    [({}, 1), ({"compare_values": True}, 2), ({"hash_text": unambiguous_text}, 2)],
)
def test_change_detection_with_delimiter_collision(spark, options, versions):
    rows = [(1, "a-b", "c", SNAPSHOT_DATES[0]), (1, "a", "b-c", SNAPSHOT_DATES[1])]
    source_df = create_literal_df(
        spark, rows, "k int, x string, y string, record_date date"
    )
    spec = HistorySpec("k", ["x", "y"], **options)
    assert (
        scd2.replay(source_df, spec, SnapshotCalendar.of(source_df), EARLIER).count()
        == versions
    )


def test_row_hash_distinguishes_null_from_empty_string(spark):
    source_df = create_literal_df(
        spark,
        [(1, "é", None, "", SNAPSHOT_DATES[0])],
        "k int, x string, y string, z string, d date",
    )
    actual_hash = source_df.select(
        HistorySpec("k", ["x", "y", "z", "d"]).row_hash(source_df)
    ).first()[0]
    assert (
        actual_hash == hashlib.md5(f"é-{NULL_TOKEN}--2024-01-01".encode()).hexdigest()
    )
