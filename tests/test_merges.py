"""Tests for keyed merges: correct results, and write volume proportional to the input batch."""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerhouse.expected_sql import load_expected_sql
from ledgerhouse.jobs import JOBS
from ledgerhouse.operators.merge import (
    LAYER,
    IncrementalAggregateTable,
    read_current_rows,
    get_recent_partitions,
    upsert_by_key,
)
from ledgerhouse.plans.history_table import FACT_TRANSACTIONS, HistoryTable
from ledgerhouse.plans.staging import STAGED_COLUMNS, upsert_messages
from ledgerhouse.plans.warehouse import GOLD, Warehouse
from ledgerhouse.session import create_literal_df
from ledgerhouse.sources.feeds import ACCOUNTS, LINKS, MESSAGES, TRANSACTIONS
from tests.comparison import assert_matches_sql, assert_same_rows

LAST_DAY_FILTERS = {
    TRANSACTIONS: "record_date <=> DATE '2025-01-01'",
    MESSAGES: "landed_at >= '2025-01-01'",
}
STREAM_TABLES = {
    "stream_current_transactions": "current_transactions",
    "stream_monthly_transactions": "live_monthly_transactions",
    "stream_cust_agg": "live_cust_agg",
    "stream_feed_match": "feed_matches",
}


@pytest.fixture
def year_dir(tables) -> str:
    return str(tables / "sf0.01")


def count_rows_per_file(warehouse: Warehouse) -> Counter:
    """Return the row count of each Parquet file in the warehouse."""
    files = Path(warehouse.root.removeprefix("file:")).rglob("part-*.parquet")
    return Counter({file: pq.read_metadata(file).num_rows for file in files})


def test_incremental_aggregate_returns_one_row_per_key_and_compacts_layers(
    spark, warehouse
):
    table = IncrementalAggregateTable(
        warehouse.table(GOLD, "things", LAYER),
        ["key"],
        greatest=["day", "label"],
        summed=["amount"],
    )
    rng, added_rows, view = random.Random(1), [], None
    for batch_size in (600, 20, 2, 2, 0, 90):
        rows = [
            (rng.choice([None, rng.randrange(900)]), rng.randrange(9), f"{n}", n)
            for n in range(batch_size)
        ]
        rows += [(-1, 0, "unknown amount", None)] * bool(batch_size)
        table.add(
            create_literal_df(
                spark, rows, "key int, day int, label string, amount bigint"
            )
        )
        added_rows, view = added_rows + rows, view or table.publish(
            warehouse.schema_of(GOLD), "things"
        )
        rows_by_key = {
            key: [row for row in added_rows if row[0] == key]
            for key in {row[0] for row in added_rows} - {-1}
        }
        expected = [
            (*max(group, key=lambda row: row[1:3])[:3], sum(row[3] for row in group))
            for group in rows_by_key.values()
        ]
        assert_same_rows(table.read(), [*expected, (-1, 0, "unknown amount", None)])
        assert len(table.stored.partitions()) <= 2
    assert_same_rows(spark.table(view), table.read())
    assert table.stored.partitions() == ["0"]


def test_upsert_supersedes_rows_without_rewriting_files(spark, warehouse):
    def create_df(*rows):
        return create_literal_df(spark, rows, "part string, key string, n int")

    table = warehouse.table(GOLD, "things", "part")
    table.overwrite(
        create_df(
            ("a", "old", 1), ("a", "moves", 1), ("b", "moves", 1), ("b", "stays", 1)
        )
    )
    original_files = set(table.read().inputFiles())
    for changes in (
        [("", "moves", 2), ("", "new", 2)],
        [("", "new", 3), ("", "new", 4)],
    ):
        upsert_by_key(
            table,
            create_df(*changes),
            ["key"],
            lambda stored_df, changes_df: changes_df,
        )
    expected = [("old", 1), ("stays", 1), ("moves", 2), ("new", 3), ("new", 4)]
    assert_same_rows(read_current_rows(table, ["key"]).drop("part"), expected)
    assert original_files < set(table.read().inputFiles())


@pytest.mark.parametrize("name", STREAM_TABLES)
def test_stream_writes_incrementally_and_updates_catalog(
    spark, warehouse, year_dir, tmp_path, name
):
    for feed in (ACCOUNTS, LINKS):
        Path(feed.location(str(tmp_path))).symlink_to(feed.location(year_dir))
    for feed, last_day_filter in LAST_DAY_FILTERS.items():
        feed.read(spark, year_dir).filter(f"NOT {last_day_filter}").write.parquet(
            feed.location(str(tmp_path))
        )
    JOBS[name](spark, str(tmp_path), warehouse)
    counts_before = count_rows_per_file(warehouse)
    batch_row_count = 0
    for feed in LAST_DAY_FILTERS if name == "stream_feed_match" else [TRANSACTIONS]:
        batch_df = feed.read(spark, year_dir).filter(LAST_DAY_FILTERS[feed])
        batch_df.write.parquet(feed.location(str(tmp_path)), mode="append")
        batch_row_count += batch_df.count()

    columns = JOBS[name](spark, str(tmp_path), warehouse).columns
    assert (
        0
        < (count_rows_per_file(warehouse) - counts_before).total()
        <= 2 * batch_row_count
        < counts_before.total() / 10
    )
    published_df = spark.table(f"{warehouse.schema}.{STREAM_TABLES[name]}")
    assert_matches_sql(published_df.select(columns), load_expected_sql(name), year_dir)


def test_message_upsert_writes_incrementally(spark, warehouse, year_dir):
    messages_df = MESSAGES.read(spark, year_dir)
    upsert_messages(
        warehouse, messages_df.filter(f"NOT {LAST_DAY_FILTERS[MESSAGES]}"), 1
    )
    counts_before = count_rows_per_file(warehouse)
    batch_df = messages_df.filter(LAST_DAY_FILTERS[MESSAGES])
    current_df = upsert_messages(warehouse, batch_df, 2)
    assert (
        0 < (count_rows_per_file(warehouse) - counts_before).total() <= batch_df.count()
    )
    expected_sql = f"SELECT * EXCLUDE (load_no) FROM ({load_expected_sql('stg_transactions_upsert')})"
    assert_matches_sql(current_df.select(*STAGED_COLUMNS), expected_sql, year_dir)
    assert_same_rows(upsert_messages(warehouse, batch_df, 3), current_df)


def test_history_delta_load_writes_incrementally_and_updates_catalog(
    spark, warehouse, year_dir
):
    table = HistoryTable(warehouse, FACT_TRANSACTIONS)
    transactions_df = TRANSACTIONS.read(spark, year_dir)
    table.delta_load(transactions_df.filter("record_date < '2024-12-20'"), "year")
    view = table.publish()
    counts_before = count_rows_per_file(warehouse)
    batches = [
        transactions_df.filter("record_date BETWEEN '2024-12-20' AND '2024-12-31'"),
        transactions_df.filter(LAST_DAY_FILTERS[TRANSACTIONS]),
    ]
    for index, batch_df in enumerate(batches):
        table.delta_load(batch_df, f"days_{index}")
    assert (
        0
        < (count_rows_per_file(warehouse) - counts_before).total()
        <= 2 * sum(batch_df.count() for batch_df in batches)
    )
    merged_df = table.read()
    published_df = spark.table(view).drop(
        "record_date", "row_hash", "updated_at", "segment"
    )
    assert_matches_sql(
        published_df, load_expected_sql("fact_transactions_delta_load"), year_dir
    )

    HistoryTable(warehouse, FACT_TRANSACTIONS).delta_load(batches[0], "again")
    table.fold_recent_loads()
    assert not get_recent_partitions(table.table)
    assert_same_rows(spark.table(view).drop("segment"), merged_df)
