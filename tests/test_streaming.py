"""Tests that streaming results are independent of row order, batch boundaries and interruptions."""

import pytest

from ledgerhouse.expected_sql import load_expected_sql, expand_subqueries
from ledgerhouse.jobs import JOBS
from ledgerhouse.plans.warehouse import SILVER
from ledgerhouse.sources.feeds import CUSTOMERS, MESSAGES, TRANSACTIONS
from tests.comparison import assert_matches_sql, run_sql
from tests.odd_feeds import generate_edge_case_feeds, write_feeds
from tests.stops import stopped_at

# Job name -> (target table, optional quarantine table, SQL selecting the expected quarantined rows).
TABLES = {
    "stream_stg_transactions": (
        "stg_transactions_distinct",
        "stg_transactions_distinct_set_aside",
        "FROM ${stg_transactions} WHERE coalesce(transaction_id, '') = ''",
    ),
    "stream_monthly_transactions": ("live_monthly_transactions", None, None),
    "stream_dim_customers": ("dim_customers", None, None),
    "stream_current_transactions": (
        "current_transactions",
        "current_transactions_set_aside",
        "FROM raw_transactions WHERE tran_id IS NULL",
    ),
    "stream_cust_agg": ("live_cust_agg", None, None),
    "stream_daily_totals": (
        "daily_totals",
        "late_messages",
        "FROM ${parsed_messages} WHERE landed_at::DATE - transaction_date > 7",
    ),
    "stream_feed_match": ("feed_matches", None, None),
}


@pytest.fixture
def run(spark, warehouse, tmp_path):
    """Return a job runner that reuses one warehouse, so each subsequent run is a restart."""
    return lambda name: JOBS[name](spark, str(tmp_path), warehouse)


@pytest.mark.parametrize("name", TABLES)
def test_out_of_order_batches_with_failures_before_and_after_write(
    run, warehouse, tmp_path, name
):
    target_table, quarantine_table, quarantine_sql = TABLES[name]
    feeds = generate_edge_case_feeds()
    batches = [
        {feed: feeds[feed][part::3] for feed in (CUSTOMERS, TRANSACTIONS, MESSAGES)}
        for part in range(3)
    ]

    write_feeds(tmp_path, feeds | batches[0])
    with stopped_at(target_table, written=False):
        run(name)
    write_feeds(tmp_path, batches[1], part=1)
    with stopped_at(target_table, written=True, skip=1):
        run(name)
    data_dir = write_feeds(tmp_path, batches[2], part=2)

    assert_matches_sql(run(name), load_expected_sql(name), data_dir)
    if quarantine_table:
        expected = run_sql(expand_subqueries(quarantine_sql), data_dir).fetchall()
        assert (
            warehouse.table(SILVER, quarantine_table).read().count()
            == len(expected)
            > 0
        )


def test_snapshots_split_across_batches_cause_no_spurious_deletes(
    run, warehouse, tmp_path
):
    rows = sorted(
        (row for row in generate_edge_case_feeds()[CUSTOMERS] if row[3]),
        key=lambda row: row[3],
    )
    batch_size = len(rows) // 3 + 1
    previous_closed_files = set()
    for part in range(3):
        data_dir = write_feeds(
            tmp_path,
            {CUSTOMERS: rows[part * batch_size : (part + 1) * batch_size]},
            part,
        )
        assert_matches_sql(
            run("stream_dim_customers"),
            load_expected_sql("stream_dim_customers"),
            data_dir,
        )
        files = warehouse.table(SILVER, "dim_customers", "segment").read().inputFiles()
        closed_files = {file for file in files if "/segment=closed" in file}
        assert previous_closed_files < closed_files
        previous_closed_files = closed_files


@pytest.mark.parametrize(
    ("first", "second"), [(MESSAGES, TRANSACTIONS), (TRANSACTIONS, MESSAGES)]
)
def test_feeds_match_regardless_of_arrival_order(run, tmp_path, first, second):
    feeds = generate_edge_case_feeds()
    write_feeds(tmp_path, {first: feeds[first], second: []})
    run("stream_feed_match")
    data_dir = write_feeds(tmp_path, {second: feeds[second]}, part=1)
    assert_matches_sql(
        run("stream_feed_match"), load_expected_sql("stream_feed_match"), data_dir
    )
