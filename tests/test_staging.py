"""Tests for staging table loads across multiple runs."""

from ledgerhouse.expected_sql import load_expected_sql, expand_subqueries
from ledgerhouse.plans.staging import STAGED_COLUMNS, stg_transactions, upsert_messages
from ledgerhouse.plans.warehouse import SILVER
from ledgerhouse.sources.feeds import MESSAGES
from tests.comparison import assert_matches_sql


def test_each_run_appends_without_deduplicating(spark, warehouse, odd_dir):
    stg_transactions(spark, odd_dir, warehouse)
    expected_sql = expand_subqueries(
        "${stg_transactions} UNION ALL ${stg_transactions}"
    )
    assert_matches_sql(
        stg_transactions(spark, odd_dir, warehouse), expected_sql, odd_dir
    )


def test_upsert_is_idempotent_and_handles_out_of_order_loads(spark, warehouse, odd_dir):
    messages_df = MESSAGES.read(spark, odd_dir)
    loads = {
        1: messages_df.filter("landed_at < '2024-12-01'"),
        2: messages_df.filter("landed_at >= '2024-12-01'"),
    }
    for load_no in (2, 1, 2):
        current_df = upsert_messages(warehouse, loads[load_no], load_no)
    assert_matches_sql(
        current_df.select(*STAGED_COLUMNS, "load_no"),
        load_expected_sql("stg_transactions_upsert"),
        odd_dir,
    )

    quarantined_df = (
        warehouse.table(SILVER, "stg_transactions_set_aside")
        .read()
        .select("line_no", "json_payload")
    )
    missing_key_sql = """SELECT line_no, json_payload FROM ${parsed_messages}
        WHERE length(json_payload) > 2 AND coalesce(transaction_id, '') = ''"""
    assert_matches_sql(quarantined_df, expand_subqueries(missing_key_sql), odd_dir)
