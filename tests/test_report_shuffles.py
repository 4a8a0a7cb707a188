"""Tests that mart reports avoid unnecessary shuffles and keep task sizes bounded."""

from ledgerhouse.functions.dates import MONTH_PARTITION_COLUMN, date_lit
from ledgerhouse.plans.monthly_close import build_warehouse
from ledgerhouse.quality.reconciliation import reconcile_mart
from ledgerhouse.reports import stored
from ledgerhouse.session import cached, checkpoint
from tests.comparison import assert_same_rows
from tests.task_sizes import (
    BANK_MONTH,
    LOW_PARALLELISM_SETTINGS,
    write_small_bank_feeds,
    max_stage_task_count,
)
from tests.test_plans import get_final_plan, shuffles


def test_reports_scale_task_count_and_prune_mart_columns(
    warehouse, tmp_path, configure, monkeypatch
):
    build_warehouse(warehouse, write_small_bank_feeds(tmp_path), [BANK_MONTH])
    configure(LOW_PARALLELISM_SETTINGS)
    plans = []
    monkeypatch.setattr(
        stored, "cached", lambda df: plans.append(get_final_plan(df)) or cached(df)
    )
    assert (
        max_stage_task_count(
            warehouse.spark,
            lambda: stored.run_reports(warehouse, ["customer_debit_trend"]),
        )
        >= 16
    )
    assert "distinct" not in plans[0] and "credited" not in plans[0]


def test_reconciliation_shuffles_transactions_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    ids_df = spark.range(10, numPartitions=2).withColumn(
        MONTH_PARTITION_COLUMN, date_lit(BANK_MONTH)
    )
    tran_type_expr = (
        "explode(if(id < 4, array('Debit', 'Fee', NULL), array('Credit'))) AS tran_type"
    )
    reconciliation_df = reconcile_mart(
        ids_df.selectExpr(
            f"{MONTH_PARTITION_COLUMN} + int(id) AS tran_date",
            "id AS acct_id",
            tran_type_expr,
            "2D AS amount",
        ),
        checkpoint(ids_df.selectExpr(MONTH_PARTITION_COLUMN, "id AS cust_id")),
        checkpoint(
            ids_df.selectExpr(
                MONTH_PARTITION_COLUMN,
                "id AS acct_id",
                "'Y' AS is_actv",
                "'Y' AS retail_acct",
            )
        ),
        checkpoint(
            ids_df.selectExpr(MONTH_PARTITION_COLUMN, "id AS cust_id", "id AS acct_id")
        ),
    )
    # One shuffle for each of the four tables, one for the account holders, and one for the outcomes.
    assert shuffles(reconciliation_df) == 6
    assert_same_rows(
        reconciliation_df,
        [
            (BANK_MONTH, "reported", 10, 20.0, 20.0),
            (BANK_MONTH, "other_type", 8, 16.0, 0.0),
        ],
    )
