"""Tests for the daily and monthly pipelines, their underlying loads, and the CLI."""

import json
import os
from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col, lit

from ledgerhouse.cli import main
from ledgerhouse.expected_sql import load_expected_sql, expand_subqueries
from ledgerhouse.functions.dates import MONTH_PARTITION_COLUMN, month_starts_in_year
from ledgerhouse.jobs import JOBS
from ledgerhouse.operators.snapshots import get_snapshot
from ledgerhouse.plans.bronze import land_json
from ledgerhouse.plans.daily_ingestion import (
    CLOSING_DAYS,
    make_snapshot_completeness_check,
    run_daily_ingestion,
)
from ledgerhouse.plans.history_table import (
    DIM_ACCOUNTS,
    DIM_CUSTOMERS,
    FACT_TRANSACTIONS,
    HistoryTable,
)
from ledgerhouse.plans.mart import publish_mart
from ledgerhouse.plans.monthly import (
    MONTHLY_TABLES,
    MONTHLY_TRANSACTIONS,
    monthly_transactions,
)
from ledgerhouse.plans.monthly_close import load_months, run_monthly_close
from ledgerhouse.plans.rebuild import run_rebuild
from ledgerhouse.plans.warehouse import SILVER, Warehouse
from ledgerhouse.sources.feeds import (
    ACCOUNTS,
    BRONZE_FEEDS,
    CUSTOMERS,
    LANDING_LINES,
    TRANSACTIONS,
)
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql
from tests.odd_feeds import write_feeds
from tests.stops import stopped_at
from tests.task_sizes import (
    BANK_MONTH,
    LOW_PARALLELISM_SETTINGS,
    write_small_bank_feeds,
    max_stage_task_count,
)

NOVEMBER = date(2024, 11, 1)
DECEMBER = date(2024, 12, 1)
YEAR_END = date(2024, 12, 31)


@pytest.mark.parametrize(
    ("dates", "tables"),
    [
        (None, ["dim_accounts"]),
        ([], ["dim_accounts"]),
        (["2024-12-27", "31.12.2024"], ["dim_accounts"]),
        ([YEAR_END], ["dim_acounts"]),
    ],
)
def test_daily_ingestion_rejects_invalid_arguments_before_writing(
    spark, tmp_path, odd_dir, dates, tables
):
    with pytest.raises(ValueError):
        run_daily_ingestion(
            Warehouse(spark, str(tmp_path), "unused"), odd_dir, dates, tables
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("written", [False, True])
def test_resumed_daily_ingestion_matches_uninterrupted_run(warehouse, odd_dir, written):
    with stopped_at("dim_accounts", written, skip=1):
        run_daily_ingestion(warehouse, odd_dir, CLOSING_DAYS)
    report = run_daily_ingestion(warehouse, odd_dir, reversed(CLOSING_DAYS))
    assert_matches_sql(report, load_expected_sql("daily_ingestion_run"), odd_dir)


def test_hooks_run_around_each_load_and_empty_batch_creates_table(
    spark, warehouse, odd_dir
):
    calls = []

    def make_hook(phase):
        return lambda table, day: calls.append(
            (phase, table.history.name, day, table.exists())
        )

    day = date(2030, 1, 1)
    report = run_daily_ingestion(
        warehouse,
        odd_dir,
        [day],
        ["dim_customers"],
        [make_hook("before")],
        [make_hook("after")],
    )
    assert calls == [
        ("before", "dim_customers", day, False),
        ("after", "dim_customers", day, True),
    ]
    assert_same_rows(report, [("dim_customers", day, 0, 0, 0, 0, 0)])
    assert spark.table(f"{warehouse.schema}.dim_customers").count() == 0
    with pytest.raises(ValueError, match="loaded up to 2030-01-01"):
        run_daily_ingestion(warehouse, odd_dir, [YEAR_END], ["dim_customers"])


def test_redelivered_snapshot_requires_reapply_and_deletes_can_be_disabled(
    warehouse, tmp_path
):
    def ingest(day, **options):
        report = run_daily_ingestion(
            warehouse, str(tmp_path), [day], ["dim_customers"], **options
        ).first()
        return report.added, report.closed_deleted, report.open_rows

    write_feeds(
        tmp_path,
        {CUSTOMERS: [("1", "", "", NOVEMBER, None), ("2", "", "", DECEMBER, None)]},
    )
    assert ingest(NOVEMBER) == (1, 0, 1)
    assert ingest(DECEMBER, without_deletes=["dim_customers"]) == (1, 0, 2)
    write_feeds(tmp_path, {CUSTOMERS: [("3", "", "", DECEMBER, None)]}, part=1)
    assert ingest(DECEMBER) == (1, 0, 2)
    assert ingest(DECEMBER, reapply=True) == (2, 1, 2)


def test_completeness_check_prevents_deletes_from_truncated_snapshot(
    warehouse, small_dir
):
    dates = ["2024-12-30", "2024-12-31", "2025-01-01"]
    with pytest.raises(ValueError, match="snapshot of 2025-01-01"):
        run_daily_ingestion(
            warehouse,
            small_dir,
            dates,
            ["dim_customers"],
            [make_snapshot_completeness_check(small_dir)],
        )
    assert HistoryTable(warehouse, DIM_CUSTOMERS).calendar().dates[-1] == YEAR_END


def test_daily_load_timestamps_changed_rows_and_preserves_closed_files(
    spark, warehouse, odd_dir
):
    customers_df = CUSTOMERS.read(spark, odd_dir)
    run_time = datetime(2025, 1, 1, tzinfo=timezone.utc)
    HistoryTable(warehouse, DIM_CUSTOMERS).initial_load(
        customers_df.filter(col("record_date") < YEAR_END)
    )
    table = HistoryTable(warehouse, DIM_CUSTOMERS, run_time)
    closed_files = set(table.table.read(["closed"]).inputFiles())
    table.daily_load(customers_df, YEAR_END)
    loaded_df = table.read()
    changed_df = loaded_df.filter(
        "valid_from = '2024-12-31' OR valid_to = '2024-12-30'"
    )
    assert_same_rows(loaded_df.filter(col("updated_at") == lit(run_time)), changed_df)
    assert closed_files < set(loaded_df.inputFiles())

    HistoryTable(warehouse, DIM_CUSTOMERS).daily_load(customers_df, YEAR_END)
    assert_same_rows(
        table.read().filter("cust_id IS NOT NULL"),
        loaded_df.filter("cust_id IS NOT NULL"),
    )
    with pytest.raises(ValueError, match="initial load"):
        table.insert_late_snapshot(customers_df, NOVEMBER)


def test_replay_quarantines_invalid_rows_and_allows_later_snapshots(
    spark, warehouse, odd_dir
):
    table = HistoryTable(warehouse, DIM_ACCOUNTS)
    accounts_df = ACCOUNTS.read(spark, odd_dir)
    earlier_df = accounts_df.filter("record_date IS NULL OR record_date < '2024-12-31'")
    for _ in range(2):
        table.replay(earlier_df)
    assert_same_rows(
        table.set_aside.read().drop("load_name"),
        earlier_df.filter("acct_id IS NULL OR record_date IS NULL"),
    )
    table.apply_snapshot(get_snapshot(accounts_df, ACCOUNTS.key, YEAR_END), YEAR_END)
    assert_matches_sql(
        table.read().drop("updated_at"),
        load_expected_sql("dim_accounts_replay"),
        odd_dir,
    )
    assert (
        main(
            [
                "check-histories",
                "--warehouse",
                warehouse.root,
                "--tables",
                "dim_accounts",
            ]
        )
        == 0
    )


def test_corrected_totals_count_each_transaction_once(spark, warehouse, odd_dir):
    table = HistoryTable(warehouse, FACT_TRANSACTIONS)
    table.delta_load(TRANSACTIONS.read(spark, odd_dir), "all")
    totals_df = MONTHLY_TRANSACTIONS.from_history(
        table.read(), [DECEMBER], corrected=True
    )
    december_sql = "FROM ${latest_transactions} WHERE record_date IS NOT NULL AND last_day(tran_date) = DATE '2024-12-31'"
    expected_count = len(run_sql(expand_subqueries(december_sql), odd_dir).fetchall())
    assert (
        sum(row.total_trans_count for row in totals_df.collect()) == expected_count > 0
    )


def test_monthly_transactions_are_empty_unless_date_is_month_start(spark, odd_dir):
    assert monthly_transactions(spark, odd_dir, date(2024, 12, 2)).count() == 0


def test_mart_view_includes_months_loaded_after_publishing(spark, warehouse, odd_dir):
    def load_month(month):
        for monthly_table in MONTHLY_TABLES:
            monthly_table.load(
                warehouse, monthly_table.from_feed(spark, odd_dir, [month]), [month]
            )
            monthly_table.publish(warehouse)

    load_month(DECEMBER)
    view = publish_mart(warehouse)
    assert_same_rows(
        spark.table(view).select(MONTH_PARTITION_COLUMN).distinct(), [(DECEMBER,)]
    )
    load_month(NOVEMBER)
    expected_sql = expand_subqueries(
        "FROM ${cust_agg_transactions} WHERE snp_dt_mth_prtn >= DATE '2024-11-01'"
    )
    assert_matches_sql(spark.table(view), expected_sql, odd_dir)


def test_monthly_close_stops_on_failure_resumes_and_is_idempotent(
    spark, warehouse, odd_dir
):
    def run_close(**options):
        return run_monthly_close(
            warehouse,
            odd_dir,
            LANDING_LINES.stream(spark, odd_dir),
            "2025-01-06",
            **options,
        )

    with stopped_at("dim_accounts", written=False):
        run_close()
    assert not any(
        monthly_table.table(warehouse).exists() for monthly_table in MONTHLY_TABLES
    )
    assert_matches_sql(run_close(), load_expected_sql("monthly_close_run"), odd_dir)
    assert_matches_sql(
        run_close(reset_bookmark=True), load_expected_sql("monthly_close_run"), odd_dir
    )


@pytest.mark.parametrize(
    "name", ["monthly_close_run", "dim_accounts_replay", "stream_current_transactions"]
)
def test_jobs_support_date_partitioned_feeds(spark, tmp_path, small_dir, name):
    unpartitioned_dir = str(tmp_path / "flat")
    partitioned_dir = str(tmp_path / "by date")
    for feed in (*BRONZE_FEEDS, LANDING_LINES):
        has_record_date = "record_date" in feed.columns
        df = feed.read(spark, small_dir)
        df = (
            df.filter("record_date IS NULL OR record_date >= '2024-12-27'")
            if has_record_date
            else df
        )
        df.write.parquet(feed.location(unpartitioned_dir))
        df.write.parquet(
            feed.location(partitioned_dir),
            partitionBy="record_date" if has_record_date else None,
        )
    assert_matches_sql(
        JOBS[name](spark, partitioned_dir), load_expected_sql(name), unpartitioned_dir
    )


def test_cli_runs_monthly_close_from_json_files(spark, tmp_path, empty_dir):
    # One synthetic customer with one account and one debit.
    record = {
        "cust_id": "C",
        "acct_id": "A",
        "tran_id": "T",
        "is_actv": "Y",
        "retail_acct": "Y",
        "tran_type": "Debit",
    }
    record |= {"amount": 5, "record_date": "2025-03-10", "tran_date": "2025-03-10"}
    for feed in ("customers", "accounts", "cust_acct", "transactions"):
        (tmp_path / "inbox" / feed).mkdir(parents=True)
        (tmp_path / "inbox" / feed / "1.json").write_text(json.dumps(record))
    location_args = [
        "--data",
        empty_dir,
        "--inbox",
        str(tmp_path / "inbox"),
        "--warehouse",
        str(tmp_path / "warehouse"),
    ]
    main(
        [
            "monthly-close",
            *location_args,
            "--schema",
            "bank",
            "--views-schema",
            "marts",
            "--run-date",
            "2025-04-02",
        ]
    )
    expected = [(date(2025, 3, 1), "C", None, None, 1, 1, 5.0, 0, 0.0)]
    assert_same_rows(spark.table("marts.cust_agg_transactions"), expected)


def test_cli_runs_stages_individually(spark, warehouse, odd_dir):
    location_args = ["--warehouse", warehouse.root, "--schema", warehouse.schema]
    main(["initial-load", *location_args, "--data", os.path.relpath(odd_dir)])
    main(
        [
            "monthly-load",
            *location_args,
            "--dates",
            *map(str, month_starts_in_year(2024)),
        ]
    )
    mart_df = spark.table(f"{warehouse.schema}.cust_agg_transactions")
    assert_matches_sql(mart_df, load_expected_sql("cust_agg_transactions"), odd_dir)
    assert all(
        column.description
        for column in spark.catalog.listColumns(f"{warehouse.schema}.dim_accounts")
    )


def test_daily_ingestion_reads_landed_rows(spark, warehouse, small_dir):
    counts = (
        land_json(warehouse, LANDING_LINES.stream(spark, small_dir))
        .filter("feed = 'customers'")
        .first()
    )
    report = run_daily_ingestion(
        warehouse, small_dir, ["2025-01-03"], ["dim_customers"]
    ).first()
    assert 0 < report.added <= counts.rows_written


def test_cli_runs_sql_hook_after_each_load(spark, warehouse, odd_dir):
    log_table = f"{warehouse.schema_of(SILVER)}.load_log"
    spark.sql(f"CREATE TABLE {log_table} (name string, day date) USING parquet")
    location_args = [
        "--data",
        odd_dir,
        "--warehouse",
        warehouse.root,
        "--schema",
        warehouse.schema,
    ]
    hook_sql = f"INSERT INTO {log_table} SELECT :table_name, :business_date"
    main(
        [
            "daily-ingestion",
            *location_args,
            "--dates",
            "2024-12-31",
            "--tables",
            "dim_accounts",
            "--after-sql",
            hook_sql,
        ]
    )
    assert_same_rows(spark.table(log_table), [("dim_accounts", YEAR_END)])


def test_cli_exit_code_reflects_data_test_results(spark, tmp_path, odd_dir, empty_dir):
    command = ["check", "--warehouse", str(tmp_path), "--tests", "not_null", "--data"]
    assert (main([*command, empty_dir]), main([*command, odd_dir])) == (0, 1)


def test_cli_runs_job_by_name_with_parameters(spark, tmp_path, odd_dir, capsys):
    output_path = str(tmp_path / "result")
    main(
        [
            "run",
            "monthly_customers",
            "--data",
            odd_dir,
            "--set",
            "business_date=2024-11-01",
            "--output",
            output_path,
        ]
    )
    expected_sql = expand_subqueries(
        "FROM ${month_end_customers} WHERE snp_dt_mth_prtn = DATE '2024-11-01'"
    )
    assert_matches_sql(spark.read.parquet(output_path), expected_sql, odd_dir)
    with pytest.raises(SystemExit, match="no parameter 'warehouse'"):
        main(
            [
                "run",
                "stg_transactions",
                "--data",
                odd_dir,
                "--set",
                "warehouse=elsewhere",
            ]
        )
    main(["jobs"])
    assert "monthly_customers: Load the customers" in capsys.readouterr().out


def test_monthly_load_task_count_scales_with_history_size(
    spark, warehouse, tmp_path, configure
):
    run_rebuild(warehouse, write_small_bank_feeds(tmp_path))
    configure(LOW_PARALLELISM_SETTINGS)
    assert (
        max_stage_task_count(spark, lambda: load_months(warehouse, [BANK_MONTH])) == 12
    )
    assert (
        MONTHLY_TRANSACTIONS.table(warehouse)
        .read()
        .filter("total_trans_count = 3")
        .count()
        == 400
    )
