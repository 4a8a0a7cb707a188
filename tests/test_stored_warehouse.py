"""Tests for consecutive runs on one warehouse: rebuilds, repairs, reports, key checks and erasures."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerhouse.cli import main
from ledgerhouse.expected_sql import load_expected_sql
from ledgerhouse.functions.dates import month_starts_in_year
from ledgerhouse.jobs import JOBS
from ledgerhouse.plans.bronze import copy_deliveries, land_json
from ledgerhouse.plans.daily_ingestion import CLOSING_DAYS, run_daily_ingestion
from ledgerhouse.plans.erasure import find_folders_to_purge, run_erasure
from ledgerhouse.plans.history_table import DIM_CUSTOMERS, HISTORIES, HistoryTable
from ledgerhouse.plans.monthly import MONTHLY_CUSTOMERS
from ledgerhouse.plans.monthly_close import build_warehouse
from ledgerhouse.plans.rebuild import run_rebuild
from ledgerhouse.plans.warehouse import BRONZE, SILVER, Warehouse
from ledgerhouse.session import create_literal_df
from ledgerhouse.sources.feeds import (
    BRONZE_FEEDS,
    CUSTOMER_CORRECTIONS,
    CUSTOMERS,
    LANDING_LINES,
)
from ledgerhouse.sources.table import StoredTable
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.odd_feeds import write_feeds
from tests.stops import stopped_at
from tests.task_sizes import (
    BANK_MONTH,
    LOW_PARALLELISM_SETTINGS,
    write_small_bank_feeds,
    max_stage_task_count,
)
from tests.test_merges import count_rows_per_file

DECEMBER = date(2024, 12, 1)
YEAR_END = date(2024, 12, 31)


def write_monthly_name_change_feeds(
    output_dir: Path, months: range, part: int = 0
) -> str:
    """Write feeds with one synthetic customer whose name changes in each monthly snapshot."""
    rows = [
        ("C", "1", f"name {month}", date(2024, month, 15), None) for month in months
    ]
    return write_feeds(
        output_dir, {feed: [] for feed in BRONZE_FEEDS} | {CUSTOMERS: rows}, part
    )


def test_late_date_after_rebuild_is_rejected_and_suggested_repair_works(
    warehouse, tmp_path
):
    data_dir = write_monthly_name_change_feeds(tmp_path, range(1, 4, 2))
    table = HistoryTable(warehouse, DIM_CUSTOMERS)
    run_daily_ingestion(
        warehouse, data_dir, ["2024-01-15", "2024-03-15"], ["dim_customers"]
    )
    run_rebuild(warehouse, data_dir, tables=["dim_customers"])
    write_monthly_name_change_feeds(tmp_path, range(2, 5, 2), part=1)
    with pytest.raises(
        ValueError, match="loaded up to 2024-03-15.*repeat the initial load"
    ):
        run_daily_ingestion(warehouse, data_dir, ["2024-02-15"], ["dim_customers"])
    run_daily_ingestion(
        warehouse, data_dir, ["2024-03-15", "2024-04-15"], ["dim_customers"]
    )
    assert_same_rows(
        table.read().filter("valid_to = '9999-12-31'").select("cust_name"),
        [("name 4",)],
    )
    run_rebuild(warehouse, data_dir, tables=["dim_customers"])
    end_dates = [date(2024, 2, 14), date(2024, 3, 14), date(2024, 4, 14), date.max]
    assert_same_rows(
        table.read().select(F.month("valid_from"), "valid_to"), enumerate(end_dates, 1)
    )


def test_in_order_daily_load_reads_only_open_segment(
    spark, warehouse, tmp_path, monkeypatch
):
    customers_df = CUSTOMERS.read(
        spark, write_monthly_name_change_feeds(tmp_path, range(1, 5))
    )
    table = HistoryTable(warehouse, DIM_CUSTOMERS)
    read = StoredTable.read
    files_read = []
    table.initial_load(customers_df.filter("month(record_date) < 4"))
    monkeypatch.setattr(
        StoredTable,
        "read",
        lambda *args: files_read.extend(read(*args).inputFiles()) or read(*args),
    )
    table.daily_load(customers_df, date(2024, 4, 15))
    assert files_read and all("segment=open" in file for file in files_read)


def test_late_snapshot_does_not_rewrite_earlier_months(spark, warehouse, tmp_path):
    data_dir = write_monthly_name_change_feeds(tmp_path, range(1, 9))
    table = HistoryTable(warehouse, DIM_CUSTOMERS)
    table.replay(CUSTOMERS.read(spark, data_dir).filter("month(record_date) != 5"))
    early_files = set(
        table.table.read(
            [f"closed-2024-0{month}-01" for month in (2, 3, 4)]
        ).inputFiles()
    )
    cli_args = ["--data", data_dir, "--warehouse", warehouse.root]
    main(
        [
            "late-snapshot",
            *cli_args,
            "--dates",
            "2024-05-15",
            "--tables",
            "dim_customers",
        ]
    )
    assert len(early_files) == 3 and early_files < set(table.read().inputFiles())
    versions_df = table.read().select(
        F.month("valid_from"), F.month("valid_to"), "delete_flag"
    )
    assert_same_rows(
        versions_df, [*[(month, month + 1, 0) for month in range(1, 8)], (8, 12, 0)]
    )


def test_corrections_are_restartable_idempotent_and_order_independent(
    spark, warehouse, odd_dir
):
    table = HistoryTable(warehouse, DIM_CUSTOMERS.comparing_values())
    customers_df, corrections_df = (
        feed.read(spark, odd_dir) for feed in (CUSTOMERS, CUSTOMER_CORRECTIONS)
    )
    corrections_df = corrections_df.filter(col("record_date") <= YEAR_END)
    table.replay(customers_df.filter(col("record_date") <= YEAR_END))
    original_df = table.read()
    with stopped_at("dim_customers", written=False):
        table.apply_corrections(corrections_df)
    assert_same_rows(table.read(), original_df)
    for predicate in ("record_date > '2024-10-01'", "true", "resend_no = 1"):
        table.apply_corrections(corrections_df.filter(predicate))
    corrected_df = table.read().drop("record_date", "row_hash", "updated_at")
    assert_matches_sql(
        corrected_df, load_expected_sql("dim_customers_corrected_snapshot"), odd_dir
    )
    table.daily_load(customers_df, date(2025, 1, 1))
    assert table.calendar().dates[-1] == date(2025, 1, 1)


def test_run_deletes_only_its_own_superseded_files(warehouse, odd_dir):
    table = HistoryTable(warehouse, DIM_CUSTOMERS)
    run_daily_ingestion(warehouse, odd_dir, CLOSING_DAYS, ["dim_customers"])
    first_run_counts = count_rows_per_file(warehouse)
    assert (
        warehouse.retired_folders() == []
        and first_run_counts.total() == table.read().count()
    )
    run_daily_ingestion(
        warehouse, odd_dir, ["2025-01-01", "2025-01-02"], ["dim_customers"]
    )
    assert (
        len(warehouse.retired_folders()) == 1
        and count_rows_per_file(warehouse) > first_run_counts
    )


def test_bronze_includes_landed_rows_and_hooks_run_around_each_rebuild(
    spark, tmp_path, odd_dir
):
    schemas = {
        BRONZE: "spark_catalog.rebuilt_bronze",
        SILVER: "spark_catalog.rebuilt_silver",
    }
    warehouse = Warehouse(spark, str(tmp_path), layer_schemas=schemas)
    counts = {}

    def pre_hook(table, day):
        counts[table.history.name] = [
            table.exists(),
            spark.table(f"rebuilt_bronze.{table.history.feed.name}").count(),
        ]

    def post_hook(table, day):
        counts[table.history.name].append(
            spark.table(f"rebuilt_silver.{table.history.name}").count()
        )

    paths = {feed.name: feed.location(odd_dir) for feed in BRONZE_FEEDS}
    run_rebuild(
        warehouse,
        paths,
        LANDING_LINES.stream(spark, odd_dir),
        before_load=[pre_hook],
        after_load=[post_hook],
    )
    for name, history in HISTORIES.items():
        existed, bronze_count, history_count = counts[name]
        assert (
            not existed
            and bronze_count
            == history_count
            > history.feed.read(spark, odd_dir).count()
        )


def test_invalid_landed_row_appears_in_bronze_and_fails_data_tests(
    spark, warehouse, empty_dir, tmp_path
):
    (tmp_path / "cust_acct").mkdir()
    (tmp_path / "cust_acct" / "1.json").write_text(
        json.dumps({"cust_id": "C", "record_date": "2025-01-03"})
    )
    cli_args = ["--warehouse", warehouse.root, "--schema", warehouse.schema]
    main(["register", *cli_args, "--data", empty_dir])
    main(["land", *cli_args, "--inbox", str(tmp_path)])
    assert_same_rows(
        spark.table(f"{warehouse.schema}.cust_acct"), [(date(2025, 1, 3), None, "C")]
    )
    assert main(["check", *cli_args, "--data", empty_dir, "--tests", "not_null"]) == 1


def test_published_table_reflects_loads_from_another_process(spark, warehouse, odd_dir):
    for month in (date(2024, 11, 1), DECEMBER):
        reopened_warehouse = Warehouse(spark, warehouse.root, warehouse.schema)
        MONTHLY_CUSTOMERS.load(
            reopened_warehouse,
            MONTHLY_CUSTOMERS.from_feed(spark, odd_dir, [month]),
            [month],
        )
        if month != DECEMBER:
            view = MONTHLY_CUSTOMERS.publish(reopened_warehouse)
    assert spark.table(view).select("snp_dt_mth_prtn").distinct().count() == 2


def test_reports_and_key_checks_require_only_stored_warehouse(
    spark, warehouse, odd_dir, tmp_path
):
    build_warehouse(warehouse, odd_dir, month_starts_in_year(2024))
    trend_df = JOBS["customer_debit_trend"](
        spark, str(tmp_path / "no feeds"), warehouse=warehouse
    )
    assert_matches_sql(trend_df, load_expected_sql("customer_debit_trend"), odd_dir)
    cli_args = [
        "--warehouse",
        warehouse.root,
        "--schema",
        f"{warehouse.schema}_reporting",
    ]
    main(["reports", *cli_args, "--reports", "mart_reconciliation"])
    report_df = spark.table(f"{warehouse.schema}_reporting.mart_reconciliation")
    assert_matches_sql(report_df, load_expected_sql("mart_reconciliation"), odd_dir)
    assert main(["check-keys", *cli_args, "--tables", "cust_agg_transactions"]) == 0
    assert main(["check-keys", *cli_args, "--tables", "dim_accounts"]) == 1


def test_interrupted_erasure_resumes_and_removes_customers_from_all_files(
    spark, warehouse, odd_dir
):
    def find_customer_files(cust_id: str) -> set[Path]:
        tables = {
            file: pq.ParquetFile(file).read().to_pydict()
            for file in count_rows_per_file(warehouse)
        }
        return {
            file
            for file, table in tables.items()
            if cust_id in table.get("cust_id", [])
        }

    requests_df = create_literal_df(
        spark, [("C1",), ("C1",), (None,)], "cust_id string"
    )
    history = DIM_CUSTOMERS
    with warehouse.run():
        copy_deliveries(warehouse, odd_dir)
        land_json(warehouse, LANDING_LINES.stream(spark, odd_dir))
        build_warehouse(warehouse, odd_dir, [DECEMBER])
        expected = (
            HistoryTable(warehouse, history)
            .read()
            .drop("updated_at")
            .filter("NOT cust_id <=> 'C1'")
            .collect()
        )
        with stopped_at("dim_customers", written=False):
            run_erasure(warehouse, requests_df)
        assert (
            run_erasure(warehouse, requests_df)
            .filter("rows_erased > 0")
            .first()
            .table_name
            == "dim_customers"
        )
        run_rebuild(warehouse, odd_dir, tables=[history.name])
    assert not find_customer_files("C1") and find_folders_to_purge(warehouse) == []
    assert_same_rows(
        HistoryTable(warehouse, history).read().drop("updated_at"), expected
    )

    run_erasure(warehouse, create_literal_df(spark, [("C2",)], "cust_id string"))
    purge_folders = [
        folder.removeprefix("file:") for folder in find_folders_to_purge(warehouse)
    ]
    assert purge_folders and all(
        any(map(file.is_relative_to, purge_folders))
        for file in find_customer_files("C2")
    )


def test_erasure_task_count_scales_with_mart_size(
    spark, warehouse, tmp_path, configure
):
    build_warehouse(warehouse, write_small_bank_feeds(tmp_path), [BANK_MONTH])
    configure(LOW_PARALLELISM_SETTINGS)
    requests_df = create_literal_df(spark, [("7",)], "cust_id string")
    assert (
        max_stage_task_count(spark, lambda: run_erasure(warehouse, requests_df)) >= 16
    )
    assert MONTHLY_CUSTOMERS.table(warehouse).read().count() == 399
