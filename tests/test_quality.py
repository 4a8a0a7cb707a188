"""Tests for data quality checks and their pass/fail results on hand-built tables."""

import logging
import random
from collections import Counter
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerhouse.plans.rebuild import run_rebuild
from ledgerhouse.plans.warehouse import AUDITS
from ledgerhouse.quality.columns import not_null, unique
from ledgerhouse.quality.histories import valid_history
from ledgerhouse.quality.keys import run_key_tests
from ledgerhouse.quality.schemas import files_conform
from ledgerhouse.session import create_literal_df
from ledgerhouse.sources.feeds import LINKS
from tests.comparison import assert_same_rows
from tests.task_sizes import (
    LOW_PARALLELISM_SETTINGS,
    write_small_bank_feeds,
    max_stage_task_count,
)


def test_checks_report_a_result_per_subject_on_any_table(spark, warehouse, caplog):
    caplog.set_level(logging.INFO, "ledgerhouse")
    df = create_literal_df(
        spark, [(1, "a"), (None, "a"), (None, "b")], "id int, label string"
    )
    assert unique(df, "things.id", "id").report(warehouse).passed
    assert not unique(df, "things.label", "label").report(warehouse).passed
    assert not_null(df, "things").report(warehouse).verdicts == {
        "things.id": False,
        "things.label": True,
    }
    assert not_null(df.filter("id = 1"), "things").report(warehouse).passed
    assert {"PASS unique things.id", "FAIL not_null things.id: 1 findings"} <= set(
        caplog.messages
    )
    audit_df = (
        warehouse.table(AUDITS, "not_null_verdicts")
        .read()
        .filter("subject = 'things.id'")
    )
    assert_same_rows(audit_df.select("passed", "findings"), [(False, 1), (True, 0)])


def test_overlap_detection_matches_pairwise_comparison(spark):
    rng = random.Random(1)
    versions = [
        (
            rng.choice([*range(80), None]),
            start,
            start + timedelta(days=rng.choice([-1, 0, 1, 2, 12])),
        )
        for start in (date(2024, 1, rng.randint(1, 30)) for _ in range(400))
    ]
    expected = Counter(
        key
        for key, start, end in versions
        if sum(
            key == other[0] and max(start, other[1]) <= min(end, other[2])
            for other in versions
        )
        > 1
    )
    history_df = create_literal_df(
        spark, versions, "k int, valid_from date, valid_to date"
    )
    findings_df = valid_history(history_df, "things", ["k"]).findings
    assert_same_rows(
        findings_df.filter("overlapping_versions > 0").select(
            "k", "overlapping_versions"
        ),
        expected.items(),
    )


def test_each_delivered_file_is_validated_against_declared_schema(
    spark, warehouse, tmp_path
):
    day = date(2024, 1, 2)
    valid_columns = {"cust_id": ["C"], "acct_id": ["A"], "record_date": [day]}
    drifted_columns = {"cust_id": [1, 2], "acct_id": ["A", "B"], "x": [0.5, 1]}
    files = {
        "2024-01-01/a": valid_columns,
        "2024-01-02/a": valid_columns,
        "2024-01-02/b": drifted_columns,
    }
    for name, columns in files.items():
        path = tmp_path / "my files" / f"delivery={name}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), path)
    report = files_conform(spark, str(tmp_path / "my files"), LINKS.schema).report(
        warehouse
    )
    assert report.verdicts == {"2024-01-01": True, "2024-01-02": False}
    expected = [
        (day, "cust_id", "wrong_type", "string", "bigint", 2),
        (day, "record_date", "missing", "date", None, 2),
        (day, "x", "undeclared", None, "double", 2),
    ]
    assert_same_rows(report.findings, expected)


def test_key_checks_scale_task_count_with_table_size(
    spark, warehouse, tmp_path, configure
):
    run_rebuild(
        warehouse, write_small_bank_feeds(tmp_path), tables=["fact_transactions"]
    )
    configure(LOW_PARALLELISM_SETTINGS)
    assert (
        max_stage_task_count(
            spark, lambda: run_key_tests(warehouse, ["fact_transactions"])
        )
        == 12
    )
