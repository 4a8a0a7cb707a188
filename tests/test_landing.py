"""Tests for landing JSON files from disk. Records are synthetic, and some are deliberately malformed."""

import gzip
import json
import os
from datetime import date

import pytest

from ledgerhouse.expected_sql import load_expected_sql
from ledgerhouse.sources.feeds import LANDING_LINES, LINKS, TRANSACTIONS
from ledgerhouse.sources.landing import LandingZone, stream_json_files
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.stops import stopped_at


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "in box"


@pytest.fixture
def zone(spark, tmp_path):
    return LandingZone(spark, str(tmp_path / "bronze"))


@pytest.fixture
def land(spark, zone, inbox):
    return lambda **options: zone.land(stream_json_files(spark, str(inbox)), **options)


def write_delivery(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


def link(number):
    return json.dumps(
        {"cust_id": str(number), "acct_id": "A", "record_date": "2025-01-03"}
    )


def test_lines_are_cast_to_schema_or_quarantined(zone, inbox, land):
    file_name = "transactions/day 1+2%.json"
    write_delivery(
        inbox / file_name,
        '{"tran_id":7,"amount":" 1e2 ","tran_date":"2025-01-02","cust_id":"C"}',
        "",
        '{"tran_id":',
    )
    write_delivery(inbox / "loans/1.json", "{}")
    assert_same_rows(land(), [("transactions", 3, 1, 1), ("loans", 1, 0, 0)])
    landed_df = zone.current().tables[TRANSACTIONS].read().drop("feed", "batch_no")
    assert_same_rows(
        landed_df, [(file_name, 1, None, "7", None, None, 100.0, date(2025, 1, 2))]
    )
    assert_same_rows(
        zone.current().set_aside.read().select("line_no", "reason", "json_payload"),
        [
            (2, "not_a_json_object", ""),
            (3, "not_a_json_object", '{"tran_id":'),
            (1, "unknown_feed", "{}"),
        ],
    )


def test_line_numbers_are_preserved_across_file_splits(zone, inbox, land, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 9000,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    line_counts = {"large.json": 1000, "small.json": 3, "packed.json.gz": 500}
    for name, line_count in line_counts.items():
        write_delivery(inbox / "cust_acct" / name, *map(link, range(1, line_count + 1)))
    land()
    expected = [
        (f"cust_acct/{name}", n, str(n))
        for name, line_count in line_counts.items()
        for n in range(1, line_count + 1)
    ]
    assert_same_rows(
        zone.current().tables[LINKS].read().select("file_name", "line_no", "cust_id"),
        expected,
    )


def test_bookmark_loads_new_files_regardless_of_mtime_and_reset_reloads_all(
    inbox, land
):
    write_delivery(inbox / "cust_acct/1.json", link(1), link(1))
    assert_same_rows(land(), [("cust_acct", 2, 2, 2)])
    write_delivery(inbox / "cust_acct/2.json", link(2), "END")
    os.utime(inbox / "cust_acct/2.json", (1e9, 1e9))
    assert_same_rows(land(), [("cust_acct", 2, 1, 3)])
    assert_same_rows(land(), [("cust_acct", 0, 0, 3)])
    assert_same_rows(land(reset_bookmark=True), [("cust_acct", 4, 3, 3)])


@pytest.mark.parametrize(
    ("table", "written"), [("cust_acct", False), ("set_aside", True)]
)
def test_resumed_run_lands_each_line_exactly_once(zone, inbox, land, table, written):
    write_delivery(inbox / "cust_acct/1.json", link(1), "END")
    write_delivery(inbox / "transactions/1.json", "{}")
    with stopped_at(table, written):
        land()
    write_delivery(inbox / "cust_acct/2.json", link(2))
    land()
    expected_files = [
        ("cust_acct/1.json",),
        ("cust_acct/2.json",),
        ("transactions/1.json",),
    ]
    assert_same_rows(zone.current().rows().select("file_name"), expected_files)
    assert zone.current().set_aside.read().count() == 1


def test_interrupted_reset_keeps_existing_rows_readable(zone, inbox, land):
    write_delivery(inbox / "cust_acct/1.json", link(1))
    land()
    write_delivery(inbox / "cust_acct/1.json", link(2))
    with stopped_at("cust_acct", written=False):
        land(reset_bookmark=True)
    assert (zone.current().rows().first().cust_id, zone.retired_folders()) == ("1", [])
    land()
    assert (zone.current().rows().first().cust_id, len(zone.retired_folders())) == (
        "2",
        1,
    )


def test_landed_edge_case_lines_match_expected_sql(spark, zone, odd_dir):
    zone.land(LANDING_LINES.stream(spark, odd_dir))
    assert_matches_sql(zone.current().rows(), load_expected_sql("landed_rows"), odd_dir)
