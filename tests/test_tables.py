"""Tests for stored tables, key-based merges and the catalog."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from ledgerhouse.operators.merge import append_new_rows, delete_insert
from ledgerhouse.plans.warehouse import GOLD, SILVER, Warehouse
from ledgerhouse.session import create_literal_df
from ledgerhouse.sources.catalog import get_bronze_sources, register_external
from ledgerhouse.sources.feeds import CUSTOMERS
from ledgerhouse.sources.files import Location
from ledgerhouse.sources.table import StoredTable
from tests.comparison import assert_same_rows


@pytest.fixture
def frame(spark):
    return lambda *rows: create_literal_df(
        spark, rows, "part int, a string, b string, n bigint"
    )


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"), "part")


def test_failed_write_leaves_table_unchanged_and_no_orphan_files(
    spark, tmp_path, table, frame
):
    table.overwrite(frame((1, "a", "b", 1)))
    paths_before = set(tmp_path.rglob("*"))
    bad_df = spark.range(9).selectExpr(
        "1 AS part", "'a' AS a", "'b' AS b", "if(id = 8, raise_error('lost'), id) AS n"
    )
    with pytest.raises(Exception, match="lost"):
        table.overwrite(bad_df.coalesce(1))
    assert_same_rows(table.read(), [(1, "a", "b", 1)])
    assert set(tmp_path.rglob("*")) == paths_before


def test_uncommitted_files_are_ignored_and_reported(table, frame):
    table.overwrite(frame((1, "a", "b", 1)))
    frame((1, "half", "written", 2)).write.partitionBy("part").parquet(
        f"{table.path}/write_id=killed"
    )
    assert_same_rows(table.read(), [(1, "a", "b", 1)])
    assert table.retired_folders() == [f"{table.path}/write_id=killed"]


def test_overwriting_table_from_itself_does_not_affect_existing_readers(table, frame):
    table.overwrite(frame((1, "a", "b", 1), (None, "c", "d", 2)))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.withColumn("n", col("n") * 10))
    assert_same_rows(snapshot_df.select("part", "n"), [(1, 1), (None, 2)])
    assert_same_rows(table.read().select("part", "n"), [(1, 10), (None, 20)])


def test_warehouse_lists_only_folders_retired_by_its_tables(spark, warehouse, frame):
    table = warehouse.table(GOLD, "things", "part")
    table.overwrite(frame((1, "a", "b", 1), (2, "c", "d", 2)))
    replaced_folders = {
        file.rsplit("/", 1)[0].replace("///", "/")
        for file in table.read([2]).inputFiles()
    }
    table.replace([2], frame((2, "e", "f", 3)))
    warehouse.table(SILVER, "log").append(frame((1, "a", "b", 1)))
    spark.range(1).write.parquet(warehouse.folder(GOLD, "not_ours"))
    assert set(warehouse.retired_folders()) == replaced_folders


def test_append_resolves_columns_by_name_and_rejects_schema_mismatch(table, frame):
    table.append(frame((1, "a", "b", 1)))
    table.append(frame((1, "c", "d", 2)).select("n", "b", "a", "part"))
    with pytest.raises(ValueError, match="columns"):
        table.append(frame((1, "e", "f", 3)).withColumn("n", lit("three")))
    assert_same_rows(table.read(), [(1, "a", "b", 1), (1, "c", "d", 2)])


def test_control_file_is_never_overwritten(spark, tmp_path):
    folder = Location(spark, str(tmp_path))
    folder.create_file("version.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_file("version.json", "second")
    assert (folder / "version.json").read_text() == "first"


@pytest.mark.parametrize("partition_by", ["part", None])
def test_compaction_preserves_rows_and_progress(spark, tmp_path, frame, partition_by):
    rows = [(1, "a", "b", batch_id) for batch_id in range(6)]
    for row in rows:
        StoredTable(spark, str(tmp_path), partition_by).append(
            frame(row), {"batch": row[3]}
        )
    table = StoredTable(spark, str(tmp_path), partition_by)
    table.compact()
    assert_same_rows(table.read(), rows)
    assert (len(table.read().inputFiles()), table.progress()) == (1, {"batch": 5})


def test_catalog_reflects_each_published_version(spark, warehouse, table, frame):
    for rows in ([(1, "a", "b", 1), (None, "c", "d", 2)], [(2, "e", "f", 3)], []):
        table.overwrite(frame(*rows))
        assert_same_rows(
            spark.table(table.publish(warehouse.schema_of(GOLD), "things")), rows
        )
    table.overwrite(frame((1, "a", "b", 1)).withColumn("added", lit(True)))
    assert_same_rows(
        spark.table(table.publish(warehouse.schema_of(GOLD), "things")),
        [(1, "a", "b", 1, True)],
    )


def test_delete_insert_matches_composite_keys_within_partition(table, frame):
    other_partition_row = (1, "a", "x", 1)
    partial_match_row = (2, "a", "y", 1)
    null_key_row = (2, None, "x", 1)
    delete_insert(
        table,
        frame(other_partition_row, partial_match_row, null_key_row, (2, "a", "x", 1)),
        ["a", "b"],
        [1, 2],
    )
    other_partition_files = table.read([1]).inputFiles()
    new_rows = [(2, "a", "x", 2), (2, "b", "y", 2), (2, None, "x", 2)]
    delete_insert(table, frame(*new_rows), ["a", "b"], [2])
    assert_same_rows(
        table.read(), [other_partition_row, partial_match_row, null_key_row, *new_rows]
    )
    assert table.read([1]).inputFiles() == other_partition_files


def test_append_new_rows_uses_null_safe_equality(table, frame):
    table.overwrite(frame((1, None, "x", 4), (1, "a", "x", None)))
    append_new_rows(
        table,
        frame((1, None, "x", 4), (None, None, None, None), (None, None, None, None)),
    )
    assert_same_rows(
        table.read(), [(1, None, "x", 4), (1, "a", "x", None), (None, None, None, None)]
    )


def test_feed_columns_resolve_against_declared_schema_by_name(spark, tmp_path):
    folder = Path(CUSTOMERS.location(str(tmp_path)))
    folder.mkdir()
    pq.write_table(pa.table({"cust_id": ["1"]}), folder / "old.parquet")
    pq.write_table(
        pa.table({"extra": [0], "cust_no": ["02"], "cust_id": ["2"]}),
        folder / "new.parquet",
    )
    assert_same_rows(
        CUSTOMERS.read(spark, str(tmp_path)),
        [("1", *[None] * 4), ("2", "02", *[None] * 3)],
    )


def test_registers_one_source_or_all_sources_with_a_location(spark, warehouse, odd_dir):
    schema = warehouse.schema_of(SILVER)
    sources = get_bronze_sources(odd_dir)
    paths_before = set(Path(odd_dir).rglob("*"))
    assert list(register_external(spark, sources, schema, only="accounts")) == [
        "accounts"
    ]
    assert register_external(spark, sources, schema, only="transactions_json") == {}
    assert sorted(register_external(spark, sources, schema)) == [
        "accounts",
        "cust_acct",
        "customers",
        "transactions",
    ]
    assert set(Path(odd_dir).rglob("*")) == paths_before
    with pytest.raises(ValueError, match="no source"):
        register_external(spark, sources, schema, only="acounts")


def test_registration_never_drops_managed_table(spark, warehouse, odd_dir):
    schema = warehouse.schema_of(SILVER)
    spark.range(3).write.saveAsTable(f"{schema}.accounts")
    with pytest.raises(ValueError, match="not an external table"):
        register_external(spark, get_bronze_sources(odd_dir), schema, only="accounts")
    assert spark.table(f"{schema}.accounts").count() == 3


def test_layer_schema_is_trimmed_or_falls_back_to_default(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), layer_schemas={GOLD: " monthly "})
    assert (warehouse.schema_of(GOLD), warehouse.schema_of(SILVER)) == (
        "monthly",
        "default",
    )
