"""Tests that history loads sort in tasks of bounded size and write compressed files."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerhouse.plans.history_table import DIM_CUSTOMERS, HistoryTable
from ledgerhouse.sizing import TASK_ROWS, bounded_tasks
from ledgerhouse.sources.feeds import CUSTOMERS
from tests.task_sizes import LOW_PARALLELISM_SETTINGS, write_small_bank_feeds

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def test_initial_load_writes_sorted_compressed_files_of_bounded_size(
    spark, warehouse, tmp_path, configure
):
    configure(LOW_PARALLELISM_SETTINGS)
    history = HistoryTable(warehouse, DIM_CUSTOMERS)
    history.initial_load(CUSTOMERS.read(spark, write_small_bank_feeds(tmp_path)))
    files = [
        pq.ParquetFile(path)
        for path in Path(history.table.path.removeprefix("file:")).rglob("*.parquet")
    ]
    row_counts = [file.metadata.num_rows for file in files]
    assert sum(row_counts) == 1200 and max(row_counts) <= 150
    for file in files:
        ids = file.read()["cust_id"].to_pylist()
        assert (
            ids == sorted(ids)
            and file.metadata.row_group(0).column(0).compression == "ZSTD"
        )


def test_bounded_tasks_keeps_max_partitions_until_outer_exit_and_restores_on_error(
    spark,
):
    session = spark.newSession()
    session.conf.set(MAX_PARTITION_BYTES_KEY, "1g")

    def get_settings():
        return [
            session.conf.get(key, None)
            for key in (
                SHUFFLE_PARTITIONS_KEY,
                MAX_PARTITION_BYTES_KEY,
                ADVISORY_PARTITION_SIZE_KEY,
            )
        ]

    original_settings = get_settings()
    with pytest.raises(RuntimeError, match="stopped"), bounded_tasks(session):
        assert get_settings() == [original_settings[0], "1g", "16m"]
        with bounded_tasks(session, 50 * TASK_ROWS), bounded_tasks(
            session, 20 * TASK_ROWS
        ):
            assert get_settings() == ["50", "1g", "16m"]
        assert get_settings() == ["50", "1g", "16m"]
        raise RuntimeError("stopped")
    assert get_settings() == original_settings
