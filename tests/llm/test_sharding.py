"""Tests for shard assignment, validated against the dynamic programming optimum."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, octet_length, spark_partition_id

from ledgerhouse.llm import sharding
from ledgerhouse.llm.running_totals import range_partition_and_sort
from ledgerhouse.llm.sharding import assign_shards, write_shards
from ledgerhouse.session import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_added_columns,
    make_edge_case_documents,
)

SCHEMA = "id int, key int, bytes bigint"


def optimal_max_shard_size(sizes: list[int], n_shards: int) -> int:
    offsets = np.array([0, *accumulate(sizes)])
    best = offsets
    for _ in range(n_shards - 1):
        best = np.array(
            [
                np.maximum(best[: i + 1], end - offsets[: i + 1]).min()
                for i, end in enumerate(offsets)
            ]
        )
    return best[-1]


@pytest.mark.parametrize(
    ("keys", "hot_rows", "shards"), [(400, 0, 7), (300, 400, 16), (3, 0, 5)]
)
def test_shards_are_optimal_contiguous_and_do_not_split_groups(
    spark, configure, monkeypatch, keys, hot_rows, shards
):
    monkeypatch.setattr(sharding, "_SUMMARIES_PER_FETCH", 256)
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": 3,
        }
    )
    rng = random.Random(keys)
    row_keys = [rng.randrange(keys) for _ in range(800)] + [100] * hot_rows
    rows = [
        (row_id, key, int(rng.paretovariate(1.5) * 50))
        for row_id, key in enumerate(row_keys)
    ]
    actual = assign_shards(
        create_literal_df(spark, rows, SCHEMA), shards, "bytes", ["key"], ["id"]
    ).collect()

    actual.sort(key=lambda row: (row.key, row.id))
    assert sorted(row[:3] for row in actual) == rows
    row_counts = Counter(row.shard for row in actual)
    assert [row[3:] for row in actual] == [
        (shard, slot) for shard in range(shards) for slot in range(row_counts[shard])
    ]
    assert len(row_counts) == min(shards, keys)
    assert len({(row.key, row.shard) for row in actual}) == len(set(row_keys))
    group_sizes, shard_sizes = Counter(), Counter()
    for row in actual:
        group_sizes[row.key] += row.bytes
        shard_sizes[row.shard] += row.bytes
    assert max(shard_sizes.values()) == optimal_max_shard_size(
        list(group_sizes.values()), shards
    )


def test_edge_case_rows_are_sharded_and_written_in_slot_order(spark, tmp_path):
    docs_df = make_edge_case_documents(spark).withColumn("bytes", octet_length("text"))
    sharded_df = assign_shards(docs_df, 3, "bytes", ["text"], ["doc_id"]).drop("bytes")
    assert collect_added_columns(sharded_df, "shard", "slot")[None][0] == 0
    write_shards(sharded_df, str(tmp_path / "shards"))
    shard_slots = [
        pq.read_table(tmp_path / f"shards/shard={shard}")["slot"].to_pylist()
        for shard in range(3)
    ]
    assert all(slots == list(range(len(slots))) for slots in shard_slots) and sum(
        map(len, shard_slots)
    ) == len(EDGE_CASE_ROWS)


def test_empty_input_produces_no_shards(spark):
    assert (
        assign_shards(
            create_literal_df(spark, [], SCHEMA), 4, "bytes", ["key"]
        ).collect()
        == []
    )


def test_rows_with_identical_sort_keys_are_spread_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(0, 8000, 1, 8).select((col("id") * 0).alias("key"))
    partition_sizes = dict(
        range_partition_and_sort(skewed_df, ["key"])
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert max(partition_sizes.values()) <= 2000
