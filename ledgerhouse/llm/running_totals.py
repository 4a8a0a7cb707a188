"""Global row numbers and running totals without a single-partition window."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, spark_partition_id, struct

from ledgerhouse.llm.columns import prepare_session, unique_column_name
from ledgerhouse.llm.words import lengths_to_offsets
from ledgerhouse.session import create_literal_df, written_out


def range_partition_and_sort(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Sort across and within partitions, nulls first. Rows with equal sort keys may land in different partitions."""
    source_partition_col = unique_column_name(df, "_origin")
    df = df.withColumn(source_partition_col, spark_partition_id())
    return (
        df.repartitionByRange(*order_cols, source_partition_col)
        .sortWithinPartitions(*order_cols, source_partition_col)
        .drop(source_partition_col)
    )


def with_running_total(
    df: DataFrame, order_cols: Sequence[str], size_col: str, output_col: str
) -> DataFrame:
    """Add the struct `output_col` with `position` (count of preceding rows) and `start` (sum of their `size_col`).

    Running totals are computed within each range partition, then offset by the totals of the preceding partitions.
    Only one row of totals per shuffle partition is collected.
    """
    spark = df.sparkSession
    prepare_session(spark)
    partition_col, local_col, offset_col = (
        unique_column_name(df, name) for name in ("_part", "_local", "_base")
    )
    running_total_udf = arrow_udf(
        _compute_running_totals, "position bigint, start bigint"
    ).asNondeterministic()
    totals_df = written_out(
        range_partition_and_sort(df, order_cols).withColumns(
            {
                partition_col: spark_partition_id(),
                local_col: running_total_udf(size_col),
            }
        )
    )

    offsets, position, start = [], 0, 0
    for partition_id, count, total in sorted(
        totals_df.groupBy(partition_col).agg(F.count("*"), F.sum(size_col)).collect()
    ):
        offsets.append((partition_id, {"position": position, "start": start}))
        position = position + count
        start = start + (total or 0)
    offsets = create_literal_df(
        spark,
        offsets,
        f"{partition_col} int, {offset_col} struct<position: bigint, start: bigint>",
    )
    fields = [
        (col(local_col)[field] + col(offset_col)[field]).alias(field)
        for field in ("position", "start")
    ]
    return (
        totals_df.join(broadcast(offsets), partition_col)
        .withColumn(output_col, struct(*fields))
        .drop(partition_col, local_col, offset_col)
    )


def _compute_running_totals(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    position, start = 0, 0
    for sizes in batches:
        offsets = start + lengths_to_offsets(sizes.fill_null(0).to_numpy())
        yield pa.StructArray.from_arrays(
            [position + np.arange(len(sizes)), offsets[:-1]], ["position", "start"]
        )
        position = position + len(sizes)
        start = offsets[-1]
