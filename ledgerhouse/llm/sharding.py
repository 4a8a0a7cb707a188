"""Split an ordered table into contiguous shards, minimizing the largest shard while keeping groups intact.

Spark computes the cumulative offset of each group. A binary search then finds the smallest capacity at which
filling the shards greedily, in order, covers the whole table. Each feasibility check needs only the group boundaries
next to its cut points, so boundaries are fetched lazily and the driver holds only small summaries.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    shiftright,
    struct,
    when,
)

from ledgerhouse.llm.columns import unique_column_name, with_struct_fields
from ledgerhouse.llm.running_totals import with_running_total
from ledgerhouse.session import written_out

# Approximate number of bucket summaries per fetch, with a minimum of four per cut point.
_SUMMARIES_PER_FETCH = 2**14


def assign_shards(
    rows: DataFrame,
    num_shards: int,
    size: str,
    group_cols: Sequence[str],
    order_in_group: Sequence[str] = (),
) -> DataFrame:
    """Add the zero-based columns `shard` and `slot`, the row's consecutive index within its shard.

    Rows are ordered by `group_cols`, then `order_in_group`; group by a hash to randomize the order. Each shard is a
    contiguous range of that order, rows with the same group key share a shard, and the maximum per-shard sum of
    `size` is minimized. If a skewed group leaves shards unused, the largest shards are split in half. Trailing
    shards are empty only when there are fewer groups than shards.

    Nulls are treated as regular values and sort first. A size that is null or below 1 counts as 1. Tied and duplicate
    rows get consecutive slots. Empty input returns no rows. Existing `shard` and `slot` columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    weight_col = unique_column_name(rows, "_weight")
    offset_col = unique_column_name(rows, "_place")
    rows = rows.withColumn(weight_col, greatest(col(size).cast("bigint"), lit(1)))
    rows = with_running_total(
        rows, [*group_cols, *order_in_group], weight_col, offset_col
    )
    start = col(offset_col)["start"]
    position = col(offset_col)["position"]

    group_start = struct(F.min(start).alias("start"), F.min(position).alias("position"))
    groups_df = written_out(
        rows.groupBy(*group_cols)
        .agg(group_start.alias(offset_col))
        .select(f"{offset_col}.*")
    )
    boundaries = GroupBoundaries(
        groups_df, rows.agg(F.sum(weight_col)).first()[0] or 0, num_shards
    )
    cuts = _split_largest_shards(
        boundaries,
        _find_exact_cuts(
            boundaries, _find_min_capacity(boundaries, num_shards), num_shards
        ),
        num_shards,
    )
    shard_starts = np.sort(
        [row.position for row in groups_df.filter(col("start").isin(cuts)).collect()]
    )

    def get_shard_and_slot(positions: pa.Array) -> pa.Array:
        positions = positions.to_numpy()
        shard = (np.searchsorted(shard_starts, positions, "right") - 1).astype(np.int32)
        return pa.StructArray.from_arrays(
            [shard, positions - shard_starts[shard]], ["shard", "slot"]
        )

    assignment = arrow_udf(get_shard_and_slot, "shard int, slot bigint")(position)
    return with_struct_fields(rows, assignment).drop(weight_col, offset_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` as Parquet, partitioned by shard and sorted by slot. `path` must not exist."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


class GroupBoundaries:
    """Lazily fetched offsets of the boundaries between groups.

    Offsets with the same high bits form a bucket. Until a bucket is expanded, only its first and last boundaries
    are known.
    """

    def __init__(self, groups_df: DataFrame, total: int, num_shards: int):
        self.total = total
        self._groups = groups_df
        self._bits_per_fetch = max(
            2, (_SUMMARIES_PER_FETCH // num_shards).bit_length() - 1
        )
        self._known = sorted({0, total})
        self._unopened = {0: total.bit_length()} if total else {}

    def at_most(self, offset: int) -> int:
        """Return the largest known boundary at or before `offset`."""
        return self._known[bisect_right(self._known, offset) - 1]

    def at_least(self, offset: int) -> int:
        """Return the smallest known boundary at or after `offset`."""
        return self._known[bisect_left(self._known, offset)]

    def unsure(self, offset: int) -> bool:
        """Return whether an unfetched boundary may be closer to `offset` than the known ones."""
        boundary = self.at_most(offset)
        return boundary < offset and boundary in self._unopened

    def fetch_around(self, offsets: Iterable[int]) -> bool:
        """Expand the buckets containing unresolved `offsets` in one Spark job. Return False if there are none."""
        buckets = defaultdict(list)
        for boundary in {
            self.at_most(offset) for offset in offsets if self.unsure(offset)
        }:
            low_bits = self._unopened.pop(boundary)
            buckets[low_bits].append(boundary >> low_bits)
        if not buckets:
            return False
        child_low_bits = [
            when(
                shiftright("start", low_bits).isin(bucket_ids),
                max(0, low_bits - self._bits_per_fetch),
            )
            for low_bits, bucket_ids in buckets.items()
        ]
        summaries_df = (
            self._groups.withColumn("low_bits", coalesce(*child_low_bits))
            .filter("low_bits IS NOT NULL")
            .groupBy("low_bits", expr("shiftright(start, low_bits)"))
            .agg(F.min("start"), F.max("start"), F.count("*"))
        )
        known = set(self._known)
        for low_bits, _, first, last, count in summaries_df.collect():
            known |= {first, last}
            if count > 2:
                self._unopened[first] = low_bits
        self._known = sorted(known)
        return True


def _find_greedy_cuts(
    boundaries: GroupBoundaries, capacity: int, num_shards: int, hopeful: bool
) -> list[int]:
    """Fill shards greedily. If `hopeful`, optimistically assume unexpanded buckets have a boundary at every offset."""
    cuts = [0]
    for _ in range(num_shards):
        limit = min(cuts[-1] + capacity, boundaries.total)
        cuts.append(
            limit if hopeful and boundaries.unsure(limit) else boundaries.at_most(limit)
        )
    return cuts


def _is_feasible_capacity(
    boundaries: GroupBoundaries, capacity: int, num_shards: int
) -> bool:
    """Return whether all groups fit in `num_shards` shards of the given capacity.

    The exact cuts lie between the conservative and optimistic ones, so boundaries are fetched only while the two
    disagree on feasibility.
    """
    while (
        _find_greedy_cuts(boundaries, capacity, num_shards, hopeful=False)[-1]
        < boundaries.total
    ):
        optimistic_cuts = _find_greedy_cuts(
            boundaries, capacity, num_shards, hopeful=True
        )
        if optimistic_cuts[-1] < boundaries.total:
            return False
        boundaries.fetch_around(optimistic_cuts)
    return True


def _find_min_capacity(boundaries: GroupBoundaries, num_shards: int) -> int:
    return bisect_left(
        range(boundaries.total),
        True,
        key=lambda capacity: _is_feasible_capacity(boundaries, capacity, num_shards),
    )


def _find_exact_cuts(
    boundaries: GroupBoundaries, capacity: int, num_shards: int
) -> list[int]:
    while True:
        cuts = _find_greedy_cuts(boundaries, capacity, num_shards, hopeful=True)
        if not boundaries.fetch_around(cuts):
            return sorted(set(cuts))


def _split_largest_shards(
    boundaries: GroupBoundaries, cuts: list[int], num_shards: int
) -> list[int]:
    """Split the largest multi-group shards near their midpoints until there are `num_shards` or none can be split."""
    single_group_spans = set()
    while (num_unused := num_shards + 1 - len(cuts)) and (
        spans := set(zip(cuts, cuts[1:])) - single_group_spans
    ):
        largest_spans = sorted(spans, key=lambda span: (span[0] - span[1], span))[
            :num_unused
        ]
        midpoints = [(low + high) // 2 for low, high in largest_spans]
        if boundaries.fetch_around(midpoints):
            continue
        for (low, high), mid in zip(largest_spans, midpoints):
            candidates = [
                cut
                for cut in (boundaries.at_most(mid), boundaries.at_least(mid))
                if low < cut < high
            ]
            if candidates:
                cuts.append(min(candidates, key=lambda cut: abs(cut - mid)))
            else:
                single_group_spans.add((low, high))
        cuts.sort()
    return cuts
