"""Window and join operators that handle data skew caused by hot keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, desc, expr, lit, pmod, xxhash64

from ledgerhouse.functions.nulls import all_of
from ledgerhouse.functions.quoting import format_column_list
from ledgerhouse.session import checkpoint

# Approximate row count at which a key becomes too large to sort in a single task.
HOT_KEY_ROWS_SETTING = "spark.ledgerhouse.hotKeyRows"
HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 10_000
MAX_BROADCAST_ROWS = 1_000_000

_SAMPLES_PER_HOT_KEY = 100
_ROWS_PER_RUN = 64
_SLICES_PER_PARTITION = 4


@dataclass(frozen=True)
class HotKeys:
    """The most frequent keys of a table, identified by hash.

    Hot keys are estimated from a sample of the key columns. They only affect the execution path: every row is
    processed with the same result either way, and unskewed data avoids the overhead of skew handling.
    """

    keys: Sequence[str]
    hashes: Sequence[int]

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys by scanning and sampling the key columns."""
        fraction, min_sample_count = get_hot_key_sampling_params(rows)
        key_counts_df = (
            rows.select(*keys).sample(fraction, seed=0).groupBy(key_hash(keys)).count()
        )
        top_keys = (
            key_counts_df.filter(col("count") >= min_sample_count)
            .orderBy(desc("count"))
            .take(MAX_HOT_KEYS)
        )
        return cls(keys, [hash_value for hash_value, _ in top_keys])

    def condition(self) -> Column | None:
        """Return a predicate that matches rows with a hot key, or None if there are no hot keys."""
        hash_list = ", ".join(map(str, self.hashes))
        return (
            expr(f"xxhash64({format_column_list(self.keys)}) IN ({hash_list})")
            if hash_list
            else None
        )


def key_hash(keys: Sequence[str]) -> Column:
    """Return the hash that `HotKeys` uses to identify a key."""
    return expr(f"xxhash64({format_column_list(keys)})")


def get_hot_key_sampling_params(rows: DataFrame) -> tuple[float, float]:
    """Return the sampling fraction and the minimum number of sampled rows for a key to count as hot."""
    hot_key_threshold = int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(HOT_KEY_ROWS))
    )
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / hot_key_threshold)
    return fraction, hot_key_threshold * fraction


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], hot_keys: HotKeys | None = None
) -> Column | None:
    """Return the hot key predicate for `rows`, running detection unless `hot_keys` is provided."""
    return (hot_keys or HotKeys.of(rows, keys)).condition()


def with_salt(rows: DataFrame, sort_cols: Sequence[str], name: str) -> DataFrame:
    """Add a salt column that distributes rows, including exact duplicates, across all shuffle partitions.

    Each task sorts its rows by `sort_cols`, then by the remaining columns, and salts them in small batches.
    Unlike a random salt, this is deterministic: a retried task sends the same rows to the same partitions.
    """
    num_buckets = _SLICES_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sorted_df = rows.sortWithinPartitions(*dict.fromkeys([*sort_cols, *rows.columns]))
    batch_id = expr(f"monotonically_increasing_id() div {_ROWS_PER_RUN}")
    return sorted_df.withColumn(name, pmod(xxhash64(batch_id), lit(num_buckets)))


def with_key_totals(
    rows: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add the named per-key aggregates to each row. Null is a regular key value.

    Non-hot keys share a single shuffle. Rows with hot keys are not shuffled: their aggregates, one
    row for each of at most `MAX_HOT_KEYS` keys, are added with a broadcast join.
    """
    is_hot = find_hot_keys(rows, keys)
    key_window = Window.partitionBy(*keys)
    # Repartition first; otherwise Spark would compute the aggregate inputs before the shuffle and shuffle them too.
    non_hot_df = (rows if is_hot is None else rows.filter(~is_hot)).repartition(*keys)
    non_hot_df = non_hot_df.withColumns(
        {name: agg_expr.over(key_window) for name, agg_expr in aggregates.items()}
    )
    if is_hot is None:
        return non_hot_df
    hot_aggregates_df = (
        rows.filter(is_hot)
        .groupBy(*keys)
        .agg(*[agg_expr.alias(name) for name, agg_expr in aggregates.items()])
    )
    return non_hot_df.unionByName(
        null_safe_join(rows.filter(is_hot), broadcast(hot_aggregates_df), keys)
    )


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark only splits a skewed join if both sides come directly from a shuffle. That does not hold for a side
    just grouped by the join key, which is the usual case here. Adding the key hash to the join keys
    forces a separate shuffle on each side and also provides a cheap sort prefix.
    """
    left, right = (df.withColumn("_key_hash", xxhash64(*keys)) for df in (left, right))
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join `rows`, which must be cheap to scan twice, to a `lookup_df` with at most one row per key.

    Lookup rows for hot keys (at most `MAX_HOT_KEYS`) are broadcast, so rows with hot keys are never shuffled.
    """
    is_hot = find_hot_keys(rows, keys)
    if is_hot is None:
        return skew_join(rows, lookup_df, keys, "left")
    hot_df = rows.filter(is_hot).join(
        broadcast(lookup_df.filter(is_hot)), list(keys), "left"
    )
    return skew_join(rows.filter(~is_hot), lookup_df, keys, "left").unionByName(hot_df)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join using null-safe equality, keeping the key columns from `left`."""
    right_key_names = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(right_key))
        for key, right_key in right_key_names.items()
    )
    return left.join(
        right.withColumnsRenamed(right_key_names), join_condition, how
    ).drop(*right_key_names.values())


def broadcast_if_small(
    rows: DataFrame, row_count_bound: int | None = None
) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is small. Rows are counted unless an upper bound is given."""
    if row_count_bound is None:
        rows = checkpoint(rows)
        row_count_bound = rows.count()
    return broadcast(rows) if row_count_bound <= MAX_BROADCAST_ROWS else rows
