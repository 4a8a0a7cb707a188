"""MinHash LSH buckets, with partitioning of candidate pairs across tasks and clustering to skip comparisons.

Each bucket is split into blocks of bounded size, and each pair of blocks is a *tile*, processed by one task. Tiling
alone is quadratic for a large group of near-duplicates, so nodes in oversized buckets are first compared with a single
*centre*. Those similar enough to it form its cluster (`circle`). Pairs within a cluster are never generated.

Near-duplicates are usually different edits of one original, so each is twice as far from another duplicate as from the
original. The original need not be in the corpus: a per-shingle majority vote over a few duplicates reconstructs it.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from ledgerhouse.llm.minhash import JaccardSimilarity, jaccard_to_centre
from ledgerhouse.llm.words import iter_chunks
from ledgerhouse.operators.ranking import top_n_per_group
from ledgerhouse.operators.skew import broadcast_if_small, skew_join
from ledgerhouse.session import create_literal_df, written_out

TILE_KEY_COLUMNS = ["band", "bucket", "low_block", "high_block"]

_BUCKET_KEY_COLUMNS = ["band", "bucket"]
_CLUSTER_SCHEMA = "node bigint, centre bigint, copies bigint"
_SHINGLES_PER_BLOCK_NODE = 1024


@dataclass(frozen=True)
class Buckets:
    """LSH buckets with multiple nodes. `members` has one row per node and bucket, with totals `nodes` and `shingles`."""

    nodes: DataFrame
    members: DataFrame
    similarity: JaccardSimilarity
    block_nodes: int

    @classmethod
    def of(
        cls, nodes: DataFrame, similarity: JaccardSimilarity, block_nodes: int
    ) -> Buckets:
        """Hash `nodes` (`node`, `size`, `copies`, `row_key`, `signature`) into one bucket per band."""
        band_width = 2 * similarity.band_rows
        buckets = [
            xxhash64(substring("signature", band * band_width + 1, band_width))
            for band in range(similarity.bands)
        ]
        members = nodes.select(
            "node", "size", posexplode(array(*buckets)).alias(*_BUCKET_KEY_COLUMNS)
        )
        shared_buckets = (
            members.groupBy(*_BUCKET_KEY_COLUMNS)
            .agg(*_bucket_size_aggregates())
            .filter("nodes > 1")
        )
        return cls(
            nodes,
            written_out(skew_join(members, shared_buckets, _BUCKET_KEY_COLUMNS)),
            similarity,
            block_nodes,
        )

    def circles(
        self, texts: DataFrame, min_similarity: float, max_voters: int
    ) -> DataFrame:
        """Return `node`, `centre` and `copies` for nodes whose exact similarity to their centre is >= `min_similarity`.

        A centre consists of the shingles found in a majority of up to `max_voters` similar nodes. With one voter it is
        an actual node. The choice of centres only affects performance: unclustered nodes are still compared in tiles.
        """
        oversized_members = self.members.filter(
            self._blocks(col("nodes"), col("shingles")) > 1
        )
        if oversized_members.isEmpty():
            return create_literal_df(texts.sparkSession, [], _CLUSTER_SCHEMA)
        candidates = written_out(_propose_centres(oversized_members))
        num_blocks = self._blocks(count("*"), F.sum("size"))
        centres = candidates.groupBy("centre").agg(
            num_blocks.alias("blocks"), count("*").alias("nodes")
        )
        block_id = pmod(xxhash64("node"), col("blocks")).alias("block")
        assignments = skew_join(candidates, centres, ["centre"])
        assignments = assignments.select(
            "node", "centre", block_id, lit(False).alias("votes")
        )
        voters = _sample_centre_voters(candidates, centres, max_voters).select(
            "node", "centre", _explode_block_ids(col("blocks")), lit(True)
        )
        block_rows = written_out(
            assignments.union(voters).join(self.nodes.drop("signature"), "node")
        )
        similarity = self.similarity

        def filter_block(block: pa.Table) -> pa.Table:
            return _filter_near_centre(block, similarity, min_similarity)

        return written_out(
            join_texts(block_rows, texts)
            .groupBy("centre", "block")
            .applyInArrow(filter_block, _CLUSTER_SCHEMA)
        )

    def tiles(self, clusters: DataFrame) -> DataFrame:
        """Return one row per node and tile it belongs to. Nodes share a `circle` exactly when they share a cluster.

        The largest cluster in a bucket gets dedicated blocks, which are paired with the other blocks but not each other.
        """
        cluster_sizes = (
            self.members.join(clusters, "node")
            .groupBy(*_BUCKET_KEY_COLUMNS, "centre")
            .agg(*_bucket_size_aggregates())
        )
        largest_clusters = cluster_sizes.groupBy(*_BUCKET_KEY_COLUMNS).agg(
            F.max(struct("nodes", "shingles", "centre")).alias("largest")
        )
        cluster_nodes, cluster_shingles = (
            coalesce(f"largest.{metric}", lit(0)) for metric in ("nodes", "shingles")
        )
        cluster_blocks = self._blocks(cluster_nodes, cluster_shingles)
        other_blocks = self._blocks(
            col("nodes") - cluster_nodes, col("shingles") - cluster_shingles
        )
        in_largest_cluster = col("circle") == col("largest.centre")
        row_hash = xxhash64("row_key")
        block_id = (
            when(in_largest_cluster, other_blocks + pmod(row_hash, cluster_blocks))
            .otherwise(pmod(row_hash, other_blocks))
            .cast("int")
        )
        cluster_id = coalesce("centre", -1 - col("node")).alias("circle")
        node_details = self.nodes.join(clusters.drop("copies"), "node", "left").select(
            *self.nodes.columns, cluster_id
        )
        return (
            skew_join(
                self.members.drop("size"), largest_clusters, _BUCKET_KEY_COLUMNS, "left"
            )
            .filter(other_blocks > 0)
            .join(node_details, "node")
            .withColumn("block", block_id)
            .withColumn(
                "other",
                _explode_block_ids(
                    when(in_largest_cluster, other_blocks).otherwise(
                        other_blocks + cluster_blocks
                    )
                ),
            )
            .withColumns(
                {
                    "low_block": least("block", "other"),
                    "high_block": greatest("block", "other"),
                }
            )
            .select(*TILE_KEY_COLUMNS, "block", *node_details.columns)
        )

    def _blocks(self, num_nodes: Column, num_shingles: Column) -> Column:
        """Return the number of blocks needed for `num_nodes` nodes. Long texts count as several nodes."""
        load = greatest(num_nodes, num_shingles / _SHINGLES_PER_BLOCK_NODE)
        return least(num_nodes, ceil(load / self.block_nodes)).cast("int")


def join_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Join `text` onto a materialised `df` by `row_key`. If `df` is small, only the matching texts are shuffled."""
    join_keys = broadcast_if_small(df.select("row_key"), df.count())
    return df.join(
        texts.join(join_keys, "row_key", "left_semi").dropDuplicates(["row_key"]),
        "row_key",
    )


def _bucket_size_aggregates() -> list[Column]:
    return [count("*").alias("nodes"), F.sum("size").alias("shingles")]


def _explode_block_ids(num_blocks: Column) -> Column:
    return explode(sequence(lit(0), num_blocks - 1))


def _propose_centres(oversized_members: DataFrame) -> DataFrame:
    """Pick a candidate centre for each node: the node in its buckets with the largest total bucket size.

    Near-duplicates share many buckets. A node that shares only one with its centre probably just has a passage in
    common with it, and is dropped.
    """
    weights = oversized_members.groupBy("node").agg(F.sum("nodes").alias("weight"))
    bucket_centres = (
        oversized_members.join(weights, "node")
        .groupBy(*_BUCKET_KEY_COLUMNS)
        .agg(F.max(struct("weight", "node")).alias("best"))
    )
    collision_counts = (
        skew_join(oversized_members, bucket_centres, _BUCKET_KEY_COLUMNS)
        .groupBy("node", "size", "best")
        .count()
    )
    best_centres = collision_counts.groupBy("node", "size").agg(
        F.max(struct("best", "count")).alias("chosen")
    )
    return best_centres.filter("chosen.count > 1").select(
        "node", "size", col("chosen.best.node").alias("centre")
    )


def _sample_centre_voters(
    candidates: DataFrame, centres: DataFrame, max_voters: int
) -> DataFrame:
    """Select each centre node and a hash-based sample of its group as voters.

    Voters are replicated to every block, so the sample is capped to at most double the average block size.
    """
    non_centres = candidates.filter("node != centre").select("node", "centre")
    order_by = [col("node") != col("centre"), xxhash64("node")]
    sampled = top_n_per_group(
        non_centres.union(centres.select("centre", "centre")),
        ["centre"],
        order_by,
        max_voters,
    )
    return sampled.join(centres, "centre").filter("rank_no <= nodes / blocks")


def _filter_near_centre(
    block: pa.Table, similarity: JaccardSimilarity, min_similarity: float
) -> pa.Table:
    """Keep the rows of a block that are similar to its centre. A group's blocks share voters, and thus a centre."""
    chunks = iter_chunks(block["text"].combine_chunks())
    shingle_sets = [
        shingles for texts in chunks for shingles in similarity.shingle_sets(texts)
    ]
    node, centre, is_voter = (
        block[name].to_numpy() for name in ("node", "centre", "votes")
    )
    voter_sets = list(compress(shingle_sets, is_voter))
    voter_sets = list(
        compress(
            voter_sets,
            jaccard_to_centre(shingle_sets[(node == centre).argmax()], voter_sets)
            >= similarity.threshold,
        )
    )
    shingles, vote_counts = np.unique(np.concatenate(voter_sets), return_counts=True)
    is_similar = (
        jaccard_to_centre(shingles[2 * vote_counts > len(voter_sets)], shingle_sets)
        >= min_similarity
    )
    return block.select(["node", "centre", "copies"]).filter(is_similar & ~is_voter)
