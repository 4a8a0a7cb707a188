"""A self-join of documents on the Jaccard similarity of their word shingles.

1. Sketch every text in one pass. All texts with identical shingle sets collapse into a single *node*.
2. Bucket the nodes by each band of their MinHash signatures. Each bucket is split into blocks of bounded size, and
   each pair of its blocks is a *tile*, so that a skewed bucket is spread over many tasks. Nodes close to a common
   centre form a cluster (a *circle*) and need no pairwise comparison; see `buckets`.
3. Compare signatures incrementally within each tile, pruning pairs that are very unlikely to be similar.
4. Join the text back only to nodes still in a candidate pair, and verify those pairs on the full shingle sets.

Pairs exist only inside a task. A tile emits one row per node: its link count, and the minimum node id that it is
connected to within the tile. The similarity classes are the connected components of those rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    first,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import StructType

from ledgerhouse.llm.buckets import TILE_KEY_COLUMNS, Buckets, join_texts
from ledgerhouse.llm.columns import (
    make_batch_udf,
    digest,
    text_or_empty,
    unique_column_name,
)
from ledgerhouse.llm.minhash import JaccardSimilarity, intersection_sizes
from ledgerhouse.llm.words import (
    RaggedArray,
    to_byte_arrays,
    iter_chunks,
    lengths_to_offsets,
    concat_ranges,
    chunk_slices,
)
from ledgerhouse.operators.graph import find_components_from_edges
from ledgerhouse.operators.skew import broadcast_if_small, skew_join
from ledgerhouse.session import materialize_with_cleanup, written_out

NODES_PER_BLOCK = 1024
_NUM_CENTRE_VOTERS = 31
_NODES_PER_STEP = 2048
_PAIRS_PER_STEP = 2**17


def assign_similarity_classes(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_nodes: int = NODES_PER_BLOCK,
) -> DataFrame:
    """Return `doc_id`, `class_id`, `n_links` and `class_size` for each row of `docs`.

    `n_links` counts the other rows with a similar `text`. A class is a connected component of those links, and its
    id is its minimum `doc_id`. A task holds two blocks of about `block_nodes` texts at a time, fewer if they are
    long; the block size does not affect the result.

    Null, empty and blank texts are duplicates of each other. Identical rows are treated like any other duplicate.
    Rows with a null `doc_id` are included, but `class_id` is null only if the class has no other id. Empty input
    returns no rows, and other columns are ignored.
    """
    return materialize_with_cleanup(
        partial(_compute_class_stats, docs, similarity, block_nodes)
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_nodes: int = NODES_PER_BLOCK,
) -> DataFrame:
    """Keep exactly one row per similarity class, the one with the minimum `doc_id`, with all its columns.

    Classes are defined as in `assign_similarity_classes`. Link counts are not needed here, so texts that are similar
    to a common centre are never compared with each other.
    """
    join_key = unique_column_name(docs, "_row_key")
    duplicates_df = materialize_with_cleanup(
        partial(_find_duplicate_rows, docs, similarity, block_nodes)
    ).withColumnRenamed("row_key", join_key)
    keyed_df = docs.withColumn(join_key, _row_key())
    deduped_df = keyed_df.join(
        broadcast_if_small(duplicates_df.select(join_key), duplicates_df.count()),
        join_key,
        "left_anti",
    )
    # The anti join also removes class leaders that have exact duplicates, so restore one copy of each.
    leader_keys_df = duplicates_df.filter("leads").select(join_key)
    if count := leader_keys_df.count():
        deduped_df = deduped_df.union(
            keyed_df.join(
                broadcast_if_small(leader_keys_df, count), join_key, "semi"
            ).dropDuplicates([join_key])
        )
    return deduped_df.drop(join_key)


def _compute_class_stats(
    docs: DataFrame, similarity: JaccardSimilarity, block_nodes: int
) -> DataFrame:
    # Jaccard distance obeys the triangle inequality: texts within half the allowed distance of one centre are similar.
    classified_df = _classify_rows(
        docs,
        similarity,
        block_nodes,
        closeness=(1 + similarity.threshold) / 2,
        voters=_NUM_CENTRE_VOTERS,
    )
    return classified_df.select(
        "doc_id", col("leader.doc_id").alias("class_id"), "n_links", "class_size"
    )


def _find_duplicate_rows(
    docs: DataFrame, similarity: JaccardSimilarity, block_nodes: int
) -> DataFrame:
    """Return each `row_key` that has rows to drop, with a `leads` flag marking class leaders."""
    return (
        _classify_rows(
            docs, similarity, block_nodes, closeness=similarity.threshold, voters=1
        )
        .filter("class_size > 1")
        .groupBy("row_key", (col("row_key") == col("leader.row_key")).alias("leads"))
        .count()
        .filter("NOT leads OR count > 1")
    )


def _row_key() -> Column:
    """Hash the id and text into a key that distinguishes rows even when ids are null or duplicated."""
    return digest(concat(text_or_empty("doc_id"), lit(" "), text_or_empty()))


def _leader_sort_key() -> Column:
    return struct(isnull("doc_id").alias("lacks_id"), "doc_id", "row_key")


def _classify_rows(
    docs: DataFrame,
    similarity: JaccardSimilarity,
    block_nodes: int,
    closeness: float,
    voters: int,
) -> DataFrame:
    """Return each row's `doc_id`, `row_key`, `n_links`, `class_size` and class `leader` (its id and key).

    Rows count as linked if their similarity to the same centre, a consensus of `voters` texts, is at least `closeness`.
    """
    sketch_udf = make_batch_udf(
        docs.sparkSession,
        similarity.sketch,
        "set_key binary, size bigint, signature binary",
    )
    texts_df = docs.select(
        "doc_id", _row_key().alias("row_key"), text_or_empty().alias("text")
    )
    sketches_df = written_out(
        texts_df.withColumn("sketch", sketch_udf("text")).select(
            "doc_id", "row_key", "sketch.*"
        )
    )
    nodes_df = sketches_df.groupBy("set_key").agg(
        F.min(_leader_sort_key()).alias("first_row"),
        F.count("*").alias("copies"),
        first("size").alias("size"),
        first("signature").alias("signature"),
    )
    nodes_df = written_out(nodes_df.withColumn("node", monotonically_increasing_id()))

    node_attrs_df = nodes_df.select(
        "node", "size", "copies", "first_row.row_key", "signature"
    )
    buckets = Buckets.of(node_attrs_df, similarity, block_nodes)
    texts_df = texts_df.drop("doc_id")
    clusters_df = buckets.circles(texts_df, closeness, voters)
    tiles_df = buckets.tiles(clusters_df)
    candidates_df = written_out(
        _map_tiles(
            tiles_df, partial(_filter_candidate_rows, similarity), tiles_df.schema
        )
    )
    verify_pairs = partial(_verify_candidate_pairs, similarity)
    links_df = _map_tiles(
        join_texts(candidates_df, texts_df),
        verify_pairs,
        "node bigint, least bigint, links bigint",
    )

    classes_df = _build_classes(
        nodes_df, written_out(links_df.union(_build_intra_cluster_links(clusters_df)))
    )
    return skew_join(
        sketches_df.select("doc_id", "row_key", "set_key"),
        classes_df,
        ["set_key"],
        "left",
    ).withColumns(
        {
            "leader": coalesce("leader", _leader_sort_key()),
            "n_links": coalesce("n_links", lit(0)),
            "class_size": coalesce("class_size", lit(1)),
        }
    )


def _build_intra_cluster_links(clusters_df: DataFrame) -> DataFrame:
    """Link each node to the minimum node in its cluster, and count the other nodes' rows as its links."""
    totals_df = clusters_df.groupBy("centre").agg(
        F.min("node").alias("least"), F.sum("copies").alias("rows")
    )
    return skew_join(clusters_df, totals_df, ["centre"]).selectExpr(
        "node", "least", "rows - copies AS links"
    )


def _build_classes(nodes_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return `n_links`, `class_size` and `leader` by `set_key` for every node that has duplicates or links."""
    totals_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = find_components_from_edges(
        links_df.select("node", "least")
    ).withColumnRenamed("member", "node")
    members_df = written_out(
        nodes_df.select("node", "set_key", "copies", "first_row")
        .join(totals_df, "node", "left")
        .withColumn("n_links", col("copies") - 1 + coalesce("links", lit(0)))
        .filter("n_links > 0")
        .join(components_df, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    classes_df = members_df.groupBy("component").agg(
        F.min("first_row").alias("leader"), F.sum("copies").alias("class_size")
    )
    return skew_join(members_df, classes_df, ["component"]).select(
        "set_key", "n_links", "class_size", "leader"
    )


def _map_tiles(
    tiles_df: DataFrame,
    func: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to batches of complete tiles, passing the rows and the tile offsets within them.

    Most tiles have two or three rows, so the per-tile call overhead of a grouped map would dominate the run time.
    """

    def process_chunks(
        rows: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_slices(offsets, _NODES_PER_STEP):
            bounds = offsets[chunk.start : chunk.stop + 1]
            yield func(
                rows.slice(bounds[0], bounds[-1] - bounds[0]), bounds - bounds[0]
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_tile = []
        for batch in batches:
            rows = pa.concat_batches([*last_tile, batch])
            keys = np.array([rows[name].to_numpy() for name in TILE_KEY_COLUMNS])
            starts = np.flatnonzero(
                np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)])
            )
            yield from process_chunks(rows, starts)
            last_tile = [rows.slice(starts[-1])]
        for rows in last_tile:
            yield func(rows, np.array([0, len(rows)]))

    return (
        tiles_df.repartition(*TILE_KEY_COLUMNS)
        .sortWithinPartitions(*TILE_KEY_COLUMNS, "block")
        .mapInArrow(process_partition, schema)
    )


def _find_candidate_pairs(
    similarity: JaccardSimilarity, rows: pa.RecordBatch, tiles: np.ndarray
) -> np.ndarray:
    """Return the left and right row indices of the pairs that remain after pruning, sorted by left index.

    A two-block tile cross joins its blocks; a single-block tile pairs each row with the rows after it.
    """
    block, high_block, band, size = (
        rows[name].to_numpy() for name in ("block", "high_block", "band", "size")
    )
    tile_end = np.repeat(tiles[1:], np.diff(tiles))
    high_start = tile_end - np.repeat(
        RaggedArray(block == high_block, tiles).sums(), np.diff(tiles)
    )
    right_start = np.where(block == high_block, tile_end, high_start)
    right_start = np.where(
        rows["low_block"].to_numpy() == high_block,
        np.arange(len(rows)) + 1,
        right_start,
    )
    pair_counts = tile_end - right_start

    signatures = (
        to_byte_arrays(rows["signature"])
        .values.view("<u2")
        .reshape(len(rows), -1)
        .T.copy()
    )
    cluster_ids = rows["circle"].to_numpy()
    candidates = []
    for chunk in chunk_slices(lengths_to_offsets(pair_counts), _PAIRS_PER_STEP):
        left = np.repeat(np.arange(chunk.start, chunk.stop), pair_counts[chunk])
        right = concat_ranges(right_start[chunk], pair_counts[chunk])
        is_candidate = (
            np.minimum(size[left], size[right]) / np.maximum(size[left], size[right])
            >= similarity.threshold
        )
        is_candidate &= cluster_ids[left] != cluster_ids[right]
        left = left[is_candidate]
        right = right[is_candidate]
        candidates.append(
            np.array(similarity.prune(signatures, left, right, band[left]), np.int32)
        )
    return np.concatenate(candidates, axis=1)


def _filter_candidate_rows(
    similarity: JaccardSimilarity, rows: pa.RecordBatch, tiles: np.ndarray
) -> pa.RecordBatch:
    return rows.filter(
        np.bincount(
            _find_candidate_pairs(similarity, rows, tiles).ravel(), minlength=len(rows)
        )
        > 0
    )


def _verify_candidate_pairs(
    similarity: JaccardSimilarity, rows: pa.RecordBatch, tiles: np.ndarray
) -> pa.RecordBatch:
    """Verify candidate pairs by exact Jaccard similarity, and return each linked node's component and link count.

    Recomputing the candidates is cheap, and avoids shuffling a candidate list for every node.
    """
    left, right = _find_candidate_pairs(similarity, rows, tiles)
    sets = [
        shingles
        for texts in iter_chunks(rows["text"])
        for shingles in similarity.shingle_sets(texts)
    ]
    overlap = np.zeros(len(left), np.int64)
    pair_offsets = np.searchsorted(left, tiles)
    for start, end, pairs in zip(
        tiles, tiles[1:], map(slice, pair_offsets, pair_offsets[1:])
    ):
        overlap[pairs] = intersection_sizes(
            sets[start:end], left[pairs] - start, right[pairs] - start
        )

    node_ids, size, copies = (
        rows[name].to_numpy() for name in ("node", "size", "copies")
    )
    is_similar = overlap / (size[left] + size[right] - overlap) >= similarity.threshold
    left, right = left[is_similar], right[is_similar]
    link_counts = np.zeros(len(rows), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    component_ids = _label_connected_components(node_ids, left, right)
    return pa.record_batch(
        {"node": node_ids, "least": component_ids, "links": link_counts}
    ).filter(link_counts > 0)


def _label_connected_components(
    node_ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each row with the minimum node id in its connected component."""
    unique_ids, node_idx = np.unique(node_ids, return_inverse=True)
    root = np.arange(len(unique_ids))
    left, right = node_idx[left], node_idx[right]
    while (left != right).any():
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        left, right = root[left], root[right]
    return unique_ids[root[node_idx]]
