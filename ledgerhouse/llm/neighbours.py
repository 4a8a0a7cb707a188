"""Approximate nearest neighbour search by cosine similarity, over a sharded graph index.

Vectors are hash-partitioned into shards of bounded size, and one task builds each shard's `ProximityGraph`. The index
is an ordinary table with one row per vector, so it can be persisted and reused. Queries are hash-partitioned into
blocks in the same way. Every block searches every shard, and the per-shard results are merged into a global top k.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerhouse.llm.columns import prepare_session
from ledgerhouse.llm.proximity_graph import NO_POINT, GraphParams, ProximityGraph
from ledgerhouse.llm.words import RaggedArray, lengths_to_offsets, concat_ranges
from ledgerhouse.session import written_out

SHARD_ROWS = 8192
BLOCK_ROWS = 8192

_MAX_TASKS = 100_000
_CELLS_PER_STEP = 2**21
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

CandidateGenerator = Callable[[ProximityGraph, np.ndarray, int], np.ndarray]


def build_index(
    vectors_df: DataFrame,
    shard_rows: int = SHARD_ROWS,
    params: GraphParams = GraphParams(),
) -> DataFrame:
    """Index every `embedding` by its integer `vec_id`, in shards of up to about `shard_rows` vectors.

    Larger shards mean fewer searches per query, but more memory per task. Identical vectors share a graph point.
    Rows are skipped if their id or vector is null, or the vector is empty, all zeros, or has a null or non-finite
    component. Rows are deduplicated by id, keeping the greatest vector. Other columns are ignored.
    """
    prepare_session(vectors_df.sparkSession)
    num_shards = max(1, math.ceil(vectors_df.count() / shard_rows))
    sharded_df = (
        _usable(vectors_df)
        .withColumn("shard", _hash_partition_id(num_shards))
        .repartitionById(num_shards, "shard")
    )
    schema = (
        f"{sharded_df.schema.toDDL()}, point int, is_entry boolean, edges array<int>"
    )
    return written_out(
        sharded_df.groupBy("shard").applyInArrow(
            lambda shard: _build_shard(shard, params), schema
        )
    )


def search_index(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int = 5,
    beam: int = 64,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to `k` approximate nearest neighbours per query, as `query_id`, `rank`, `vec_id` and `score`.

    Queries follow the schema and validation rules of `build_index`. A query never matches its own id or vectors of
    another dimension. The score is the double-precision cosine similarity of the original vectors; ties go to the
    smaller id. A wider `beam` improves recall. An empty index or query set returns no rows.
    """
    return _search(
        index_df, queries_df, k, max(beam, k + 1), block_rows, _beam_search_candidates
    )


def search_exact(
    index_df: DataFrame, queries_df: DataFrame, k: int = 5, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Run a brute-force version of `search_index`, which provides the ground truth for `compute_recall`."""
    return _search(
        index_df, queries_df, k, 4 * (k + 1), block_rows, _brute_force_candidates
    )


def compute_recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of the neighbours in `exact_df` that are also in `approx_df`, or 1 if `exact_df` is empty."""
    joined_df = exact_df.join(
        approx_df.select("query_id", "vec_id", lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    hits, total = joined_df.agg(count("hit"), count("*")).first()
    return hits / total if total else 1.0


def _usable(vectors_df: DataFrame) -> DataFrame:
    dtype = (
        "array<float>"
        if vectors_df.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    return (
        vectors_df.select(col("vec_id").cast("bigint"), col("embedding").cast(dtype))
        .where(col("vec_id").isNotNull())
        .where(forall("embedding", lambda value: F.abs(value) < math.inf))
        .where(exists("embedding", lambda value: value != 0))
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")


def _search(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    width: int,
    block_rows: int,
    get_candidates: CandidateGenerator,
) -> DataFrame:
    prepare_session(index_df.sparkSession)
    num_shards = 1 + (index_df.agg(F.max("shard")).first()[0] or 0)
    num_blocks = max(1, math.ceil(queries_df.count() / block_rows))

    def replicate_to_tiles(
        df: DataFrame, replica_col: str, num_replicas: int
    ) -> DataFrame:
        df = df.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        df = df.withColumn(
            "tile", col("block").cast("bigint") * num_shards + col("shard")
        )
        # Use more partitions than tiles so that few tiles hash to the same task.
        return df.drop("block", "shard").repartition(
            min(4 * num_shards * num_blocks, _MAX_TASKS), "tile"
        )

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k, width, get_candidates)

    query_blocks_df = replicate_to_tiles(
        _usable(queries_df).withColumn("block", _hash_partition_id(num_blocks)),
        "shard",
        num_shards,
    )
    tiles = (
        replicate_to_tiles(index_df, "block", num_blocks)
        .groupBy("tile")
        .cogroup(query_blocks_df.groupBy("tile"))
    )
    results_df = tiles.applyInArrow(search_tile, from_arrow_schema(_RESULT_SCHEMA))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return results_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _group_by_dimension(rows: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield the rows and vectors of each dimension, scaling vectors by powers of two to avoid overflow when squared."""
    dims = pc.list_value_length(rows["embedding"])
    for dim in dims.unique():
        group = rows.filter(pc.equal(dims, dim))
        vectors = (
            pc.list_flatten(group["embedding"])
            .to_numpy()
            .astype(np.float64)
            .reshape(len(group), -1)
        )
        yield group, np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _build_shard(shard: pa.Table, params: GraphParams) -> pa.Table:
    tables = []
    for rows, vectors in _group_by_dimension(shard):
        unique_vectors, point_idx = np.unique(vectors, axis=0, return_inverse=True)
        graph = ProximityGraph.build(_l2_normalise(unique_vectors), params)
        is_edge = graph.edges != NO_POINT
        edges = RaggedArray(
            graph.edges[is_edge], lengths_to_offsets(is_edge.sum(axis=1))
        )
        tables.append(
            rows.append_column("point", pa.array(point_idx, pa.int32()))
            .append_column("is_entry", pa.array(np.isin(point_idx, graph.entries)))
            .append_column("edges", edges.take(point_idx).to_arrow())
        )
    return pa.concat_tables(tables)


def _load_graph(rows: pa.Table, vectors: np.ndarray) -> ProximityGraph:
    """Reconstruct the graph from `rows`, which must hold exactly one row per point, in point order."""
    adjacency = RaggedArray.from_arrow(rows["edges"].combine_chunks())
    edges = np.full((len(rows), adjacency.lengths.max()), NO_POINT, np.int32)
    edges[np.arange(edges.shape[1]) < adjacency.lengths[:, None]] = adjacency.values
    return ProximityGraph(
        _l2_normalise(vectors), edges, np.flatnonzero(rows["is_entry"].to_numpy())
    )


def _beam_search_candidates(
    graph: ProximityGraph, targets: np.ndarray, width: int
) -> np.ndarray:
    return graph.search(targets, width)[0]


def _brute_force_candidates(
    graph: ProximityGraph, targets: np.ndarray, width: int
) -> np.ndarray:
    return np.argsort(-targets @ graph.points.T, axis=1)[:, :width]


def _search_shard(
    shard: pa.Table,
    block: pa.Table,
    k: int,
    width: int,
    get_candidates: CandidateGenerator,
) -> pa.Table:
    """Return this shard's top `k` neighbours for each query in the block."""
    queries_by_dim = {
        targets.shape[1]: (rows["vec_id"].to_numpy(), targets)
        for rows, targets in _group_by_dimension(block)
    }
    results = [_RESULT_SCHEMA.empty_table()]
    for rows, vectors in _group_by_dimension(
        shard.sort_by([("point", "ascending"), ("vec_id", "ascending")])
    ):
        query_ids, targets = queries_by_dim.get(vectors.shape[1], ([], None))
        _, first_idx, counts = np.unique(
            rows["point"].to_numpy(), return_index=True, return_counts=True
        )
        # Among identical vectors only the k smallest ids can be returned. Keep one extra in case one is the query's id.
        counts = np.minimum(counts, k + 1)
        vec_ids = RaggedArray(
            rows["vec_id"].to_numpy()[concat_ranges(first_idx, counts)],
            lengths_to_offsets(counts),
        )
        vectors = vectors[first_idx]
        graph = _load_graph(rows.take(first_idx), vectors)
        chunk_size = max(
            1,
            min(graph.batch_size(width), _CELLS_PER_STEP // (width * vectors.shape[1])),
        )
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(query_ids), chunk_size)
        ):
            candidates = get_candidates(graph, _l2_normalise(targets[chunk]), width)
            results.append(
                _rerank_top_k(
                    query_ids[chunk], targets[chunk], candidates, vectors, vec_ids, k
                )
            )
    return pa.concat_tables(results)


def _rerank_top_k(
    query_ids: np.ndarray,
    targets: np.ndarray,
    candidates: np.ndarray,
    vectors: np.ndarray,
    vec_ids: RaggedArray,
    k: int,
) -> pa.Table:
    """Rerank the candidate points by exact cosine similarity, and keep the top `k` ids per query."""
    query_idx = np.nonzero(candidates != NO_POINT)[0]
    point_idx = candidates[candidates != NO_POINT]
    left = targets[query_idx]
    right = vectors[point_idx]
    score = (left * right).sum(axis=1) / (
        np.linalg.norm(targets, axis=1)[query_idx] * np.linalg.norm(right, axis=1)
    )
    candidate_ids = vec_ids.take(point_idx)
    query_id = np.repeat(query_ids[query_idx], candidate_ids.lengths)
    score = np.repeat(score, candidate_ids.lengths)
    order = np.lexsort([candidate_ids.values, -score, query_id])
    order = order[query_id[order] != candidate_ids.values[order]]
    order = order[
        np.arange(len(order)) - np.searchsorted(query_id[order], query_id[order]) < k
    ]
    return pa.table(
        [query_id[order], candidate_ids.values[order], score[order]],
        schema=_RESULT_SCHEMA,
    )
