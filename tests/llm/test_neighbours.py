"""Tests for the graph index, validated against brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest

from ledgerhouse.llm.neighbours import (
    build_index,
    search_exact,
    compute_recall,
    search_index,
)
from ledgerhouse.llm.proximity_graph import (
    NO_POINT,
    GraphParams,
    ProximityGraph,
    robust_prune,
)
from ledgerhouse.session import create_literal_df

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_clustered_vectors(count: int) -> np.ndarray:
    """Generate random vectors, a third of which are nearly identical."""
    vectors = np.random.default_rng(0).normal(size=(count, 24))
    vectors[::3] = vectors[0] + 0.05 * vectors[::3]
    return vectors


def nearest_by_brute_force(
    vectors: np.ndarray, queries: range
) -> dict[tuple[int, int], float]:
    cosines = l2_normalize(vectors) @ l2_normalize(vectors).T
    np.fill_diagonal(cosines, -2)
    return {
        (query, vec_id): cosines[query, vec_id]
        for query in queries
        for vec_id in np.argsort(-cosines[query])[:5]
    }


@pytest.mark.parametrize(("relaxation", "kept"), [(1.0, [1, 3]), (1.5, [1, 3, 4])])
def test_pruning_drops_edges_occluded_by_nearer_neighbour(relaxation, kept):
    angles = np.radians([0, 10, 12, -30, 80])
    points = np.stack([np.cos(angles), np.sin(angles)], axis=1).astype(np.float32)
    [edges] = robust_prune(
        points,
        np.array([0]),
        np.array([[4, NO_POINT, 2, 3, 1]]),
        GraphParams(4, 8, relaxation),
    )
    assert edges[edges != NO_POINT].tolist() == kept


def test_all_points_are_reachable_in_sparse_graph():
    points = l2_normalize(make_clustered_vectors(300)).astype(np.float32)
    neighbours, _ = ProximityGraph.build(
        points, GraphParams(degree=2, build_beam=4)
    ).search(points[:1], 300)
    assert sorted(neighbours[0]) == list(range(300))


def test_search_finds_true_neighbours_across_shards_and_blocks(spark):
    vectors = make_clustered_vectors(2400)
    vectors_df = create_literal_df(
        spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA
    )
    index_df = build_index(vectors_df, shard_rows=1200)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    expected = nearest_by_brute_force(vectors, range(0, 2400, 20))
    exact_df = search_exact(index_df, queries_df)
    approximate_df = search_index(index_df, queries_df, block_rows=60)
    assert {
        (row.query_id, row.vec_id): row.score for row in exact_df.collect()
    } == pytest.approx(expected, abs=1e-12)
    assert index_df.count() == 2400 and compute_recall(approximate_df, exact_df) >= 0.97


def test_search_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid),
        (None, [1.0, 0.0]),
        *[(vec_id, [1.0, 0.0]) for vec_id in [*range(10, 30), 11, 11]],
    ]
    rows += [(30, [3e200, 4e200]), (31, [3e-200, 4e-200]), (31, [-1.0, 0.0])]
    rows += [(40, [1.0] * 3), (41, [-1.0] * 3), (50, [1.0])]
    conflicting_columns = ", shard string, point string, tile string, score string"
    vectors_df = create_literal_df(
        spark, [(*row, *"abcd") for row in rows], VECTOR_SCHEMA + conflicting_columns
    )
    results = (
        search_index(build_index(vectors_df, shard_rows=20), vectors_df)
        .orderBy("query_id", "rank")
        .collect()
    )

    def get_neighbours(query_id: int) -> list[tuple]:
        return [
            (row.vec_id, round(row.score, 12))
            for row in results
            if row.query_id == query_id
        ]

    assert {row.query_id for row in results} == {*range(10, 32), 40, 41}
    assert get_neighbours(12) == [(vec_id, 1.0) for vec_id in (10, 11, 13, 14, 15)]
    assert get_neighbours(30) == [
        (31, 1.0),
        *[(vec_id, 0.6) for vec_id in (10, 11, 12, 13)],
    ]
    assert get_neighbours(40) == [(41, -1.0)]


def test_empty_index_returns_no_neighbours(spark):
    empty_df = create_literal_df(spark, [], VECTOR_SCHEMA)
    assert (
        search_index(
            build_index(empty_df), create_literal_df(spark, [(1, [1.0])], VECTOR_SCHEMA)
        ).collect()
        == []
    )
