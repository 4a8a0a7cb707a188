"""Tests comparing the graph algorithms with an in-memory breadth-first search."""

import random
from collections import defaultdict

import pytest

from ledgerhouse import session
from ledgerhouse.operators import graph
from ledgerhouse.session import create_literal_df, written_out
from tests.comparison import assert_same_rows


def generate_memberships(rng, chain_length):
    """Generate a chain with shuffled IDs, one large group, a member of many groups, and sparse random edges."""
    ids = rng.sample(range(10**6), chain_length + 900)
    chain_ids = ids[:chain_length]
    large_group_ids = ids[chain_length:-600]
    other_ids = ids[-600:]
    rows = [
        (member, position + offset)
        for position, member in enumerate(chain_ids)
        for offset in (0, 1)
    ]
    rows += [(member, -1) for member in large_group_ids]
    rows += [(other_ids[0], -group) for group in range(2, 60)]
    rows += [(rng.choice(other_ids), -rng.randrange(1, 500)) for _ in range(520)]
    return rows + rows[::7], chain_ids, other_ids


def compute_distances(memberships, source):
    """Return the shortest hop count from `source` to each reachable member."""
    groups_by_member = defaultdict(set)
    members_by_group = defaultdict(set)
    for member, group in memberships:
        groups_by_member[member].add(group)
        members_by_group[group].add(member)
    distances, frontier, hops = {}, {source}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        frontier = {
            neighbour
            for member in frontier
            for g in groups_by_member[member]
            for neighbour in members_by_group[g]
        } - distances.keys()
        hops += 1
    return distances


@pytest.fixture
def passes(monkeypatch):
    """Return a list that records the DataFrame materialized on each pass over the edges."""
    materialized = []
    monkeypatch.setattr(
        graph, "written_out", lambda df: materialized.append(df) or written_out(df)
    )
    return materialized


def test_connected_components_converge_in_few_passes_on_long_chain(spark, passes):
    memberships, _, _ = generate_memberships(random.Random(1), chain_length=2000)
    component_by_member = {}
    for member in sorted({member for member, _ in memberships}):
        if member not in component_by_member:
            component_by_member |= dict.fromkeys(
                compute_distances(memberships, member), member
            )
    result_df = graph.find_connected_components(
        create_literal_df(spark, memberships, "member int, group int")
    )
    assert_same_rows(
        result_df,
        [
            (member, component)
            for member, component in component_by_member.items()
            if member != component
        ],
    )
    assert len(passes) <= 15


def test_connected_components_scale_to_very_long_chain(spark, passes):
    chain_df = spark.range(50_000).selectExpr(
        "xxhash64(id) AS left", "xxhash64(id + 1) AS right"
    )
    assert graph.find_components_from_edges(chain_df).groupBy(
        "component"
    ).count().select("count").collect() == [(50_000,)]
    assert len(passes) <= 20


def test_nearest_sources_break_ties_by_smallest_source_id(spark):
    memberships, chain_ids, other_ids = generate_memberships(
        random.Random(2), chain_length=17
    )
    sources = [chain_ids[0], chain_ids[10], *other_ids[1:40]]
    candidates_by_member = defaultdict(list)
    for source in sources:
        for member, hops in compute_distances(memberships, source).items():
            candidates_by_member[member].append((hops, source))
    result_df = graph.find_nearest_sources(
        create_literal_df(spark, memberships, "member int, group int"),
        create_literal_df(spark, [(s,) for s in sources], "member int"),
    )
    assert_same_rows(
        result_df.select("member", "hops", "source"),
        [
            (member, *min(candidates))
            for member, candidates in candidates_by_member.items()
        ],
    )


def test_edges_scanned_per_hop_decrease_along_chain(spark, monkeypatch):
    edge_counts = []
    original_neighbours = graph._neighbours
    monkeypatch.setattr(
        graph,
        "_neighbours",
        lambda *args: edge_counts.append(args[0].count()) or original_neighbours(*args),
    )
    chain_df = spark.range(24).selectExpr(
        "(id + 1) div 2 AS member", "id div 2 AS group"
    )
    result_df = graph.find_nearest_sources(chain_df, chain_df.filter("member = 0"))
    assert_same_rows(result_df.select("member", "hops"), zip(range(13), range(13)))
    assert all(
        edge_count <= 4 / 3 * (25 - 2 * hops)
        for hops, edge_count in enumerate(edge_counts)
    )


def test_each_pass_deletes_previous_edge_files(spark, monkeypatch, tmp_path, passes):
    monkeypatch.setattr(session, "shared_folder", lambda _: str(tmp_path))
    assert (
        graph.find_components_from_edges(
            spark.range(8).selectExpr("id", "id + 1 AS next")
        ).count()
        == 8
    )
    assert len(passes) > len(list(tmp_path.iterdir())) == 1
