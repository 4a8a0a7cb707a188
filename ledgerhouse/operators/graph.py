"""Graph algorithms over memberships: rows that assign a `member` to a `group`.

Two members are neighbours if they share a group. Groups are aggregated rather than expanded into
all member pairs, so one huge group costs no more than many small ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from ledgerhouse.operators.skew import broadcast_if_small, skew_join
from ledgerhouse.session import replace_materialized, new_scratch_path, written_out


def find_connected_components(memberships: DataFrame) -> DataFrame:
    """Map each `member` to its `component`, identified by its smallest member. That member itself is omitted."""
    group_bounds = memberships.groupBy("group").agg(
        F.min("member").alias("low"), F.max("member").alias("high")
    )
    shared = group_bounds.filter(col("low") != col("high")).drop("high")
    return find_components_from_edges(
        skew_join(memberships, shared, ["group"]).select("member", "low")
    )


def find_components_from_edges(pairs: DataFrame) -> DataFrame:
    """Like `find_connected_components`, for a graph given as a two-column edge list.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The edge count never grows, and a chain of n members takes about log n iterations.
    """
    edges = pairs.select(
        greatest(*pairs.columns).alias("high"), least(*pairs.columns).alias("low")
    )
    edges = written_out(edges.filter(col("high") != col("low")).distinct())
    while not _has_converged(edges):
        edges = replace_materialized(
            edges, written_out(_small_star(_large_star(edges)))
        )
    return edges.toDF("member", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    return skew_join(edges, min_neighbours, ["low"], "left").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each member and all its smaller neighbours to the smallest of them."""
    joined = skew_join(
        edges, edges.groupBy("high").agg(F.min("low").alias("least")), ["high"]
    )
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every member with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        posexplode(array("low", "high")).alias("is_high", "member")
    )
    degrees = endpoints.groupBy("member").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return degrees.filter("is_high = 1 AND edges > 1").isEmpty()


def with_component(
    members: DataFrame, components: DataFrame, member_col: str, name: str
) -> DataFrame:
    """Add the component of `member_col` as column `name`. A member missing from `components` is its own component."""
    labels = components.select(
        col("member").alias(member_col), col("component").alias(name)
    )
    return skew_join(members, labels, [member_col], "left").withColumn(
        name, coalesce(name, member_col)
    )


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable `member` with its nearest `source` and distance in `hops`. Ties go to the smallest source.

    Runs a multi-source breadth-first search over multi-member groups, one iteration per hop, appending each level
    to one table. Visited members' memberships are pruned whenever they make up a quarter of those remaining.
    """
    group_sizes = memberships.groupBy("group").count()
    shared = skew_join(
        memberships, group_sizes.filter("count > 1"), ["group"], "left_semi"
    )
    shared = written_out(
        skew_join(
            shared, shared.groupBy("member").agg(count("*").alias("degree")), ["member"]
        )
    )
    seeds = sources.select("member", col("member").alias("source")).distinct()
    levels = _BfsLevels(
        seeds.join(shared.select("member", "degree").distinct(), "member", "left")
    )
    remaining_count = shared.count()
    visited_count = 0
    first_unpruned_hop = 0
    while level_memberships := levels.last[-1].agg(F.sum("degree")).first()[0]:
        if 4 * visited_count >= remaining_count:
            visited = levels.read().filter(
                f"hops BETWEEN {first_unpruned_hop} AND {levels.hops - 1} AND degree > 0"
            )
            unvisited = skew_join(
                shared,
                broadcast_if_small(visited.select("member"), visited_count),
                ["member"],
                "left_anti",
            )
            shared = replace_materialized(shared, written_out(unvisited))
            remaining_count = remaining_count - visited_count
            visited_count = 0
            first_unpruned_hop = levels.hops
        levels.add(
            _expand_frontier(
                _neighbours(shared, levels.last[-1], level_memberships), levels.last
            )
        )
        visited_count += level_memberships
    return levels.read().drop("degree")


class _BfsLevels:
    """BFS levels, stored in the shared scratch directory as one table partitioned by `hops`. `last` holds the last two."""

    def __init__(self, initial_level: DataFrame):
        self.hops, self.last = -1, []
        self._spark = initial_level.sparkSession
        self._schema = initial_level.schema
        self._folder = new_scratch_path(self._spark)
        self.add(initial_level)

    def add(self, level: DataFrame) -> None:
        self.hops += 1
        path = f"{self._folder}/hops={self.hops}"
        level.write.parquet(path)
        self.last = [
            *self.last[-1:],
            self._spark.read.schema(self._schema).parquet(path),
        ]

    def read(self) -> DataFrame:
        return self._spark.read.schema(
            f"{self._schema.toNullable().toDDL()}, hops int"
        ).parquet(self._folder)


def _neighbours(
    shared: DataFrame, level: DataFrame, level_memberships: int
) -> DataFrame:
    """Return the members that share a group with `level`, with the smallest source that reached each group.

    `level_memberships` is an upper bound on the level's member and group counts. If it is small, both are
    broadcast, which avoids large shuffles in the long tail of the search.
    """
    members = broadcast_if_small(
        level.filter("degree > 0").drop("degree"), level_memberships
    )
    groups = (
        skew_join(shared, members, ["member"])
        .groupBy("group")
        .agg(F.min("source").alias("source"))
    )
    return skew_join(
        shared, broadcast_if_small(groups, level_memberships), ["group"]
    ).drop("group")


def _expand_frontier(neighbours: DataFrame, last_levels: list[DataFrame]) -> DataFrame:
    """Return the next BFS level. A visited neighbour must be in the last two levels, so only those are checked."""
    visited = reduce(DataFrame.union, last_levels).withColumn("seen", lit(True))
    return (
        visited.unionByName(neighbours.withColumn("seen", lit(False)))
        .groupBy("member")
        .agg(
            F.min("source").alias("source"),
            F.max("degree").alias("degree"),
            bool_or("seen").alias("seen"),
        )
        .filter("NOT seen")
        .drop("seen")
    )
