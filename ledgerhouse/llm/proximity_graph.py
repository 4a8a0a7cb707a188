"""Proximity graph for approximate nearest neighbour search over one shard of unit vectors.

Based on Subramanya et al., "DiskANN: Fast Accurate Billion-point Nearest Neighbor Search on a Single Node" (2019).
Inserts and queries run in batches whose searches advance in lockstep, so they can be vectorized with NumPy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ledgerhouse.llm.words import concat_ranges

NO_POINT = -1

_NUM_ENTRY_POINTS = 16
_CELLS_PER_BATCH = 2**22
_MAX_BATCH = 256
# A beam entry is packed into one int64, from high to low bits: distance, point id, expanded flag.
_EMPTY_ENTRY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class GraphParams:
    """Graph build parameters. Pruning keeps up to `degree` edges per point and reruns above 1.5 times that many.

    Candidate edges come from searches of width `build_beam`. An edge is pruned if a selected neighbour is closer to
    its target by the factor `relaxation`, in squared distance. Values above 1 keep some longer edges, which shorten
    searches.
    """

    degree: int = 32
    build_beam: int = 48
    relaxation: float = 1.2


@dataclass(frozen=True)
class ProximityGraph:
    """`edges[i]` lists the neighbours of `points[i]`, padded with `NO_POINT`. Searches start from all `entries`."""

    points: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, params: GraphParams) -> ProximityGraph:
        """Build a graph over unit vectors in which every point is reachable from the entry points."""
        order = np.random.default_rng(0).permutation(len(points))
        edges = np.full(
            (len(points), params.degree + params.degree // 2), NO_POINT, np.int32
        )
        num_inserted = 1
        while num_inserted < len(points):
            graph = cls(points, edges, order[: min(num_inserted, _NUM_ENTRY_POINTS)])
            # Points in the same batch cannot be candidates for each other, so keep batches small relative to the graph.
            batch = order[
                num_inserted : num_inserted
                + min(1 + num_inserted // 4, graph.batch_size(params.build_beam))
            ]
            _, candidates = graph.search(points[batch], params.build_beam)
            edges[batch, : params.degree] = robust_prune(
                points, batch, candidates, params
            )
            graph._link_back(batch, params)
            num_inserted += len(batch)
        return cls(
            points, edges, _ensure_reachability(edges, order[:_NUM_ENTRY_POINTS])
        )

    def batch_size(self, beam_width: int) -> int:
        """Return how many search or prune operations with `beam_width` candidates fit in the batch memory budget."""
        num_points, dimensions = self.points.shape
        cells_per_query = max(
            num_points // 4, len(self.entries), beam_width * max(beam_width, dimensions)
        )
        return max(1, min(_MAX_BATCH, _CELLS_PER_BATCH // cells_per_query))

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `beam_width` nearest points found and all expanded points for each query, both padded.

        Each step of the beam search expands the nearest unexpanded point in the beam, until none remain.
        """
        visited = np.zeros((len(queries), len(self.points) + 1), bool)
        visited[:, self.entries] = visited[:, NO_POINT] = True
        initial = _pack_beam_entries(
            queries @ self.points[self.entries].T, self.entries
        )
        beams = np.sort(
            np.hstack([initial, np.full((len(queries), beam_width), _EMPTY_ENTRY)])
        )[:, :beam_width].copy()
        expanded = []
        while len(
            active := np.flatnonzero((is_unexpanded := beams & 1 == 0).any(axis=1))
        ):
            beam_idx = is_unexpanded[active].argmax(axis=1)
            beams[active, beam_idx] |= 1
            expanded.append(np.full(len(queries), NO_POINT))
            expanded[-1][active] = _unpack_point_ids(beams[active, beam_idx])

            neighbours = self.edges[expanded[-1][active]]
            rows, columns = np.nonzero(~visited[active[:, None], neighbours])
            query_ids = active[rows]
            unvisited = neighbours[rows, columns]
            visited[query_ids, unvisited] = True
            new_entries = np.full(neighbours.shape, _EMPTY_ENTRY)
            cosines = np.einsum(
                "ij,ij->i",
                self.points.take(unvisited, axis=0),
                queries.take(query_ids, axis=0),
            )
            new_entries[rows, columns] = _pack_beam_entries(cosines, unvisited)
            beams[active] = np.sort(np.hstack([beams[active], new_entries]))[
                :, :beam_width
            ]
        return (
            np.where(beams == _EMPTY_ENTRY, NO_POINT, _unpack_point_ids(beams)),
            np.array(expanded).T,
        )

    def _link_back(self, batch: np.ndarray, params: GraphParams) -> None:
        """Add a reverse edge for each new edge, and prune the targets whose adjacency lists overflow."""
        rows, columns = np.nonzero(self.edges[batch] != NO_POINT)
        edge_targets = self.edges[batch[rows], columns]
        targets, counts = np.unique(edge_targets, return_counts=True)
        reverse_edges = np.full((len(targets), counts.max()), NO_POINT, np.int32)
        indices = np.repeat(np.arange(len(targets)), counts), concat_ranges(
            np.zeros_like(counts), counts
        )
        reverse_edges[indices] = batch[rows][np.argsort(edge_targets, kind="stable")]

        capacity = self.edges.shape[1]
        merged = np.sort(np.hstack([self.edges[targets], reverse_edges]))[:, ::-1]
        self.edges[targets] = merged[:, :capacity]
        overflowing = np.flatnonzero(merged[:, capacity] != NO_POINT)
        chunk_size = self.batch_size(merged.shape[1])
        self.edges[targets[overflowing]] = NO_POINT
        for chunk in (
            overflowing[start : start + chunk_size]
            for start in range(0, len(overflowing), chunk_size)
        ):
            self.edges[targets[chunk], : params.degree] = robust_prune(
                self.points, targets[chunk], merged[chunk], params
            )


def robust_prune(
    points: np.ndarray, sources: np.ndarray, candidates: np.ndarray, params: GraphParams
) -> np.ndarray:
    """Select up to `params.degree` of each source's distinct candidates, favouring diverse directions over proximity.

    A candidate's occlusion factor is its distance to the source divided by its distance to the nearest selected
    neighbour. Each step selects the nearest candidate with a factor below 1, falling back to the nearest with a
    factor below `params.relaxation`.
    """
    rows = np.arange(len(sources))
    distances = _cosine_distances(
        np.einsum("ijk,ik->ij", points[candidates], points[sources])
    )
    order = np.argsort(np.where(candidates == NO_POINT, np.inf, distances), axis=1)
    candidates = np.take_along_axis(candidates, order, 1)
    distances = np.take_along_axis(distances, order, 1)
    vectors = points[candidates]
    cosines = vectors @ vectors.transpose(0, 2, 1)

    occlusion = np.where(candidates == NO_POINT, np.float32(np.inf), np.float32(0))
    selected = np.full((len(sources), params.degree), NO_POINT, np.int32)
    for slot in range(params.degree):
        best = (
            (occlusion >= 1).astype(np.int8) + (occlusion >= params.relaxation)
        ).argmin(axis=1)
        selected[:, slot] = np.where(
            occlusion[rows, best] < params.relaxation, candidates[rows, best], NO_POINT
        )
        occlusion = np.maximum(
            occlusion, distances / _cosine_distances(cosines[rows, best])
        )
        occlusion[rows, best] = np.inf
    return selected


def _cosine_distances(cosines: np.ndarray) -> np.ndarray:
    """Return cosine distances (half the squared distance between unit vectors), clamped above zero."""
    return np.maximum(1 - cosines, np.float32(1e-9))


def _pack_beam_entries(cosines: np.ndarray, point_ids: np.ndarray) -> np.ndarray:
    return (
        _cosine_distances(cosines).view(np.int32).astype(np.int64) << 32
        | point_ids << 1
    )


def _unpack_point_ids(entries: np.ndarray) -> np.ndarray:
    return (entries & 0xFFFFFFFF) >> 1


def _ensure_reachability(edges: np.ndarray, entry_points: np.ndarray) -> np.ndarray:
    """Return `entry_points`, extended to cover any points that pruning left unreachable."""
    visited = np.zeros(len(edges) + 1, bool)
    visited[NO_POINT] = True
    frontier = entry_points
    entry_points = list(entry_points)
    while len(frontier):
        visited[frontier] = True
        frontier = np.unique(edges[frontier])
        frontier = frontier[~visited[frontier]]
        if not len(frontier):
            frontier = np.flatnonzero(~visited)[:1]
            entry_points.extend(frontier)
    return np.array(entry_points)
