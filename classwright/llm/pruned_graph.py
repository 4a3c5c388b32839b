"""A directed proximity graph over the unit vectors of one shard (Subramanya et al., 2019), for use inside tasks.

Nodes are inserted in batches of increasing size. A greedy search of the current graph finds each node's candidate
neighbours, and robust pruning keeps a diverse subset: a candidate is dropped if a selected neighbour is ``relaxation``
times closer to it than the node is. Every step is vectorised over many nodes or queries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from classwright.llm.arrays import concat_ranges

NO_NODE = -1

_NUM_ENTRY_POINTS = 8
_BATCH_SIZE = 256
# Each query tracks visited nodes in up to 2**_MEMORY_BITS slots. In a larger graph, nodes may be evicted and revisited.
_MEMORY_BITS = 16
# A beam entry is packed into one sortable integer. From high to low bits: distance, node id, expanded flag.
_EMPTY_ENTRY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class GraphBuilder:
    """Graph construction settings. Pruning keeps up to ``degree`` edges per node; reverse edges may add 50% more."""

    degree: int = 32
    beam_width: int = 64
    relaxation: float = 1.2

    def build(self, vectors: np.ndarray) -> np.ndarray:
        """Return each node's outgoing edges, padded with :data:`NO_NODE`. The vectors should be in random order."""
        edges = np.full(
            (len(vectors), self.degree + self.degree // 2), NO_NODE, np.int32
        )
        n_inserted = 1
        while n_inserted < len(vectors):
            nodes = np.arange(
                n_inserted,
                min(n_inserted + min(n_inserted // 4 + 1, _BATCH_SIZE), len(vectors)),
            )
            _, candidates = _search(
                vectors[:n_inserted], edges, vectors[nodes], self.beam_width
            )
            edges[nodes, : self.degree] = self.prune(vectors, nodes, candidates)
            self._link_back(vectors, edges, nodes)
            n_inserted += len(nodes)
        # An extra edge to the next node forms a ring, so every node is reachable regardless of pruning.
        successors = np.roll(np.arange(len(vectors), dtype=np.int32), -1)
        return np.column_stack(
            [
                edges,
                np.where(
                    (edges == successors[:, None]).any(axis=1), NO_NODE, successors
                ),
            ]
        )

    def prune(
        self, vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Select each node's neighbours, nearest first: a strict pass, then a relaxed pass to fill remaining slots."""
        rows = np.arange(len(nodes))
        points = vectors[candidates]
        distances = np.where(
            candidates == NO_NODE, np.inf, _squared_distances(points, vectors[nodes])
        )
        pairwise_distances = np.maximum(2 - 2 * points @ points.transpose(0, 2, 1), 0)
        dist_to_selected = np.full(candidates.shape, np.inf, np.float32)
        selected = np.full((len(nodes), self.degree), NO_NODE, np.int32)
        degrees = np.zeros(len(nodes), np.int64)
        for factor in (1.0, self.relaxation**2):
            while True:
                eligible_distances = np.where(
                    factor * dist_to_selected > distances, distances, np.inf
                )
                nearest = eligible_distances.argmin(axis=1)
                active = np.flatnonzero(
                    np.isfinite(eligible_distances[rows, nearest])
                    & (degrees < self.degree)
                )
                if not len(active):
                    break
                nearest = nearest[active]
                selected[active, degrees[active]] = candidates[active, nearest]
                degrees[active] += 1
                distances[active, nearest] = np.inf
                dist_to_selected[active] = np.minimum(
                    dist_to_selected[active], pairwise_distances[active, nearest]
                )
        return selected

    def _link_back(
        self, vectors: np.ndarray, edges: np.ndarray, nodes: np.ndarray
    ) -> None:
        """Add reverse edges for the new nodes, and prune any adjacency lists that overflow."""
        rows, slots = np.nonzero(edges[nodes] != NO_NODE)
        neighbours = edges[nodes[rows], slots]
        targets, counts = np.unique(neighbours, return_counts=True)
        degrees = (edges[targets] != NO_NODE).sum(axis=1)
        capacity = edges.shape[1]
        adjacency = np.pad(
            edges[targets], [(0, 0), (0, counts.max())], constant_values=NO_NODE
        )
        sources = nodes[rows[np.argsort(neighbours, kind="stable")]]
        adjacency[
            np.repeat(np.arange(len(targets)), counts), concat_ranges(degrees, counts)
        ] = sources

        sizes = degrees + counts
        overflowing = np.argsort(sizes, kind="stable")[
            np.count_nonzero(sizes <= capacity) :
        ]
        for start in range(0, len(overflowing), _BATCH_SIZE):
            batch = overflowing[start : start + _BATCH_SIZE]
            adjacency[batch, : self.degree] = self.prune(
                vectors, targets[batch], adjacency[batch, : sizes[batch].max()]
            )
            adjacency[batch, self.degree :] = NO_NODE
        edges[targets] = adjacency[:, :capacity]


def beam_search(
    vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the ``beam_width`` nearest nodes found for each query, padded with :data:`NO_NODE`."""
    batches = np.split(queries, range(_BATCH_SIZE, len(queries), _BATCH_SIZE))
    return np.concatenate(
        [_search(vectors, edges, batch, beam_width)[0] for batch in batches]
    )


def _search(
    vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each beam's nearest unexpanded node until none remain. Return the beams and the expanded nodes."""
    n_slots = min(len(vectors), 1 << _MEMORY_BITS)
    visited = np.zeros(
        (len(queries), n_slots), np.min_scalar_type(len(vectors) // n_slots + 1)
    )
    beams = np.full((len(queries), width), _EMPTY_ENTRY)
    active = np.arange(len(queries))
    expanded = []
    candidates = np.tile(
        np.arange(min(_NUM_ENTRY_POINTS, len(vectors))), (len(queries), 1)
    )
    while len(active):
        tag, slot = np.divmod(candidates, n_slots)
        query, edge = np.nonzero(
            (candidates != NO_NODE) & (visited[active[:, None], slot] != tag + 1)
        )
        visited[active[query], slot[query, edge]] = tag[query, edge] + 1
        dist_bits = _squared_distances(
            vectors.take(candidates, axis=0), queries[active]
        ).view(np.int32)[query, edge]
        entries = np.full(candidates.shape, _EMPTY_ENTRY)
        entries[query, edge] = (dist_bits.astype(np.int64) << 32) | (
            candidates[query, edge] << 1
        )
        merged = np.sort(np.hstack([beams[active], entries]), axis=1)
        if n_slots < len(vectors):
            merged[:, :-1][merged[:, :-1] >> 1 == merged[:, 1:] >> 1] = _EMPTY_ENTRY
            merged.sort(axis=1)
        beams[active] = merged = merged[:, :width]

        is_unexpanded = merged & 1 == 0
        has_unexpanded = is_unexpanded.any(axis=1)
        active = active[has_unexpanded]
        nearest = is_unexpanded.argmax(axis=1)[has_unexpanded]
        beams[active, nearest] |= 1
        expanded.append(np.full(len(queries), NO_NODE))
        expanded[-1][active] = _decode_node_ids(beams[active, nearest])
        candidates = edges[expanded[-1][active]]
    return _decode_node_ids(beams), np.column_stack(expanded)


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return np.where(entries == _EMPTY_ENTRY, NO_NODE, (entries & 0xFFFFFFFF) >> 1)


def _squared_distances(points: np.ndarray, origins: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from each ``origins[i]`` to every unit vector in ``points[i]``."""
    return np.abs(2 - 2 * (points @ origins[:, :, None])[..., 0])
