"""A vantage-point tree over whole-numbered centroids (Yianilos, 1993), for use inside tasks.

An inner node holds one centroid, the vantage point, and divides the others into a nearer and a farther half. Each
half lies in a ring around that point, so by the triangle inequality a vector is at least as far from all of the half
as it is from the ring. Only those bounds are floating-point numbers. Distances are compared as exact integers.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_NO_NODE = -1
# Bounds are lowered by this share, so that rounding never prunes a centroid that is exactly as near as the best.
_ROUNDING_TOLERANCE = 1e-12
_MAX_FRONTIER_ENTRIES = 1 << 21
_VECTOR_BATCH_SIZE = 4096


class NearestCentroids(NamedTuple):
    """Each vector's nearest centroid, its squared distance, and how many distances were ``measured`` to find it."""

    cluster: np.ndarray
    distance: np.ndarray
    measured: np.ndarray


@dataclass(frozen=True)
class VantageTree:
    """By node, from the root at 0: the centroids ``held``, the two ``children``, and their ``rings`` as two radii.

    The children of a leaf have rings that are infinitely far away.
    """

    centroids: np.ndarray
    held: np.ndarray
    children: np.ndarray
    rings: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray, leaf_size: int = 4) -> VantageTree:
        """Split at median distances. A vantage point is the centroid farthest from the middle of its node."""
        members = [np.arange(len(centroids))]
        held = []
        children = []
        rings = []
        for numbers in members:
            if len(numbers) <= max(leaf_size, 2):
                held.append(numbers)
                children.append([0, 0])
                rings.append(np.full((2, 2), np.inf))
                continue
            points = centroids[numbers]
            vantage = numbers[_squared_norms(points - points.mean(axis=0)).argmax()]
            others = numbers[numbers != vantage]
            radii = np.sqrt(_squared_norms(centroids[others] - centroids[vantage]))
            halves = np.array_split(np.argsort(radii, kind="stable"), 2)
            held.append([vantage])
            children.append([len(members), len(members) + 1])
            rings.append([radii[half[[0, -1]]] for half in halves])
            members += [others[half] for half in halves]
        width = max(map(len, held))
        padded = [
            np.pad(numbers, (0, width - len(numbers)), constant_values=_NO_NODE)
            for numbers in held
        ]
        return cls(centroids, np.array(padded), np.array(children), np.array(rings))

    def nearest(self, vectors: np.ndarray) -> NearestCentroids:
        """Find each vector's nearest centroid. Of equally near ones, the smallest number wins."""
        at_once = min(_MAX_FRONTIER_ENTRIES // len(self.held) + 1, _VECTOR_BATCH_SIZE)
        found = [
            self._search(portion)
            for portion in np.split(vectors, range(at_once, len(vectors), at_once))
        ]
        return NearestCentroids(*map(np.concatenate, zip(*found, strict=True)))

    def _search(self, vectors: np.ndarray) -> NearestCentroids:
        """Search best first. Every vector has its own frontier of nodes with bounds, and all take a step together."""
        rows = np.arange(len(vectors))
        best = NearestCentroids(
            np.zeros_like(rows),
            np.full_like(rows, np.iinfo(np.int64).max),
            np.zeros_like(rows),
        )
        nodes = np.zeros((len(rows), 1), np.int64)
        bounds = np.zeros((len(rows), 1))
        while len(rows):
            own = np.arange(len(rows))
            slot = bounds.argmin(axis=1)
            node = nodes[own, slot]
            to_vantage = np.sqrt(self._measure(vectors, rows, node, best))[:, None]
            radius, (inner, outer) = np.sqrt(best.distance[rows]), self.rings[
                node
            ].transpose(2, 0, 1)
            gaps = np.maximum(
                inner * (1 - _ROUNDING_TOLERANCE) - to_vantage,
                to_vantage * (1 - _ROUNDING_TOLERANCE) - outer,
            )
            gaps = np.maximum(gaps, bounds[own, slot, None])

            # One child takes the place of its parent, and the other that of a pruned node.
            nodes[own, slot], bounds[own, slot] = self.children[node, 0], gaps[:, 0]
            waiting = np.flatnonzero(gaps[:, 1] <= radius)
            if (bounds[waiting].max(axis=1) <= radius[waiting]).any():
                nodes = np.hstack([nodes, nodes])
                bounds = np.hstack([bounds, np.full_like(bounds, np.inf)])
            spare = bounds[waiting].argmax(axis=1)
            nodes[waiting, spare], bounds[waiting, spare] = (
                self.children[node[waiting], 1],
                gaps[waiting, 1],
            )

            # The radius is inclusive, since a centroid right on it may have a smaller number.
            goes_on = bounds.min(axis=1) <= radius
            rows = rows[goes_on]
            nodes = nodes[goes_on]
            bounds = bounds[goes_on]
        return best

    def _measure(
        self,
        vectors: np.ndarray,
        rows: np.ndarray,
        node: np.ndarray,
        best: NearestCentroids,
    ) -> np.ndarray:
        """Compare each row with the centroids that its node holds, and give its squared distance to the first."""
        for numbers in self.held[node].T[::-1]:
            row = rows[numbers != _NO_NODE]
            number = numbers[numbers != _NO_NODE]
            distance = _squared_norms(vectors[row] - self.centroids[number])
            wins = np.where(
                distance == best.distance[row],
                number < best.cluster[row],
                distance < best.distance[row],
            )
            best.cluster[row[wins]], best.distance[row[wins]] = (
                number[wins],
                distance[wins],
            )
            best.measured[row] += 1
        return distance


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", differences, differences)
