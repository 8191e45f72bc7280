"""The in-memory part of the vector index: balanced centroids and a graph to search them.

All points and centroids are unit vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BISECTION_STEPS = 6
_NEAREST_LINKS = 16
_RANDOM_LINKS = 4
# A search expands at least this many of the nearest centroids it has visited.
_BEAM_WIDTH = 16
_POINT_BATCH_SIZE = 512


@dataclass(frozen=True)
class CentroidGraph:
    """A graph of centroids with nearest-neighbour, random shortcut and ring edges."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, max_clusters: int) -> CentroidGraph:
        """Split a sample into up to ``max_clusters`` balanced clusters and link their centroids."""
        rng = np.random.default_rng(0)
        centroids = np.unique(
            _bisect(sample, min(max_clusters, len(sample)), rng), axis=0
        )
        num_centroids = len(centroids)
        neighbours, _ = find_nearest_centroids(centroids, centroids, _NEAREST_LINKS + 1)
        shortcuts = rng.integers(num_centroids, size=(num_centroids, _RANDOM_LINKS))
        ring = (np.arange(num_centroids)[:, None] + 1) % num_centroids
        return cls(centroids, np.hstack([neighbours, shortcuts, ring]).astype(np.int32))

    def search(self, point: np.ndarray, ratio: float, at_least: int) -> np.ndarray:
        """Return indices of centroids within ``ratio`` times the nearest distance, nearest first.

        The search expands every centroid within that ratio or the beam until the frontier is empty.
        The next nearest visited centroids fill the result up to ``at_least``.
        """
        visited = frontier = np.zeros(1, np.int32)
        dists = distances(point, self.centroids[visited])
        expanded = np.ones(1, bool)
        while len(frontier):
            unvisited = np.setdiff1d(self.links[frontier], visited)
            visited = np.append(visited, unvisited)
            dists = np.append(dists, distances(point, self.centroids[unvisited]))
            expanded = np.append(expanded, np.zeros(len(unvisited), bool))
            to_expand = (
                dists <= max(ratio * dists.min(), np.sort(dists)[:_BEAM_WIDTH][-1])
            ) & ~expanded
            frontier = visited[to_expand]
            expanded = expanded | to_expand
        num_within_ratio = np.count_nonzero(dists <= ratio * dists.min())
        return visited[
            np.argsort(dists, kind="stable")[: max(num_within_ratio, at_least)]
        ]


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute Euclidean distances, clamped just above zero to avoid division by zero in ratios."""
    return np.sqrt(np.maximum(2 - 2 * (points @ centroids.T), 1e-12))


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each point's ``k`` nearest centroids, nearest first."""
    k = min(k, len(centroids))
    indices, dists = [], []
    for start in range(0, len(points), _POINT_BATCH_SIZE):
        batch_dists = distances(points[start : start + _POINT_BATCH_SIZE], centroids)
        rows = np.arange(len(batch_dists))[:, None]
        top_k = np.argpartition(batch_dists, k - 1, axis=1)[:, :k]
        indices.append(top_k[rows, np.argsort(batch_dists[rows, top_k], axis=1)])
        dists.append(batch_dists[rows, indices[-1]])
    return np.vstack(indices), np.vstack(dists)


def _bisect(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Recursively split points with size-constrained 2-means and return the cluster centroids."""
    if num_clusters == 1:
        mean = points.mean(axis=0)
        norm = np.linalg.norm(mean)
        return [mean / norm if norm else points[0]]
    num_left_clusters = num_clusters // 2
    split_index = len(points) * num_left_clusters // num_clusters
    direction = rng.normal(size=points.shape[1])
    for _ in range(_BISECTION_STEPS):
        left, right = np.split(
            points[np.argsort(points @ direction, kind="stable")], [split_index]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return [
        *_bisect(left, num_left_clusters, rng),
        *_bisect(right, num_clusters - num_left_clusters, rng),
    ]
