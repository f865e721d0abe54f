"""Balanced k-means clustering, and a centroid graph for approximate nearest-neighbour search."""

from dataclasses import dataclass

import numpy as np

GRAPH_DEGREE = 24
_ENTRY_POINTS = 16
_ITERATIONS = 6
_BATCH_ROWS = 256


@dataclass(frozen=True)
class CentroidGraph:
    """A strongly connected neighbour graph over cluster centroids."""

    centroids: np.ndarray
    edges: np.ndarray

    def search(
        self, points: np.ndarray, beam_width: int, max_ratio: float = 1.0
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find nearby centroids by beam search.

        Returns point indices, centroid indices and distances, nearest first for each point. A
        centroid is kept and expanded while it is among the `beam_width` nearest visited, or within
        `max_ratio` times the distance of the nearest.
        """
        offsets = range(0, len(points), _BATCH_ROWS)
        parts = [
            self._walk(points[i : i + _BATCH_ROWS], beam_width, max_ratio)
            for i in offsets
        ]
        rows = [part[0] + offset for part, offset in zip(parts, offsets)]
        return np.concatenate(rows), *(
            np.concatenate([part[i] for part in parts]) for i in (1, 2)
        )

    def _walk(
        self, points: np.ndarray, beam_width: int, max_ratio: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        visited = np.zeros((len(points), len(self.centroids)), bool)
        frontier = visited.copy()
        frontier[:, :: max(len(self.centroids) // _ENTRY_POINTS, 1)] = True
        rows = nodes = np.zeros(0, np.int64)
        distances = np.zeros(0)
        while frontier.any():
            visited |= frontier
            new_rows, new_nodes = np.nonzero(frontier)
            new_distances = [
                np.linalg.norm(self.centroids[node_mask] - points[row], axis=1)
                for row, node_mask in enumerate(frontier)
                if node_mask.any()
            ]
            num_existing = len(rows)
            rows = np.concatenate([rows, new_rows])
            nodes = np.concatenate([nodes, new_nodes])
            distances = np.concatenate([distances, *new_distances])

            order = np.lexsort((nodes, distances, rows))
            ranks, ratios = ranks_and_ratios(rows[order], distances[order])
            selected = order[(ranks < beam_width) | (ratios <= max_ratio)]
            to_expand = selected[selected >= num_existing]
            frontier[rows[to_expand, None], self.edges[nodes[to_expand]]] = True
            frontier &= ~visited
            rows = rows[selected]
            nodes = nodes[selected]
            distances = distances[selected]
        return rows, nodes, distances


def ranks_and_ratios(
    rows: np.ndarray, distances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sorted result's 0-based rank and its ratio to the point's minimum distance."""
    group_starts = rows.searchsorted(rows)
    clipped = np.maximum(distances, 1e-9)
    return np.arange(len(rows)) - group_starts, clipped / clipped[group_starts]


def fit_centroid_graph(sample: np.ndarray, n_clusters: int) -> CentroidGraph:
    """Fit balanced clusters and link each centroid to its nearest neighbours and ring successor."""
    centroids = np.array(_balanced_kmeans(sample, n_clusters, np.random.default_rng(0)))
    for _ in range(_ITERATIONS):
        labels = _nearest(sample, centroids, 1)[:, 0]
        sizes = np.bincount(labels, minlength=n_clusters)
        sums = np.column_stack(
            [np.bincount(labels, column, n_clusters) for column in sample.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    ring = (np.arange(n_clusters) + 1) % n_clusters
    neighbours = _nearest(centroids, centroids, min(GRAPH_DEGREE, n_clusters))
    return CentroidGraph(centroids, np.column_stack([neighbours, ring]))


def _balanced_kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list:
    """Recursively bisect the points with 2-means, choosing splits that keep cluster sizes equal."""
    if n_clusters == 1:
        return [points.mean(axis=0)]
    half = n_clusters // 2
    split_index = len(points) * half // n_clusters
    direction = rng.standard_normal(points.shape[1], points.dtype)
    for _ in range(_ITERATIONS):
        order = np.argpartition(points @ direction, split_index)
        left = points[order[:split_index]]
        right = points[order[split_index:]]
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _balanced_kmeans(left, half, rng) + _balanced_kmeans(
        right, n_clusters - half, rng
    )


def _nearest(points: np.ndarray, centroids: np.ndarray, k: int) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    indices = []
    for offset in range(0, len(points), _BATCH_ROWS):
        distance_scores = (
            half_sq_norms - points[offset : offset + _BATCH_ROWS] @ centroids.T
        )
        indices.append(np.argpartition(distance_scores, k - 1, axis=1)[:, :k].copy())
    return np.concatenate(indices)
