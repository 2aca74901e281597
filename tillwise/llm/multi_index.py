"""Inverted multi-index (Babenko and Lempitsky 2012): codebooks, cell traversal and inverted lists."""

import heapq
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

_KMEANS_ITERATIONS = 12


class MultiIndex:
    """Product quantiser over the two halves of a vector. Each of its `side * side` cells is a pair of centroids."""

    def __init__(self, sample: np.ndarray, side: int) -> None:
        self.side = min(side, len(sample))
        self._codebooks = [
            _fit_kmeans(half, self.side) for half in np.array_split(sample, 2, axis=1)
        ]

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        rows, columns = map(
            _find_nearest_centroids, np.array_split(vectors, 2, axis=1), self._codebooks
        )
        return rows * self.side + columns

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells in ascending order of summed centroid distance (negative inner product) to the query.

        Both codebooks are sorted by distance, so the heap holds only the frontier: the next pair in each active row.
        """
        distances = [
            -codebook @ half
            for codebook, half in zip(self._codebooks, np.array_split(query, 2))
        ]
        rows, columns = (
            np.argsort(values, kind="stable").tolist() for values in distances
        )
        row_distances, column_distances = (
            np.sort(values).tolist() for values in distances
        )
        frontier = [(row_distances[0] + column_distances[0], 0, 0)]
        side = self.side
        while frontier:
            _, row, column = frontier[0]
            yield rows[row] * side + columns[column]
            if column + 1 < side:
                heapq.heapreplace(
                    frontier,
                    (
                        row_distances[row] + column_distances[column + 1],
                        row,
                        column + 1,
                    ),
                )
            else:
                heapq.heappop(frontier)
            if column == 0 and row + 1 < side:
                heapq.heappush(
                    frontier, (row_distances[row + 1] + column_distances[0], row + 1, 0)
                )


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def _fit_kmeans(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit k-means centroids. Assumes shuffled input, so the first distinct points give a random initialisation."""
    unique_indices = np.sort(np.unique(points, axis=0, return_index=True)[1])
    centroids = points[np.resize(unique_indices, n_clusters)]
    for _ in range(_KMEANS_ITERATIONS):
        membership = (
            _find_nearest_centroids(points, centroids) == np.arange(n_clusters)[:, None]
        )
        cluster_sizes = membership.sum(axis=1, keepdims=True)
        centroids = np.where(
            cluster_sizes > 0,
            membership @ points / np.maximum(cluster_sizes, 1),
            centroids,
        )
    return centroids


class InvertedLists:
    """Index entries for a single task, grouped by cell."""

    def __init__(self, ids: np.ndarray, cells: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(cells, kind="stable")
        self.ids = ids[order]
        self.cells = cells[order]
        self._vectors = vectors[order]
        non_empty_cells, starts = np.unique(self.cells, return_index=True)
        self._lists = {
            cell: slice(*bounds)
            for cell, bounds in zip(non_empty_cells, pairwise([*starts, len(ids)]))
        }
        # Rounding tolerance: summation order changes an inner product with a unit query by less than half this value.
        self._rounding = (
            4
            * vectors.shape[1]
            * np.finfo(float).eps
            * np.linalg.norm(vectors, axis=1).max()
        )

    def rerank(
        self, query_ids: np.ndarray, queries: np.ndarray, probe_mask: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices and scores of each query's `k` nearest neighbours in its probed cells, excluding itself.

        Each cell is scored against all queries that probe it in one matrix product. That can round identical vectors
        differently, so the top candidates are rescored with einsum, which rounds consistently. Ties go to the smaller id.
        """
        approx_scores = np.full((len(self.ids), len(queries)), -np.inf)
        for cell, entries in self._lists.items():
            query_indices = np.flatnonzero(probe_mask[:, cell])
            approx_scores[entries, query_indices] = (
                self._vectors[entries] @ queries[query_indices].T
            )
        for query_id, query, estimates in zip(
            query_ids, queries, np.ascontiguousarray(approx_scores.T)
        ):
            estimates[self.ids == query_id] = -np.inf
            kth_score = (
                np.partition(estimates, -k)[-k] if len(estimates) > k else -np.inf
            )
            candidates = np.flatnonzero(
                estimates
                > np.nextafter(
                    kth_score - self._rounding * np.linalg.norm(query), -np.inf
                )
            )
            scores = np.einsum("vd,d->v", self._vectors[candidates], query)
            top_k = np.lexsort((self.ids[candidates], -scores))[:k]
            yield candidates[top_k], scores[top_k]
