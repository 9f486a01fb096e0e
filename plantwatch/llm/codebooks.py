"""Quantiser codebooks and query-time cell traversal for an inverted multi-index."""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_KMEANS_ITERATIONS = 12
_ROWS_PER_CHUNK = 2048


class Codebooks(NamedTuple):
    """Two equally sized codebooks, one per half of a vector. A cell is a pair of centroids.

    Query-to-centroid distance is the negative inner product unless `euclidean` is set. Euclidean
    distance often suits equal-norm vectors, where the inner product overrates high-norm centroids.
    """

    first: np.ndarray
    second: np.ndarray
    euclidean: bool = False

    @property
    def cells(self) -> int:
        return len(self.first) * len(self.second)

    @property
    def dimensions(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell id, given by the nearest centroid for each of its halves."""
        first_codes, second_codes = map(
            _find_nearest_centroids, np.hsplit(vectors, 2), (self.first, self.second)
        )
        return first_codes * len(self.second) + second_codes

    def distances(self, query: np.ndarray) -> list[np.ndarray]:
        """Return each query half's distance to every centroid, omitting a constant term."""
        halves = zip((self.first, self.second), np.split(query, 2), strict=True)
        return [
            self.euclidean * (codebook**2).sum(axis=1) / 2 - codebook @ half
            for codebook, half in halves
        ]

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells by increasing total distance to the query (multi-sequence algorithm).

        The centroids of each half are ranked, and a heap holds the frontier in the grid of ranks,
        so cells are scored lazily as the traversal reaches them.
        """
        distances = self.distances(query)
        rows, columns = (np.argsort(half, kind="stable").tolist() for half in distances)
        row_dists, column_dists = (np.sort(half).tolist() for half in distances)
        frontier = [(row_dists[0] + column_dists[0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield rows[row] * len(columns) + columns[column]
            if column + 1 < len(columns):
                heapq.heappush(
                    frontier,
                    (row_dists[row] + column_dists[column + 1], row, column + 1),
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(
                    frontier, (row_dists[row + 1] + column_dists[0], row + 1, 0)
                )


def fit_codebooks(sample: np.ndarray, centroids: int) -> Codebooks:
    """Run k-means on each half of `sample`, which must be shuffled and have an even dimension."""
    return Codebooks(*(_kmeans(half, centroids) for half in np.hsplit(sample, 2)))


def scan_fraction_for_recall(
    codebooks: Codebooks,
    cell_sizes: np.ndarray,
    queries: np.ndarray,
    neighbour_cells: list[np.ndarray],
    recall: float,
) -> float:
    """Return the fraction of index entries that must be scanned to reach the target `recall`.

    `cell_sizes` holds the entry count per cell, and `neighbour_cells` holds the cells of each
    query's true neighbours. Returns 1 if there are no neighbours.
    """
    scan_fractions = []
    for query, cells in zip(queries, neighbour_cells, strict=True):
        order = np.argsort(np.add.outer(*codebooks.distances(query)), axis=None)
        cumulative_fraction = np.empty(codebooks.cells)
        cumulative_fraction[order] = np.cumsum(cell_sizes[order]) / cell_sizes.sum()
        scan_fractions += cumulative_fraction[cells].tolist()
    return float(np.quantile(scan_fractions or [1], recall, method="higher"))


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    chunks = np.array_split(points, len(points) // _ROWS_PER_CHUNK + 1)
    return np.concatenate(
        [(chunk @ centroids.T - half_sq_norms).argmax(axis=1) for chunk in chunks]
    )


def _kmeans(points: np.ndarray, n_clusters: int) -> np.ndarray:
    centroids = points[:n_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        sums = np.column_stack(
            [np.bincount(assignments, feature, len(centroids)) for feature in points.T]
        )
        np.divide(sums, cluster_sizes, out=centroids, where=cluster_sizes > 0)
    return centroids
