"""Inverted multi-index (Babenko and Lempitsky, 2012): a grid of cells over the two halves of unit vectors."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import xxhash

KMEANS_ROUNDS = 15
CALIBRATION_QUERIES = 400


@dataclass(frozen=True)
class MultiIndex:
    """Centroids for the first (`rows`) and second (`columns`) subvectors. A search visits the nearest `probes` cells."""

    rows: np.ndarray
    columns: np.ndarray
    probes: int

    @classmethod
    def fit(
        cls,
        unit_vectors: np.ndarray,
        n_centroids: int,
        n_neighbours: int,
        recall: float,
    ) -> MultiIndex:
        """Train centroids on half of the sample and calibrate the probe count for the target recall on the other half.

        Vectors are deduplicated and sorted by hash, so the split and the queries don't depend on input order.
        """
        unit_vectors = np.unique(unit_vectors, axis=0)
        unit_vectors = unit_vectors[
            np.argsort(
                [xxhash.xxh3_64_hexdigest(vector.tobytes()) for vector in unit_vectors],
                kind="stable",
            )
        ]
        index = cls(
            *(
                _kmeans(subvectors, n_centroids)
                for subvectors in np.hsplit(unit_vectors[::2], 2)
            ),
            probes=0,
        )
        depths = list(index._depths_of_neighbours(unit_vectors[1::2], n_neighbours))
        # Fall back to exhaustive search if there are too few neighbours to estimate a recall this high.
        if len(depths) * (1 - recall) < 5:
            return index.exhaustive()
        return replace(index, probes=int(np.quantile(depths, recall, method="higher")))

    @property
    def width(self) -> int:
        """The vector dimension."""
        return 2 * self.rows.shape[1]

    def exhaustive(self) -> MultiIndex:
        """Return a copy of the index that probes every cell (brute-force search)."""
        return replace(self, probes=len(self.rows) * len(self.columns))

    def deepened(
        self,
        unit_vectors: np.ndarray,
        rows: np.ndarray,
        columns: np.ndarray,
        recall: float,
    ) -> MultiIndex:
        """Return a copy with enough probes for at least a `recall` fraction of vectors to reach their given cells."""
        depths = [
            _probe_depths(*args)
            for args in zip(*self.distances(unit_vectors), rows, columns)
        ]
        return replace(
            self,
            probes=max(self.probes, int(np.quantile(depths, recall, method="higher"))),
        )

    def distances(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return squared distances from each subvector to its centroids, omitting the subvector's own squared norm."""
        first_halves, second_halves = np.hsplit(unit_vectors, 2)
        return _distances(first_halves, self.rows), _distances(
            second_halves, self.columns
        )

    def cells(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column of each vector's nearest cell."""
        row_distances, column_distances = self.distances(unit_vectors)
        return row_distances.argmin(axis=1), column_distances.argmin(axis=1)

    def _depths_of_neighbours(
        self, unit_vectors: np.ndarray, n_neighbours: int
    ) -> Iterator[int]:
        """Yield the number of probes needed to find each true nearest neighbour of the calibration queries."""
        rows, columns = self.cells(unit_vectors)
        for query_index, (row_distances, column_distances) in enumerate(
            zip(*self.distances(unit_vectors[:CALIBRATION_QUERIES]))
        ):
            nearest = np.argsort(-(unit_vectors @ unit_vectors[query_index]))[
                : n_neighbours + 1
            ]
            nearest = nearest[nearest != query_index]
            yield from _probe_depths(
                row_distances, column_distances, rows[nearest], columns[nearest]
            )


def nearest_cells(
    row_distances: np.ndarray, column_distances: np.ndarray, n_cells: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Return the `n_cells` cells with the smallest summed distance, grouped as (row, columns) pairs.

    Uses the multi-sequence algorithm: both sets of centroids are sorted by distance and a heap tracks the frontier
    of visited cells, so cells beyond the frontier are never evaluated.
    """
    rows = np.argsort(row_distances, kind="stable")
    columns = np.argsort(column_distances, kind="stable")
    sorted_row_distances = row_distances[rows].tolist()
    sorted_column_distances = column_distances[columns].tolist()
    visited_counts = [0] * len(sorted_row_distances)
    frontier = [(sorted_row_distances[0] + sorted_column_distances[0], 0)]
    for _ in range(
        min(n_cells, len(sorted_row_distances) * len(sorted_column_distances))
    ):
        row = heapq.heappop(frontier)[1]
        visited_counts[row] = column = visited_counts[row] + 1
        if column < len(sorted_column_distances):
            heapq.heappush(
                frontier,
                (sorted_row_distances[row] + sorted_column_distances[column], row),
            )
        if column == 1 and row + 1 < len(sorted_row_distances):
            heapq.heappush(
                frontier,
                (sorted_row_distances[row + 1] + sorted_column_distances[0], row + 1),
            )
    return (
        (row, columns[:n_visited])
        for row, n_visited in zip(rows.tolist(), visited_counts)
        if n_visited
    )


def _probe_depths(
    row_distances: np.ndarray,
    column_distances: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
) -> np.ndarray:
    """Return the worst-case number of probes a single query needs to reach each of the given cells."""
    cell_distances = np.add.outer(row_distances, column_distances)
    return np.searchsorted(
        np.sort(cell_distances, axis=None), cell_distances[rows, columns], "right"
    )


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Fit at most `n_centroids` centroids, deduplicating points first so a repeated vector seeds at most one."""
    points = np.unique(points, axis=0)
    if not len(points):
        return np.zeros((1, points.shape[1]))
    centroids = np.random.default_rng(0).permutation(points)[:n_centroids]
    for _ in range(KMEANS_ROUNDS):
        assignments = np.eye(len(centroids))[
            _distances(points, centroids).argmin(axis=1)
        ]
        cluster_sizes = assignments.sum(axis=0)[:, None]
        centroids = np.where(
            cluster_sizes > 0,
            assignments.T @ points / np.maximum(cluster_sizes, 1),
            centroids,
        )
    return centroids
