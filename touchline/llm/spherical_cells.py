"""Spherical k-means partitioning into overlapping cells, with margins estimated from the data."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from touchline.llm.batches import slice_by_size

_MAX_PRODUCTS_PER_BATCH = 2**22
_ITERATIONS = 10
_TRIAL_PAIRS = 4000
# Cell assignment uses single precision, so comparisons must tolerate rounding error.
_ROUNDING_TOLERANCE = 1e-4


def as_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert vectors to a zero-padded float64 matrix with one row per vector.

    Each row is scaled by a power of two, which preserves cosine similarity and prevents overflow
    when its values are squared.
    """
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return (matrix / np.maximum(norms, 1e-30)).astype(np.float32)


def blocks(n_vectors: int, matrix: np.ndarray) -> Iterator[slice]:
    """Split ``n_vectors`` rows into slices small enough to multiply with ``matrix`` at once."""
    return slice_by_size(np.full(n_vectors, sum(matrix.shape)), _MAX_PRODUCTS_PER_BATCH)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    assignments = [
        (points[block] @ centroids.T).argmax(axis=1)
        for block in blocks(len(points), centroids)
    ]
    return np.concatenate(assignments)


def spherical_kmeans(points: np.ndarray, n_cells: int, threshold: float) -> np.ndarray:
    """Fit up to ``n_cells`` unit centroids to ``points``, which must be normalized and shuffled.

    An initial centroid is dropped if its cosine similarity to an earlier one reaches ``threshold``,
    so that near-duplicates are not spread across many cells. An empty cell keeps its centroid.
    """
    candidates = points[:n_cells]
    first_matches = [
        (candidates[block] @ candidates.T >= threshold - _ROUNDING_TOLERANCE).argmax(
            axis=1
        )
        for block in blocks(len(candidates), candidates)
    ]
    centroids = candidates[np.concatenate(first_matches) == np.arange(len(candidates))]
    for _ in range(_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest_centroids(points, centroids), points)
        update_mask = np.linalg.norm(sums, axis=1) > 1e-6
        centroids[update_mask] = l2_normalize(sums[update_mask])
    return centroids


def _trial_pairs(
    points: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair sample points with synthetic points at a cosine similarity of exactly ``threshold``.

    The offsets follow the directions in which the data varies: towards each point's nearest
    neighbour in the first set of pairs, and towards an arbitrary point in the second.
    """
    sample, nearest = points[:_TRIAL_PAIRS], []
    for block in blocks(len(sample), points):
        similarity = sample[block] @ points.T
        nearest.append(
            np.where(similarity < 1 - _ROUNDING_TOLERANCE, similarity, -1).argmax(
                axis=1
            )
        )
    for targets in (points[np.concatenate(nearest)], np.roll(sample, 1, axis=0)):
        orthogonal = l2_normalize(
            targets - sample * (targets * sample).sum(axis=1, keepdims=True)
        )
        yield sample, threshold * sample + math.sqrt(1 - threshold**2) * orthogonal


def _boundary_distances(
    left: np.ndarray, right: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return each pair's two distances to the boundary between its cells, or 0 within one cell."""
    normals = l2_normalize(
        centroids[_nearest_centroids(left, centroids)]
        - centroids[_nearest_centroids(right, centroids)]
    )
    return np.abs([(points * normals).sum(axis=1) for points in (left, right)])


@dataclass(frozen=True)
class Cells:
    """Centroids and the boundary margins within which vectors are replicated to adjacent cells.

    Two primary members are compared if either is replicated to the other's cell, so ``reach`` is at
    most half the maximum distance between matching vectors. When a cell is split, a replica from
    another cell must itself be copied across the boundary, so it needs the wider ``visitor_reach``.
    """

    centroids: np.ndarray
    reach: float
    visitor_reach: float

    @classmethod
    def fit(
        cls, points: np.ndarray, n_cells: int, threshold: float, max_miss_rate: float
    ) -> "Cells":
        """Fit cells to unit ``points``, missing at most ``max_miss_rate`` of the trial pairs."""
        centroids = spherical_kmeans(points, n_cells, threshold)
        if not max_miss_rate:
            max_distance = math.sqrt(2 - 2 * threshold)
            return cls(centroids, max_distance / 2, max_distance)
        trial_distances = [
            _boundary_distances(*pairs, centroids)
            for pairs in _trial_pairs(points, threshold)
        ]
        primary_margin = max(
            np.quantile(distances.min(axis=0), 1 - max_miss_rate)
            for distances in trial_distances
        )
        replica_margin = max(
            np.quantile(distances, 1 - max_miss_rate) for distances in trial_distances
        )
        return cls(centroids, float(primary_margin), float(replica_margin))

    def place(
        self, points: np.ndarray, is_primary: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's nearest cell, core membership flag and mask of assigned cells."""
        similarity = points @ self.centroids.T
        nearest_cells = similarity.argmax(axis=1)
        max_similarity = similarity.max(axis=1)
        centroid_distances = np.sqrt(
            np.maximum(2 - 2 * self.centroids[nearest_cells] @ self.centroids.T, 0)
        )
        margins = np.where(is_primary, self.reach, self.visitor_reach).astype(
            np.float32
        )
        is_assigned = (
            max_similarity[:, None] - similarity
            <= margins[:, None] * centroid_distances + _ROUNDING_TOLERANCE
        )
        return (
            nearest_cells,
            max_similarity >= math.sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE,
            is_assigned,
        )
