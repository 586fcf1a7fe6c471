"""Vector similarity functions, each with score bounds for a cell (cluster) of vectors.

Higher scores are always better. ``by_place`` is a transposed batch, with one column per vector.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from footfall.functions.arrow import row_wise, l2_normalize_rows
from footfall.operators.tiles import strips

# Relative (or angular) tolerance that widens the bounds to cover floating-point rounding error.
_MARGIN = 1e-6
_DISTANCE_BATCH_SIZE = 1 << 16


class Extents(NamedTuple):
    """Per-cell centroid, maximum deviation from it, and minimum and maximum vector norms.

    ``radius`` is a Euclidean distance, ``reach`` is a Manhattan distance, and ``angle`` is
    measured at the origin.
    """

    centre: np.ndarray
    radius: np.ndarray
    reach: np.ndarray
    angle: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, centroids: np.ndarray) -> "Extents":
        """Compute extents, treating each of ``vectors`` as a single-vector cell."""
        residuals = vectors - centroids
        norms = np.linalg.norm(vectors, axis=1)
        cosines = (l2_normalize_rows(vectors) * l2_normalize_rows(centroids)).sum(
            axis=1
        )
        angles = np.arccos(cosines.clip(-1, 1)) * (norms > 0)
        distances = np.linalg.norm(residuals, axis=1), np.abs(residuals).sum(axis=1)
        return cls(centroids, *distances, angles, norms, norms)


class Bounds(NamedTuple):
    """``low`` and ``high`` score bounds per point and cell; ``likely`` estimates a good score."""

    low: np.ndarray
    likely: np.ndarray
    high: np.ndarray


class Geometry(NamedTuple):
    """A similarity measure: point-by-vector ``scores`` and point-by-cell ``bounds``.

    ``paired`` scores points against vectors row by row, so identical pairs tie exactly.
    ``magnitude`` bounds the sum of a score's absolute terms, given both L2 norms and the dimension.
    """

    scores: Callable[[np.ndarray, np.ndarray], np.ndarray]
    bounds: Callable[[np.ndarray, Extents], Bounds]
    paired: Callable[[np.ndarray, np.ndarray], np.ndarray]
    magnitude: Callable[[np.ndarray, float, int], np.ndarray]


def _paired_products(points: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return (points * vectors).sum(axis=1)


def _product_bounds(points: np.ndarray, cells: Extents) -> Bounds:
    """Return the tighter of the ball and cone bounds on each side (Ram and Gray, 2012)."""
    norms = np.linalg.norm(points, axis=1, keepdims=True)
    centroid_scores = points @ cells.centre.T
    cosines = (l2_normalize_rows(points) @ l2_normalize_rows(cells.centre).T).clip(
        -1, 1
    )

    def cone_bound(axis_angle: np.ndarray) -> np.ndarray:
        cosine = np.cos(np.maximum(axis_angle - cells.angle - _MARGIN, 0))
        return norms * cosine * np.where(cosine > 0, cells.longest, cells.shortest)

    axis_angle = np.arccos(cosines)
    max_deviation = norms * cells.radius
    margin = _MARGIN * norms * (cells.longest + cells.radius)
    return Bounds(
        np.maximum(centroid_scores - max_deviation, -cone_bound(np.pi - axis_angle))
        - margin,
        cosines * cells.longest,
        np.minimum(centroid_scores + max_deviation, cone_bound(axis_angle)) + margin,
    )


def _euclidean_scores(points: np.ndarray, by_place: np.ndarray) -> np.ndarray:
    """Return ``(|p|^2 - |p - v|^2) / 2`` for each point ``p`` and vector ``v``."""
    return points @ by_place - (by_place * by_place).sum(axis=0) / 2


def _euclidean_bounds(points: np.ndarray, cells: Extents) -> Bounds:
    squared_norms = (points * points).sum(axis=1, keepdims=True)
    centroid_scores = _euclidean_scores(points, cells.centre.T)
    distances = np.sqrt(np.maximum(squared_norms - 2 * centroid_scores, 0))
    nearest = np.maximum(distances - cells.radius, 0)
    farthest = distances + cells.radius
    margin = _MARGIN * (squared_norms + farthest**2)
    low, high = ((squared_norms - distance**2) / 2 for distance in (farthest, nearest))
    return Bounds(low - margin, centroid_scores, high + margin)


def _manhattan_scores(points: np.ndarray, by_place: np.ndarray) -> np.ndarray:
    """Return negated L1 distances, summed in a fixed order so identical vectors tie exactly."""
    scores = np.zeros((len(points), by_place.shape[1]), by_place.dtype)
    by_place = np.ascontiguousarray(by_place)
    with row_wise():
        for batch in strips(*scores.shape, _DISTANCE_BATCH_SIZE):
            sums, diffs = scores[batch], np.empty_like(scores[batch])
            for point_dim, vector_dim in zip(points[batch].T, by_place):
                sums -= np.abs(
                    np.subtract(point_dim[:, None], vector_dim, out=diffs), out=diffs
                )
    return scores


def _manhattan_bounds(points: np.ndarray, cells: Extents) -> Bounds:
    centroid_scores = _manhattan_scores(points, cells.centre.T)
    max_deviation = cells.reach + _MARGIN * (cells.reach - centroid_scores)
    return Bounds(
        centroid_scores - max_deviation,
        centroid_scores,
        centroid_scores + max_deviation,
    )


INNER_PRODUCT = Geometry(
    np.matmul,
    _product_bounds,
    _paired_products,
    lambda point_norm, vector_norm, _: point_norm * vector_norm,
)
EUCLIDEAN = Geometry(
    _euclidean_scores,
    _euclidean_bounds,
    lambda points, vectors: ((points - vectors / 2) * vectors).sum(axis=1),
    lambda point_norm, vector_norm, _: (point_norm + vector_norm) * vector_norm,
)
MANHATTAN = Geometry(
    _manhattan_scores,
    _manhattan_bounds,
    lambda points, vectors: 0.0 - np.abs(points - vectors).cumsum(axis=1)[:, -1],
    lambda point_norm, vector_norm, dim: (point_norm + vector_norm) * dim**0.5,
)
