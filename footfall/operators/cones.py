"""Candidate pruning for clusters of inner-product queries with similar directions.

Each query has a minimum score. An item whose norm is too small cannot reach it, and any other item
can only within a certain angle of the query (Teflioudi, Gemulla and Mykytiuk, 2015; Abuzaid et al.,
2019). A single cosine with the cluster's axis therefore prunes most items for all of its queries.
Larger catalogues have higher minimum scores, so a smaller fraction of their items is left to score.
"""

from bisect import bisect_right
from operator import neg
from typing import NamedTuple

import numpy as np

from footfall.functions.arrow import scatter_add_rows, l2_normalize_rows
from footfall.operators.tiles import strips

_GROUPING_STEPS = 5
# Items are pruned in about this many buckets of similar norm.
_BANDS = 16
# Norms outside this range may have lost precision when they were squared.
_SHORTEST, _LONGEST = 1e-100, 1e100
# Tolerance added to angles; it exceeds their rounding error in double precision.
_MARGIN = 1e-5


def cluster_by_direction(vectors: np.ndarray, num_clusters: int) -> np.ndarray:
    """Return spherical k-means labels. Vectors with a zero or out-of-range norm get label -1."""
    labels = np.full(len(vectors), -1)
    has_valid_norm = _is_norm_in_range(np.linalg.norm(vectors, axis=1))
    unit_vectors = l2_normalize_rows(vectors[has_valid_norm]).astype(np.float32)
    centroids = unit_vectors[:: max(len(unit_vectors) // num_clusters, 1)]
    for _ in range(_GROUPING_STEPS if len(unit_vectors) else 0):
        chunks = strips(len(unit_vectors), len(centroids))
        nearest = np.concatenate(
            [(unit_vectors[chunk] @ centroids.T).argmax(axis=1) for chunk in chunks]
        )
        centroids = l2_normalize_rows(
            scatter_add_rows(unit_vectors, nearest, len(centroids))
        ).astype(np.float32)
        labels[has_valid_norm] = nearest
    return labels


class Cone(NamedTuple):
    """A bounding cone of queries: their mean direction, and each one's angle to it and norm."""

    axis: np.ndarray
    angles: np.ndarray
    lengths: np.ndarray

    @classmethod
    def around(cls, vectors: np.ndarray) -> "Cone | None":
        """Build a bounding cone, or return None if any vector or their mean direction is degenerate."""
        norms = np.linalg.norm(vectors, axis=1)
        unit_vectors = l2_normalize_rows(vectors)
        direction_sum = unit_vectors.sum(axis=0)
        if not _is_norm_in_range(np.append(norms, np.linalg.norm(direction_sum))).all():
            return None
        axis = l2_normalize_rows(direction_sum)
        return cls(
            axis.astype(np.float32), np.arccos((unit_vectors @ axis).clip(-1, 1)), norms
        )

    def reached_by(
        self, items_f32: np.ndarray, item_norms: np.ndarray, min_scores: np.ndarray
    ) -> np.ndarray:
        """Return the indices of items whose inner product could reach any query's minimum score.

        ``items_f32`` has one single-precision column per item, sorted by descending norm, and
        ``item_norms`` holds the exact norms. ``min_scores`` must be positive.
        """
        min_norms = min_scores / self.lengths * (1 - _MARGIN)
        f32_info = np.finfo(np.float32)
        num_candidates = bisect_right(item_norms, _SHORTEST - min_norms.min(), key=neg)
        bucket_size = max(num_candidates // _BANDS, 64)
        bucket_starts = np.arange(0, num_candidates, bucket_size)
        upper_norms = item_norms[bucket_starts] + _SHORTEST
        lower_norms = item_norms.take(bucket_starts + bucket_size, mode="clip")
        cosines = min_norms / upper_norms[:, None]
        num_error_terms = len(self.axis) + 4
        angles = np.where(
            cosines > 1, 0, self.angles + np.arccos(np.minimum(cosines, 1))
        )
        min_cosines = (
            np.cos(np.minimum(angles.max(axis=1) + _MARGIN, np.pi))
            - num_error_terms * f32_info.eps
        )
        thresholds = (
            np.minimum(min_cosines * upper_norms, min_cosines * lower_norms)
            - num_error_terms * f32_info.tiny
        )
        projections = self.axis @ items_f32[:, :num_candidates]
        return np.flatnonzero(
            projections
            >= thresholds.astype(np.float32).repeat(bucket_size)[:num_candidates]
        )


def _is_norm_in_range(norms: np.ndarray) -> np.ndarray:
    return (norms > _SHORTEST) & (norms < _LONGEST)
