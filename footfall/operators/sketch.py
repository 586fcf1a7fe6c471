"""Low-dimensional vector sketches whose inner product is an upper bound on the true one.

Inner products between two sets of vectors often vary along only a few directions. A sketch holds
a vector's projection onto those directions, followed by the norm of the residual. By the
Cauchy-Schwarz inequality, the two residual norms bound the residuals' contribution (Li, Chan, Yiu
and Mamoulis, 2017). The directions are fitted on samples and affect only how tight the bound is.
"""

from typing import NamedTuple

import numpy as np

from footfall.functions.arrow import l2_normalize_rows

_SAMPLE_ROWS = 4096
# False positives cost as much as this many dimensions, times the squared residual fraction.
_TAIL_COST = 6000
# Sketch only if the result has at most this fraction of the original dimensions.
_MAX_KEPT_SHARE = 0.6
# Regularization that keeps the change of basis well conditioned.
_RIDGE = 1e-6
# Pad the residual by this fraction of the norm; its square exceeds the projection's rounding error.
_PADDING = 1e-3


class Sketch(NamedTuple):
    """A change of ``basis`` and the number of dimensions ``kept``. Defaults to the identity."""

    basis: np.ndarray | None = None
    kept: int = 0

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        if self.basis is None:
            return vectors
        head, tail = np.hsplit(vectors @ self.basis, [self.kept])
        residual_norms = np.linalg.norm(tail, axis=1) + _PADDING * np.linalg.norm(
            vectors, axis=1
        )
        return np.column_stack([head, residual_norms])


def fit_sketches(
    query_vectors: np.ndarray, item_vectors: np.ndarray
) -> tuple[Sketch, Sketch]:
    """Fit a query sketch and an item sketch to representative vectors."""
    query_moments = _direction_second_moments(query_vectors)
    item_moments = _direction_second_moments(item_vectors)
    if not np.isfinite(query_moments + item_moments).all():
        return Sketch(), Sketch()
    cholesky_factor = np.linalg.cholesky(item_moments)
    eigenvalues, eigenvectors = np.linalg.eigh(
        cholesky_factor.T @ query_moments @ cholesky_factor
    )
    weights = np.sqrt(np.maximum(eigenvalues[::-1], _RIDGE**2))
    residual_fractions = 1 - weights.cumsum() / weights.sum()
    num_components = (
        int(np.argmin(np.arange(len(weights)) + _TAIL_COST * residual_fractions**2)) + 1
    )
    if num_components + 1 > _MAX_KEPT_SHARE * len(weights):
        return Sketch(), Sketch()
    basis = cholesky_factor @ eigenvectors[:, ::-1] / np.sqrt(weights)
    return Sketch(basis, num_components), Sketch(np.linalg.inv(basis).T, num_components)


def _direction_second_moments(vectors: np.ndarray) -> np.ndarray:
    """Return the regularized second-moment matrix of an L2-normalized sample of ``vectors``."""
    unit_vectors = l2_normalize_rows(
        vectors[:: max(len(vectors) // _SAMPLE_ROWS, 1)].astype(float)
    )
    return unit_vectors.T @ unit_vectors / len(unit_vectors) + _RIDGE * np.eye(
        unit_vectors.shape[1]
    )
