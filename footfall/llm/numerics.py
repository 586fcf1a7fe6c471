"""NumPy helpers shared by the sketches and classifiers."""

import numpy as np


def mix64(bits: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> 31)


def hash_rows(values: np.ndarray, seed: int | np.ndarray) -> np.ndarray:
    """Compute an order-sensitive 64-bit hash of the unsigned integers along the last axis."""
    state = mix64(np.ones(values.shape[:-1], np.uint64) + np.asarray(seed, np.uint64))
    for column in np.moveaxis(values, -1, 0):
        state = mix64(state + column)
    return state


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return distinct values in ascending order. Much faster than ``np.unique`` for integers."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit_calibration(
    margins: np.ndarray, is_positive: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling (Platt, 1999) and return the slope and intercept to apply before ``sigmoid``.

    The targets are smoothed, so the fit stays finite when the classes are separable.
    """
    targets = np.where(
        is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(inputs @ coefficients)
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + 1e-3 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, inputs.T @ (probs - targets))
    return float(coefficients[0]), float(coefficients[1])


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each non-empty span of ``data`` to 64 bits from its length and first and last 8 bytes."""
    byte_windows = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    lengths = (ends - starts).astype(np.uint64)
    excess_bits = 8 * (8 - np.minimum(lengths, 8))
    first, last = (
        byte_windows[offsets] << excess_bits
        for offsets in (starts, np.maximum(ends - 8, starts))
    )
    return mix64(mix64(first + lengths) + last)
