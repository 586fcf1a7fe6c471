"""HyperMinHash sketches (Yu and Weber, 2017): MinHash in 16 bits per bucket.

The top bits of a shingle's hash select a bucket. Each bucket's register stores its minimum hash in
floating-point form: a leading-zero count and a few mantissa bits. 0 marks an empty bucket.
"""

import numpy as np
import pyarrow as pa

from footfall.llm.numerics import hash_rows, mix64

BUCKET_BITS = 8
MANTISSA_BITS = 10
BUCKETS = 1 << BUCKET_BITS

# False-negative rate of LSH banding for a pair exactly at the threshold.
MISS_RATE = 1e-6
# A pair is verified unless its estimate is this many standard errors below the threshold.
SCREEN_ERRORS = 6

_VALUE_BITS = 52
_REGISTER = np.dtype("<u2")


def build_sketch(hashes: np.ndarray) -> bytes:
    """Build a set's sketch from its 64-bit hashes, which must be sorted in ascending order."""
    buckets = (hashes >> (64 - BUCKET_BITS)).astype(np.int64)
    min_indices = np.flatnonzero(np.diff(buckets, prepend=-1))
    values = (hashes[min_indices] << BUCKET_BITS) >> (64 - _VALUE_BITS)
    fraction, bit_length = np.frexp(np.maximum(values, 1).astype(np.float64))
    leading_zeros = _VALUE_BITS - bit_length
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    registers = np.zeros(BUCKETS, _REGISTER)
    registers[buckets[min_indices]] = (leading_zeros + 1) << MANTISSA_BITS | mantissa
    return registers.tobytes()


def as_matrix(sketches: pa.Array | list[bytes]) -> np.ndarray:
    """Deserialize sketches into a matrix with one row of registers per sketch."""
    buffers = sketches.to_pylist() if isinstance(sketches, pa.Array) else sketches
    return np.frombuffer(b"".join(buffers), _REGISTER).reshape(-1, BUCKETS)


def registers_per_band(threshold: float) -> int:
    """Return the largest (most selective) band length that stays within ``MISS_RATE``."""
    lengths = range(1, BUCKETS + 1)
    return max(
        (n for n in lengths if (1 - threshold**n) ** (BUCKETS // n) <= MISS_RATE),
        default=1,
    )


def band_keys(registers: np.ndarray, threshold: float) -> np.ndarray:
    """Compute one signed 64-bit key per band for each sketch. The sets must be non-empty."""
    band_length = registers_per_band(threshold)
    num_bands = BUCKETS // band_length
    bands = _densify(registers)[:, : num_bands * band_length].reshape(
        -1, num_bands, band_length
    )
    return hash_rows(bands, np.arange(num_bands)).view(np.int64)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Tag registers with their bucket index and fill empty buckets from non-empty ones.

    Each bucket has its own fixed probe order (Shrivastava, 2017). Without densification, short
    texts would match on their empty buckets and cause spurious band collisions.
    """
    priorities = mix64(np.arange(BUCKETS**2, dtype=np.uint64)).astype(np.uint32)
    priorities = priorities.reshape(BUCKETS, BUCKETS)
    tagged = registers.astype(np.uint32) << BUCKET_BITS | np.arange(
        BUCKETS, dtype=np.uint32
    )
    for row, filled in zip(tagged, registers > 0):
        if not filled.all():
            row[~filled] = row[filled][priorities[~filled][:, filled].argmin(axis=1)]
    return tagged


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected register collisions between disjoint, non-empty sets of the given sizes.

    A bucket's minimum is exponentially distributed. Two minima collide if they have the same
    exponent and fall into the same equal-width mantissa bin.
    """
    left_rate = left_sizes / BUCKETS
    right_rate = right_sizes / BUCKETS
    rates, rate_indices = np.unique(left_rate + right_rate, return_inverse=True)
    lower_bounds = 0.5 ** np.arange(1, _VALUE_BITS + 1)
    tail_probs = np.exp(-np.outer(rates, lower_bounds))
    bin_width = (tail_probs - tail_probs**2) @ lower_bounds / (1 << MANTISSA_BITS)
    return (
        BUCKETS
        * left_rate
        * right_rate
        / (left_rate + right_rate)
        * bin_width[rate_indices]
    )


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's collision-corrected Jaccard estimate and the number of buckets used."""
    used_buckets = np.count_nonzero(left | right, axis=1)
    matches = np.count_nonzero(left == right, axis=1) - (BUCKETS - used_buckets)
    return (
        matches - expected_collisions(left_sizes, right_sizes)
    ) / used_buckets, used_buckets


def may_reach_threshold(
    estimates: np.ndarray, used_buckets: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the pairs to verify, given the output of ``estimate_jaccard``."""
    std_error = np.sqrt(threshold * (1 - threshold) / used_buckets)
    return estimates >= threshold - SCREEN_ERRORS * std_error - 1 / used_buckets
