"""Deterministic random values derived from a seed and a row key.

``rand()`` depends on row position, so a retried task could produce different values. Hashing the
seed and the key gives the same value regardless of partitioning, row order or retries.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.arrow import from_matrix, to_numpy
from footfall.functions.columns import ColumnOrName
from footfall.schemas import VECTOR

DEFAULT_SEED = 2024


def random_bits(seed: int | str, *key: ColumnOrName) -> Column:
    """Return a uniform 64-bit integer. Different seeds give independent values for the same key."""
    return F.xxhash64(F.lit(str(seed)), *key)


def random_index(count: int | Column, seed: int | str, *key: ColumnOrName) -> Column:
    """Return a uniform integer from 0 to ``count - 1``."""
    return F.pmod(random_bits(seed, *key), F.greatest(F.lit(count), F.lit(1)))


def random_fraction(seed: int | str, *key: ColumnOrName) -> Column:
    """Return a uniform value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(random_bits(seed, *key), 12) + 0.5) / float(2**52)


def random_vector(
    dim: int, seed: int | str, *key: ColumnOrName, stddev: float = 1.0
) -> Column:
    """Return ``dim`` independent normal samples with mean 0 and standard deviation ``stddev``.

    The key is hashed twice in the JVM, and NumPy expands the two hashes into the radii and the
    angles of the Box-Muller transform. A higher-order array function would be 20x slower.
    """

    @F.arrow_udf(VECTOR)
    def box_muller(radius_bits: pa.Array, angle_bits: pa.Array) -> pa.Array:
        radii = stddev * np.sqrt(
            -2 * np.log(_splitmix64_uniform(to_numpy(radius_bits), dim))
        )
        return from_matrix(
            radii * np.cos(2 * np.pi * _splitmix64_uniform(to_numpy(angle_bits), dim))
        )

    return box_muller(
        random_bits(f"{seed}:radius", *key), random_bits(f"{seed}:angle", *key)
    )


def _splitmix64_uniform(states: np.ndarray, count: int) -> np.ndarray:
    """Generate ``count`` values in (0, 1) per state using SplitMix64 (Steele et al., 2014)."""
    increments = np.arange(1, count + 1, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    bits = states.view(np.uint64)[:, None] + increments
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return (((bits ^ (bits >> 31)) >> 12) + 0.5) / 2**52
