"""Arithmetic on vectors stored as arrays of doubles."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.arrow import to_matrix, to_numpy
from footfall.functions.columns import ColumnOrName, as_column
from footfall.schemas import DOUBLE

# Lower bound on norms, so that normalizing a zero vector returns a zero vector.
NORM_FLOOR = 1e-5

_MAX_UNROLLED_WIDTH = 16


def vector_width(df: DataFrame, column: str = "vec") -> int:
    """Infer the vector dimension from one row, returning 1 for an empty DataFrame."""
    return next((dim for (dim,) in df.select(F.array_size(column)).take(1)), 1)


def add(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Add two vectors element-wise."""
    return F.zip_with(a, b, lambda x, y: x + y)


def multiply(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Multiply two vectors element-wise."""
    return F.zip_with(a, b, lambda x, y: x * y)


def scale(vector: ColumnOrName, factor: Column | float) -> Column:
    """Multiply every element by ``factor``."""
    return F.transform(vector, lambda x: x * factor)


def dot(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the dot product of two vectors of any dimension, or null if either is null."""
    return F.aggregate(multiply(a, b), F.lit(0.0), lambda acc, x: acc + x)


def fixed_dot(a: str, b: str, dim: int) -> Column:
    """Compute a faster ``dot`` of two SQL expressions of known dimension, for pairwise workloads.

    Higher-order array functions are interpreted, so small dimensions are unrolled to use codegen.
    Large dimensions use NumPy because the JVM would refuse to compile the generated code.
    """
    if dim <= _MAX_UNROLLED_WIDTH:
        return F.expr(
            " + ".join(["0D", *(f"double({a}[{i}]) * {b}[{i}]" for i in range(dim))])
        )

    @F.arrow_udf(DOUBLE)
    def batch_dot(left: pa.Array, right: pa.Array) -> pa.Array:
        valid_mask = to_numpy(left.is_valid()) & to_numpy(right.is_valid())
        result = np.zeros(len(valid_mask))
        if valid_mask.any():
            matrices = (
                to_matrix(operand.filter(valid_mask)) for operand in (left, right)
            )
            result[valid_mask] = np.einsum("ij,ij->i", *matrices, dtype=float)
        return pa.array(result, mask=~valid_mask)

    return batch_dot(F.expr(a), F.expr(b))


def _apply_to_norm(vector: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to the L2 norm, which is evaluated once even if referenced repeatedly."""
    return F.aggregate(
        vector, F.lit(0.0), lambda acc, x: acc + x * x, lambda acc: func(F.sqrt(acc))
    )


def l2_norm(vector: ColumnOrName, min_norm: float = 0.0) -> Column:
    """Return the L2 norm, clamped to at least ``min_norm``."""
    return _apply_to_norm(vector, lambda norm: F.greatest(norm, F.lit(min_norm)))


def l2_normalize(vector: ColumnOrName) -> Column:
    """Scale the vector to unit L2 norm."""
    return _apply_to_norm(
        vector, lambda norm: scale(vector, 1 / F.greatest(norm, F.lit(NORM_FLOOR)))
    )


def softplus(x: ColumnOrName) -> Column:
    """Compute ``ln(1 + exp(x))`` in a numerically stable form that avoids overflow."""
    x = as_column(x)
    return F.greatest(x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x)))


def sigmoid(x: ColumnOrName) -> Column:
    """Apply the logistic function."""
    return 1.0 / (1.0 + F.exp(-as_column(x)))


ACTIVATIONS = {
    "relu": lambda x: F.greatest(x, F.lit(0.0)),
    "elu": lambda x: F.when(x > 0, x).otherwise(F.expm1(x)),
    "tanh": lambda x: F.tanh(x),
    "log_sigmoid": lambda x: -softplus(-x),
}


def activate(vector: ColumnOrName, name: str) -> Column:
    """Apply the named function from ``ACTIVATIONS`` element-wise."""
    if name not in ACTIVATIONS:
        raise ValueError(
            f"unknown activation {name!r}; choose from {sorted(ACTIVATIONS)}"
        )
    return F.transform(vector, ACTIVATIONS[name])


def sum_vectors(column: str, dim: int, weight_col: str | None = None) -> Column:
    """Aggregate a group's vectors into an element-wise sum, optionally weighted.

    Using one built-in sum per element allows map-side partial aggregation, so the rows of a
    skewed key are never collected in a single task.
    """
    weight_sql = f" * `{weight_col}`" if weight_col else ""
    sums = ", ".join(f"sum(`{column}`[{i}]{weight_sql})" for i in range(dim))
    return F.expr(f"array({sums})")


def mean_vector(column: str, dim: int, weight_col: str | None = None) -> Column:
    """Aggregate a group's vectors into an element-wise mean, optionally weighted."""
    total_weight = F.sum(weight_col) if weight_col else F.count(column)
    return F.transform(sum_vectors(column, dim, weight_col), lambda x: x / total_weight)
