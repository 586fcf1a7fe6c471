"""General helpers for building column expressions."""

import json
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def sum_columns(columns: Iterable[ColumnOrName]) -> Column:
    """Return the row-wise sum of ``columns``, or null if any of them is null."""
    return reduce(operator.add, map(as_column, columns))


def sequence_from_one(stop: int) -> Column:
    """Return the array 1 to ``stop``. Empty if ``stop < 1``, where ``sequence`` would descend."""
    return F.lit(list(range(1, stop + 1))).cast("array<int>")


def array_literal(values: Sequence[int]) -> Column:
    """Build an array literal as a single expression, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")


def lookup(key: ColumnOrName, mapping: Mapping[str | int, int]) -> Column:
    """Look up ``key`` in a small constant mapping, returning null if it is missing."""
    map_literal = F.from_json(F.lit(json.dumps(dict(mapping))), "map<string,bigint>")
    return F.try_element_at(map_literal, as_column(key).cast("string"))
