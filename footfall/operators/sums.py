"""Element-wise sums of vectors that are too wide for one aggregate per element."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.functions.arrow import (
    from_matrix,
    iter_sorted_groups,
    to_matrix,
    to_numpy,
)
from footfall.schemas import INT, VECTOR, struct

# A task's partial sum of the array identified by ``key``, split into numbered chunks.
CHUNK_SCHEMA = struct(key=INT, piece=INT, vec=VECTOR)

_CHUNK_SIZE = 4096
_MAX_COLLECTED_PARTIALS = 64


def sum_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``vec`` element-wise, grouped by the non-null ``keys``.

    The input should be pre-aggregated per task or block, which limits skew from hot keys. Rows are
    streamed in key order, so a whole group is never buffered in memory.
    """

    def sum_sorted_batches(batches) -> Iterator[pa.RecordBatch]:
        carry = None
        for batch in filter(len, batches):
            batch_keys, vectors = batch.select(keys), to_matrix(batch["vec"]).astype(
                float
            )
            if carry is not None and carry.select(keys).equals(batch_keys[:1]):
                vectors[0] += to_matrix(carry["vec"])[0]
            elif carry is not None:
                yield carry
            key_changes = [
                values[1:] != values[:-1]
                for values in map(to_numpy, batch_keys.columns)
            ]
            starts = np.flatnonzero(np.append(True, np.any(key_changes, axis=0)))
            totals = from_matrix(np.add.reduceat(vectors, starts))
            sums = batch_keys.take(starts).append_column("vec", totals)
            carry = sums[-1:]
            yield sums[:-1]
        if carry is not None:
            yield carry

    sorted_df = df.select(*keys, "vec").repartition(*keys).sortWithinPartitions(*keys)
    return sorted_df.mapInArrow(
        sum_sorted_batches, struct(*df.select(*keys).schema, vec=VECTOR)
    )


def to_chunks(key: int, values: np.ndarray) -> pa.RecordBatch:
    """Split a flat array into ``CHUNK_SCHEMA`` rows, zero-padding the last chunk."""
    matrix = np.pad(values, (0, -len(values) % _CHUNK_SIZE)).reshape(-1, _CHUNK_SIZE)
    chunk_ids = np.arange(len(matrix), dtype=np.int32)
    return pa.record_batch(
        [np.full_like(chunk_ids, key), chunk_ids, from_matrix(matrix)],
        CHUNK_SCHEMA.names,
    )


def collect_totals(
    chunks: DataFrame, num_partials: int | None = None
) -> dict[int, np.ndarray]:
    """Sum all tasks' partial arrays per key and collect the totals to the driver.

    Array size must depend only on the model. The shuffle is skipped when ``num_partials``, the
    number of partial sums per key, is known to be small.
    """
    if num_partials is None or num_partials > _MAX_COLLECTED_PARTIALS:
        chunks = sum_by_key(chunks, ["key", "piece"])
    totals = {}
    for group in iter_sorted_groups(
        chunks.toArrow().sort_by("key").to_batches(), "key"
    ):
        group = group.sort_by("piece")
        starts = np.unique(to_numpy(group["piece"]), return_index=True)[1]
        totals[group["key"][0].as_py()] = np.add.reduceat(
            to_matrix(group["vec"]), starts
        ).ravel()
    return totals
