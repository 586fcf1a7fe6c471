"""Stream one checkpointed table to every task, instead of shuffling a separate copy to each.

Rows are serialized into Arrow IPC bundles, so the underlying cross join handles few rows and no
vector is converted more than once.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from footfall.plans.checkpoints import checkpoint_large_rows
from footfall.schemas import struct

BUNDLES = struct(data=BinaryType())

_BUNDLE_BYTES = 1 << 18


def map_with_streamed_table(
    df: DataFrame,
    streamed_df: DataFrame,
    block_rows: int,
    kernel: Callable[[pa.Table, Iterator[pa.Table]], Iterable[pa.Table]],
    schema: StructType,
) -> DataFrame:
    """Apply ``kernel`` to each non-empty partition of ``df``. The caller must bound partition size.

    The kernel's second argument yields all of ``streamed_df``, at most ``block_rows`` at a time.
    """

    def apply_in_blocks(
        partition: pa.Table, tables: Iterator[pa.Table]
    ) -> Iterator[pa.RecordBatch]:
        for result in kernel(partition, _rebatch(tables, block_rows)):
            yield from result.to_batches()

    streamed_bundles = checkpoint_large_rows(streamed_df.mapInArrow(bundle, BUNDLES))
    return map_bundles(
        serialize_partitions(df), streamed_bundles, apply_in_blocks, schema
    )


def serialize_partitions(df: DataFrame) -> DataFrame:
    """Serialize each partition into bundles, followed by a null end-of-partition marker."""
    return df.mapInArrow(_serialize_with_end_marker, BUNDLES)


def map_bundles(
    partition_bundles: DataFrame,
    streamed_bundles: DataFrame,
    kernel: Callable[[pa.Table, Iterator[pa.Table]], Iterable[pa.RecordBatch]],
    schema: StructType,
) -> DataFrame:
    """Apply ``kernel`` as in ``map_with_streamed_table``, to inputs that are already serialized.

    ``partition_bundles`` comes from ``serialize_partitions``. The checkpointed ``streamed_bundles``
    are passed to the kernel one at a time.
    """
    is_first = (F.monotonically_increasing_id() == 0).alias("opens")
    streamed_df = (
        streamed_bundles.coalesce(1)
        .select("data", is_first)
        .hint("shuffle_replicate_nl")
    )
    # A partition's bundles join only the first streamed bundle, and its end marker joins them all.
    # The condition uses flags, because testing a bundle itself would copy it for every row pair.
    flagged_df = partition_bundles.selectExpr("data AS own", "data IS NULL AS closes")
    joined_df = streamed_df.join(flagged_df, F.col("opens") | F.col("closes"))

    def apply_kernel(batches):
        rows = (
            row
            for batch in batches
            for row in zip(batch["is_own"].to_pylist(), batch["data"])
        )
        partition = None
        for group_index, (is_partition_data, bundles) in enumerate(
            groupby(rows, itemgetter(0))
        ):
            tables = (deserialize_bundle(data) for _, data in bundles)
            if is_partition_data and group_index:
                raise RuntimeError(
                    "a task's own rows must arrive before the passing ones"
                )
            if is_partition_data:
                partition = pa.concat_tables(tables)
            elif partition is not None:
                yield from kernel(partition, tables)

    tagged_df = joined_df.selectExpr(
        "own IS NOT NULL AS is_own", "coalesce(own, data) AS data"
    )
    return tagged_df.mapInArrow(apply_kernel, schema)


def deserialize_bundle(data: pa.BinaryScalar) -> pa.Table:
    """Deserialize one bundle into an Arrow table."""
    return pa.ipc.open_stream(data.as_py()).read_all()


def bundle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize record batches of any schema into rows with the ``BUNDLES`` schema."""
    for batch in filter(len, batches):
        rows_per_bundle = max(len(batch) * _BUNDLE_BYTES // batch.nbytes, 1)
        for start in range(0, len(batch), rows_per_bundle):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as writer:
                writer.write_batch(batch[start : start + rows_per_bundle])
            yield _to_bundle_batch(sink.getvalue().to_pybytes())


def _serialize_with_end_marker(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    yield from bundle(batches)
    yield _to_bundle_batch(None)


def _to_bundle_batch(data: bytes | None) -> pa.RecordBatch:
    return pa.record_batch([pa.array([data], pa.binary())], BUNDLES.names)


def _rebatch(tables: Iterable[pa.Table], block_rows: int) -> Iterator[pa.Table]:
    buffer = None
    for table in tables:
        buffer = pa.concat_tables([buffer, table]) if buffer else table
        while len(buffer) >= block_rows:
            yield buffer[:block_rows].combine_chunks()
            buffer = buffer[block_rows:]
    if buffer:
        yield buffer.combine_chunks()
