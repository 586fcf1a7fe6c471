"""Conversions between Arrow vector columns and NumPy matrices, for use on executors."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single Arrow array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a scalar column to a NumPy array."""
    return to_contiguous_array(column).to_numpy(zero_copy_only=False)


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a matrix with one row per vector."""
    return to_numpy(to_contiguous_array(column).flatten()).reshape(len(column), -1)


def from_matrix(matrix: np.ndarray, dtype: type = np.float64) -> pa.Array:
    """Convert a matrix to an Arrow list array with one vector per row."""
    num_rows, dim = matrix.shape
    offsets = np.arange(num_rows + 1, dtype=np.int32) * dim
    return pa.ListArray.from_arrays(
        offsets, np.ascontiguousarray(matrix, dtype).ravel()
    )


def to_binary(values: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Serialize ``values`` to a binary column, slicing between consecutive ``row_offsets``."""
    byte_offsets = pa.array(row_offsets * values[:1].nbytes, pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(row_offsets) - 1, buffers)


def with_columns(table: pa.Table, columns: Mapping[str, object]) -> pa.Table:
    """Return ``table`` with ``columns`` appended, replacing any of the same name in position."""
    return pa.table(dict(zip(table.column_names, table.columns)) | dict(columns))


def split_batches(
    batches: Iterable[pa.RecordBatch], key_col: str | None
) -> Iterator[tuple[object, pa.RecordBatch]]:
    """Split each non-empty batch by ``key_col`` and yield ``(key, sub_batch)`` pairs."""
    for batch in filter(len, batches):
        distinct_keys = batch[key_col].unique().to_pylist() if key_col else [None]
        if len(distinct_keys) == 1:
            yield distinct_keys[0], batch
        else:
            keys = to_numpy(batch[key_col])
            yield from ((key, batch.filter(keys == key)) for key in distinct_keys)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[pa.Table]:
    """Yield one table per key. The batches must already be sorted by ``key_col``."""

    def iter_key_slices() -> Iterator[tuple[object, pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = to_numpy(batch[key_col])
            offsets = [0, *np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
            yield from (
                (keys[start], batch[start:stop]) for start, stop in pairwise(offsets)
            )

    for _, slices in groupby(iter_key_slices(), key=itemgetter(0)):
        yield pa.Table.from_batches(sub_batch for _, sub_batch in slices)


def scatter_add_rows(
    values: np.ndarray, indices: np.ndarray, num_rows: int
) -> np.ndarray:
    """Return a matrix of ``num_rows`` rows where row ``i`` sums ``values[indices == i]``."""
    dim = values.shape[1]
    flat_indices = (indices[:, None] * dim + np.arange(dim)).ravel()
    return np.bincount(flat_indices, values.ravel(), num_rows * dim).reshape(
        num_rows, dim
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


def nonzero_indices(mask: np.ndarray) -> np.ndarray:
    """Compute ``np.flatnonzero``, scanning sparse masks 64 elements at a time."""
    if mask.size % 64 or np.count_nonzero(mask) * 128 > mask.size:
        return np.flatnonzero(mask)
    word_indices = np.flatnonzero(np.packbits(mask.ravel()).view(np.uint64) != 0)
    bit_indices = np.flatnonzero(mask.reshape(-1, 64)[word_indices])
    return word_indices[bit_indices >> 6] << 6 | bit_indices & 63


@contextmanager
def row_wise() -> Iterator[None]:
    """Shrink NumPy's ufunc buffer to avoid copying rows when broadcasting a column across them."""
    with np.errstate():
        np.setbufsize(512)
        yield


def l2_normalize_rows(values: np.ndarray) -> np.ndarray:
    """L2-normalize along the last axis, leaving zero vectors unchanged."""
    norms = np.linalg.norm(values, axis=-1, keepdims=True)
    return values / np.where(norms > 0, norms, 1.0)
