"""Fixed-length padding and attention masks for sequence models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.columns import ColumnOrName, as_column

# Model input length and the token id used for padding.
SEQUENCE_LENGTH = 700
PADDING = 0


def pad_sequence(ids: ColumnOrName, length: int = SEQUENCE_LENGTH) -> Column:
    """Truncate ``ids`` to ``length``, or right-pad with ``PADDING`` if shorter."""
    return F.slice(
        F.concat(ids, F.array_repeat(F.lit(PADDING).cast("long"), length)), 1, length
    )


def non_pad_mask(seq_len: ColumnOrName, length: int = SEQUENCE_LENGTH) -> Column:
    """Return a boolean mask of size ``length`` whose first ``seq_len`` elements are true."""
    seq_len = as_column(seq_len)
    return F.concat(
        F.array_repeat(F.lit(True), seq_len),
        F.array_repeat(F.lit(False), length - seq_len),
    )


def is_masked(
    query_pos: ColumnOrName, key_pos: ColumnOrName, seq_len: ColumnOrName
) -> Column:
    """Check if the causal or padding mask blocks attention from ``query_pos`` to ``key_pos``."""
    return (as_column(key_pos) > as_column(query_pos)) | (
        as_column(key_pos) >= as_column(seq_len)
    )


def masked_pair_count(seq_len: ColumnOrName, length: int = SEQUENCE_LENGTH) -> Column:
    """Count how many of the ``length * length`` position pairs satisfy ``is_masked``."""
    seq_len = as_column(seq_len).cast("long")
    return length * (length - seq_len) + F.shiftright(seq_len * (seq_len - 1), 1)
