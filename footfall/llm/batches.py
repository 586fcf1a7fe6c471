"""Helpers for processing Arrow text columns in bounded-size chunks within a task."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from footfall.functions.arrow import to_contiguous_array, to_numpy
from footfall.functions.columns import ColumnOrName

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20
_CHUNK_BYTES = 1 << 19
# Per-row overhead added to the text size, which caps the rows per chunk when texts are short.
_ROW_BYTES = 1 << 10


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: pa.DataType, text: ColumnOrName
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, in chunks of about 512 KiB.

    ``func`` receives whole texts and must return one ``return_type`` value per text. Nulls are
    passed as empty strings and invalid UTF-8 as replacement characters.
    """
    limit_arrow_batch_size()

    @F.arrow_udf(from_arrow_type(return_type))
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = [func(chunk) for chunk in text_chunks(texts)]
        return pa.chunked_array(results, return_type).combine_chunks()

    return apply_in_chunks(sanitize_text(text))


def limit_arrow_batch_size() -> None:
    """Lower the active session's Arrow batch size, unless it is explicitly configured.

    Spark's default batch holds tens of megabytes of text, and the JVM and every Python worker
    each keep several copies of it.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)


def sanitize_text(text: ColumnOrName) -> Column:
    """Coerce text to valid UTF-8 and replace nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def text_chunks(texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive, non-empty slices of a null-free array, never splitting a text."""
    texts = to_contiguous_array(texts)
    cumulative_bytes = np.cumsum(to_numpy(pc.binary_length(texts)) + _ROW_BYTES)
    starts = np.flatnonzero(np.diff(cumulative_bytes // chunk_bytes, prepend=-1))
    for start, stop in pairwise([*starts, len(texts)]):
        yield texts[start:stop]


class Words(NamedTuple):
    """Dictionary-encoded words in text order, each with its ``vocabulary`` index and source row."""

    vocabulary: pa.Array
    ids: np.ndarray
    rows: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    row_indices = pc.list_parent_indices(tokens).filter(is_word)
    return Words(words.dictionary, to_numpy(words.indices), to_numpy(row_indices))
