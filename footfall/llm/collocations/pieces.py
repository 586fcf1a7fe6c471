"""Corpus segmentation into pieces: runs of words that may contain frequent phrases.

Texts are split at punctuation and line breaks. They can also be split at any word or bigram that
occurs fewer than ``min_count`` times in the corpus, because no phrase is more frequent than its
parts. This pruning preserves the count of every frequent phrase and avoids most of the shuffle.

Words and bigrams are counted in hash buckets (Park, Chen and Yu, 1995), and a bitmap with one bit
per bucket is broadcast. Hash collisions can only prevent a split, so they never affect results.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.functions.arrow import to_binary, to_numpy
from footfall.llm.batches import limit_arrow_batch_size, sanitize_text, text_chunks
from footfall.llm.numerics import mix64, span_hashes
from footfall.operators.tiles import map_blocks
from footfall.session import get_shuffle_partitions

UNKNOWN_LANGUAGE = "und"

_LETTER, _SPACE, _STOP = range(3)
_KINDS = np.full(256, _LETTER, np.uint8)
_KINDS[list(b" \t")] = _SPACE
_KINDS[list(b".,;:!?\n\x0b\x0c\r")] = _STOP

_STRIPE_BITS = 16
# Number of words and bigrams a task buffers before emitting partial counts.
_BUFFERED_ENTRIES = 1 << 23
_PIECE_SCHEMA = pa.schema(
    {"lang": pa.string(), "piece": pa.string(), "weight": pa.int64()}
)


class _Words(NamedTuple):
    """A tokenized chunk of texts. ``spans`` alternates between words and their separators.

    ``continues`` has one flag per adjacent word pair, true if no phrase delimiter separates them.
    """

    spans: pa.Array
    rows: np.ndarray
    hashes: np.ndarray
    continues: np.ndarray

    @property
    def pair_hashes(self) -> np.ndarray:
        return mix64(self.hashes[:-1] * np.uint64(3) + self.hashes[1:])


def weighted_pieces(docs: DataFrame, min_count: int, max_buckets: int) -> DataFrame:
    """Return rows of ``lang``, ``piece`` (space-joined words) and ``weight`` (a partial count).

    Pruned words are counted under a null piece. The broadcast bitmap has at most
    ``max(max_buckets, 65536)`` bits. If the corpus would saturate it, texts are split only at
    punctuation and line breaks.
    """
    lang = F.coalesce(F.make_valid_utf8("lang"), F.lit(UNKNOWN_LANGUAGE))
    texts = docs.select(lang, F.xxhash64(lang), sanitize_text("text")).toDF(
        "lang", "salt", "text"
    )
    limit_arrow_batch_size()
    bitmap = docs.sparkSession.sparkContext.broadcast(
        _build_frequent_bucket_bitmap(texts, min_count, max_buckets)
    )
    return texts.mapInArrow(
        partial(_split_into_pieces, bits=bitmap), from_arrow_schema(_PIECE_SCHEMA)
    )


def _build_frequent_bucket_bitmap(
    texts: DataFrame, min_count: int, max_buckets: int
) -> np.ndarray:
    """Build a packed bitmap of the buckets that reach ``min_count``. Its size is a power of two."""
    # A word plus its space averages about six bytes and adds two entries: a word and a bigram.
    estimated_entries = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 3
    target_hash_bits = (8 * estimated_entries // min_count).bit_length()
    num_buckets = 1 << max(
        min(target_hash_bits, max_buckets.bit_length() - 1), _STRIPE_BITS
    )
    if min_count == 1 or estimated_entries > num_buckets * min_count / 2:
        return np.full(1, 255, np.uint8)
    count_dtype = np.min_scalar_type(min_count)

    def iter_bucket_ids(batches) -> Iterator[np.ndarray]:
        for _, words in _tokenize_batches(batches):
            hashes = np.append(words.hashes, words.pair_hashes[words.continues])
            yield (hashes & np.uint64(num_buckets - 1)).astype(
                np.min_scalar_type(num_buckets)
            )

    def compute_partial_counts(batches) -> Iterator[pa.RecordBatch]:
        for bucket_ids in _rebatch_arrays(iter_bucket_ids(batches)):
            unique_ids, counts = np.unique(bucket_ids, return_counts=True)
            bounds = np.flatnonzero(
                np.diff(unique_ids >> _STRIPE_BITS, prepend=-1, append=-1)
            )
            stripes = (unique_ids[bounds[:-1]] >> _STRIPE_BITS).astype(np.int32)
            columns = unique_ids.astype(np.uint16), np.minimum(
                counts, min_count
            ).astype(count_dtype)
            packed = (to_binary(values, bounds) for values in columns)
            yield pa.record_batch([stripes, *packed], ["stripe", "places", "counts"])

    def build_stripe_bitmap(table: pa.Table) -> pa.Table:
        offsets, counts = (
            b"".join(table[name].to_pylist()) for name in ("places", "counts")
        )
        offsets = np.frombuffer(offsets, np.uint16)
        counts = np.frombuffer(counts, count_dtype)
        is_frequent = np.bincount(offsets, counts, 1 << _STRIPE_BITS) >= min_count
        packed = np.packbits(is_frequent, bitorder="little").tobytes()
        return pa.table({"stripe": table["stripe"][:1], "bits": [packed]})

    partial_counts = texts.mapInArrow(
        compute_partial_counts, "stripe int, places binary, counts binary"
    )
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    stripe_bitmaps = map_blocks(
        partial_counts,
        "stripe",
        num_partitions,
        build_stripe_bitmap,
        "stripe int, bits binary",
    )
    bitmap = np.zeros((num_buckets >> _STRIPE_BITS, 1 << _STRIPE_BITS - 3), np.uint8)
    for stripe, packed in stripe_bitmaps.collect():
        bitmap[stripe] = np.frombuffer(packed, np.uint8)
    return bitmap.ravel()


def _split_into_pieces(batches, bits: Broadcast) -> Iterator[pa.RecordBatch]:
    def is_frequent(hashes: np.ndarray) -> np.ndarray:
        bucket_ids = (hashes & np.uint64(8 * len(bits.value) - 1)).astype(np.int64)
        return (bits.value[bucket_ids >> 3] >> (bucket_ids & 7) & 1).astype(bool)

    for langs, words in _tokenize_batches(batches):
        keep_mask = is_frequent(words.hashes)
        extends_piece = (
            keep_mask[:-1] & words.continues & is_frequent(words.pair_hashes)
        )
        word_indices = np.flatnonzero(keep_mask)
        starts = np.flatnonzero(~np.append(False, extends_piece)[word_indices])
        piece_words = pa.ListArray.from_arrays(
            np.append(starts, len(word_indices)), words.spans.take(2 * word_indices)
        )
        columns = {
            "lang": langs.take(words.rows[word_indices[starts]]),
            "piece": pc.binary_join(piece_words, " "),
        }
        groups = pa.table(columns).group_by(list(columns), use_threads=False)
        piece_counts = groups.aggregate([([], "count_all")])
        yield from pa.table(piece_counts.columns, schema=_PIECE_SCHEMA).to_batches()
        pruned_counts = np.bincount(words.rows[~keep_mask], minlength=len(langs))
        yield pa.record_batch(
            [langs, pa.nulls(len(langs), pa.string()), pruned_counts],
            schema=_PIECE_SCHEMA,
        )


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, _Words]]:
    """Yield the languages and tokenized words for each chunk of texts."""
    for batch in batches:
        start = 0
        for chunk in text_chunks(batch["text"]):
            batch_slice = batch.slice(start, len(chunk))
            start = start + len(chunk)
            yield batch_slice["lang"], _tokenize(
                chunk, to_numpy(batch_slice["salt"]).view(np.uint64)
            )


def _tokenize(texts: pa.Array, salts: np.ndarray) -> _Words:
    lowercased = pc.ascii_lower(texts).cast(pa.binary()).to_pylist()
    text_bytes = b"\n".join([*lowercased, b""])
    byte_classes = _KINDS[np.frombuffer(text_bytes, np.uint8)]
    bounds = np.flatnonzero(np.diff(byte_classes == _LETTER, prepend=False))
    starts, ends = bounds[::2], bounds[1::2]
    row_indices = np.searchsorted(
        np.cumsum([len(text) + 1 for text in lowercased]), starts, "right"
    )
    segment_ids = np.searchsorted(np.flatnonzero(byte_classes == _STOP), starts)
    hashes = span_hashes(text_bytes, starts, ends) ^ salts[row_indices]

    offsets = pa.py_buffer(np.append(bounds, len(text_bytes)).astype(np.int32))
    spans = pa.Array.from_buffers(
        pa.string(), len(bounds), [None, offsets, pa.py_buffer(text_bytes)]
    )
    return _Words(spans, row_indices, hashes, np.diff(segment_ids) == 0)


def _rebatch_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate arrays into non-empty batches of about ``_BUFFERED_ENTRIES`` values."""
    buffer, num_buffered = [], 0
    for array in arrays:
        buffer = [*buffer, array]
        num_buffered = num_buffered + len(array)
        if num_buffered >= _BUFFERED_ENTRIES:
            yield np.concatenate(buffer)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield np.concatenate(buffer)
