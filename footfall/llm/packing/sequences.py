"""Pack documents into training sequences without a shuffle.

Each partition is processed as an independent stream: a task tokenizes its texts, places them into
open windows, and emits each window as soon as it is full.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.batches import limit_arrow_batch_size, sanitize_text, text_chunks
from footfall.llm.packing.tokens import TOKEN, TextEncoder
from footfall.llm.packing.windows import (
    OpenWindows,
    Piece,
    Window,
    fill,
    split_into_powers_of_two,
)

_PIECE_TYPE = pa.struct(
    dict.fromkeys(("doc_id", "start", "length", "doc_tokens", "offset"), pa.int64())
)
_SEQUENCE_SCHEMA = pa.schema(
    {"n_tokens": pa.int64(), "ids": pa.binary(), "pieces": pa.list_(_PIECE_TYPE)}
)
_BATCH_TOKENS = 1 << 20
# Larger text chunks have a lower proportion of distinct words.
_CHUNK_BYTES = 16 << 20


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing.

    ``end_id`` is appended to every document, and a sequence holds at most ``capacity`` tokens.

    Documents are split only when they exceed ``capacity``, until the stream ends or has
    ``max_open`` open windows. Gaps larger than ``slack`` tokens are then filled by splitting
    documents; set ``slack`` to ``capacity`` to disable this. With ``short_tails``, any remainder is
    emitted as sequences with power-of-two lengths, which a trainer can batch without padding.
    """

    end_id: int
    capacity: int = 4096
    slack: int = 16
    max_open: int = 4096
    short_tails: bool = True

    def __post_init__(self):
        if self.capacity < 1 or self.max_open < 2 or min(self.slack, self.end_id) < 0:
            raise ValueError(
                "need a capacity of 1, two open windows, and no negative slack or id"
            )


def pack_documents(
    docs: DataFrame, tokenizer_file: str, packing: PackingConfig
) -> DataFrame:
    """Tokenize documents and pack them into training sequences.

    Returns one row per sequence: ``sequence_id``, ``n_tokens``, unpadded ``ids`` and ``pieces``.
    ``ids`` holds little-endian uint32 values. Each piece has a ``doc_id``, a ``start`` and
    ``length`` within the document's ``doc_tokens``, and an ``offset`` in the sequence. Pieces are
    contiguous, and every token belongs to exactly one. Sequence ids are unique but not consecutive.
    Output is deterministic for a given partitioning, regardless of row order within partitions.

    A null or empty text produces only the end id. Long texts are not truncated and span multiple
    sequences. Duplicate rows are each packed, and null ids are preserved. Ties between windows go
    to the fullest. Other columns are ignored, and empty input returns no rows.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    limit_arrow_batch_size()
    sequences = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        partial(_pack_partition, definition=definition, packing=packing),
        from_arrow_schema(_SEQUENCE_SCHEMA),
    )
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def list_pieces(sequences: DataFrame) -> DataFrame:
    """Explode ``pack_documents`` output into one row per piece, with its ``sequence_id`` and ``ids``."""

    def with_ids(piece: Column) -> Column:
        start, length = (
            piece[name].cast("int") * TOKEN.itemsize for name in ("offset", "length")
        )
        return piece.withField("ids", F.substring("ids", start + 1, length))

    return sequences.select("sequence_id", F.inline(F.transform("pieces", with_ids)))


def pack_stream(documents: Iterable[Piece], packing: PackingConfig) -> Iterator[Window]:
    """Pack a stream of whole documents, yielding each window as soon as it is complete."""
    open_windows = OpenWindows(packing.capacity)
    for remainder in documents:
        while len(remainder.ids):
            piece, remainder = remainder.cut(packing.capacity)
            if full_window := open_windows.place(piece):
                yield full_window
        if len(open_windows) >= packing.max_open:
            yield from _flush_windows(open_windows, packing)
    yield from _flush_windows(open_windows, packing)


def _flush_windows(
    open_windows: OpenWindows, packing: PackingConfig
) -> Iterator[Window]:
    for window in open_windows.close(packing.slack):
        is_tail = (
            packing.short_tails and packing.capacity - fill(window) > packing.slack
        )
        yield from split_into_powers_of_two(window) if is_tail else [window]


def _pack_partition(
    batches, definition: str, packing: PackingConfig
) -> Iterator[pa.RecordBatch]:
    def tokenize_documents() -> Iterator[Piece]:
        encoder = TextEncoder(definition)
        end_token = np.array([packing.end_id], TOKEN)
        for batch in batches:
            encoded = chain.from_iterable(
                map(encoder, text_chunks(batch["text"], _CHUNK_BYTES))
            )
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
                yield Piece(
                    doc_id,
                    len(ids) + 1,
                    0,
                    np.concatenate([ids, end_token], dtype=TOKEN),
                )

    batch_size = max(_BATCH_TOKENS // packing.capacity, 1)
    for windows in batched(pack_stream(tokenize_documents(), packing), batch_size):
        yield pa.RecordBatch.from_pylist(
            list(map(_window_to_record, windows)), _SEQUENCE_SCHEMA
        )


def _window_to_record(window: Window) -> dict:
    offsets = accumulate((len(piece.ids) for piece in window), initial=0)
    return {
        "n_tokens": fill(window),
        "ids": b"".join(piece.ids.tobytes() for piece in window),
        "pieces": [
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
            for piece, offset in zip(window, offsets)
        ],
    }
