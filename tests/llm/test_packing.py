"""Tests that sequence packing preserves all tokens and follows the sum-of-squares heuristic."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from footfall.llm.packing import tokens
from footfall.llm.packing.sequences import (
    PackingConfig,
    list_pieces,
    pack_documents,
    pack_stream,
)
from footfall.llm.packing.windows import OpenWindows, Piece, fill
from footfall.llm.queries import packed_pieces
from tests.llm.support import DOCS_SCHEMA, random_text, add_conflicting_columns
from tests.support import data_dir, executed_plans, read_rows, collect_sorted_rows

# Synthetic texts whose whitespace, marks and scripts could make per-word and full-text tokenization differ.
EDGE_CASE_TEXTS = [
    "",
    " \t\n",
    "It'S  é ́e ΟΔΟΣ İx 'll' 1,234.5 <|endoftext|>a <|startoftext|>",
    "no break wide\x1funit\x85next\x00nul 日本語のテキスト 😀👍🏽",
    "x" * 3000,
]


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(
    texts: list, name: str = "word_bpe_49k.json"
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def make_documents(sizes: list[int]) -> list[Piece]:
    return [Piece(n, size, 0, np.arange(size)) for n, size in enumerate(sizes)]


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_full_text_tokenization(monkeypatch, name, by_word):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 2000)
    with open(tokenizer_file(name), encoding="utf-8") as config_file:
        encoder = tokens.TextEncoder(config_file.read())
    assert encoder.by_word == by_word
    for texts in (EDGE_CASE_TEXTS, [""], [random_text(1, 300), *EDGE_CASE_TEXTS]):
        assert [
            ids.tolist() for ids in encoder(pa.array(texts))
        ] == reference_token_ids(texts, name)


def test_each_placement_minimizes_sum_of_squares():
    rng, open_windows, level_counts = random.Random(0), OpenWindows(20), Counter()

    def simulate_placement(level, size):
        return (
            level_counts
            + Counter({level + size: level + size < 20})
            - Counter({level: 1})
        )

    for piece in make_documents(
        [rng.choice([1, 3, 7, 8, 11, 20]) for _ in range(2000)]
    ):
        size = len(piece.ids)
        candidates = [level for level in (0, *level_counts) if level + size <= 20]
        best_level = min(
            candidates,
            key=lambda level: (
                sum(n * n for n in simulate_placement(level, size).values()),
                -level,
            ),
        )
        assert open_windows.best_level(size) == best_level
        assert (open_windows.place(piece) is not None) == (best_level + size == 20)
        level_counts = simulate_placement(best_level, size)
        assert {
            level: n for level, n in enumerate(open_windows.counts) if n
        } == level_counts


def test_splits_only_oversized_documents_when_gap_filling_is_disabled():
    rng = random.Random(1)
    sizes = [rng.randint(1, 90) for _ in range(20_000)]
    windows = list(
        pack_stream(make_documents(sizes), PackingConfig(0, capacity=64, slack=64))
    )
    assert sum(map(len, windows)) == sum(1 + (size > 64) for size in sizes)
    assert sum(map(fill, windows)) == sum(sizes) > 0.995 * 64 * len(windows)


@pytest.mark.parametrize("short_tails", [True, False])
def test_fills_gaps_incrementally_when_no_documents_fit_together(short_tails):
    pending_docs = iter(make_documents([33] * 1001))
    stream = pack_stream(
        pending_docs,
        PackingConfig(0, 64, slack=0, max_open=10, short_tails=short_tails),
    )
    windows = [next(stream)]
    assert pending_docs.__length_hint__() == 991
    windows += stream
    assert set(map(fill, windows)) == (
        {64, 32, 8, 2, 1} if short_tails else {64, 33, 10}
    )
    pieces = (piece for window in windows for piece in window)
    packed_tokens = (
        (piece.doc_id, *token)
        for piece in pieces
        for token in enumerate(piece.ids, piece.start)
    )
    assert sorted(packed_tokens) == [
        (doc_id, n, n) for doc_id in range(1001) for n in range(33)
    ]


def test_query_preserves_all_tokens_with_low_padding(spark):
    data_path = data_dir("sf0.01")
    docs = read_rows(data_path, "documents")
    pieces = packed_pieces(spark, data_path).collect()
    tokens_by_doc = {
        d["doc_id"]: [*ids, 2]
        for d, ids in zip(docs, reference_token_ids([d["text"] for d in docs]))
    }
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces):
        token_ids = np.array(tokens_by_doc[piece.doc_id], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()}
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 4096
    assert (
        sum(4096 - n for n in sequence_lengths.values() if n.bit_count() > 1)
        < 0.002 * sequence_lengths.total()
    )


def test_handles_edge_case_rows(spark, frame):
    rows = [
        (1, "same text"),
        (1, "same text"),
        (1, "other"),
        (None, "no id"),
        (2, None),
        (3, ""),
    ]
    rows += [(4, random_text("long", 30_000)), *enumerate(EDGE_CASE_TEXTS, start=5)]
    docs = add_conflicting_columns(
        frame(rows, DOCS_SCHEMA), "ids", "pieces", "sequence_id"
    )
    config = PackingConfig(7, 100)
    with executed_plans(spark) as plans:
        pieces = list_pieces(pack_documents(docs, tokenizer_file(), config)).collect()
    assert "Exchange" not in "".join(plans)

    actual = defaultdict(Counter)
    expected = defaultdict(Counter)
    for piece in pieces:
        actual[piece.doc_id].update(
            enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
        )
    for (doc_id, _), ids in zip(rows, reference_token_ids([text for _, text in rows])):
        expected[doc_id].update(enumerate([*ids, 7]))
    assert actual == expected

    def pack_rows(input_rows):
        return collect_sorted_rows(
            pack_documents(
                frame(input_rows, DOCS_SCHEMA).coalesce(1), tokenizer_file(), config
            )
        )

    assert pack_rows(rows) == pack_rows(rows[::-1]) and pack_rows([]) == []
