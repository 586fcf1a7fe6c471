"""Tests for collocation extraction against brute-force n-gram counts. All texts are synthetic."""

import random
import re
from collections import Counter, defaultdict

import pytest

from footfall.llm import queries_sql
from footfall.llm.collocations import ranking
from footfall.llm.collocations.graph import PhraseGraph
from footfall.llm.collocations.pieces import weighted_pieces
from footfall.llm.collocations.ranking import PhraseRules, find_collocations
from footfall.llm.queries import phrase_collocations
from tests.llm.support import random_text, run_corpus_sql, add_conflicting_columns
from tests.support import assert_same_table, data_dir, collect_sorted_rows

TEXTS_SCHEMA = "lang string, text string"
PIECES_SCHEMA = "lang string, piece string, weight long"


def count_phrases(texts: list[str | None], max_words: int) -> Counter:
    counts = Counter()
    for text in texts:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").encode().lower().decode()):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, max_words + 1):
                counts.update(
                    tuple(words[i : i + size]) for i in range(len(words) - size + 1)
                )
    return counts


def reference_collocations(rows: list[tuple], rules: PhraseRules) -> list[tuple]:
    texts_by_lang, results = defaultdict(list), []
    for lang, text in rows:
        texts_by_lang["und" if lang is None else lang].append(text)
    for lang in sorted(texts_by_lang):
        counts, scored = count_phrases(texts_by_lang[lang], rules.max_words), []
        total_words = sum(count for words, count in counts.items() if len(words) == 1)
        candidates = {
            " ".join(w): freq
            for w, freq in counts.items()
            if len(w) > 1 and freq >= rules.min_count
        }
        for phrase, freq in candidates.items():
            containing_phrases = (
                other for other in candidates if f" {phrase} " in f" {other} "
            )
            longer_freqs = (
                candidates[other] for other in containing_phrases if other != phrase
            )
            if not any(
                100 * longer_freq >= rules.nested_percent * freq
                for longer_freq in longer_freqs
            ):
                words = tuple(phrase.split(" "))
                split_freqs = [
                    (counts[words[:i]], counts[words[i:]]) for i in range(1, len(words))
                ]
                left, right = min(
                    split_freqs,
                    key=lambda pair: 1000 * freq * total_words // (pair[0] * pair[1]),
                )
                scored.append(
                    (
                        phrase,
                        freq,
                        left,
                        right,
                        total_words,
                        1000 * freq * total_words // (left * right),
                    )
                )
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        results += [
            (lang, rank, *row) for rank, row in enumerate(scored[: rules.top], start=1)
        ]
    return results


@pytest.fixture(scope="module")
def odd_rows():
    """Rows with nulls, duplicates, cycles and a long text; a small vocabulary forces branching and ties."""
    rng = random.Random(0)
    vocabulary = [
        "a",
        "A",
        "b",
        "ü",
        "Ü",
        "😀",
        "�",
        "x y",
        "\x00",
        "longer-than-sixteen-bytes",
    ]
    separators = [" "] * 14 + ["\t", "  ", ". ", ",", "\n", "\x0b", "?!"]

    def make_text(num_words):
        words = (
            rng.choice([*vocabulary, random_text(rng.random(), 1)])
            for _ in range(num_words)
        )
        return "".join(word + rng.choice(separators) for word in words)

    langs = ["en", "en", "", "und", None]
    rows = [(rng.choice(langs), make_text(rng.randrange(40))) for _ in range(300)]
    rows += [("en", random_text("passage", 40))] * 4 + [
        ("en", f"b {random_text('passage', 40)[40:]}")
    ] * 3
    rows += [("en", None), (None, ""), ("xx", "..")]
    return [*rows, ("de", "la " * 50), ("fr", "un deux " * 70_000)]


@pytest.mark.parametrize(
    "rules",
    [
        PhraseRules(min_count=3),
        PhraseRules(max_words=2, min_count=1, top=7, compaction_rounds=1),
        PhraseRules(max_words=3, min_count=5, nested_percent=30, compaction_rounds=0),
    ],
)
def test_edge_case_rows_match_brute_force(frame, odd_rows, rules):
    docs = add_conflicting_columns(
        frame(odd_rows, TEXTS_SCHEMA), "phrase", "weight", "salt", "rank", "n"
    )
    assert collect_sorted_rows(
        find_collocations(docs, rules)
    ) == reference_collocations(odd_rows, rules)


def test_empty_input_returns_no_collocations(frame):
    assert find_collocations(frame([], TEXTS_SCHEMA)).count() == 0


def test_compacts_unary_paths_up_to_branches_and_piece_boundaries(frame):
    passage = random_text("passage", 30)
    pieces = {
        passage: 2,
        "a b c d e": 1,
        "x c d e f": 1,
        "p q r s t": 1,
        "q r": 1,
        "o o o o": 3,
    }
    graph = PhraseGraph.of(
        frame([("en", *piece) for piece in pieces.items()], PIECES_SCHEMA), 3, 1, 40
    )
    assert dict(collect_sorted_rows(graph.paths, "phrase", "weight")) == {
        passage: 2,
        "a b c d": 1,
        "x c d": 1,
        "c d e": 2,
        "d e f": 1,
        "p q r": 1,
        "q r s t": 1,
        "o o o": 6,
    }
    expected = count_phrases(list(Counter(pieces).elements()), 3)
    counts, totals = graph.counts()
    assert {
        tuple(row.phrase.split()): row.weight for row in counts.collect()
    } == expected
    assert collect_sorted_rows(totals) == [("en", 89)]


def test_splits_pieces_at_rare_unigrams_and_bigrams(frame):
    texts = [*(f"one two {n} three four" for n in range(5)), "two three"]
    docs = frame([("en", text) for text in texts], TEXTS_SCHEMA)
    pieces = (
        weighted_pieces(docs, min_count=5, max_buckets=1 << 20)
        .groupBy("piece")
        .sum("weight")
    )
    assert dict(pieces.collect()) == {
        "one two": 5,
        "three four": 5,
        "two": 1,
        "three": 1,
        None: 5,
    }


def test_scores_are_exact_beyond_64_bits(frame):
    freq = 10**15 + 1
    left = 3 * 10**15 + 7
    right = 10**15 + 3
    total_words = 9 * 10**15 + 38
    counts = frame(
        [(freq, left, right, total_words), (freq, left, right, total_words + 2)],
        "a long, l long, r long, n long",
    )
    assert collect_sorted_rows(counts.selectExpr(ranking._SCORE_SQL)) == [
        (2999,),
        (3000,),
    ]


def test_query_matches_reference_sql(spark):
    data_path = data_dir("sf0.01")
    result = phrase_collocations(spark, data_path).toArrow()
    assert len(result) > 20
    assert_same_table(
        result, run_corpus_sql(data_path, queries_sql.PHRASE_COLLOCATIONS)
    )
