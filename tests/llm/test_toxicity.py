"""Tests for the toxicity classifier, trained with positive-unlabelled (PU) learning."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm.queries import toxicity_scores
from footfall.llm.toxicity import (
    ToxicityTraining,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    collect_by_id,
    random_text,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import data_dir, read_rows, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, toxic int"

# Insults made up for the test.
INSULTS = ("grobnak", "snirfle", "vlorp")


def _make_document(number: int) -> tuple[int, str]:
    """Build a ``(doc_id, text)`` row. Every fifth is toxic, and all include some shared words."""
    insult = f"{INSULTS[number % 3].title()}!" if number % 5 == 0 else ""
    return number, f"{random_text(number, 30)} {insult} {random_text(number % 4, 10)}"


@pytest.fixture(scope="module")
def model(frame):
    """Train a model with no negative labels and most toxic documents left unlabelled."""
    docs = frame(
        [*map(_make_document, range(1_000)), (None, None), (1, "")], DOCS_SCHEMA
    )
    labels = [(n, 1) for n in range(0, 400, 5)] * 2 + [(None, 1), (7, None), (10**9, 1)]
    return fit_toxicity(
        add_conflicting_columns(docs, "toxic", "confirmed"),
        frame(labels, LABELS_SCHEMA),
        prior=0.2,
    )


def test_unlabelled_positives_do_not_suppress_scores(frame, model):
    test_docs = frame(list(map(_make_document, range(5_000, 5_100))), DOCS_SCHEMA)
    for row in score_toxicity(test_docs, model).collect():
        assert row.score > 0.8 if row.doc_id % 5 == 0 else row.score <= 0.2


def test_repeated_and_varied_insults_increase_score(frame, model):
    texts = ["hello", "vlorp", "vlorp, vlorp", "vlorp grobnak"]
    scored = score_toxicity(frame(list(enumerate(texts)), DOCS_SCHEMA), model)
    clean, single, repeated, varied = (
        score for _, score in collect_sorted_rows(scored, "doc_id", "score")
    )
    assert clean < single < repeated < varied


def test_stem_selection_uses_all_distinct_texts_in_local_and_distributed_training(
    frame,
):
    rows = [
        (n, f"{random_text(n, 20)} {INSULTS[n % 3] if n < 21 else ''}")
        for n in range(1_000)
    ]
    # Duplicate texts must count once, or they would inflate the insult's document frequency.
    docs = frame(
        rows + [(n, "the word vlorp") for n in range(1_000, 1_200)], DOCS_SCHEMA
    )
    labels = frame([(n, 1) for n in range(21)], LABELS_SCHEMA)
    model = fit_toxicity(docs, labels, 0.021)
    stems = pa.array([f"{word}$" for word in (*INSULTS, "word", "the")])
    assert (model.features.numbers(stems) >= 0).tolist() == [
        True,
        True,
        True,
        False,
        False,
    ]
    flagged = score_toxicity(docs.filter("doc_id < 1000"), model).filter(
        "predicted = 1"
    )
    assert collect_sorted_rows(flagged, "doc_id") == [(n,) for n in range(21)]

    local, distributed = (
        fit_toxicity(
            docs, labels, 0.021, ToxicityTraining(local_entries=limit, steps=4)
        )
        for limit in (10**6, 0)
    )
    np.testing.assert_allclose(
        [*distributed.weights, distributed.bias], [*local.weights, local.bias]
    )


def test_scores_match_reference_stem_counts(frame, model):
    texts = [
        "",
        "Vlorp, VLORP! snirfle-grobnak's",
        "grobnakish vlor",
        _make_document(5)[1],
    ]
    scored = score_toxicity(frame(list(enumerate(texts)), DOCS_SCHEMA), model)
    for text, score in collect_sorted_rows(scored, "text", "score"):
        words = re.findall(r"[^\W_]+", text.lower())
        stems = [word[:n] for word in words for n in range(4, min(len(word), 7) + 1)]
        stems = pa.array([*stems, *(f"{word}$" for word in words)], pa.string())
        counts = Counter(n for n in model.features.numbers(stems) if n >= 0)
        margin = model.bias + sum(
            model.weights[n] * np.log2(1 + counts[n]) for n in counts
        )
        assert score == pytest.approx(1 / (1 + np.exp(-margin)))


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    def compute_scores(name, held_out_label):
        docs = list(map(_make_document, range(200)))
        held_out = {
            n: held_out_label for n, _ in docs if zlib.crc32(b"%d" % n) % 4 == 2
        }
        labels = [(n, 0, held_out.get(n, int(n % 5 == 0))) for n, _ in docs]
        corpus_dir = write_corpus(tmp_path / name, documents=docs, labels=labels)
        return [
            row[2] for row in collect_sorted_rows(toxicity_scores(spark, corpus_dir))
        ]

    assert compute_scores("clean", 0) == pytest.approx(compute_scores("toxic", 1))


def test_edge_case_rows(frame, model):
    long_text = random_text("long", 300_000)
    rows = [
        (1, None),
        (2, ""),
        *[(None, "you GROBNAK")] * 2,
        (3, long_text),
        (4, f"{long_text} vlorp"),
    ]
    docs = add_conflicting_columns(frame(rows, DOCS_SCHEMA), "score", "predicted")
    scored = score_toxicity(docs, model)
    assert collect_sorted_rows(scored, "doc_id", "predicted") == [
        (None, 1),
        (None, 1),
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 1),
    ]
    assert all(0 <= row.score <= 1 for row in scored.select("score").collect())
    assert collect_sorted_rows(drop_toxic(docs, model), "doc_id", "score") == [
        (n, "extra") for n in (1, 2, 3)
    ]
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_model_trained_on_empty_data_scores_zero(frame):
    empty_model = fit_toxicity(frame([], DOCS_SCHEMA), frame([], LABELS_SCHEMA))
    assert (
        score_toxicity(frame([(1, "grobnak")], DOCS_SCHEMA), empty_model).first().score
        == 0
    )


def test_accuracy_on_held_out_documents(spark):
    dataset_dir = data_dir("sf0.1")
    result = collect_by_id(toxicity_scores(spark, dataset_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 4 == 2) for n, row in result.items()
    )
    held_out = [
        row
        for row in read_rows(dataset_dir, "labels")
        if result[row["doc_id"]].held_out
    ]
    y_true = np.array([row["toxic"] for row in held_out], bool)
    y_pred = np.array([result[row["doc_id"]].predicted for row in held_out], bool)
    assert y_pred[y_true].mean() > 0.8 and y_true[y_pred].mean() > 0.85
