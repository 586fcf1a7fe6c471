"""Tests for hierarchical language identification: first by family, then by language."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm.language import (
    OneVsOneClassifier,
    fit_languages,
    fit_svm,
    identify_languages,
    ngram_features,
)
from footfall.llm.queries import document_languages
from tests.llm.support import (
    DOCS_SCHEMA,
    collect_by_id,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import data_dir, read_rows, collect_sorted_rows

LABELLED_SCHEMA = "lang string, text string"

# Synthetic test sentences. "tlh" does not belong to any listed language family.
SENTENCES = {
    "es": [
        "el niño y la niña están en la ciudad",
        "los perros son muy pequeños y la canción",
    ],
    "pt": [
        "o menino e a menina estão na cidade",
        "os cães são muito pequenos e a canção",
    ],
    "it": [
        "il ragazzo e la ragazza sono nella città",
        "gli uccelli sono molto piccoli",
    ],
    "ru": ["мальчик и девочка в городе", "собаки очень маленькие"],
    "tlh": ["qaghwij tlhingan qapla ghobe", "tlhingan hol dajatlh qapla"],
}


@pytest.fixture(scope="module")
def model(frame):
    rows = [(lang, text) for lang, texts in SENTENCES.items() for text in texts] * 2
    rows += [(None, "no label"), ("xx", None), ("yy", "123")]
    return fit_languages(
        add_conflicting_columns(
            frame(rows, LABELLED_SCHEMA), "rank", "text_hash", "scope"
        )
    )


def test_svm_converges_to_optimum():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(200, 5)) / 2
    is_positive = features[:, 0] + rng.normal(size=200) / 5 > 0.2
    weights = fit_svm(features, is_positive, cost=1.0)
    signed_features = (
        np.column_stack([features, np.ones(200)])
        * np.where(is_positive, 1, -1)[:, None]
    )
    gradient = (
        weights - 2 * np.maximum(0, 1 - signed_features @ weights) @ signed_features
    )
    assert np.abs(gradient).max() < 0.1


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["abc def", "", "Ünïcode 😀 text", "42"]
    unbatched_features = [ngram_features(pa.array([text]))[0] for text in texts]
    np.testing.assert_array_equal(ngram_features(pa.array(texts)), unbatched_features)


def test_pairwise_svms_are_trained_only_between_and_within_families(model):
    assert {
        scope: len(classifier.pairs) for scope, classifier in model.contests.items()
    } == {
        "*": 3,
        "Romance": 3,
        "Slavic": 0,
        "tlh alone": 0,
    }


@pytest.mark.parametrize(
    "leads, winner", [([0, 0, 0], "a"), ([1, -1, 1], "a"), ([1, -3, 1], "c")]
)
def test_breaks_vote_ties_by_probability_then_label_order(leads, winner):
    pairs = np.array([(0, 1), (0, 2), (1, 2)])
    weights = np.array([[0.0, margin] for margin in leads])
    labels, _ = OneVsOneClassifier(np.array(list("abc")), pairs, weights).decide(
        np.zeros((1, 1))
    )
    assert list(labels) == [winner]


def test_training_on_noise_gives_low_confidence_scores(frame):
    rng = np.random.default_rng(0)
    texts = ["".join(rng.choice(list("abcdefghijklmnop "), 30)) for _ in range(600)]
    noise_model = fit_languages(frame(zip(["es", "pt"] * 200, texts), LABELLED_SCHEMA))
    scores = collect_sorted_rows(
        identify_languages(frame(enumerate(texts[400:]), DOCS_SCHEMA), noise_model),
        "score",
    )
    assert np.mean(scores) < 0.6


def test_handles_related_languages_and_edge_case_rows(frame, model):
    mostly_russian = "el niño " * 100 + "собаки в городе " * 100_000
    rows = [
        (1, "los niños están en la ciudad"),
        (2, "os meninos estão na cidade"),
        (3, None),
    ]
    rows += [
        (4, ""),
        (5, "12 !? 😀"),
        *[(None, "tlhingan qapla")] * 2,
        (6, mostly_russian),
    ]
    docs = add_conflicting_columns(frame(rows, DOCS_SCHEMA), "score", "family", "lang")
    result = identify_languages(docs, model)
    assert collect_sorted_rows(result, "doc_id", "lang_pred") == [
        *[(None, "tlh")] * 2,
        (1, "es"),
        (2, "pt"),
        (3, "und"),
        (4, "und"),
        (5, "und"),
        (6, "ru"),
    ]
    assert all(
        (0 < row.score <= 1) == (row.lang_pred != "und") for row in result.collect()
    )
    assert identify_languages(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("rows, expected", [([], "und"), ([("en", "only one")], "en")])
def test_handles_empty_and_single_language_training_sets(frame, rows, expected):
    trivial_model = fit_languages(frame(rows, LABELLED_SCHEMA))
    assert (
        identify_languages(frame([(1, "text")], DOCS_SCHEMA), trivial_model)
        .first()
        .lang_pred
        == expected
    )


def test_accuracy_on_held_out_documents(spark):
    data_path = data_dir("sf0.01")
    result = collect_by_id(document_languages(spark, data_path))
    docs = read_rows(data_path, "documents")
    held_out = [doc for doc in docs if result[doc["doc_id"]].held_out]
    assert len(result) == len(docs) and 0.25 < len(held_out) / len(docs) < 0.42
    assert (
        np.mean([result[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out])
        > 0.98
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path):
    def get_predictions(corpus_name, held_out_lang):
        rows = [(text, lang) for lang, texts in SENTENCES.items() for text in texts] * 4
        docs = [
            (n, text, held_out_lang if zlib.crc32(b"%d" % n) % 3 == 1 else lang)
            for n, (text, lang) in enumerate(rows)
        ]
        return collect_sorted_rows(
            document_languages(
                spark, write_corpus(tmp_path / corpus_name, documents=docs)
            )
        )

    assert get_predictions("russian", "ru") == get_predictions("unknown", "xx")
