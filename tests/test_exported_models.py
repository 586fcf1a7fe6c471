"""Tests for encoder names and title embeddings, using synthetic titles."""

import numpy as np
import pytest

from footfall.jobs.graph_tables import build_title_vectors
from footfall.models import text
from footfall.schemas import TITLES
from tests.support import data_dir, read_rows, collect_sorted_rows


def test_embeds_every_title_without_a_model(spark, tmp_path):
    input_dir = data_dir("sf0.01")
    vectors = dict(collect_sorted_rows(build_title_vectors(spark, input_dir, tmp_path)))
    assert set(vectors) == {row["title_id"] for row in read_rows(input_dir, "titles")}
    assert {len(vec) for vec in vectors.values()} == {64}


def test_titles_with_shared_words_have_similar_embeddings(frame):
    titles = [
        "Winter Harbour",
        "winter HARBOUR!",
        "Winter Harbour II",
        "窓際 Summer",
        "",
        None,
    ]
    texts_df = text.title_texts(frame(enumerate(titles), TITLES))
    vectors = np.array(
        [vec for _, vec in collect_sorted_rows(text.embed_words(texts_df, "title_id"))]
    )
    similarity = vectors @ vectors[0]
    assert similarity[:2] == pytest.approx([1, 1]) and similarity[2] > 0.5 > abs(
        similarity[3]
    )
    assert vectors.shape == (6, 64) and not vectors[4:].any()
