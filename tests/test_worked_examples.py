"""Tests that check queries against hand-computed results on a small dataset."""

import math
from itertools import product

import numpy as np
import pytest

from footfall.queries import graphs, histories
from tests.support import timestamp_at, collect_sorted_rows, write_dataset


def _make_vector(real: float, imag: float) -> list[float]:
    """Return a 16-dimensional vector encoding ``real + imag * i`` in dimensions 0 and 8."""
    return [real, *[0.0] * 7, imag, *[0.0] * 7]


def _collect_values(df, *keys: str) -> list[float]:
    return [
        row[-1]
        for row in collect_sorted_rows(
            df.filter("dim IN (0, 8)"), *keys, "dim", "value"
        )
    ]


@pytest.fixture(scope="module")
def tiny(tmp_path_factory):
    """Write a dataset where user 1 visits item 1, then item 2, and every layer is the identity."""
    layer_name_parts = product(("user", "item"), ("self", "neighbor"), "123")
    layer_names = ["head_1", "head_2", *map("_".join, layer_name_parts)]
    edges = [("u", "a"), ("v", "a"), ("v", "b"), ("w", "b"), ("u", "late")]
    return write_dataset(
        tmp_path_factory.mktemp("tiny"),
        layer_weights=[
            (name, np.eye(16).ravel().tolist(), [0.0] * 16) for name in layer_names
        ],
        visits=[
            {"line_no": n, "split": "train", "user_id": 1, "item_id": n, "frequency": 1}
            for n in (1, 2)
        ],
        item_vectors=[
            {"item_id": 1, "vec": _make_vector(1, -1)},
            {"item_id": 2, "vec": _make_vector(2, 0)},
        ],
        node_vectors=[
            (1, "user", _make_vector(1, 0)),
            (1, "entity", _make_vector(1, 2)),
            (2, "entity", _make_vector(-2, 1)),
            (1, "relation", _make_vector(math.pi / 2, 0)),
        ],
        kg_facts=[(1, 1, 2, "train")],
        reviews=[
            {
                "review_id": f"r{n}",
                "user_id": user_id,
                "business_id": business_id,
                "stars": 5,
                "date": timestamp_at(n),
            }
            for n, (user_id, business_id) in enumerate(edges)
        ],
    )


def test_propagation(spark, tiny):
    # The user and two item features start at (1, 1, 2), then become (2.5, 2, 3) and (5, 4.5, 5.5).
    actual = _collect_values(graphs.propagate_features(spark, tiny), "kind", "node_id")
    assert actual == [9.5, 0, 10.5, 0, 10, 0]


def test_edge_scores_use_only_earlier_visits(spark, tiny):
    # Visit 1 has no prior edges. For visit 2, the user and item 1 features double three times.
    assert collect_sorted_rows(graphs.temporal_edge_scores(spark, tiny)) == [
        (1, 1, 1, 1 * 1),
        (2, 1, 2, 8 * 2),
    ]


def test_graph_vectors(spark, tiny):
    # Both items have degree 2, so every weight is 1/2 + 1/2 and each head sums over the history.
    activated_sum = math.expm1(-1)
    expected = [3 + 2 * 3, activated_sum + 2 * math.expm1(activated_sum)]
    assert _collect_values(
        histories.history_graph_vectors(spark, tiny)
    ) == pytest.approx(expected)


def test_attention_vectors(spark, tiny):
    # Only the first of the two visits has a later one to attend to.
    expected = [math.tanh(2 / math.sqrt(512)) * 2 / 2, 0]
    assert _collect_values(
        histories.history_attention_vectors(spark, tiny)
    ) == pytest.approx(expected)


def test_evaluation_subgraphs(spark, tiny):
    neighbors_df = graphs.evaluation_subgraphs(spark, tiny).filter("root_id = 'u'")
    assert collect_sorted_rows(
        neighbors_df, "hop", "node_id", "rank", "neighbor_id"
    ) == [
        (1, "u", 1, "a"),
        (2, "a", 1, "v"),
        (2, "a", 2, "u"),
        (3, "v", 1, "b"),
        (3, "v", 2, "a"),
    ]
