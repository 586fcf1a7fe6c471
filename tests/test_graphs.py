"""Tests for graph and feature operators against hand-computed results."""

import random

import numpy as np
import pytest
from footfall.operators import features, histories
from footfall.plans.checkpoints import checkpoint
from footfall.queries.graphs import temporal_edge_scores
from footfall.schemas import VISITS
from tests.support import timestamp_at, collect_sorted_rows

PAIRS_SCHEMA = "user_id long, item_id long"


@pytest.fixture(scope="module")
def crawled(spark):
    """Return skewed user-item pairs: one user visited 50,000 items and another a fifth of them.
    Each of these items also has its own regular user, who visited one additional item.
    """
    items_df = spark.range(50_000)
    regular_visits_df = items_df.selectExpr(
        "id AS user_id", "explode(array(id, -1 - id)) AS item_id"
    )
    crawler_visits_df = items_df.selectExpr(
        "explode(if(id % 5 = 0, array(-1, -2), array(-1)))", "id"
    )
    return checkpoint(regular_visits_df.union(crawler_visits_df))


def test_assemble_features_accepts_custom_columns_and_encoders(frame):
    def encode_doubled(df, column, output):
        return df.selectExpr("*", f"array({column} * 2D) AS {output}")

    input_df = frame(
        [(1, "b", None), (2, None, 7), (3, "", 8)], "id int, kind string, size int"
    )
    encoders = {
        "kind": features.one_hot,
        "size": features.numeric,
        "id": encode_doubled,
    }
    assembled = collect_sorted_rows(
        features.assemble_features(input_df, encoders), "id", "features"
    )
    assert assembled == [(1, [0, 1, None, 2]), (2, [0, 0, 7, 4]), (3, [1, 0, 8, 6])]


@pytest.mark.parametrize("keep, items", [("first", [10, 20]), ("last", [20, 30])])
def test_long_history_is_truncated_to_first_or_last_entries(frame, keep, items):
    visits = [
        (1, "validation", 7, 30, 1),
        (2, "train", 7, 10, 1),
        (3, "train", 7, 20, 1),
    ]
    entries_df = histories.history_entries(frame(visits, VISITS), length=2, keep=keep)
    assert collect_sorted_rows(entries_df, "position", "item_id") == list(
        enumerate(items)
    )


def test_true_diagonal_restricts_self_loop_weights_to_diagonal(frame):
    entries_df = frame(
        [(7, 0, 1), (7, 1, 2)], "user_id long, position int, item_id long"
    )
    degrees_df = frame([(1, 1), (2, 4)], "item_id long, degree long")
    graph_df = histories.history_subgraph(entries_df, degrees_df, true_diagonal=True)
    assert collect_sorted_rows(graph_df, "p", "q", "weight") == [
        (0, 0, 2),
        (0, 1, 0.5),
        (1, 0, 0.5),
        (1, 1, 0.5),
    ]
