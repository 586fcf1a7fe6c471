"""Tests for seeded queries: exact sizes, uniform sampling and determinism across partitionings."""

import math
from collections import Counter

import numpy as np
import pytest
from footfall.queries import graphs, histories, splitting
from footfall.queries.inputs_sql import EDGES
from tests.support import (
    LOW_LIMITS_CONF,
    read_rows,
    write_reversed_dataset,
    collect_sorted_rows,
    run_sql,
    settings,
)


@pytest.fixture(scope="module")
def stable(spark, awkward, tmp_path_factory):
    """Return a query runner that asserts identical results on reordered, repartitioned input."""
    reordered_dir = write_reversed_dataset(
        awkward, tmp_path_factory.mktemp("reordered")
    )

    def run_query(query):
        rows = collect_sorted_rows(query(spark, awkward))
        with settings(spark, LOW_LIMITS_CONF):
            assert collect_sorted_rows(query(spark, reordered_dir)) == rows
        return rows

    return run_query


@pytest.fixture(scope="module")
def checkins(awkward):
    return [
        row for row in read_rows(awkward, "reviews") if row["user_id"] and row["date"]
    ]


def assert_uniform(samples, population):
    counts = Counter(samples)
    expected = len(samples) / len(population)
    assert set(counts) == set(population)
    assert all(
        abs(count - expected) <= 5 * math.sqrt(expected) for count in counts.values()
    )


def test_random_link_split(stable, checkins):
    rows = stable(splitting.random_link_split)
    n = len(checkins)
    forward_edges = Counter(
        (r, a, b, split) for r, relation, a, b, split in rows if relation == "review"
    )
    assert forward_edges == Counter(
        (r, b, a, s) for r, relation, a, b, s in rows if relation != "review"
    )
    expected_edges = Counter(
        (row["review_id"], row["user_id"], row["business_id"]) for row in checkins
    )
    assert Counter(edge[:3] for edge in forward_edges.elements()) == expected_edges
    split_sizes = Counter(edge[3] for edge in forward_edges.elements())
    assert (split_sizes["validation"], split_sizes["test"]) == (
        int(0.1 * n),
        int(0.2 * n),
    )
    assert 60 < forward_edges["flood", "u1", "hub", "test"] < 140


def test_negative_edges(stable, awkward, checkins):
    rows = stable(graphs.negative_edges)
    sql = f"WITH {EDGES} SELECT review_id, user_id, business_id FROM edges WHERE split = 'train'"
    train_edges = sorted(zip(*run_sql(awkward, sql).to_pydict().values()))
    assert [
        (r, u, b) for r, draw, label, u, b in rows if (draw, label) == (0, 1)
    ] == train_edges
    negatives = [row for row in rows if row[2] == 0]
    assert [row[:2] for row in negatives] == sorted(
        (e[0], draw) for e in train_edges for draw in (1, 2)
    )
    assert_uniform([row[3] for row in negatives], {row["user_id"] for row in checkins})
    assert_uniform(
        [row[4] for row in negatives], {row["business_id"] for row in checkins}
    )


def test_training_batches(stable, awkward):
    rows = stable(histories.training_batches)
    users = sorted({row["user_id"] for row in read_rows(awkward, "visits")})
    assert [row[:3] for row in rows] == [
        (epoch, position, position // 32)
        for epoch in range(1, 31)
        for position in range(len(users))
    ]
    permutations = {
        tuple(row[3] for row in rows if row[0] == epoch) for epoch in range(1, 31)
    }
    assert len(permutations) == 30 and all(
        sorted(order) == users for order in permutations
    )


def test_sample_training_visits(stable, awkward):
    rows = stable(histories.sample_training_visits)
    non_test_visits = {
        tuple(row.values())
        for row in read_rows(awkward, "visits")
        if row["split"] != "test"
    }
    assert [row[0] for row in rows] == list(range(1, 101))
    assert len({row[1:] for row in rows} & non_test_visits) == 100


def test_random_graph_features(stable, checkins):
    rows = stable(graphs.random_graph_features)
    id_columns = {"user": "user_id", "business": "business_id", "edge": "review_id"}
    expected_keys = {
        (kind, row[column]) for row in checkins for kind, column in id_columns.items()
    }
    assert [row[:2] for row in rows] == sorted(expected_keys)
    features = np.array([row[2] for row in rows])
    std_error = features.size**-0.5
    assert np.unique(features, axis=0).shape == (len(rows), 32)
    assert (
        abs(features.mean()) < 5 * std_error and abs(features.var() - 1) < 8 * std_error
    )
    assert abs((np.abs(features) < 1).mean() - 0.6827) < 3 * std_error
    assert np.abs(np.corrcoef(features.T) - np.eye(32)).max() < 5 * len(rows) ** -0.5
