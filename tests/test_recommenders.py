"""Tests for trained recommenders: valid rankings, no leakage and accuracy on held-out visits."""

from collections import Counter

import numpy as np
import pytest

from footfall.jobs import end_to_end
from footfall.queries.inputs import load_visits
from footfall.queries.splitting_sql import ENCODE_SPLIT_TRIPLES, RAW_TO_TRAINING_TRIPLES
from footfall.sources.reports import read_report
from tests.support import collect_ranked_items, run_sql


def assert_beats_popularity(
    recommendations: dict, rows: list[dict], item_col: str
) -> None:
    non_test_pairs = [
        (row["user_id"], row[item_col]) for row in rows if row["split"] != "test"
    ]
    test_pairs = {
        (row["user_id"], row[item_col]) for row in rows if row["split"] == "test"
    }
    assert set(recommendations) == {user for user, _ in non_test_pairs} & {
        user for user, _ in test_pairs
    }
    assert {len(items) for items in recommendations.values()} == {20}
    popular_items = [
        item for item, _ in Counter(item for _, item in non_test_pairs).most_common(20)
    ]
    hits = sum(
        (user, item) in test_pairs
        for user in recommendations
        for item in recommendations[user]
    )
    assert hits > 1.5 * sum(
        (user, item) in test_pairs for user in recommendations for item in popular_items
    )


def assert_beats_chance(
    recommendations: dict, edges: list[dict], item_col: str, catalog_size: int
) -> None:
    train, test = {}, {}
    for edge in edges:
        items_by_user = train if edge["split"] == "train" else test
        items_by_user.setdefault(edge["user_id"], set()).add(edge[item_col])
    assert not any(train[user] & set(recommendations[user]) for user in train)
    recall_sum = random_recall_sum = 0
    for user in train.keys() & test.keys():
        relevant = test[user]
        num_candidates = catalog_size - len(train[user])
        assert len(recommendations[user]) == min(20, num_candidates)
        recall_sum += len(relevant & set(recommendations[user])) / len(relevant)
        random_recall_sum += (
            len(relevant - train[user])
            / len(relevant)
            * len(recommendations[user])
            / num_candidates
        )
    assert recall_sum > 3 * random_recall_sum


def test_pipeline_builds_recommendations_and_reuses_outputs_on_rerun(
    spark, learnable, tmp_path
):
    def run_pipeline():
        result_df = end_to_end.raw_to_recommendations(
            spark, learnable, tmp_path, "parquet"
        )
        return collect_ranked_items(result_df, "business_id"), set(
            tmp_path.rglob("part-*")
        )

    recommendations, part_files = run_pipeline()
    triples = run_sql(learnable, RAW_TO_TRAINING_TRIPLES).to_pylist()
    assert_beats_popularity(recommendations, triples, "business_id")
    assert read_report(spark, tmp_path / "model", "test_metrics").first().users == len(
        recommendations
    )
    assert run_pipeline() == (recommendations, part_files)
