"""Pruning items by norm and angle for each query group preserves exact top-k results."""

import numpy as np
import pyarrow as pa
import pytest

from footfall.functions.arrow import from_matrix
from footfall.operators import scan
from footfall.operators.geometry import INNER_PRODUCT
from footfall.operators.tiles import Tile


def check_top_k_and_measure_work(
    users: np.ndarray, items: np.ndarray, k: int = 5
) -> float:
    """Check the top k against brute force and return the fraction of its multiplications used."""
    rng = np.random.default_rng(0)
    multiply_counts = []

    def count_and_score(points, transposed_items):
        multiply_counts.append(
            len(points) * transposed_items.size * (points.dtype == np.float32)
        )
        return points @ transposed_items

    seen_scores = np.resize([-np.inf, 0.0, np.nan], len(users))
    seen_items = []
    expected = []
    for user, seen_score in zip(users, seen_scores):
        scores = items @ user
        seen_items.append([scores.argmax(), len(items) - 1 - scores[::-1].argmin()])
        if not np.isnan(seen_score):
            scores[seen_items[-1]] = seen_score
        candidates = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        expected += candidates[
            np.argsort(-scores[candidates], kind="stable")[:k]
        ].tolist()

    ids = np.arange(len(users))
    queries = pa.table(
        {"user_id": ids, "vec": from_matrix(users), scan.SEEN_SCORE: seen_scores}
    )
    seen_pairs = pa.table({"user_id": ids.repeat(2), "item_id": np.ravel(seen_items)})
    tiles = (
        Tile(
            queries,
            pa.table({"item_id": item_ids, "vec": from_matrix(items[item_ids])}),
            seen_pairs,
        )
        for item_ids in np.array_split(rng.permutation(len(items)), 2)
    )
    scoring = scan.Scoring(geometry=INNER_PRODUCT._replace(scores=count_and_score))
    result = pa.concat_tables(scan._scan_tiles(tiles, ["user_id"], k, scoring))
    sorted_result = result.sort_by([("user_id", "ascending"), ("rank", "ascending")])
    np.testing.assert_array_equal(sorted_result["item_id"], expected)
    return sum(multiply_counts) / (len(users) * items.size)


def test_most_pairs_are_pruned():
    users, items = np.split(np.random.default_rng(1).normal(size=(34_000, 4)), [4000])
    users[::100] = 0
    assert check_top_k_and_measure_work(users, items) < 0.25


@pytest.mark.parametrize(
    "scale", [1.0, 2.0**-140, 2.0**140], ids=["plain", "tiny", "huge"]
)
@pytest.mark.parametrize(
    "least", [-4, 1], ids=["any direction", "often negative products"]
)
def test_top_k_is_exact_with_ties_and_extreme_norms(scale, least):
    rng = np.random.default_rng(2)
    users = rng.integers(-3, 4, (2100, 4))
    items = rng.integers(least, 5, (17_000, 4))
    assert check_top_k_and_measure_work(scale * users, scale * items) <= 1
