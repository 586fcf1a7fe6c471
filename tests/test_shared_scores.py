"""Queries with the same vector, such as one user under several seen-item policies, reuse scores."""

import numpy as np
import pyarrow as pa

from footfall.operators import scan
from footfall.operators.geometry import INNER_PRODUCT
from footfall.operators.tiles import Tile


def test_catalog_is_scored_once_across_seen_policies():
    rng = np.random.default_rng(0)
    float32_pair_counts = []
    users = rng.integers(-3, 4, (300, 4)) * 1.0
    items = rng.integers(1, 9, (3000, 4)) * 1.0
    is_seen = rng.random((300, 3000)) < 0.002
    user_ids = np.arange(300).repeat(3)
    seen_scores = np.resize([-np.inf, 0.0, np.nan], len(user_ids))

    def spy_scores(queries, items_transposed):
        float32_pair_counts.append(
            len(queries) * items_transposed.shape[1] * (queries.dtype == np.float32)
        )
        return queries @ items_transposed

    tile = Tile(
        pa.table(
            {
                "user_id": user_ids,
                "vec": users[user_ids].tolist(),
                scan.SEEN_SCORE: seen_scores,
            }
        ),
        pa.table({"item_id": range(len(items)), "vec": items.tolist()}),
        pa.table(dict(zip(("user_id", "item_id"), is_seen.nonzero()))),
    )
    scoring = scan.Scoring(geometry=INNER_PRODUCT._replace(scores=spy_scores))
    actual = pa.concat_tables(scan._scan_tiles([tile], ["user_id"], 7, scoring))

    is_replaced = is_seen[user_ids] & ~np.isnan(seen_scores)[:, None]
    scores = np.where(is_replaced, seen_scores[:, None], users[user_ids] @ items.T)
    top_items = np.argsort(-scores, kind="stable")[:, :7]
    assert actual["item_id"].to_pylist() == top_items.ravel().tolist()
    assert sum(float32_pair_counts) <= len(users) * len(items)
