"""Trained item vectors are stored in single precision and can be indexed without casting."""

import numpy as np

from footfall.operators.cells import CellIndex
from footfall.operators.retrieval import indexed_top_k
from tests.support import collect_ranked_items


def test_single_precision_vectors_can_be_indexed(frame):
    users, items = np.split(
        np.random.default_rng(3).normal(size=(305, 4)).astype(np.float32), [5]
    )
    catalog = frame(enumerate(items.tolist()), "item_id long, vec array<float>")
    queries = frame(enumerate(users.tolist()), "user_id long, vec array<double>")
    result = indexed_top_k(queries, CellIndex.build(catalog, *items.shape), 3)
    expected = np.argsort(-users.astype(float) @ items.T)[:, :3]
    assert collect_ranked_items(result) == dict(enumerate(expected.tolist()))
