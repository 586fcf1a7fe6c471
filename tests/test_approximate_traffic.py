"""In approximate search, distant cells emit only candidates that could reach the top k."""

import numpy as np

from footfall.operators import retrieval
from footfall.operators.cells import CellIndex
from tests.support import collect_ranked_items


def test_candidates_from_distant_cells_are_pruned(frame, monkeypatch):
    users, items = np.split(np.random.default_rng(0).normal(size=(1020, 4)), [20])
    queries = frame(enumerate(users.tolist()), "user_id long, vec array<double>")
    catalog = frame(enumerate(items.tolist()), "item_id long, vec array<double>")
    index = CellIndex.build(catalog, 1000, 4, 25)
    candidate_counts = []
    merge = retrieval.merge_lists

    def count_and_merge(candidates, keys, k):
        candidate_counts.append(candidates.count())
        return merge(candidates, keys, k)

    monkeypatch.setattr(retrieval, "merge_lists", count_and_merge)
    monkeypatch.setattr(retrieval, "_remoteness_for_recall", lambda *_: 1000)
    rankings = collect_ranked_items(
        retrieval.approx_top_k(queries, catalog, 5, index=index)
    )
    assert rankings == dict(enumerate(np.argsort(-users @ items.T)[:, :5].tolist()))
    assert sum(candidate_counts) < len(users) * 5 * index.levels[-1].count() / 4
