"""Searching a large catalog for many users skips the index to avoid replicating users to cells."""

import numpy as np

from footfall.operators import retrieval
from footfall.operators.cells import CellIndex
from footfall.session import BLOCK_VALUES
from tests.support import collect_sorted_rows, settings


def test_top_k_skips_index_for_many_users(spark, frame, monkeypatch):
    num_users = 2048 * spark.sparkContext.defaultParallelism
    users, items = np.split(
        np.random.default_rng(0).normal(size=(num_users + 41_000, 4)), [num_users]
    )
    users_df = frame(enumerate(users.tolist()), "user_id long, vec array<double>")
    items_df = frame(enumerate(items.tolist()), "item_id long, vec array<double>")
    monkeypatch.delattr(CellIndex, "build")
    with settings(spark, {BLOCK_VALUES: 20_000}):
        actual = collect_sorted_rows(
            retrieval.top_k(users_df, items_df, 1), "user_id", "item_id"
        )
    items_transposed = items.T.copy()
    assert actual == [
        (user, (vec @ items_transposed).argmax()) for user, vec in enumerate(users)
    ]
