"""Tests that k-core pruning of a low-degree chain does not rewrite all edges each iteration."""

import pytest

from footfall.operators import filters
from footfall.plans.checkpoints import RollingCheckpoint
from footfall.session import TASK_ROWS
from tests.support import collect_sorted_rows, settings


@pytest.mark.parametrize("limit, writes", [(100, 1), (2, 2)])
def test_edges_are_checkpointed_again_only_after_many_removals(
    spark, frame, monkeypatch, limit, writes
):
    checkpointed_columns = []
    original_call = RollingCheckpoint.__call__

    def record_checkpoint(self, df):
        checkpointed_columns.append(df.columns)
        return original_call(self, df)

    monkeypatch.setattr(RollingCheckpoint, "__call__", record_checkpoint)
    core_edges = [(user, business) for user in "uv" for business in "ab"]
    chain_edges = [("u", "c"), ("w", "c"), ("w", "d"), ("x", "d"), (None, "d")]
    with settings(spark, {TASK_ROWS: limit}):
        core_df = filters.filter_k_core(
            frame(core_edges + chain_edges, "user_id string, business_id string"), 2
        )
    assert collect_sorted_rows(core_df) == core_edges
    assert checkpointed_columns.count(["user_id", "business_id", "count"]) == writes
