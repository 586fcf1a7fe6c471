"""Curation filters reviews without a shuffle, even when the key set is too large to broadcast."""

import pytest
from footfall.operators import filters
from footfall.operators.curation import Curation
from footfall.session import BLOCK_VALUES, TASK_ROWS
from tests.support import settings

LARGE_TABLE_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1, TASK_ROWS: 10}


@pytest.mark.parametrize(("step", "block"), [(3, 10_000), (3, 10), (None, 10_000)])
def test_key_filter_keeps_exactly_the_matching_rows(spark, frame, step, block):
    user_rows = [(f"u{n}",) for n in range(9000)]
    selected_rows = user_rows[::step] if step else []
    keys, all_keys = (
        frame(rows, "user_id string") for rows in ([*selected_rows, (None,)], user_rows)
    )
    with settings(spark, {**LARGE_TABLE_CONF, BLOCK_VALUES: block}):
        key_filter = filters.make_key_filter(keys, all_keys, "user_id")
        result = key_filter(
            frame([*user_rows, (None,), *user_rows], "user_id string")
        ).collect()
    assert sorted(map(tuple, result)) == sorted(2 * selected_rows)
