"""Tile sizing accounts for the top-k lists that a task buffers for a cell's queries."""

import numpy as np
import pyarrow as pa

from footfall.functions.arrow import with_columns
from footfall.operators import scan
from footfall.operators.tiles import CELL
from footfall.session import BLOCK_VALUES
from tests.support import settings


def test_hot_cell_top_k_buffer_stays_within_block_limit(spark, monkeypatch):
    original_scan = scan._scan_tiles

    def scan_with_row_count_as_score(tiles, **kwargs):
        results = pa.concat_tables(original_scan(tiles, **kwargs))
        yield with_columns(
            results, {"score": np.full(len(results), float(len(results)))}
        )

    def make_vectors(count, id_col):
        return spark.range(count).selectExpr(
            f"id {id_col}", "array(1D, id) vec", f"0L {CELL}"
        )

    monkeypatch.setattr(scan, "_scan_tiles", scan_with_row_count_as_score)
    users_df = make_vectors(1000, "user_id").selectExpr("*", f"0D AS {scan.SEEN_SCORE}")
    with settings(spark, {BLOCK_VALUES: 4000}):
        top_k_df = scan.scan_cells(
            users_df, make_vectors(30, "item_id"), 20, None, scan.Scoring()
        )
        row_count, max_buffered_rows = top_k_df.selectExpr(
            "count(*)", "max(score)"
        ).first()
    assert row_count == 20_000 and max_buffered_rows <= 4000
