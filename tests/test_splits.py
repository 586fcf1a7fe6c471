"""Tests for dataset split sizes and boundaries."""

from collections import Counter

from footfall.operators import splits
from footfall.schemas import CHECKINS
from tests.support import timestamp_at, collect_sorted_rows


def _make_checkins(frame, count, hours_apart):
    return frame(
        [
            (f"r{n:03d}", "u", "b", 5.0, timestamp_at(n * hours_apart))
            for n in range(count)
        ],
        CHECKINS,
    )


def _collect_split_labels(split):
    return [label for _, label in collect_sorted_rows(split.rows, "review_id", "split")]


def test_split_sizes_are_rounded_down_independently(frame):
    checkins_df = _make_checkins(frame, 11, hours_apart=24)
    truncated_split = splits.temporal_split(checkins_df, {"train": 0.8, "test": 0.2})
    assert _collect_split_labels(truncated_split) == ["train"] * 8 + ["test"] * 2
    assert (
        _collect_split_labels(splits.temporal_edge_split(checkins_df))
        == ["train"] * 8 + ["test"] * 3
    )


def test_split_sizes_are_computed_in_double_precision(frame):
    split = splits.three_way_split(_make_checkins(frame, 90, hours_apart=5))
    assert split.sizes == {"train": 62, "validation": 9, "test": 18}
    assert (
        _collect_split_labels(split)
        == ["train"] * 62 + ["validation"] * 9 + ["test"] * 18
    )


def test_split_boundary_can_fall_between_duplicate_rows(frame):
    duplicates_df = frame([("r", "u", "b", 5.0, timestamp_at())] * 10, CHECKINS)
    assert Counter(_collect_split_labels(splits.three_way_split(duplicates_df))) == {
        "train": 7,
        "validation": 1,
        "test": 2,
    }


def test_single_row_yields_empty_splits(frame):
    assert (
        _collect_split_labels(
            splits.three_way_split(_make_checkins(frame, 1, hours_apart=1))
        )
        == []
    )
