"""Boundary tests for data cleaning and profiling."""

from datetime import date, datetime

import pytest
from footfall.operators import dimensions, filters, profiling, trajectories
from footfall.operators.retention import retention_report
from footfall.schemas import BUSINESSES, CHECKINS
from tests.support import timestamp_at, collect_sorted_rows


def test_period_and_activity_boundaries(frame):
    dates = {
        "old": datetime(2007, 12, 31, 23, 59, 59),
        "new": datetime(2008, 1, 1),
        "lapsed": datetime(2019, 2, 28, 11, 59, 59),
        "just": datetime(2019, 2, 28, 12),
        "last": datetime(2020, 2, 29, 12),
        "undated": None,
    }
    reviews = frame(dates.items(), "business_id string, date timestamp_ntz")

    def collect_ids(df):
        return {row.business_id for row in df.collect()}

    assert collect_ids(filters.filter_after_year(reviews)) == {
        "new",
        "lapsed",
        "just",
        "last",
    }
    assert collect_ids(filters.keep_active_businesses(reviews)) == {"just", "last"}
    assert collect_sorted_rows(profiling.date_span(reviews)) == [
        (dates["old"], dates["last"])
    ]


def test_single_pass_of_support_filters_differs_from_k_core(frame):
    core = [("v", "x"), ("v", "y"), ("w", "x"), ("w", "y")]
    chain = [("u1", "a"), ("u1", "b"), ("u2", "a"), ("u3", "b")]
    reviews = frame([*chain, *core, (None, "x")], "user_id string, business_id string")
    single_pass = filters.min_user_support(filters.min_business_support(reviews, 2), 2)
    assert collect_sorted_rows(single_pass) == [(None, "x"), *chain[:2], *core]
    assert collect_sorted_rows(filters.filter_k_core(reviews, 2)) == core


def test_exclude_ids_keeps_null_keys(frame):
    ids = frame([(1,), (2,), (None,)], "id long")
    assert collect_sorted_rows(filters.exclude_ids(ids, "id", {2})) == [(None,), (1,)]


def test_speed_violation_rates_are_per_visit(frame):
    stops = [(0, 0), (10, 1), (10, 1), (11, 1), (16, 2)]
    business_rows = [
        {"business_id": f"b{x}", "latitude": 0, "longitude": x} for x in (0, 10, 11, 16)
    ]
    visits = [
        (f"r{n}", "u", f"b{x}", 5.0, timestamp_at(hour))
        for n, (x, hour) in enumerate(stops)
    ]
    checkins = frame([*visits, ("r9", "v", "gone", 1.0, timestamp_at())], CHECKINS)
    businesses = frame(business_rows, BUSINESSES)
    legs = trajectories.trajectory_legs(checkins, businesses)
    expected = [("u", 5, 0.4, 0.6, True), ("v", 1, 0, 0, False)]
    assert collect_sorted_rows(trajectories.speed_violations(legs, heavy=4)) == expected
    timeline = dimensions.user_timelines(checkins, businesses, "v")
    assert collect_sorted_rows(timeline, "position", "business_id", "latitude") == [
        (0, "gone", None)
    ]


def test_empty_friend_list_counts_as_one_only_in_legacy_mean(frame):
    users = frame([("a", "b, x"), ("b", "None")], "user_id string, friends string")
    pruned = dimensions.prune_friends(users)
    assert collect_sorted_rows(pruned) == [("a", "b"), ("b", "")]
    assert collect_sorted_rows(dimensions.friend_count_stats(users, pruned)) == [
        (2, 1.5, 1.0, 1.0, 0.5)
    ]


def test_retention_between_two_sets_of_reviews(frame):
    rows = [("u", "a"), ("u", "a"), ("v", "b"), (None, "c")]
    before, after = (
        frame(data, "user_id string, business_id string") for data in (rows, rows[:2])
    )
    (report,) = collect_sorted_rows(retention_report(before, after))
    assert report == pytest.approx((4, 2, 2, 1, 3, 1, 50, 50, 100 / 3, 1.5, 2, 2, 2))


def test_monthly_counts_include_empty_months(frame):
    reviews = frame(
        [(timestamp_at(),), (timestamp_at(days=60),), (None,)], "date timestamp_ntz"
    )
    expected = [(date(2020, 1, 31), 1), (date(2020, 2, 29), 0), (date(2020, 3, 31), 1)]
    assert collect_sorted_rows(profiling.monthly_counts(reviews)) == expected


@pytest.mark.parametrize(
    "sizes, expected", [((2, 4, 5, 6), [(2, 1), (3, 0), (4, 2)]), ((5, 6), [])]
)
def test_last_histogram_bin_includes_right_edge(frame, sizes, expected):
    reviews = frame(
        [(f"u{size}",) for size in sizes for _ in range(size)], "user_id string"
    )
    assert (
        collect_sorted_rows(profiling.activity_histogram(reviews, upper=6)) == expected
    )
