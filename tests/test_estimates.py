"""Approximate queries stay within their error bounds of the exact results."""

import pytest

from footfall.queries import graphs, profiling, retrieval, retrieval_sql
from footfall.queries.inputs_sql import CHECKINS, COVISITATION_LINKS
from tests.support import collect_ranked_items, read_rows, collect_sorted_rows, run_sql


@pytest.fixture(params=["learnable", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def _query_exact_rows(folder, sql):
    return sorted(zip(*(column.to_pylist() for column in run_sql(folder, sql).columns)))


def test_yearly_profile(spark, folder):
    exact = _query_exact_rows(
        folder,
        f"""WITH {CHECKINS}
            SELECT coalesce(year(date)::VARCHAR, 'all'), count(*), count(DISTINCT user_id),
                   count(DISTINCT business_id), count(DISTINCT (user_id, business_id))
            FROM checkins GROUP BY ROLLUP (year(date))""",
    )
    estimates = collect_sorted_rows(profiling.approx_yearly_profile(spark, folder))
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    for estimate, exact_row in zip(estimates, exact):
        assert estimate[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_split_cutoffs(spark, folder):
    dates = [
        date
        for (date,) in _query_exact_rows(
            folder, f"WITH {CHECKINS} SELECT date FROM checkins"
        )
    ]
    rows = collect_sorted_rows(profiling.approx_split_cutoffs(spark, folder))
    assert [row[:2] for row in rows] == [(70, len(dates)), (80, len(dates))]
    for percentile, n, cutoff in rows:
        num_before = dates.index(cutoff)
        tolerance = 0.001 * n + 1
        assert (
            num_before - tolerance
            <= n * percentile / 100
            <= num_before + dates.count(cutoff) + tolerance
        )


def test_covisitation_degree(spark, folder):
    sql = f"""WITH {COVISITATION_LINKS}
              SELECT item_id, count(*), degree FROM seen NATURAL JOIN degrees GROUP BY ALL"""
    exact = _query_exact_rows(folder, sql)
    estimates = collect_sorted_rows(graphs.approx_covisitation_degree(spark, folder))
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    assert [row[2] for row in estimates] == pytest.approx(
        [row[2] for row in exact], rel=0.1, abs=2
    )


def test_top_k_unseen(spark, folder):
    result_df = retrieval.approx_top_k_unseen(spark, folder)
    collect_ranked_items(result_df)
    rows = collect_sorted_rows(result_df)
    exact = _query_exact_rows(folder, retrieval_sql.TOP_K_UNSEEN)
    assert [row[:2] for row in rows] == [row[:2] for row in exact]
    kth_exact_scores = {user: score for user, _, _, score in exact}
    assert sum(
        score >= kth_exact_scores[user] for user, _, _, score in rows
    ) >= 0.9 * len(rows)

    user_vectors = {
        r["node_id"]: r["vec"]
        for r in read_rows(folder, "node_vectors")
        if r["kind"] == "user"
    }
    item_vectors = {r["item_id"]: r["vec"] for r in read_rows(folder, "item_vectors")}
    seen = set(_query_exact_rows(folder, f"WITH {COVISITATION_LINKS} FROM seen"))
    for user, _, item, score in rows:
        assert (user, item) not in seen
        assert score == sum(
            a * b for a, b in zip(user_vectors[user], item_vectors[item])
        )
