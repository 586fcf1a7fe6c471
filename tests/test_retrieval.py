"""Tests for top-k search and ranking metrics against brute-force and hand-computed results."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.operators import cells, metrics, retrieval, tiles
from footfall.operators.cells import CellIndex
from footfall.operators.geometry import EUCLIDEAN, INNER_PRODUCT, MANHATTAN, Extents
from footfall.operators.scan import FLOOR, SEEN_SCORE, Scoring, scan_cells
from footfall.operators.tiles import map_blocks
from footfall.queries.inputs import load_embeddings
from footfall.schemas import LONG, struct
from footfall.session import BLOCK_VALUES
from tests.support import (
    LOW_LIMITS_CONF,
    assert_same_table,
    data_dir,
    collect_sorted_rows,
    settings,
)

USERS_SCHEMA = "user_id long, vec array<double>"
ITEMS_SCHEMA = "item_id long, vec array<double>"
PAIRS_SCHEMA = "user_id long, item_id long"


@pytest.fixture(scope="module")
def clustered():
    """Return user and item vectors clustered around a few centroids."""
    rng = np.random.default_rng(5)
    centroids = rng.normal(size=(8, 8))
    return [
        centroids[rng.integers(8, size=n)] + rng.normal(size=(n, 8)) / 8
        for n in (80, 2500)
    ]


@pytest.mark.parametrize(
    "partitions, one_each, most", [(2, False, 100), (7, True, 100), (7, True, 3)]
)
def test_map_blocks_passes_complete_blocks_to_kernel(
    spark, monkeypatch, partitions, one_each, most
):
    df = spark.range(1000, numPartitions=3).withColumn("block", F.col("id") % 7)
    monkeypatch.setattr(tiles, "_MAX_PARTITIONS", most)
    with settings(spark, LOW_LIMITS_CONF):
        block_sizes_df = map_blocks(
            df,
            "block",
            partitions,
            lambda t: pa.table({"n": [len(t)]}),
            struct(n=LONG),
            one_each,
        )
        assert collect_sorted_rows(block_sizes_df.groupBy("n").count()) == [
            (142, 1),
            (143, 6),
        ]


@pytest.mark.usefixtures("trusted_index")
def test_indexed_search_is_exact_for_every_seen_policy(spark, frame, clustered):
    users = np.vstack([clustered[0], np.zeros(8), -clustered[0][:5], -np.eye(8)])
    items = np.abs(clustered[1][:, :1]) * np.eye(8)[0] + clustered[1] * (
        1 - np.eye(8)[0]
    )
    dot_products = users @ items.T
    seen = [
        (user, int(i))
        for user, row in enumerate(dot_products)
        for i in row.argsort()[[0, -1, -3]]
    ]
    policies = F.explode(F.lit(list(retrieval.SEEN_POLICIES)))
    with settings(spark, {BLOCK_VALUES: 2000}):
        result_df = retrieval.top_k(
            frame(enumerate(users.tolist()), USERS_SCHEMA).withColumn(
                "policy", policies
            ),
            frame(enumerate(items.tolist()), ITEMS_SCHEMA),
            k=5,
            seen=frame(seen, "user_id int, item_id int"),
            policy=F.col("policy"),
        )
    expected = []
    for policy, seen_score in sorted(retrieval.SEEN_POLICIES.items()):
        scores = dot_products.copy()
        if seen_score is not None:
            scores[tuple(zip(*seen))] = seen_score
        top_items = np.argsort(-scores, kind="stable")[:, :5]
        expected += [
            (policy, user, position + 1, i)
            for (user, position), i in np.ndenumerate(top_items)
        ]
    assert (
        collect_sorted_rows(result_df, "policy", "user_id", "rank", "item_id")
        == expected
    )


@pytest.mark.usefixtures("trusted_index")
def test_builds_separate_index_for_each_large_model(
    spark, frame, clustered, monkeypatch
):
    users, items = clustered
    catalogs = {0: -items[:100], 2: items}
    original_build = CellIndex.build
    indexed_counts = []
    rankings = {
        model: np.argsort(-users @ vectors.T) for model, vectors in catalogs.items()
    }

    def spy_build(df, count, width):
        indexed_counts.append(count)
        return original_build(df, count, width)

    def make_per_model_df(get_values, schema):
        rows = [
            (model, *row)
            for model in catalogs
            for row in enumerate(get_values(model).tolist())
        ]
        return frame(rows, f"model int, {schema}")

    monkeypatch.setattr(CellIndex, "build", spy_build)
    seen_df = make_per_model_df(lambda model: rankings[model][:, 0], PAIRS_SCHEMA)
    with settings(spark, {BLOCK_VALUES: 2000}):
        vector_dfs = make_per_model_df(
            lambda _: users, USERS_SCHEMA
        ), make_per_model_df(catalogs.get, ITEMS_SCHEMA)
        result_df = retrieval.top_k(*vector_dfs, 3, seen_df, by="model")
    assert indexed_counts == [len(items)]
    assert collect_sorted_rows(result_df, "model", "user_id", "rank", "item_id") == [
        (model, user, position + 1, item)
        for model in catalogs
        for (user, position), item in np.ndenumerate(rankings[model][:, 1:4])
    ]


@pytest.mark.parametrize(
    "is_clustered", [True, False], ids=["clustered", "evenly spread"]
)
def test_search_uses_index_only_when_cheaper_than_full_scan(
    spark, frame, clustered, index_verdicts, is_clustered
):
    unclustered = np.split(np.random.default_rng(1).normal(size=(640, 40)), [40])
    users, items = clustered if is_clustered else unclustered
    with settings(spark, {BLOCK_VALUES: 2000}):
        vector_dfs = frame(enumerate(users.tolist()), USERS_SCHEMA), frame(
            enumerate(items.tolist()), ITEMS_SCHEMA
        )
        result_df = retrieval.top_k(*vector_dfs, 5)
    assert index_verdicts == [is_clustered]
    top_items = np.argsort(-users @ items.T)[:, :5]
    assert collect_sorted_rows(result_df, "user_id", "rank", "item_id") == [
        (user, position + 1, item)
        for (user, position), item in np.ndenumerate(top_items)
    ]


def test_index_prunes_most_cells(frame, clustered):
    users, items = clustered
    index = CellIndex.build(
        frame(enumerate(items.tolist()), ITEMS_SCHEMA), *items.shape
    )
    score_thresholds = np.sort(users @ items.T)[:, -5]
    schema = f"{USERS_SCHEMA}, {FLOOR} double, {SEEN_SCORE} double"
    queries_df = frame(zip(range(len(users)), users.tolist(), score_thresholds), schema)
    assert (
        index.promising(queries_df).count()
        < 0.3 * len(users) * index.levels[-1].count()
    )


def test_index_adds_levels_instead_of_enlarging_cells(
    spark, frame, clustered, monkeypatch
):
    users = clustered[0]
    items = np.vstack([clustered[1][:600], np.ones((300, 8))])
    monkeypatch.setattr(cells, "_MAX_PARTS", 5)
    with settings(spark, LOW_LIMITS_CONF):
        index = CellIndex.build(
            frame(enumerate(items.tolist()), ITEMS_SCHEMA), *items.shape, 10
        )
        result_df = retrieval.indexed_top_k(
            frame(enumerate(users.tolist()), USERS_SCHEMA), index, 3
        )
    assert len(index.levels) == 3 and index.levels[0].count() <= 5
    assert [level.agg(F.sum("size")).first()[0] for level in index.levels] == [
        len(items)
    ] * 3
    top_items = np.argsort(-(users[:, None] * items).sum(axis=2), kind="stable")[:, :3]
    assert collect_sorted_rows(result_df, "user_id", "rank", "item_id") == [
        (user, position + 1, item)
        for (user, position), item in np.ndenumerate(top_items)
    ]


@pytest.mark.parametrize("geometry", [INNER_PRODUCT, EUCLIDEAN, MANHATTAN])
@pytest.mark.parametrize("spread", [0, 1e-9, 0.1, 5])
def test_all_scores_are_within_cell_bounds(geometry, spread):
    rng = np.random.default_rng(7)
    for centroid in [np.zeros(5), *rng.normal(size=(40, 5))]:
        vectors = centroid + spread * rng.normal(size=(12, 5))
        queries = np.vstack([rng.normal(size=(30, 5)), np.zeros(5), vectors, -vectors])
        vector_extents = Extents.of(vectors, np.tile(centroid, (len(vectors), 1)))
        cell_extents = Extents(
            *(field.max(axis=0, keepdims=True) for field in vector_extents)
        )
        bounds = geometry.bounds(
            queries,
            cell_extents._replace(shortest=vector_extents.shortest.min(keepdims=True)),
        )
        scores = geometry.scores(queries, vectors.T)
        assert (bounds.low <= scores).all() and (scores <= bounds.high).all()
        assert spread > 1e-9 or (bounds.high - bounds.low).max() < 1e-3


@pytest.mark.parametrize(
    "policy, best", [("drop", ("b", -0.2)), ("zero", ("a", 0)), ("keep", ("a", 0.9))]
)
def test_seen_policies_match_for_vectors_and_precomputed_scores(frame, policy, best):
    seen_df = frame(
        [(1, "a"), (1, "a"), (1, "unknown"), (2, "b")], "user_id long, item_id string"
    )
    items_df = frame([("a", [0.9]), ("b", [-0.2])], "item_id string, vec array<double>")
    retrieved_df = retrieval.top_k(
        frame([(1, [1.0])], USERS_SCHEMA), items_df, 1, seen_df, policy
    )
    scores_df = items_df.selectExpr("1L AS user_id", "item_id", "vec[0] AS score")
    ranked_df = retrieval.top_k_per_user(
        retrieval.exclude_seen(scores_df, seen_df, policy), 1
    )
    assert (
        collect_sorted_rows(retrieved_df, "item_id", "score")
        == collect_sorted_rows(ranked_df, "item_id", "score")
        == [best]
    )


def test_scores_equal_after_rounding_are_tied(frame):
    items_df = frame([(1, [0.5]), (2, [0.5 + 1e-12]), (3, [0.5 + 2e-12])], ITEMS_SCHEMA)
    scoring = Scoring(decimals=9, slack=1e-9)
    assert collect_sorted_rows(
        retrieval.top_k(
            frame([(1, [1.0])], USERS_SCHEMA), items_df, 2, scoring=scoring
        ),
        "rank",
        "item_id",
    ) == [(1, 1), (2, 2)]


def test_top_k_raises_on_unknown_policy(frame):
    with pytest.raises(ValueError, match="unknown policy"):
        retrieval.top_k(frame([], USERS_SCHEMA), frame([], ITEMS_SCHEMA), policy="hide")


def test_ranking_metrics_match_hand_computed_values(frame):
    recommendations_df = frame(
        [(u, r, r) for u in (1, 2) for r in range(1, 6)],
        "user_id long, rank int, item_id long",
    )
    ground_truth_df = frame(
        [(1, 2), (1, 4), (1, 99), (2, 1), (2, 1), (2, 99), (3, 1)], PAIRS_SCHEMA
    )
    metrics_df = metrics.with_ranking_metrics(
        metrics.user_hits(recommendations_df, ground_truth_df, [5])
    )
    np.testing.assert_allclose(
        collect_sorted_rows(
            metrics_df,
            "user_id",
            "precision_at_k",
            "recall_at_k",
            "ap_at_k",
            "ndcg_at_k",
        ),
        [(1, 0.4, 2 / 3, 0.2, 0.650921), (2, 0.2, 1 / 3, 0.2, 1), (3, 0, 0, 0, 0)],
        atol=1e-6,
    )
    variants = collect_sorted_rows(
        metrics.metric_variants(recommendations_df, ground_truth_df, 5)
    )
    assert variants[0] == pytest.approx((1, 0.5, 0.498189, 0.498189, 0.5), abs=1e-6)
    (report,) = collect_sorted_rows(
        metrics.link_prediction_report(recommendations_df, ground_truth_df, 5)
    )
    assert report == pytest.approx((3, 0.2, 1 / 3, 2 / 9))
    assert collect_sorted_rows(
        metrics.ranking_report(
            recommendations_df, ground_truth_df.filter("user_id = 3"), [5]
        )
    ) == [(5, 0, *[None] * 4)]


def test_mark_best_breaks_ties_by_earliest_epoch(frame):
    runs_df = frame(
        [(1, 1, None), (1, 2, 0.5), (1, 3, 0.5), (2, 4, None)],
        "trial int, epoch int, ndcg double",
    )
    by_trial_df = metrics.mark_best(runs_df, "ndcg", "epoch", ["trial"])
    assert collect_sorted_rows(by_trial_df.filter("is_best"), "epoch") == [(2,), (4,)]
    assert collect_sorted_rows(
        metrics.mark_best(runs_df, "ndcg", "epoch").filter("is_best"), "epoch"
    ) == [(2,)]


def test_scored_pair_fraction_decreases_with_catalog_size(spark, monkeypatch):
    def measure_scored_fraction(dataset):
        users_df, items_df = load_embeddings(spark, data_dir(dataset))
        index = CellIndex.build(items_df, items_df.count(), 16, cell_items=16)
        pair_counts = []

        def spy_scan_cells(routed_df, *args):
            pair_counts.append(index.pairs_in(routed_df))
            return scan_cells(routed_df, *args)

        monkeypatch.setattr(retrieval, "scan_cells", spy_scan_cells)
        actual = retrieval.indexed_top_k(users_df, index).toArrow()
        assert_same_table(actual, retrieval.top_k(users_df, items_df).toArrow())
        return sum(pair_counts) / (users_df.count() * items_df.count())

    small_catalog_fraction = measure_scored_fraction("sf0.01")
    large_catalog_fraction = measure_scored_fraction("sf0.1")
    assert 0 < large_catalog_fraction < min(0.5, 0.75 * small_catalog_fraction)


def test_reloaded_index_returns_same_approx_top_k(spark, tmp_path):
    users_df, items_df = load_embeddings(spark, data_dir("sf0.01"))
    CellIndex.build(items_df, items_df.count(), 16).save(tmp_path)
    result_df = retrieval.approx_top_k(
        users_df, items_df, index=CellIndex.load(spark, tmp_path)
    )
    assert_same_table(
        result_df.toArrow(), retrieval.approx_top_k(users_df, items_df).toArrow()
    )
