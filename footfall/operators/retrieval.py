"""Scoring and top-k retrieval from user vectors (``user_id``, ``vec``) and item vectors."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.vectors import NORM_FLOOR, fixed_dot, l2_norm, vector_width
from footfall.operators.cells import REMOTENESS, CellIndex, is_pilot_query
from footfall.operators.groups import top_n_per_group
from footfall.operators.ordering import union_by_name
from footfall.operators.scan import (
    FLOOR,
    PRODUCT,
    SEEN_SCORE,
    Scoring,
    list_keys,
    merge_lists,
    should_prune_in_task,
    scan,
    scan_cells,
)
from footfall.operators.tiles import CELL, CellSize, collect_cell_sizes
from footfall.plans.checkpoints import checkpoint

LIST_LENGTH = 20

# Score override for seen items, by policy. With "zero", seen items outrank negative scores.
SEEN_POLICIES = {"drop": float("-inf"), "zero": 0.0, "keep": None}

_PAIR = ["user_id", "item_id"]
_LIST_COLUMNS = ("rank", "item_id", "score", "seen")
# Cells up to this remoteness are probed first; their top-k sets the threshold for all other cells.
_FIRST_WAVE = 4


def select_node_vectors(nodes: DataFrame, kind: str) -> DataFrame:
    """Select the node vectors of the given ``kind`` as ``<kind>_id`` and ``vec``."""
    return nodes.filter(F.col("kind") == kind).select(
        F.col("node_id").alias(f"{kind}_id"), "vec"
    )


def with_vectors(pairs: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Join ``user_vec`` and ``item_vec`` onto ``pairs``, dropping pairs that lack either."""
    with_user = pairs.join(users.selectExpr("user_id", "vec AS user_vec"), "user_id")
    return with_user.join(items.selectExpr("item_id", "vec AS item_vec"), "item_id")


def score_pairs(pairs: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Add the inner product ``score`` and the ``cosine``; both are null if a vector is missing.

    Norms are computed once per vector, before the joins. A zero vector has cosine 0.
    """
    joined = pairs
    for kind, vectors in {"user": users, "item": items}.items():
        with_norm = vectors.select(f"{kind}_id", "vec", l2_norm("vec", NORM_FLOOR))
        renamed = with_norm.toDF(f"{kind}_id", f"{kind}_vec", f"{kind}_norm")
        joined = joined.join(renamed, f"{kind}_id", "left")
    scored = joined.withColumn(
        "score", fixed_dot("user_vec", "item_vec", vector_width(items))
    )
    cosine = F.col("score") / (F.col("user_norm") * F.col("item_norm"))
    return scored.select(*pairs.columns, "score", cosine.alias("cosine"))


def exclude_seen(scores: DataFrame, seen: DataFrame, policy: str = "drop") -> DataFrame:
    """Apply one of ``SEEN_POLICIES`` to pairs that already have a ``score``."""
    overrides = (
        seen.select(*_PAIR).distinct().withColumn(SEEN_SCORE, _seen_score(policy))
    )
    return (
        scores.join(overrides, _PAIR, "left")
        .filter(~F.col(SEEN_SCORE).eqNullSafe(SEEN_POLICIES["drop"]))
        .withColumn("score", F.coalesce(SEEN_SCORE, "score"))
        .select(*scores.columns)
    )


def top_k_per_user(
    scores: DataFrame, k: int = LIST_LENGTH, item: str = "item_id"
) -> DataFrame:
    """Return each user's top ``k`` pairs with a 1-based ``rank``. Ties go to the lower ``item``."""
    return top_n_per_group(scores, ["user_id"], [F.desc("score"), item], k)


def top_k(
    users: DataFrame,
    items: DataFrame,
    k: int = LIST_LENGTH,
    seen: DataFrame | None = None,
    policy: str | Column = "drop",
    scoring: Scoring = Scoring(),
    by: str | None = None,
) -> DataFrame:
    """Run an exact maximum inner product search.

    Each row of ``users`` gets one top-k list (``rank``, ``item_id``, ``score``, ``seen``), keyed by
    its columns other than ``vec``. Ties go to the lower item id. ``policy`` is a name from
    ``SEEN_POLICIES`` or a column of such names. ``by`` names a small integer column, present in
    all inputs, that identifies the model when several are searched at once.

    A model's catalogue is scanned if it spans only a few blocks. A larger one is indexed: the
    nearest cells give each user an initial top-k, and other cells are probed only if they could
    improve it. The search falls back to a scan if a sample of users would still probe most cells.
    It also scans when there are many users, since tasks can then prune items locally without
    replicating each user for every candidate cell.
    """
    users, items, seen = _prepare_search_inputs(users, items, k, seen, policy, by)
    keys = list_keys(users)
    results, sizes_to_scan = [], []
    for size in collect_cell_sizes(users, items, by):
        model_inputs = (
            _filter_by_model(df, by, size.cell) for df in (users, items, seen)
        )
        if (lists := _search_if_cheaper(*model_inputs, size, k, scoring)) is None:
            sizes_to_scan.append(size)
        else:
            results.append(lists)
    if sizes_to_scan or not results:
        results.append(scan(users, items, k, seen, scoring, by, sizes_to_scan))
    return union_by_name(*results).select(*keys, *_LIST_COLUMNS)


def indexed_top_k(
    users: DataFrame,
    index: CellIndex,
    k: int = LIST_LENGTH,
    seen: DataFrame | None = None,
    policy: str | Column = "drop",
    scoring: Scoring = Scoring(),
) -> DataFrame:
    """Run ``top_k`` against a prebuilt index."""
    users, _, seen = _prepare_search_inputs(users, index.items, k, seen, policy)
    lists = _search_index(index, users, k, index.locate(seen), scoring)
    return lists.select(*list_keys(users), *_LIST_COLUMNS)


def approx_top_k(
    users: DataFrame,
    items: DataFrame,
    k: int = LIST_LENGTH,
    seen: DataFrame | None = None,
    recall: float = 0.97,
    index: CellIndex | None = None,
) -> DataFrame:
    """Approximate ``top_k`` over unseen items by probing a few cells per user.

    Scores are exact, but some top items may be missed. The search probes the fewest cells that
    reach the target ``recall`` on a sample of users. Users whose cells hold too few candidates
    fall back to exact search. Pass a prebuilt ``index`` of these items to skip building one.
    """
    sizes = collect_cell_sizes(users, items)
    if not sizes:
        return top_k(users, items, k, seen)
    users, items, seen = _prepare_search_inputs(users, items, k, seen, "drop")
    index = index or CellIndex.build(items, sizes[0].items, sizes[0].width)
    keys, seen = list_keys(users), index.locate(seen)
    max_remoteness = _remoteness_for_recall(
        index, *_sample_pilot_users(users, seen, sizes[0]), k, recall
    )
    lists = checkpoint(_search_index(index, users, k, seen, Scoring(), max_remoteness))
    complete = lists.filter(F.col("rank") == k)
    if complete.count() < sizes[0].queries:
        exact = _search_index(
            index, users.join(complete, keys, "left_anti"), k, seen, Scoring()
        )
        lists = lists.join(complete, keys, "left_semi").unionByName(exact)
    return lists.select(*keys, *_LIST_COLUMNS)


def _seen_score(policy: str | Column) -> Column:
    if isinstance(policy, Column):
        return F.coalesce(
            *(F.when(policy == name, _seen_score(name)) for name in SEEN_POLICIES)
        )
    if policy not in SEEN_POLICIES:
        raise ValueError(
            f"unknown policy {policy!r}; choose from {sorted(SEEN_POLICIES)}"
        )
    return F.lit(SEEN_POLICIES[policy]).cast("double")


def _prepare_search_inputs(
    users: DataFrame,
    items: DataFrame,
    k: int,
    seen: DataFrame | None,
    policy: str | Column,
    by: str | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Validate ``k``, add ``SEEN_SCORE``, deduplicate ``seen`` and drop unused columns."""
    if k < 1:
        raise ValueError("a list must have at least one place")
    model_cols = [by] if by else []
    if seen is not None:
        seen = seen.select(*model_cols, *_PAIR).distinct()
    users = users.withColumn(SEEN_SCORE, _seen_score(policy))
    return users, items.select(*model_cols, "item_id", "vec"), seen


def _filter_by_model(
    df: DataFrame | None, by: str | None, model_id: int
) -> DataFrame | None:
    return df if df is None or by is None else df.filter(F.col(by) == model_id)


def _with_null_floor(users: DataFrame) -> DataFrame:
    return users.withColumn(FLOOR, F.lit(None).cast("double"))


def _nearest_cells(
    index: CellIndex,
    users: DataFrame,
    max_remoteness: int,
    scoring: Scoring = Scoring(),
) -> DataFrame:
    return index.promising(
        _with_null_floor(users), max_remoteness, scoring.geometry
    ).drop(REMOTENESS)


def _sample_pilot_users(
    users: DataFrame, seen: DataFrame | None, size: CellSize
) -> tuple[DataFrame, DataFrame | None]:
    """Sample a few hundred users along with their seen pairs."""
    is_sampled = is_pilot_query(size.queries, "user_id")
    return users.filter(is_sampled), None if seen is None else seen.filter(is_sampled)


def _search_if_cheaper(
    users: DataFrame,
    items: DataFrame,
    seen: DataFrame | None,
    size: CellSize,
    k: int,
    scoring: Scoring,
) -> DataFrame | None:
    """Build and search an index, or return None if that would be no cheaper than a scan."""
    cores = users.sparkSession.sparkContext.defaultParallelism
    if not size.is_worth_indexing(users.sparkSession) or should_prune_in_task(
        size, scoring, cores
    ):
        return None
    index = CellIndex.build(items, size.items, size.width)
    pilot_users, pilot_seen = _sample_pilot_users(users, seen, size)
    pilot_users = checkpoint(pilot_users)
    _, remaining_probes = _probe_nearest_cells(
        index, pilot_users, k, index.locate(pilot_seen), scoring
    )
    if not index.pays_off(remaining_probes, pilot_users.count() * size.items):
        return None
    return _search_index(index, users, k, index.locate(seen), scoring)


def _probe_nearest_cells(
    index: CellIndex,
    users: DataFrame,
    k: int,
    seen: DataFrame | None,
    scoring: Scoring,
    max_remoteness: float = math.inf,
) -> tuple[DataFrame, DataFrame]:
    """Return the nearest cells' top-k, and a row per user and other cell that could improve it."""
    keys = list_keys(users)
    initial_probes = _nearest_cells(
        index, users, min(_FIRST_WAVE, max_remoteness), scoring
    )
    lists = checkpoint(
        merge_lists(scan_cells(initial_probes, index.items, k, seen, scoring), keys, k)
    )
    floor = (F.max(PRODUCT) - scoring.slack).alias(FLOOR)
    search_state = (
        union_by_name(
            initial_probes.select(*keys, CELL),
            lists.filter(F.col("rank") == k).select(*keys, PRODUCT),
        )
        .groupBy(*keys)
        .agg(floor, F.collect_list(CELL).alias("_searched"))
    )
    candidate_probes = index.promising(
        users.join(search_state, keys), max_remoteness, scoring.geometry
    )
    remaining_probes = candidate_probes.filter(
        ~F.array_contains("_searched", F.col(CELL))
    )
    return lists, remaining_probes.drop("_searched", REMOTENESS)


def _search_index(
    index: CellIndex,
    users: DataFrame,
    k: int,
    seen: DataFrame | None,
    scoring: Scoring,
    max_remoteness: float = math.inf,
) -> DataFrame:
    """Search each user's nearest cells, then any others that could beat the ``k``-th item found.

    ``seen`` must include each item's cell. Cells beyond ``max_remoteness`` are skipped.
    """
    lists, remaining_probes = _probe_nearest_cells(
        index, users, k, seen, scoring, max_remoteness
    )
    candidates = scan_cells(remaining_probes, index.items, k, seen, scoring)
    return merge_lists(lists.unionByName(candidates), list_keys(users), k)


def _remoteness_for_recall(
    index: CellIndex,
    pilot_users: DataFrame,
    seen: DataFrame | None,
    k: int,
    recall: float,
) -> int:
    """Estimate the remoteness needed to reach ``recall`` by probing all cells for a user sample."""
    all_probes = index.promising(_with_null_floor(pilot_users))
    candidates = scan_cells(all_probes, index.items, k, seen, Scoring())
    exact = merge_lists(candidates, list_keys(pilot_users), k)
    return math.ceil(exact.agg(F.percentile(REMOTENESS, recall)).first()[0] or 1)
