"""Ranking metrics for recommendations (``user_id``, ``rank``, ``item_id``) on held-out visits.

All metrics derive from a user's hits: the ``h`` items in the top ``k`` that appear in the ground
truth, with the ``c``-th hit at rank ``r``. ``t`` is the user's number of ground-truth rows,
including duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.groups import repeat_rows
from footfall.operators.retrieval import LIST_LENGTH

CUTOFFS = (1, 5, 10, 20)
REPORT_METRICS = ("precision_at_k", "recall_at_k", "map_at_k", "ndcg_at_k")


def user_hits(
    recs: DataFrame,
    truth: DataFrame,
    cutoffs: Sequence[int] = CUTOFFS,
    by: Sequence[str] = (),
    listed_only: bool = False,
) -> DataFrame:
    """Compute hit statistics for each user with ground truth and each cutoff ``k``.

    These are ``hits``, ``truth_rows``, ``first_rank``, ``precision_sum`` (of ``c / r``), ``dcg``
    and ``packed_dcg``, the DCG if the same hits were ranked at the top of the list.

    Users without recommendations get zero hits, or are excluded if ``listed_only`` is set.
    ``by`` names the columns that distinguish multiple lists for the same user.
    """
    relevant = (
        truth.select("user_id", "item_id").distinct().withColumn("is_hit", F.lit(True))
    )
    hit_rank = F.when(F.col("is_hit"), F.col("rank"))
    ranks = (
        recs.join(relevant, ["user_id", "item_id"], "left" if listed_only else "inner")
        .groupBy(*by, "user_id")
        .agg(F.sort_array(F.collect_list(hit_rank)).alias("ranks"))
    )

    def sum_over_hits(term: str) -> str:
        return f"aggregate(transform(ranks, (r, i) -> {term}), 0D, (sum, x) -> sum + x)"

    return (
        _truth_sizes(truth)
        .join(ranks, "user_id", "inner" if listed_only else "left")
        .withColumn("k", F.explode(F.lit(list(cutoffs))))
        .withColumn("ranks", F.expr("filter(coalesce(ranks, array()), r -> r <= k)"))
        .selectExpr(
            *by,
            "user_id",
            "k",
            "size(ranks) AS hits",
            "truth_rows",
            "get(ranks, 0) AS first_rank",
            f"{sum_over_hits('(i + 1) / r')} AS precision_sum",
            f"{sum_over_hits('1 / log2(r + 1)')} AS dcg",
            f"{sum_over_hits('1 / log2(i + 2)')} AS packed_dcg",
        )
    )


def _truth_sizes(truth: DataFrame) -> DataFrame:
    return truth.groupBy("user_id").agg(F.count("*").alias("truth_rows"))


def _safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def with_ranking_metrics(hits: DataFrame) -> DataFrame:
    """Add precision ``h / k``, recall ``h / t``, average precision and NDCG to ``user_hits``.

    The last two are non-standard: average precision divides by ``k``, and NDCG is normalised by
    the ideal ranking of only the retrieved hits, which inflates it.
    See ``metric_variants`` for the standard definitions.
    """
    return hits.withColumns(
        {
            "precision_at_k": _safe_divide("hits", "k"),
            "recall_at_k": _safe_divide("hits", "truth_rows"),
            "ap_at_k": _safe_divide("precision_sum", "k"),
            "ndcg_at_k": _safe_divide("dcg", "packed_dcg"),
        }
    )


def mean_metrics(hits: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute the ``users`` count and the unweighted mean of each metric per row of ``groups``.

    ``groups`` lists the expected combinations of ``hits`` column values, so a group with no users
    still gets a row, with null means.
    """
    user_metrics = with_ranking_metrics(hits).withColumnRenamed("ap_at_k", "map_at_k")
    return (
        user_metrics.unionByName(groups, allowMissingColumns=True)
        .groupBy(*groups.columns)
        .agg(
            F.count("user_id").alias("users"),
            *(F.avg(m).alias(m) for m in REPORT_METRICS),
        )
    )


def report_groups(spark: SparkSession, **dimensions: Sequence) -> DataFrame:
    """Return the Cartesian product of the given values, with one column per keyword."""
    groups = spark.range(1, numPartitions=1)
    for name, values in dimensions.items():
        groups = groups.withColumn(name, F.explode(F.lit(list(values))))
    return groups.drop("id")


def ranking_report(
    recs: DataFrame, truth: DataFrame, cutoffs: Sequence[int] = CUTOFFS, **by: Sequence
) -> DataFrame:
    """Compute mean metrics per ``k`` over users with both recommendations and ground truth.

    Each keyword in ``by`` names a grouping column of ``recs`` and lists its values.
    """
    hits = user_hits(recs, truth, cutoffs, list(by), listed_only=True)
    return mean_metrics(hits, report_groups(recs.sparkSession, **by, k=cutoffs))


def metric_variants(
    recs: DataFrame, truth: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute AP over hits, standard NDCG and reciprocal rank for each user with ground truth.

    ``ndcg_capped`` is normalised by the ideal DCG truncated at ``k``, and ``ndcg_full`` by the
    ideal DCG over the entire ground truth.
    """
    gain = 1 / F.log2(F.col("place") + 2)
    ideal_dcg = (
        repeat_rows(
            _truth_sizes(truth).select("truth_rows").distinct(), "truth_rows", "place"
        )
        .groupBy("truth_rows")
        .agg(
            F.sum(F.when(F.col("place") < k, gain)).alias("capped"),
            F.sum(gain).alias("full"),
        )
    )
    # Safe to broadcast: n ground-truth rows produce fewer than sqrt(2n) distinct sizes.
    return (
        user_hits(recs, truth, [k])
        .join(F.broadcast(ideal_dcg), "truth_rows")
        .select(
            "user_id",
            _safe_divide("precision_sum", "hits").alias("ap_by_hits"),
            _safe_divide("dcg", "capped").alias("ndcg_capped"),
            _safe_divide("dcg", "full").alias("ndcg_full"),
            _safe_divide(F.lit(1), "first_rank").alias("reciprocal_rank"),
        )
    )


def link_prediction_report(
    recs: DataFrame, truth: DataFrame, k: int = LIST_LENGTH, **by: Sequence
) -> DataFrame:
    """Compute mean precision, recall and MAP over all users with ground truth.

    AP divides by ``min(k, t)``. Each keyword in ``by`` names a grouping column of ``recs`` and
    lists its values.
    """
    for name, values in by.items():
        truth = truth.withColumn(name, F.explode(F.lit(list(values))))
    key = F.struct(*by, "user_id") if by else F.col("user_id")
    hits = user_hits(
        recs.withColumn("user_id", key), truth.withColumn("user_id", key), [k]
    )
    return hits.groupBy(*(F.col(f"user_id.{name}").alias(name) for name in by)).agg(
        F.expr("count(*) AS users"),
        F.expr("avg(hits / k) AS precision_at_k"),
        F.expr("avg(hits / truth_rows) AS recall_at_k"),
        F.expr("avg(precision_sum / least(k, truth_rows)) AS map_at_k"),
    )


def mark_best(
    results: DataFrame, metric: str, run: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``is_best`` for the ``run`` with the highest ``metric`` per ``by`` (earliest on ties)."""
    sort_key = F.struct(F.col(metric).alias("metric"), (-F.col(run)).alias("earliness"))
    best_run = F.max_by(run, sort_key).alias("_winner")
    if by:
        with_best = results.join(results.groupBy(*by).agg(best_run), list(by))
    else:
        with_best = results.withColumn("_winner", results.agg(best_run).scalar())
    return with_best.select(
        *results.columns, (F.col(run) == F.col("_winner")).alias("is_best")
    )
