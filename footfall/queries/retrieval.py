"""Scoring, retrieval and evaluation queries over the supplied user and item embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.jobs import search
from footfall.operators import losses, metrics, retrieval
from footfall.operators.histories import filter_splits, known_visits, soft_labels
from footfall.plans.checkpoints import scratch_folder
from footfall.queries.inputs import load_embeddings, load_visits


def _get_recommendations_and_ground_truth(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return top_k_unseen(spark, data_dir), filter_splits(
        load_visits(spark, data_dir), "test"
    )


def score_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user-item inner product and cosine similarity for each visit."""
    pairs = load_visits(spark, data_dir).select("line_no", "user_id", "item_id")
    return retrieval.score_pairs(pairs, *load_embeddings(spark, data_dir))


def top_k_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's exact top 20 unseen items by inner product."""
    seen = known_visits(load_visits(spark, data_dir))
    return retrieval.top_k(*load_embeddings(spark, data_dir), seen=seen).drop("seen")


def indexed_top_k_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``top_k_unseen`` from a stored index, pruning cells that cannot improve results."""
    index_dir = search.index_items(spark, data_dir, scratch_folder(spark, "index"))
    return search.search_items(
        spark, data_dir, index_dir, scratch_folder(spark, "lists")
    )


def approx_top_k_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each user's top 20 unseen items by probing only the best candidate cells."""
    seen = known_visits(load_visits(spark, data_dir))
    return retrieval.approx_top_k(*load_embeddings(spark, data_dir), seen=seen).drop(
        "seen"
    )


def seen_item_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 recommendations under each seen-item policy: drop, zero or keep."""
    users, items = load_embeddings(spark, data_dir)
    queries = users.select(
        F.explode(F.lit(list(retrieval.SEEN_POLICIES))).alias("policy"), "*"
    )
    seen = known_visits(load_visits(spark, data_dir))
    return retrieval.top_k(queries, items, seen=seen, policy=F.col("policy"))


def ranking_metrics_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, average precision and NDCG per user at four cutoffs."""
    metrics_df = metrics.with_ranking_metrics(
        metrics.user_hits(*_get_recommendations_and_ground_truth(spark, data_dir))
    )
    return metrics_df.select(
        "user_id", "k", "hits", "precision_at_k", "recall_at_k", "ap_at_k", "ndcg_at_k"
    )


def ranking_metric_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reciprocal rank and the standard average precision and NDCG variants per user."""
    return metrics.metric_variants(
        *_get_recommendations_and_ground_truth(spark, data_dir)
    )


def link_prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean precision, recall and MAP at 20 for vector retrieval on the test split."""
    return metrics.link_prediction_report(
        *_get_recommendations_and_ground_truth(spark, data_dir)
    )


def link_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binary cross-entropy per split over visits and deterministic negative samples."""
    examples = losses.stand_in_examples(
        load_visits(spark, data_dir), *load_embeddings(spark, data_dir)
    )
    loss = losses.log_loss(F.col("score"), F.col("label"))
    return examples.groupBy("split").agg(
        F.count("*").alias("examples"), loss.alias("log_loss")
    )


def pairwise_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute BPR and margin losses per split for visits against deterministic negative samples."""
    margins = losses.score_margins(
        load_visits(spark, data_dir), *load_embeddings(spark, data_dir)
    )
    return margins.groupBy("split").agg(
        F.count("*").alias("pairs"),
        losses.bpr_loss(F.col("margin")).alias("bpr_loss"),
        losses.margin_loss(F.col("margin")).alias("margin_loss"),
    )


def soft_target_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's loss against label-smoothed targets over all items."""
    labels = soft_labels(load_visits(spark, data_dir))
    return losses.soft_target_loss(*load_embeddings(spark, data_dir), labels)
