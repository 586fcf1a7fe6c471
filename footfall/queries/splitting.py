"""Queries that split check-ins and encode them for training."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.randomness import DEFAULT_SEED
from footfall.jobs import end_to_end, export, splitting
from footfall.operators import splits
from footfall.operators.graphs import add_reverse_edges
from footfall.plans.checkpoints import scratch_folder
from footfall.queries.inputs import checkins, load_positive_edges


def split_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split check-ins by time into positive training rows, test rows and cold-start user rows."""
    source = export.export_checkins(spark, data_dir, scratch_folder(spark, "checkins"))
    return splitting.split(spark, source, scratch_folder(spark, "split"))


def encode_split_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build train, validation and test triples with integer-encoded users and businesses."""
    split_dir = scratch_folder(spark, "split")
    splitting.write_split(checkins(spark, data_dir), split_dir)
    return splitting.encode(spark, split_dir, scratch_folder(spark, "encoded"))


def raw_to_training_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate check-ins and encode them as triples in a single restartable job."""
    return end_to_end.raw_to_triples(
        spark, data_dir, scratch_folder(spark, "prepared"), "parquet"
    )


def checkin_kg_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export check-ins as split knowledge graph facts with a shared user and business ID space."""
    source = export.export_checkins(spark, data_dir, scratch_folder(spark, "checkins"))
    return splitting.export_knowledge_graph(
        spark, source, scratch_folder(spark, "facts")
    )


def temporal_edge_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split positive edges by time and add an inclusive neighbor visibility cutoff to each."""
    split = splits.temporal_edge_split(load_positive_edges(spark, data_dir))
    return splits.with_visibility(split).drop("stars", "date")


def random_link_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a seeded 70/10/20 split of all edges, keeping each edge and its reverse together."""
    edges = checkins(spark, data_dir).select("review_id", "user_id", "business_id")
    split = splits.random_split(edges, seed=seed)
    bidirectional_edges = add_reverse_edges(split.rows, "user_id", "business_id")
    return bidirectional_edges.select("review_id", "relation", "src", "dst", "split")
