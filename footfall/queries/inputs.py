"""Loaders for the input DataFrames shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.checkins import filter_positive, to_checkins
from footfall.operators.retrieval import select_node_vectors
from footfall.sources.tables import read_table


def checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reviews with a non-null user ID and date as check-ins."""
    return to_checkins(read_table(spark, data_dir, "reviews"))


def load_positive_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the check-ins rated four stars or higher."""
    return filter_positive(checkins(spark, data_dir))


def load_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the visits table, which already has integer IDs and split assignments."""
    return read_table(spark, data_dir, "visits")


def load_embeddings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the supplied user and item embeddings for the visits table."""
    user_vectors = select_node_vectors(
        read_table(spark, data_dir, "node_vectors"), "user"
    )
    return user_vectors, read_table(spark, data_dir, "item_vectors").select(
        "item_id", "vec"
    )


def get_dataset_name(data_dir: str) -> str:
    """Return the basename of ``data_dir``, used as the dataset name when logging runs."""
    return str(data_dir).rstrip("/").rpartition("/")[2]
