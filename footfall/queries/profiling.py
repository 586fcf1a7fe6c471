"""Profiling queries for the review dataset: statistics, denormalized tables and trajectories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import dimensions, profiling, trajectories
from footfall.operators.ordering import union_by_name
from footfall.queries.inputs import checkins
from footfall.sources.tables import read_table

# (fact table, foreign key, referenced dimension table)
_FOREIGN_KEYS = (
    ("reviews", "user_id", "users"),
    ("reviews", "business_id", "businesses"),
    ("photos", "business_id", "businesses"),
)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, date range and sparsity of the user-business matrix."""
    return profiling.dataset_profile(checkins(spark, data_dir))


def approx_yearly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user, business and pair counts per year and overall."""
    return profiling.approx_yearly_profile(checkins(spark, data_dir))


def approx_split_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cutoff dates for a 70/10/20 temporal split."""
    return profiling.approx_split_cutoffs(checkins(spark, data_dir))


def activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of review counts per user."""
    return profiling.activity_histogram(read_table(spark, data_dir, "reviews"))


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per calendar month, including months with no reviews."""
    return profiling.monthly_counts(read_table(spark, data_dir, "reviews"))


def pair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the reviews for each user-business pair in chronological order."""
    return profiling.pair_history(checkins(spark, data_dir))


def pair_history_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each pair's review history at 100 entries per row to bound row size."""
    return profiling.pair_history(checkins(spark, data_dir), page_size=100)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in reviews and photos that have no matching user or business."""
    orphan_dfs = (
        dimensions.orphan_keys(
            read_table(spark, data_dir, fact_table),
            read_table(spark, data_dir, dim_table),
            key,
        ).select(F.lit(f"{fact_table}.{key}").alias("source"), "*")
        for fact_table, key, dim_table in _FOREIGN_KEYS
    )
    return union_by_name(*orphan_dfs)


def denormalize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join reviews with business and user attributes into one wide table."""
    tables = (
        read_table(spark, data_dir, name) for name in ("reviews", "businesses", "users")
    )
    return dimensions.denormalize_reviews(*tables)


def friend_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode friend lists into social graph edges, keeping only friends who are known users."""
    edges = dimensions.friend_edges(read_table(spark, data_dir, "users"))
    return edges.select("user_id", "place", "friend_id")


def user_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's visits in chronological order, enriched with business attributes."""
    businesses = read_table(spark, data_dir, "businesses")
    return dimensions.user_timelines(checkins(spark, data_dir), businesses)


def trajectory_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance, elapsed time and speed between each user's consecutive visits."""
    businesses = read_table(spark, data_dir, "businesses")
    return trajectories.trajectory_legs(checkins(spark, data_dir), businesses)


def speed_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's share of visits reached above airplane or train speed, and flag bots."""
    return trajectories.speed_violations(trajectory_legs(spark, data_dir))
