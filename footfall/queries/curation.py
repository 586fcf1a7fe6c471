"""Curation queries for the review dumps: the full pipeline, its outputs and individual filters."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import curate, export, ingest
from footfall.operators import dimensions, filters
from footfall.operators.checkins import checkin_columns
from footfall.operators.curation import Curation
from footfall.plans.checkpoints import scratch_folder
from footfall.plans.stages import run_concurrently
from footfall.sources.tables import read_table


def _curation(spark: SparkSession, data_dir: str) -> Curation:
    return Curation(curate.read_raw_tables(spark, data_dir))


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkin_columns(read_table(spark, data_dir, "reviews"))


def curate_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dataset as JSON dumps, run the curation job on them and return the check-ins."""
    dumps = export.export_dumps(spark, data_dir, scratch_folder(spark, "dumps"))
    return curate.curate(spark, dumps, scratch_folder(spark, "curated"))


def curation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews, users and businesses remaining after each of the seven curation stages."""
    return _curation(spark, data_dir).funnel()


def curation_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of stages each review passes, to show where it was filtered out."""
    annotated = _curation(spark, data_dir).with_stages_passed()
    return annotated.select("review_id", "user_id", "business_id", "stages_passed")


def curated_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the businesses that still have a review after curation, with their photo IDs."""
    return _curation(spark, data_dir).businesses()


def curated_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated users, with summed counters and friend lists limited to curated users."""
    return _curation(spark, data_dir).users()


def curated_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the photos of the curated businesses, which identify the image files to retain."""
    return _curation(spark, data_dir).photos()


def friend_count_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the curated users' mean friend count before and after filtering friend lists."""
    curation = _curation(spark, data_dir)
    return dimensions.friend_count_stats(curation.user_records(), curation.users())


def curation_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated check-ins added, removed or updated by merging the review feed."""
    store_dir = scratch_folder(spark, "store")
    raw_tables = curate.read_raw_tables(spark, data_dir)
    checkins_table = curate.stored_checkins(spark, store_dir)
    initial_tables = raw_tables._replace(
        reviews=ingest.load_records(spark, data_dir, store_dir)
    )
    run_concurrently(
        spark,
        lambda: checkins_table.create(Curation(initial_tables).checkins()),
        lambda: ingest.merge_feed(spark, data_dir, store_dir),
    )
    return curate.refresh(spark, data_dir, store_dir)


def drop_closed_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out reviews of businesses marked as closed."""
    businesses = read_table(spark, data_dir, "businesses")
    return filters.drop_closed_businesses(_reviews(spark, data_dir), businesses)


def active_business_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reviews of businesses that were reviewed in the last year of the data."""
    return filters.keep_active_businesses(_reviews(spark, data_dir))


def drop_bot_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out reviews by heavy users whose implied travel speed exceeds the airplane limit."""
    return filters.drop_bots(
        _reviews(spark, data_dir), read_table(spark, data_dir, "businesses")
    )


def supported_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter reviews by minimum business support and then minimum user support, once each."""
    return filters.min_user_support(
        filters.min_business_support(_reviews(spark, data_dir))
    )


def support_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-core: the largest subset with at least 20 reviews per user and per business."""
    return filters.filter_k_core(_reviews(spark, data_dir))
