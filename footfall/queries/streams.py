"""Queries that backfill each streaming job from a dataset's tables until it has caught up."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.checkins import checkin_columns
from footfall.plans.checkpoints import scratch_folder
from footfall.sources.tables import read_table
from footfall.streaming.activity import BusinessEligibility, MonthlyCounts
from footfall.streaming.arrivals import create_backfill_stream
from footfall.streaming.base import TableStream
from footfall.streaming.neighbors import RecentNeighbors
from footfall.streaming.review_feed import ReviewFeed
from footfall.streaming.travel import ImpossibleTravel


def _backfill_from_reviews(job: TableStream, data_dir: str) -> DataFrame:
    reviews = checkin_columns(read_table(job.spark, data_dir, "reviews"))
    return job.catch_up(create_backfill_stream(reviews, job.folder))


def stream_review_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest version of each review as feed lines arrive."""
    job = ReviewFeed(spark, scratch_folder(spark, "stream"))
    return job.catch_up(
        create_backfill_stream(read_table(spark, data_dir, "feed_lines"), job.folder)
    )


def stream_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly review counts, handling late and duplicate reviews."""
    return _backfill_from_reviews(
        MonthlyCounts(spark, scratch_folder(spark, "stream")), data_dir
    )


def stream_impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag users who exceed airplane speed, updating the results as late check-ins arrive."""
    businesses = read_table(spark, data_dir, "businesses")
    job = ImpossibleTravel(spark, scratch_folder(spark, "stream"), businesses)
    return _backfill_from_reviews(job, data_dir)


def stream_recent_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the five most recent positive edges for each user and business."""
    return _backfill_from_reviews(
        RecentNeighbors(spark, scratch_folder(spark, "stream")), data_dir
    )


def stream_business_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track which businesses pass the photo, period, activity and minimum support filters."""
    photos = read_table(spark, data_dir, "photos")
    job = BusinessEligibility(spark, scratch_folder(spark, "stream"), photos)
    return _backfill_from_reviews(job, data_dir)
