"""Queries that ingest raw feeds, upsert them into stored tables and export text."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.text import maps_as_json
from footfall.jobs import export, ingest
from footfall.plans.checkpoints import scratch_folder
from footfall.schemas import REVIEW_TEXTS
from footfall.sources.delimited import read_csv


def ingest_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the review feed into typed rows."""
    return ingest.ingest_reviews(spark, data_dir, scratch_folder(spark, "reviews"))


def quarantine_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines from the four JSON feeds, each with a rejection reason."""
    return ingest.quarantine_lines(spark, data_dir, scratch_folder(spark, "quarantine"))


def ingest_visit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the visit feed into typed triples, keeping and flagging malformed lines."""
    return ingest.ingest_visits(spark, data_dir, scratch_folder(spark, "visits"))


def shard_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's position and shard when the user feed is split into eight ranges."""
    return ingest.shard_feed(spark, data_dir, scratch_folder(spark, "shards"))


def _upsert_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    store_dir = scratch_folder(spark, "store")
    ingest.load_records(spark, data_dir, store_dir, feed)
    return ingest.merge_feed(spark, data_dir, store_dir, feed)


def upsert_review_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the review feed into the stored review table and return the result."""
    return _upsert_feed(spark, data_dir, "review")


def upsert_business_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the business feed and return the stored table with map columns serialised as JSON."""
    return maps_as_json(_upsert_feed(spark, data_dir, "business"))


def review_text_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export review texts and reaction totals to CSV and read them back."""
    path = export.export_review_texts(spark, data_dir, scratch_folder(spark, "texts"))
    return read_csv(spark, path, REVIEW_TEXTS, multiline=True).replace(
        "", None, ["text"]
    )
