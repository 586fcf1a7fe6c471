"""Ingestion jobs that parse, quarantine, shard and upsert raw feed lines.

The input directory holds either the table ``feed_lines.parquet`` (``line_no``, ``feed``, ``line``)
or the raw text files: ``review.json``, ``business.json``, ``user.json``, ``photo.json``
and ``visit.tsv``. Invalid lines never fail a job; their raw text is written to ``rejected``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.time import epoch_seconds
from footfall.operators.changes import get_latest_records
from footfall.operators.ordering import union_by_name
from footfall.plans.checkpoints import checkpoint
from footfall.plans.stages import run_concurrently
from footfall.schemas import DUMP_TABLES, LONG, struct
from footfall.sources.delimited import write_tsv
from footfall.sources.files import exists, join_path, require_inputs
from footfall.sources.json_lines import (
    RECORD_KINDS,
    get_accepted_records,
    assign_shards,
    count_lines_by_feed,
    parse_json_lines,
    checkpoint_parsed_lines,
    get_rejected_lines,
)
from footfall.sources.keyed import BucketedTable
from footfall.sources.lines import add_line_numbers, read_lines, write_lines
from footfall.sources.reports import publish_report
from footfall.sources.tables import read_table, table_path, write_table
from footfall.sources.triples import VISIT_COLUMNS, parse_triples

REJECTED = "rejected"


def read_feed(spark: SparkSession, input_dir: str, feed: str) -> DataFrame:
    """Read one feed as ``line_no``, ``feed`` and ``line``. Raises if the input is missing."""
    if exists(spark, table_path(input_dir, "feed_lines")):
        return read_table(spark, input_dir, "feed_lines").filter(F.col("feed") == feed)
    path = join_path(
        input_dir, f"{feed}.json" if feed in RECORD_KINDS else f"{feed}.tsv"
    )
    require_inputs(spark, path)
    lines = add_line_numbers(read_lines(spark, path))
    return lines.select("line_no", F.lit(feed).alias("feed"), "line")


def _parse_feed(spark: SparkSession, input_dir: str, feed: str) -> DataFrame:
    return checkpoint_parsed_lines(
        parse_json_lines(read_feed(spark, input_dir, feed), *RECORD_KINDS[feed])
    )


def ingest_reviews(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Parse the review feed and write the valid records to the typed ``reviews`` table."""
    parsed_df = _parse_feed(spark, input_dir, "review")
    reviews = (
        get_accepted_records(parsed_df)
        .drop("feed")
        .withColumn("epoch_seconds", epoch_seconds("date"))
    )
    output_df, _ = run_concurrently(
        spark,
        partial(write_table, reviews, output_dir, "reviews"),
        partial(
            write_table,
            get_rejected_lines(parsed_df, "line_no", "feed"),
            output_dir,
            REJECTED,
        ),
    )
    return output_df


def quarantine_lines(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Validate all four JSON feeds and quarantine invalid lines by feed, with rejection reasons."""
    parsed_feeds = (
        parse_json_lines(read_feed(spark, input_dir, feed), required=required)
        for feed, (_, required) in RECORD_KINDS.items()
    )
    parsed_df = checkpoint_parsed_lines(union_by_name(*parsed_feeds))
    output_df, _ = run_concurrently(
        spark,
        partial(
            write_table,
            get_rejected_lines(parsed_df, "line_no", "feed"),
            output_dir,
            "quarantine",
            "feed",
        ),
        partial(publish_report, count_lines_by_feed(parsed_df), output_dir, "lines"),
    )
    return output_df


def ingest_visits(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write valid visit lines as clean triples. Returns all lines with an ``accepted`` flag."""
    parsed_df = checkpoint(parse_triples(read_feed(spark, input_dir, "visit")))
    valid_df = parsed_df.filter("accepted")
    rejected_df = parsed_df.filter("NOT accepted")
    run_concurrently(
        spark,
        partial(
            write_tsv, valid_df, output_dir, "visits.tsv", VISIT_COLUMNS, ["line_no"]
        ),
        partial(
            write_table,
            rejected_df.select("line_no", "feed", "line"),
            output_dir,
            REJECTED,
        ),
    )
    return parsed_df.select("line_no", "accepted", *VISIT_COLUMNS)


def shard_feed(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    feed: str = "user",
    shards: int = 8,
    after_line: int | None = None,
) -> DataFrame:
    """Split a JSON feed into contiguous, equal-sized shards, one directory each under ``shards``.

    Header lines up to and including ``after_line`` are skipped. Returns the shard assignments.
    """
    lines = read_feed(spark, input_dir, feed)
    if after_line is not None:
        lines = lines.filter(F.col("line_no") > after_line)
    parsed_df = checkpoint(parse_json_lines(lines))
    records = assign_shards(parsed_df.filter("reason IS NULL"), shards, ["line_no"])
    run_concurrently(
        spark,
        partial(write_lines, records, output_dir, "shards", "shard", ["position"]),
        partial(
            write_table,
            get_rejected_lines(parsed_df, "line_no", "feed"),
            output_dir,
            REJECTED,
        ),
        partial(publish_report, count_lines_by_feed(parsed_df), output_dir, "lines"),
    )
    return records.select("line_no", "position", "shard")


def record_table(spark: SparkSession, base_dir: str, feed: str) -> BucketedTable:
    """Return a feed's target table. ``source_line`` is the line that last updated each record."""
    schema = struct(*RECORD_KINDS[feed][0], source_line=LONG)
    return BucketedTable(
        spark, join_path(base_dir, DUMP_TABLES[feed]), schema, [f"{feed}_id"]
    )


def load_records(
    spark: SparkSession, input_dir: str, output_dir: str, feed: str = "review"
) -> DataFrame:
    """Create a feed's target table from a Parquet dump, deduplicated by key, unless it exists."""
    table = record_table(spark, output_dir, feed)
    dump_df = read_table(spark, input_dir, DUMP_TABLES[feed])
    table.create(
        dump_df.withColumn("source_line", F.lit(None).cast(LONG)), one_per_key=True
    )
    return table.read()


def merge_feed(
    spark: SparkSession, input_dir: str, output_dir: str, feed: str = "review"
) -> DataFrame:
    """Upsert a feed's incoming records into its target table and return that table.

    The latest record per key replaces the entire existing row or is inserted. Nothing is
    deleted, and the upsert is idempotent.
    """
    table = record_table(spark, output_dir, feed)
    parsed_df = _parse_feed(spark, input_dir, feed)
    batch_name = f"{feed}-{(table.last_batch() or 0) + 1:06d}"
    write_table(
        get_rejected_lines(parsed_df, "line_no", "feed"),
        join_path(output_dir, REJECTED),
        batch_name,
    )
    table.upsert(get_latest_records(get_accepted_records(parsed_df), table.keys[0]))
    return table.read()
