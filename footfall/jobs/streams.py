"""Entry point for streaming jobs that read a directory of incoming Parquet files."""

from pyspark.sql import DataFrame, SparkSession

from footfall.schemas import CHECKINS, FEED_LINES
from footfall.sources.files import require_inputs
from footfall.sources.tables import read_table
from footfall.streaming.activity import BusinessEligibility, MonthlyCounts
from footfall.streaming.arrivals import read_file_stream
from footfall.streaming.neighbors import RecentNeighbors
from footfall.streaming.review_feed import ReviewFeed
from footfall.streaming.travel import ImpossibleTravel

# Stream name -> (job class, input schema, static lookup tables).
STREAMS = {
    "review-feed": (ReviewFeed, FEED_LINES, ()),
    "monthly-counts": (MonthlyCounts, CHECKINS, ()),
    "impossible-travel": (ImpossibleTravel, CHECKINS, ("businesses",)),
    "recent-neighbors": (RecentNeighbors, CHECKINS, ()),
    "business-eligibility": (BusinessEligibility, CHECKINS, ("photos",)),
}


def run_stream(
    spark: SparkSession,
    name: str,
    input_dir: str,
    output_dir: str,
    tables_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Incrementally update a table in ``output_dir`` from new files in ``input_dir``.

    ``name`` is review-feed, monthly-counts, recent-neighbors, impossible-travel or
    business-eligibility; the last two read Parquet lookup tables from ``tables_dir``. With a
    trigger ``interval`` such as "1 minute" the job runs until stopped; otherwise it processes all
    available files and exits. In both modes, the next run resumes where this one ended.
    """
    if name not in STREAMS:
        raise ValueError(f"unknown stream {name!r}; choose from {list(STREAMS)}")
    job_class, schema, lookups = STREAMS[name]
    if lookups and tables_dir is None:
        raise ValueError(
            f"the stream {name} needs a tables folder with {' and '.join(lookups)}"
        )
    require_inputs(spark, input_dir)
    job = job_class(
        spark, output_dir, *(read_table(spark, tables_dir, t) for t in lookups)
    )
    job.start(
        read_file_stream(spark, input_dir, schema, files_per_batch), interval
    ).awaitTermination()
    return job.current()
