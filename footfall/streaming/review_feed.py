"""Maintain the latest version of each review from a stream of raw lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.schemas import LONG, REVIEWS, struct
from footfall.sources.files import join_path
from footfall.sources.json_lines import (
    RECORD_KINDS,
    get_accepted_records,
    parse_json_lines,
    get_rejected_lines,
)
from footfall.sources.tables import batch_name, write_table
from footfall.streaming.base import TableStream


def merge_versions(df: DataFrame) -> DataFrame:
    """Deduplicate reviews, keeping the highest ``source_line`` and summing ``versions``."""
    latest_record = F.max_by(F.struct(*REVIEWS.names[1:], "source_line"), "source_line")
    merged = df.groupBy("review_id").agg(
        latest_record.alias("newest"), F.sum("versions").alias("versions")
    )
    return merged.select("review_id", "newest.*", "versions")


class ReviewFeed(TableStream):
    """Parses feed lines, keeps the latest version of each review, and quarantines invalid lines.

    The result of ``merge_versions`` does not depend on batch boundaries, so each batch is
    deduplicated before it is merged with the existing rows.
    """

    schema = struct(*REVIEWS, source_line=LONG, versions=LONG)
    keys = ("review_id",)
    rereads_batch = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.quarantine = join_path(folder, "quarantine")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_json_lines(
            stream.filter(F.col("feed") == "review"), *RECORD_KINDS["review"]
        )

    def changes(self, batch_df: DataFrame, batch_number: int) -> DataFrame:
        write_table(
            get_rejected_lines(batch_df, "line_no"),
            self.quarantine,
            batch_name(batch_number),
        )
        records = get_accepted_records(batch_df).withColumnRenamed(
            "line_no", "source_line"
        )
        return merge_versions(records.withColumn("versions", F.lit(1)))

    def resolve(self, changes: DataFrame, existing: DataFrame) -> DataFrame:
        return merge_versions(changes.unionByName(existing))
