"""Streaming review counts per month and per business, with business eligibility."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.time import month_end
from footfall.operators import filters
from footfall.operators.curation import CurationRules
from footfall.schemas import DATE, LONG, STRING, TIMESTAMP_NTZ, struct
from footfall.streaming.base import TableStream


class MonthlyCounts(TableStream):
    """Counts total and distinct reviews per calendar month.

    A duplicate may arrive years after the original, so the state store retains every review id.
    Deduplication runs in two stages, first per input partition, so a heavily duplicated id does not
    skew a single task. The counts are also stateful, so each batch writes its months' full totals.
    """

    schema = struct(month_end=DATE, reviews=LONG, distinct_reviews=LONG)
    keys = ("month_end",)
    buckets = 1

    def prepare(self, stream: DataFrame) -> DataFrame:
        ids = stream.filter(F.isnotnull("date"))
        ids = ids.select(month_end("date").alias("month_end"), "review_id")
        locally_deduped = (
            ids.withColumn("lane", F.spark_partition_id()).dropDuplicates().drop("lane")
        )
        first_seen = locally_deduped.dropDuplicates().withColumn(
            "is_first", F.lit(True)
        )
        flagged = first_seen.unionByName(ids.withColumn("is_first", F.lit(False)))
        is_first = F.col("is_first")
        return flagged.groupBy("month_end").agg(
            F.count_if(~is_first).alias("reviews"),
            F.count_if(is_first).alias("distinct_reviews"),
        )


class BusinessEligibility(TableStream):
    """Tracks which businesses pass the photo, period, activity and support curation filters.

    Only each business's review count and latest date are stored. Eligibility depends on the latest
    review across all businesses, so it is computed at read time to avoid rewriting every row for a
    single new review.
    """

    schema = struct(business_id=STRING, reviews=LONG, latest=TIMESTAMP_NTZ)
    keys = ("business_id",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        photos: DataFrame,
        rules: CurationRules = CurationRules(),
    ):
        super().__init__(spark, folder)
        self.photos = photos
        self.rules = rules

    def prepare(self, stream: DataFrame) -> DataFrame:
        recent = filters.filter_after_year(stream, self.rules.last_ignored_year)
        return filters.business_activity(recent)

    def current(self) -> DataFrame:
        activity = filters.keep_with_photos(self.table.read(), self.photos)
        return filters.with_eligibility(
            activity, self.rules.active_months, self.rules.min_business_reviews
        )
