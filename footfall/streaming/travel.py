"""Streaming impossible-travel detection that handles out-of-order check-ins."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.geo import exceeds_speed_limit
from footfall.functions.time import month_end
from footfall.operators.checkins import TIME_ORDER, to_checkins
from footfall.operators.curation import CurationRules
from footfall.operators.groups import prepare_for_skew_join
from footfall.operators.trajectories import leg_between, with_legs, with_stops
from footfall.plans.checkpoints import RollingCheckpoint
from footfall.schemas import BOOLEAN, DATE, DOUBLE, LONG, STRING, TIMESTAMP_NTZ, struct
from footfall.sources.files import join_path
from footfall.sources.keyed import BucketedTable
from footfall.sources.tables import batch_name, write_table
from footfall.streaming.base import TableStream

_STOP_SCHEMA = struct(date=TIMESTAMP_NTZ, latitude=DOUBLE, longitude=DOUBLE)
_SEGMENT_KEY = ["user_id", "month"]
_SEGMENT_SCHEMA = struct(
    user_id=STRING,
    month=DATE,
    checkins=LONG,
    fast_legs=LONG,
    first_fast=TIMESTAMP_NTZ,
    first=_STOP_SCHEMA,
    last=_STOP_SCHEMA,
)


class ImpossibleTravel(TableStream):
    """Maintains one row per user who has a travel leg faster than an airplane.

    A late check-in splits an existing leg, so all stops are retained. Each user's trajectory is
    aggregated into monthly segments, and a batch recomputes only the affected ones. Users are
    flagged by combining consecutive segments, and a flag is retracted when it no longer applies.

    Stops are partitioned by year and user bucket, and a batch reads only the partitions it appends
    to. Size ``user_buckets`` for one year of data, and never change it afterwards.
    """

    schema = struct(
        user_id=STRING,
        checkins=LONG,
        fast_legs=LONG,
        first_fast=TIMESTAMP_NTZ,
        is_bot=BOOLEAN,
    )
    keys = ("user_id",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        businesses: DataFrame,
        rules: CurationRules = CurationRules(),
        user_buckets: int = 2,
    ):
        super().__init__(spark, folder)
        self.businesses = businesses
        self.rules = rules
        self.user_buckets = user_buckets
        self._stops = join_path(folder, "stops")
        self._store = RollingCheckpoint()
        self._stretches = BucketedTable(
            spark, join_path(folder, "stretches"), _SEGMENT_SCHEMA, _SEGMENT_KEY
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return to_checkins(stream).withColumn("month", month_end("date"))

    def changes(self, batch_df: DataFrame, batch_number: int) -> DataFrame:
        stops = with_stops(batch_df, self.businesses).select(
            *_SEGMENT_KEY, *TIME_ORDER, "stop"
        )
        bucket = F.pmod(F.xxhash64("user_id"), F.lit(self.user_buckets))
        partitioned = stops.withColumn(
            "shelf", F.year("month") * self.user_buckets + bucket
        )
        partitioned = partitioned.hint("rebalance", "shelf").sortWithinPartitions(
            "shelf", "month"
        )
        new_stops = write_table(
            partitioned, self._stops, batch_name(batch_number), "shelf"
        )
        self._stretches.upsert(self._walk_stretches(new_stops), batch=batch_number)
        users = new_stops.select("user_id").distinct()
        return self._verdicts(
            self._stretches.read().join(users, "user_id", "left_semi")
        )

    def resolve(self, changes: DataFrame, existing: DataFrame) -> DataFrame:
        return changes.filter(F.col("fast_legs") > 0)

    def _walk_stretches(self, new_stops: DataFrame) -> DataFrame:
        """Recompute the segment summary for each user and month in ``new_stops``."""
        all_stops = self.spark.read.schema(new_stops.schema).parquet(self._stops)
        partitions, months = new_stops.agg(
            F.collect_set("shelf"), F.collect_set("month")
        ).first()
        candidates = all_stops.filter(
            F.col("shelf").isin(partitions) & F.col("month").isin(months)
        )
        # Hash collisions are harmless: an unaffected segment is recomputed to the same summary.
        segment_hash = F.xxhash64(*_SEGMENT_KEY).alias("stretch")
        affected_hashes = prepare_for_skew_join(
            new_stops.select(segment_hash).distinct()
        )
        matched = candidates.select("*", segment_hash).join(
            affected_hashes, "stretch", "left_semi"
        )
        affected_stops = self._store(matched.drop("stretch", "shelf"))
        is_too_fast = exceeds_speed_limit("km", "hours", self.rules.max_kmh)
        return (
            with_legs(
                affected_stops, _SEGMENT_KEY, affected_stops.count(), is_stored=True
            )
            .withColumn("fast_at", F.when(is_too_fast, F.col("date")))
            .groupBy(*_SEGMENT_KEY)
            .agg(
                F.count("*").alias("checkins"),
                F.count("fast_at").alias("fast_legs"),
                F.min("fast_at").alias("first_fast"),
                F.min_by("stop", "position").alias("first"),
                F.max_by("stop", "position").alias("last"),
            )
        )

    def _verdicts(self, segments: DataFrame) -> DataFrame:
        """Aggregate segments per user. Each window partition has at most one row per month."""
        previous_stop = F.lag("last").over(
            Window.partitionBy("user_id").orderBy("month")
        )
        is_too_fast = exceeds_speed_limit(
            *leg_between(F.col("before"), F.col("first")), self.rules.max_kmh
        )
        fast_legs = F.sum("fast_legs") + F.count("fast_at")
        checkins = F.sum("checkins")
        return (
            segments.withColumn("before", previous_stop)
            .withColumn("fast_at", F.when(is_too_fast, F.col("first.date")))
            .groupBy("user_id")
            .agg(
                checkins.alias("checkins"),
                fast_legs.alias("fast_legs"),
                F.min(F.least("first_fast", "fast_at")).alias("first_fast"),
                (checkins > self.rules.heavy_user_reviews).alias("is_bot"),
            )
        )
