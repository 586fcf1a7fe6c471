"""The seven-stage filtering pipeline that turns raw dumps into five consistent tables."""

import threading
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.geo import AIRPLANE_KMH
from footfall.functions.text import maps_as_json
from footfall.operators import dimensions, filters
from footfall.operators.checkins import checkin_columns, review_texts
from footfall.operators.retention import retention_by_stage
from footfall.operators.trajectories import HEAVY_USER_CHECKINS
from footfall.plans.checkpoints import checkpoint

# The stages in execution order. Reordering them changes the result.
PHOTO, PERIOD, ACTIVE, BUSINESS_SUPPORT, USER_SUPPORT, HUMAN, KNOWN_USER = range(1, 8)


class RawTables(NamedTuple):
    """The four raw source tables of a review site."""

    reviews: DataFrame
    photos: DataFrame
    businesses: DataFrame
    users: DataFrame


@dataclass(frozen=True)
class CurationRules:
    """Thresholds for the curation filters."""

    last_ignored_year: int = filters.LAST_IGNORED_YEAR
    active_months: int = filters.ACTIVE_MONTHS
    min_business_reviews: int = filters.MIN_SUPPORT
    min_user_reviews: int = filters.MIN_SUPPORT
    heavy_user_reviews: int = HEAVY_USER_CHECKINS
    max_kmh: float = AIRPLANE_KMH


class Curation:
    """The curated tables produced by applying each filter stage to the reviews once.

    A review is retained if its business has a photo, it is recent enough, its business is still
    active and has enough reviews, and its author has enough reviews, is not a bot and has a record.

    The result is equivalent to chaining the rules in ``filters``. However, every stage except the
    date filter keeps or drops whole businesses or users, so the reviews are only aggregated into
    one status per business and one per user, and are never materialized between stages.
    """

    def __init__(self, raw: RawTables, rules: CurationRules = CurationRules()):
        self.raw = raw
        self.rules = rules
        self._in_period = filters.after_year(rules.last_ignored_year)
        activity = checkpoint(self._business_activity())
        self._business_verdicts = checkpoint(self._judge_businesses(activity))
        eligible = self._business_verdicts.filter(
            F.col("business_passed") == BUSINESS_SUPPORT
        )
        self._business_sieve = filters.make_key_filter(
            eligible, activity, "business_id"
        )
        self._user_verdicts = checkpoint(self._judge_users())
        self._user_sieve = filters.make_key_filter(
            self._kept_users(), self._user_verdicts, "user_id"
        )
        self._photos: DataFrame | None = None
        self._lock = threading.Lock()

    def reviews(self) -> DataFrame:
        """Return the retained reviews with all their columns."""
        return self._user_sieve(self._of_eligible_businesses())

    def checkins(self) -> DataFrame:
        """Return the retained reviews as check-ins."""
        return checkin_columns(self.reviews())

    def texts(self) -> DataFrame:
        """Return the texts of the retained reviews."""
        return review_texts(self.reviews())

    def photos(self) -> DataFrame:
        """Return the photos of businesses with at least one retained review."""
        with self._lock:
            if self._photos is None:
                photos = self.raw.photos
                self._photos = dimensions.prune_dimension(
                    photos, self.reviews(), "business_id"
                )
        return self._photos

    def businesses(self) -> DataFrame:
        """Return businesses with a retained review, with photo ids and map columns as JSON."""
        enriched = dimensions.attach_photo_ids(self.raw.businesses, self.photos())
        # Every retained business has a photo, so the retained photos identify them all.
        return maps_as_json(enriched.filter(F.col("photo_ids").isNotNull()))

    def user_records(self) -> DataFrame:
        """Return the raw records of users with at least one retained review."""
        return filters.keep_keys(self.raw.users, self._kept_users(), "user_id")

    def users(self) -> DataFrame:
        """Return the retained users' profiles, with friend lists limited to retained users."""
        return dimensions.prune_friends(dimensions.user_profile(self.user_records()))

    def with_stages_passed(self) -> DataFrame:
        """Return all raw reviews with ``stages_passed``, the number of stages passed (0 to 7)."""
        stages_passed = (
            F.when(F.col("business_passed").isNull(), 0)
            .when(~self._in_period.eqNullSafe(True), PHOTO)
            .when(F.col("business_passed") < BUSINESS_SUPPORT, F.col("business_passed"))
            .when(F.col("user_id").isNull(), HUMAN)
            .otherwise(F.col("user_passed"))
        )
        return (
            self.raw.reviews.join(self._business_verdicts, "business_id", "left")
            .join(self._user_verdicts, "user_id", "left")
            .select(*self.raw.reviews.columns, stages_passed.alias("stages_passed"))
        )

    def funnel(self) -> DataFrame:
        """Report review, user and business counts and history lengths before and after each stage."""
        stage_predicates = [
            F.col("stages_passed") >= stage for stage in range(KNOWN_USER + 1)
        ]
        return retention_by_stage(self.with_stages_passed(), stage_predicates)

    def _business_activity(self) -> DataFrame:
        """Compute the count and latest date of in-period reviews for every reviewed business."""
        return self.raw.reviews.groupBy("business_id").agg(
            F.count_if(self._in_period).alias("reviews"),
            F.max(F.when(self._in_period, F.col("date"))).alias("latest"),
        )

    def _judge_businesses(self, activity: DataFrame) -> DataFrame:
        """Compute the last stage passed by the in-period reviews of each business with a photo."""
        eligibility = filters.with_eligibility(
            filters.keep_with_photos(activity, self.raw.photos),
            self.rules.active_months,
            self.rules.min_business_reviews,
        )
        last_stage = F.when(F.col("eligible"), BUSINESS_SUPPORT).when(
            F.col("active"), ACTIVE
        )
        return eligibility.select(
            "business_id", last_stage.otherwise(PERIOD).alias("business_passed")
        )

    def _judge_users(self) -> DataFrame:
        """Compute the last stage passed by each user's reviews of eligible businesses."""
        reviews = self._of_eligible_businesses().filter(F.isnotnull("user_id"))
        counts = checkpoint(reviews.groupBy("user_id").count())
        bots = filters.find_bots(
            reviews,
            counts,
            self.raw.businesses,
            self.rules.heavy_user_reviews,
            self.rules.max_kmh,
        )
        last_stage = (
            F.when(F.col("count") < self.rules.min_user_reviews, BUSINESS_SUPPORT)
            .when(F.col("is_bot"), USER_SUPPORT)
            .when(F.col("is_known"), KNOWN_USER)
            .otherwise(HUMAN)
        )
        known_users = filters.drop_unknown_users(
            counts.select("user_id"), self.raw.users
        )
        return (
            counts.join(bots.withColumn("is_bot", F.lit(True)), "user_id", "left")
            .join(known_users.withColumn("is_known", F.lit(True)), "user_id", "left")
            .select("user_id", last_stage.alias("user_passed"))
        )

    def _of_eligible_businesses(self) -> DataFrame:
        return self._business_sieve(self.raw.reviews.filter(self._in_period))

    def _kept_users(self) -> DataFrame:
        return self._user_verdicts.filter(F.col("user_passed") == KNOWN_USER)
