"""User trajectories between check-ins, and impossible travel detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.geo import (
    AIRPLANE_KMH,
    TRAIN_KMH,
    exceeds_speed_limit,
    haversine_km,
)
from footfall.functions.time import hours_between
from footfall.operators.checkins import TIME_ORDER
from footfall.operators.groups import OrderedGroups
from footfall.plans.checkpoints import checkpoint
from footfall.session import get_max_task_rows

# Only accounts with more check-ins than this can be flagged as bots.
HEAVY_USER_CHECKINS = 300


def with_stops(checkins: DataFrame, businesses: DataFrame) -> DataFrame:
    """Add a ``stop`` struct with the check-in date and business coordinates (null if unknown)."""
    locations = businesses.select("business_id", "latitude", "longitude")
    stop = F.struct("date", "latitude", "longitude").alias("stop")
    return checkins.join(locations, "business_id", "left").select(
        *checkins.columns, stop
    )


def leg_between(start: Column, end: Column) -> tuple[Column, Column]:
    """Return the distance in kilometres and the elapsed hours between two stops."""
    km = haversine_km(
        start["latitude"], start["longitude"], end["latitude"], end["longitude"]
    )
    return km, hours_between(start["date"], end["date"])


def with_legs(
    stops: DataFrame, group_cols: Sequence[str], size: int, is_stored: bool = False
) -> DataFrame:
    """Add each stop's ``position`` in its group, and ``km`` and ``hours`` since the previous stop.

    ``size`` is the approximate row count. Large inputs are checkpointed unless ``is_stored``.
    """
    if size > get_max_task_rows(stops.sparkSession) and not is_stored:
        stops = checkpoint(stops)
    groups = OrderedGroups.of(stops, group_cols, TIME_ORDER, size)
    lagged = groups.with_position().with_preceding("stop", 1, "_before").rows
    km, hours = leg_between(F.get("_before", 0), F.col("stop"))
    return lagged.withColumns({"km": km, "hours": hours}).drop("_before")


def trajectory_legs(
    checkins: DataFrame,
    businesses: DataFrame,
    max_kmh: float = AIRPLANE_KMH,
    size: int | None = None,
) -> DataFrame:
    """Return each check-in with the distance, time and speed since the user's previous one.

    All three are null for a user's first check-in. Speed is also null if no time has elapsed.
    Pass ``size`` if the number of check-ins is known, to avoid a count.
    """
    size = checkins.count() if size is None else size
    legs = with_legs(with_stops(checkins, businesses), ["user_id"], size)
    return legs.select(
        "user_id",
        "position",
        "review_id",
        "business_id",
        "date",
        "km",
        "hours",
        F.try_divide("km", "hours").alias("kmh"),
        exceeds_speed_limit("km", "hours", max_kmh).alias("too_fast"),
    )


def speed_violations(
    legs: DataFrame,
    heavy: int = HEAVY_USER_CHECKINS,
    airplane_kmh: float = AIRPLANE_KMH,
    train_kmh: float = TRAIN_KMH,
) -> DataFrame:
    """Compute each user's share of check-ins that exceed each speed limit, and flag bots."""
    num_checkins = F.count("*")
    airplane_violations = F.count_if(exceeds_speed_limit("km", "hours", airplane_kmh))
    train_violations = F.count_if(exceeds_speed_limit("km", "hours", train_kmh))
    return legs.groupBy("user_id").agg(
        num_checkins.alias("checkins"),
        (airplane_violations / num_checkins).alias("airplane_share"),
        (train_violations / num_checkins).alias("train_share"),
        ((num_checkins > heavy) & (airplane_violations > 0)).alias("is_bot"),
    )
