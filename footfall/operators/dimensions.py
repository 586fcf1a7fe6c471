"""Operators that prune the business, user and photo dimensions and join them to reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import sum_columns
from footfall.functions.text import (
    LIST_SEPARATOR,
    delimited_list,
    maps_as_json,
    token_count,
)
from footfall.operators.checkins import TIME_ORDER, checkin_columns
from footfall.operators.filters import drop_keys, keep_keys
from footfall.operators.groups import OrderedGroups, ordered_list
from footfall.plans.checkpoints import checkpoint
from footfall.schemas import CHECKINS, COMPLIMENT_COLUMNS, VOTE_COLUMNS

# Sentinel values for an empty friend list.
NO_FRIENDS = ("", "None")


def user_profile(users: DataFrame) -> DataFrame:
    """Return user profiles with vote and compliment totals; a null counter makes its total null."""
    return users.select(
        "user_id",
        "name",
        "review_count",
        "yelping_since",
        sum_columns(VOTE_COLUMNS).alias("reactions"),
        "elite",
        "friends",
        "fans",
        "average_stars",
        sum_columns(COMPLIMENT_COLUMNS).alias("compliments"),
    )


def business_profile(businesses: DataFrame) -> DataFrame:
    """Return the business attributes to join to reviews, with map columns serialized as JSON."""
    return maps_as_json(businesses.drop("is_open")).withColumnRenamed(
        "stars", "business_stars"
    )


def prune_dimension(dimension: DataFrame, reviews: DataFrame, key: str) -> DataFrame:
    """Keep the dimension rows whose ``key`` is referenced by at least one review."""
    return keep_keys(dimension, checkpoint(reviews.select(key).distinct()), key)


def attach_photo_ids(businesses: DataFrame, photos: DataFrame) -> DataFrame:
    """Add ``photo_ids``, the sorted ids of each business's photos; null if it has none."""
    photo_keys = photos.select("business_id", "photo_id").dropna()
    photo_lists = OrderedGroups.of(photo_keys, ["business_id"], ["photo_id"]).lists()
    photo_ids = photo_lists.selectExpr("business_id", "entries.photo_id AS photo_ids")
    return businesses.join(photo_ids, "business_id", "left")


def friend_edges(users: DataFrame) -> DataFrame:
    """Explode friend lists, keeping only ids in ``users``; ``place`` is the list position."""
    exploded_friends = F.posexplode(delimited_list("friends")).alias(
        "place", "friend_id"
    )
    known_ids = users.select(F.col("user_id").alias("friend_id"))
    return keep_keys(users.select("user_id", exploded_friends), known_ids, "friend_id")


def prune_friends(users: DataFrame) -> DataFrame:
    """Filter each friend list to the ids in ``users``, preserving order and duplicates."""
    delimited_ids = F.array_join(
        ordered_list("place", "friend_id")["friend_id"], LIST_SEPARATOR
    )
    friend_lists = (
        friend_edges(users).groupBy("user_id").agg(delimited_ids.alias("_kept"))
    )
    joined = users.join(friend_lists, "user_id", "left")
    return joined.withColumn("friends", F.coalesce("_kept", F.lit(""))).select(
        *users.columns
    )


def friend_count_stats(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute the mean friend count of the same users before and after ``prune_friends``.

    The legacy metrics count tokens, so an empty friend list counts as 1. They are kept for
    comparison with older reports; the true metrics count an empty list as 0.
    """
    friends = F.coalesce("friends", F.lit(""))
    counts = {
        "legacy": token_count(friends),
        "true": F.when(friends.isin(*NO_FRIENDS), 0).otherwise(token_count(friends)),
    }

    def mean_count(metric: str, snapshot: str) -> Column:
        value = F.when(F.col("moment") == snapshot, counts[metric])
        return F.avg(value).alias(f"{metric}_mean_{snapshot}")

    friend_lists = before.select(
        "friends", F.lit("before").alias("moment")
    ).unionByName(after.select("friends", F.lit("after").alias("moment")))
    means = [
        mean_count(metric, snapshot)
        for metric in counts
        for snapshot in ("before", "after")
    ]
    return friend_lists.agg(
        F.count_if(F.col("moment") == "after").alias("users"), *means
    )


def denormalize_reviews(
    reviews: DataFrame, businesses: DataFrame, users: DataFrame
) -> DataFrame:
    """Left-join business and user attributes to each review; unmatched attributes are null."""
    business_dim = business_profile(businesses).withColumnsRenamed(
        {name: f"business_{name}" for name in ("name", "review_count")}
    )
    user_dim = user_profile(users).withColumnsRenamed(
        {
            name: f"user_{name}"
            for name in ("name", "review_count", "reactions", "compliments")
        }
    )
    # Join users last to avoid shuffling their long friend lists once per review.
    return (
        checkin_columns(reviews)
        .join(business_dim, "business_id", "left")
        .join(user_dim, "user_id", "left")
        .select(*CHECKINS.names, *business_dim.columns[1:], *user_dim.columns[1:])
    )


def user_timelines(
    checkins: DataFrame, businesses: DataFrame, user_id: str | None = None
) -> DataFrame:
    """Number the check-ins of each user, or of one, chronologically and add business attributes."""
    if user_id is not None:
        checkins = checkins.filter(F.col("user_id") == user_id)
    business_dim = business_profile(businesses)
    numbered = OrderedGroups.of(checkins, ["user_id"], TIME_ORDER).with_position().rows
    return numbered.join(business_dim, "business_id", "left").select(
        "user_id",
        "position",
        "review_id",
        "business_id",
        "stars",
        "date",
        *business_dim.columns[1:],
    )


def orphan_keys(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return the foreign keys in ``facts`` that are missing from ``dimension``, with row counts."""
    key_counts = (
        facts.filter(F.isnotnull(key)).groupBy(key).agg(F.count("*").alias("row_count"))
    )
    return drop_keys(key_counts, dimension, key).withColumnRenamed(key, "missing_id")
