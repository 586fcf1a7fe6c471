"""Individual cleaning filters for reviews. Each preserves duplicate rows and the input schema."""

from collections.abc import Callable, Collection
from functools import partial
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.geo import AIRPLANE_KMH
from footfall.functions.time import months_before, start_of_year
from footfall.operators.checkins import to_checkins
from footfall.operators.groups import prepare_for_skew_join
from footfall.operators.trajectories import HEAVY_USER_CHECKINS, trajectory_legs
from footfall.plans.checkpoints import RollingCheckpoint, checkpoint
from footfall.session import get_max_block_values, get_max_task_rows

# Reviews up to and including this year predate reviewing on mobile phones.
LAST_IGNORED_YEAR = 2007
ACTIVE_MONTHS = 12
MIN_SUPPORT = 20

# Each key sets a few bits in one 64-bit Bloom filter word. The false positive rate is about 0.5%.
_KEYS_PER_WORD, _BITS_PER_KEY = 4, 4


def keep_keys(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Keep the rows of ``df`` whose ``column`` is in ``keys`` (left semi join)."""
    return df.join(keys.select(column), column, "left_semi").select(*df.columns)


def drop_keys(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Drop the rows of ``df`` whose ``column`` is in ``keys`` (left anti join); nulls are kept."""
    return df.join(keys.select(column), column, "left_anti").select(*df.columns)


def make_key_filter(
    keys: DataFrame, all_keys: DataFrame, column: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a ``keep_keys`` filter for large tables whose ``column`` is null or in ``all_keys``.

    It applies a broadcast Bloom filter of ``keys`` and then anti-joins the few false positives, so
    the result is exact and the tables are not shuffled. It falls back to a plain join if
    ``all_keys`` is small or the Bloom filter would exceed the block size. ``column`` must have the
    same type in all tables.
    """
    spark = keys.sparkSession
    semi_join = partial(keep_keys, keys=keys, column=column)
    if all_keys.count() <= get_max_task_rows(spark):
        return semi_join
    num_words = keys.count() // _KEYS_PER_WORD + 1
    if 2 * num_words > get_max_block_values(spark):
        return semi_join
    hash_expr = f"xxhash64(`{column}`)"
    word_idx = F.expr(
        f"pmod(shiftright({hash_expr}, {6 * _BITS_PER_KEY}), {num_words})"
    )
    bit_positions = (
        f"int(shiftright({hash_expr}, {6 * n}) & 63)" for n in range(_BITS_PER_KEY)
    )
    mask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom = checkpoint(
        keys.groupBy(word_idx.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )

    def apply_bloom_filter(df: DataFrame) -> DataFrame:
        might_contain = (word_idx == F.col("_word")) & (
            mask.bitwiseAND(F.col("_bits")) == mask
        )
        return df.filter(F.isnotnull(column)).join(
            F.broadcast(bloom), might_contain, "left_semi"
        )

    false_positives = checkpoint(
        drop_keys(apply_bloom_filter(all_keys.select(column)), keys, column)
    )
    if false_positives.count() <= get_max_task_rows(spark):
        false_positives = F.broadcast(false_positives)
    return lambda df: drop_keys(apply_bloom_filter(df), false_positives, column)


def exclude_ids(df: DataFrame, column: str, ids: Collection) -> DataFrame:
    """Drop the rows whose key is on a deny list; rows with a null key are kept."""
    return df.filter(F.col(column).isNull() | ~F.col(column).isin(list(ids)))


def keep_with_photos(df: DataFrame, photos: DataFrame) -> DataFrame:
    """Keep the rows of businesses that have at least one photo."""
    return keep_keys(
        df,
        prepare_for_skew_join(photos.select("business_id").distinct()),
        "business_id",
    )


def after_year(year: int = LAST_IGNORED_YEAR) -> Column:
    """Return a predicate for a ``date`` after ``year``, in a form that supports pushdown."""
    return F.col("date") >= start_of_year(year + 1)


def filter_after_year(reviews: DataFrame, year: int = LAST_IGNORED_YEAR) -> DataFrame:
    """Keep the reviews dated in a year after ``year``."""
    return reviews.filter(after_year(year))


def business_activity(reviews: DataFrame) -> DataFrame:
    """Compute each business's review count (``reviews``) and latest review date (``latest``)."""
    return reviews.groupBy("business_id").agg(
        F.count("*").alias("reviews"), F.max("date").alias("latest")
    )


def with_eligibility(
    activity: DataFrame, months: int = ACTIVE_MONTHS, min_reviews: int = MIN_SUPPORT
) -> DataFrame:
    """Add ``active`` and ``eligible`` flags to the output of ``business_activity``.

    A business is ``active`` if it was reviewed within ``months`` of the latest review of any
    business, and ``eligible`` if it also has at least ``min_reviews`` reviews.
    """
    cutoff = activity.agg(months_before(F.max("latest"), months)).scalar()
    is_active = F.coalesce(F.col("latest") >= cutoff, F.lit(False))
    is_eligible = F.col("active") & (F.col("reviews") >= min_reviews)
    return activity.withColumn("active", is_active).withColumn("eligible", is_eligible)


def keep_active_businesses(
    reviews: DataFrame, months: int = ACTIVE_MONTHS
) -> DataFrame:
    """Keep all reviews, including old ones, of businesses that are still being reviewed."""
    active = with_eligibility(business_activity(reviews), months).filter("active")
    return keep_keys(reviews, checkpoint(active.select("business_id")), "business_id")


def _min_support(reviews: DataFrame, key: str, min_reviews: int) -> DataFrame:
    low_support = reviews.groupBy(key).count().filter(F.col("count") < min_reviews)
    return drop_keys(reviews, checkpoint(low_support.select(key)), key)


def min_business_support(
    reviews: DataFrame, min_reviews: int = MIN_SUPPORT
) -> DataFrame:
    """Drop the reviews of businesses with fewer than ``min_reviews``."""
    return _min_support(reviews, "business_id", min_reviews)


def min_user_support(reviews: DataFrame, min_reviews: int = MIN_SUPPORT) -> DataFrame:
    """Drop the reviews of users with fewer than ``min_reviews``; anonymous reviews are kept."""
    return _min_support(reviews, "user_id", min_reviews)


def find_bots(
    reviews: DataFrame,
    user_counts: DataFrame,
    businesses: DataFrame,
    heavy_user_reviews: int = HEAVY_USER_CHECKINS,
    max_kmh: float = AIRPLANE_KMH,
) -> DataFrame:
    """Return the ids of heavy users who travelled faster than ``max_kmh`` between check-ins.

    Trajectories are built only for heavy users, whose ``count`` exceeds ``heavy_user_reviews``.
    """
    heavy_users = user_counts.filter(F.col("count") > heavy_user_reviews)
    num_rows = heavy_users.agg(F.sum("count")).first()[0] or 0
    checkins = keep_keys(to_checkins(reviews), heavy_users, "user_id")
    legs = trajectory_legs(checkins, businesses, max_kmh, num_rows)
    return legs.filter("too_fast").select("user_id").distinct()


def drop_bots(
    reviews: DataFrame,
    businesses: DataFrame,
    heavy_user_reviews: int = HEAVY_USER_CHECKINS,
    max_kmh: float = AIRPLANE_KMH,
) -> DataFrame:
    """Drop the reviews of users with more than ``heavy_user_reviews`` and impossible travel."""
    counts = checkpoint(reviews.groupBy("user_id").count())
    bots = find_bots(reviews, counts, businesses, heavy_user_reviews, max_kmh)
    return drop_keys(reviews, checkpoint(bots), "user_id")


def drop_unknown_users(reviews: DataFrame, users: DataFrame) -> DataFrame:
    """Drop the reviews whose author has no user record, including anonymous reviews."""
    return keep_keys(reviews, users, "user_id")


def drop_closed_businesses(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Drop the reviews of businesses marked as closed; reviews of unknown businesses are kept."""
    return drop_keys(reviews, businesses.filter(F.col("is_open") == 0), "business_id")


def filter_k_core(reviews: DataFrame, k: int = MIN_SUPPORT) -> DataFrame:
    """Return the largest subset of reviews in which every user and business has at least ``k``.

    Reviews with a null user or business id are dropped. Removing a user can push a business below
    ``k`` and vice versa, so both are pruned alternately until convergence. The iteration runs on
    review counts per user-business pair. Once few nodes fall below ``k``, the pairs are no longer
    rewritten: the removed ids are broadcast, and each iteration recounts only the nodes that just
    lost a neighbour. The reviews themselves are filtered once, at the end.
    """
    keys = ["user_id", "business_id"]
    broadcast_limit = get_max_task_rows(reviews.sparkSession)
    checkpoints = {
        name: RollingCheckpoint() for name in ("pairs", "weak", "suspects", *keys)
    }
    valid_reviews = reviews.dropna(subset=keys)
    pair_counts = checkpoints["pairs"](valid_reviews.groupBy(*keys).count())
    # Track the removed ids that still have rows in ``pair_counts``, and their count.
    removed_ids, num_pending, candidates = {}, 0, None

    def broadcast_if_small(ids: DataFrame, count: int) -> DataFrame:
        return F.broadcast(ids) if count <= broadcast_limit else ids

    def get_remaining_pairs() -> DataFrame:
        remaining = pair_counts
        for key, ids in removed_ids.items():
            remaining = drop_keys(remaining, broadcast_if_small(ids, num_pending), key)
        return remaining

    for iteration, (key, other_key) in enumerate(cycle([keys, keys[::-1]])):
        candidate_pairs = (
            get_remaining_pairs()
            if candidates is None
            else keep_keys(get_remaining_pairs(), candidates, key)
        )
        support = candidate_pairs.groupBy(key).agg(F.sum("count").alias("support"))
        low_support_ids = checkpoints["weak"](
            support.filter(F.col("support") < k).select(key)
        )
        num_low_support = low_support_ids.count()
        # The first iteration counts only users, so every business still needs to be checked.
        if iteration:
            if not num_low_support:
                break
            affected_ids = (
                keep_keys(
                    pair_counts,
                    broadcast_if_small(low_support_ids, num_low_support),
                    key,
                )
                .select(other_key)
                .distinct()
            )
            affected_ids = checkpoints["suspects"](affected_ids)
            candidates = broadcast_if_small(affected_ids, affected_ids.count())
        removed_ids[key] = checkpoints[key](
            low_support_ids.union(removed_ids[key])
            if key in removed_ids
            else low_support_ids
        )
        num_pending += num_low_support
        if num_pending > broadcast_limit:
            pair_counts, removed_ids, num_pending = (
                checkpoints["pairs"](get_remaining_pairs()),
                {},
                0,
            )
    return valid_reviews.join(get_remaining_pairs(), keys, "left_semi").select(
        *reviews.columns
    )
