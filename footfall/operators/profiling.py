"""Profile review datasets: size, sparsity, and distribution over users and time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import month_end
from footfall.operators.checkins import TIME_ORDER
from footfall.operators.groups import OrderedGroups, ordered_list
from footfall.operators.ordering import union_by_name


def date_span(reviews: DataFrame) -> DataFrame:
    """Return the ``oldest`` and ``latest`` review dates."""
    return reviews.agg(F.min("date").alias("oldest"), F.max("date").alias("latest"))


def dataset_profile(checkins: DataFrame) -> DataFrame:
    """Return one row with the size, date range and sparsity of the user-business matrix."""
    keys = ["user_id", "business_id"]
    group_stats = checkins.groupingSets(
        [keys, ["user_id"], ["business_id"]], *keys
    ).agg(
        F.grouping_id().alias("level"),
        F.count("*").alias("rows"),
        F.min("date").alias("oldest"),
        F.max("date").alias("latest"),
    )
    is_pair, is_user, is_business = (F.col("level") == level for level in range(3))
    pairs, users, businesses = map(F.count_if, (is_pair, is_user, is_business))
    return group_stats.agg(
        F.coalesce(F.sum(F.when(is_user, F.col("rows"))), F.lit(0)).alias("checkins"),
        users.alias("users"),
        businesses.alias("businesses"),
        pairs.alias("pairs"),
        (1 - F.try_divide(pairs, users.cast("double") * businesses)).alias("sparsity"),
        F.min("oldest").alias("oldest"),
        F.max("latest").alias("latest"),
    )


def approx_yearly_profile(checkins: DataFrame, precision_bits: int = 15) -> DataFrame:
    """Estimate distinct users, businesses and pairs per year and for ``'all'`` years.

    The overall figures merge the yearly HyperLogLog sketches, so the rows are read once and only
    sketches are shuffled. The default precision has a standard error of about 0.6%.
    """
    keys = {
        "users": ["user_id"],
        "businesses": ["business_id"],
        "pairs": ["user_id", "business_id"],
    }
    yearly_sketches = checkins.groupBy(F.year("date").alias("year")).agg(
        F.count("*").alias("checkins"),
        *(
            F.hll_sketch_agg(F.xxhash64(*key), precision_bits).alias(n)
            for n, key in keys.items()
        ),
    )
    periods = F.explode(F.array(F.format_string("%04d", "year"), F.lit("all")))
    return (
        yearly_sketches.withColumn("period", periods)
        .groupBy("period")
        .agg(
            F.sum("checkins").alias("checkins"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in keys
            ),
        )
    )


def approx_split_cutoffs(
    checkins: DataFrame, percentiles: Sequence[int] = (70, 80), accuracy: int = 10_000
) -> DataFrame:
    """Estimate the check-in date at each percentile, with a relative error of ``1 / accuracy``."""
    quantiles = F.percentile_approx(
        "date", [pct / 100 for pct in percentiles], accuracy
    )
    summary = checkins.agg(F.count("*").alias("checkins"), quantiles.alias("cutoffs"))
    return summary.select(
        "checkins", F.posexplode("cutoffs").alias("index", "cutoff")
    ).select(
        F.lit(list(percentiles))[F.col("index")].alias("share_pct"),
        "checkins",
        "cutoff",
    )


def activity_histogram(reviews: DataFrame, upper: int = 300) -> DataFrame:
    """Build a histogram of users by review count, in unit-width bins starting at the minimum.

    The bin edges stop below ``upper`` and the last bin includes its right edge, so it covers two
    values. Users with ``upper`` or more reviews are excluded.
    """
    last_bin = F.lit(upper - 2).cast("long")
    observed = (
        reviews.filter(F.isnotnull("user_id"))
        .groupBy("user_id")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") < upper)
        .groupBy("size")
        .count()
        .agg(
            F.map_from_entries(F.collect_list(F.struct("size", "count"))).alias(
                "users_by_size"
            )
        )
    )

    def get_user_count(review_count):
        return F.coalesce(F.try_element_at("users_by_size", review_count), F.lit(0))

    first_bin = F.array_min(F.map_keys("users_by_size"))
    current_bin = F.col("review_count")
    overflow = F.when(current_bin == last_bin, get_user_count(last_bin + 1)).otherwise(
        0
    )
    return (
        observed.filter(first_bin <= last_bin)
        .withColumn("review_count", F.explode(F.sequence(first_bin, last_bin)))
        .select("review_count", (get_user_count(current_bin) + overflow).alias("users"))
    )


def monthly_counts(reviews: DataFrame) -> DataFrame:
    """Count reviews per calendar month over the observed range, zero-filling empty months."""
    month = F.trunc(F.col("date").cast("date"), "month").alias("month")
    counts = reviews.filter(F.isnotnull("date")).groupBy(month).count()
    month_range = F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH"))
    calendar = counts.filter("count > 0").select(F.explode(month_range).alias("month"))
    return (
        union_by_name(counts, calendar.withColumn("count", F.lit(0)))
        .groupBy(month_end("month").alias("month_end"))
        .agg(F.sum("count").alias("reviews"))
    )


def pair_history(checkins: DataFrame, page_size: int | None = None) -> DataFrame:
    """Collect the check-in ids and dates of each user-business pair in chronological order.

    With ``page_size``, each history is split into rows of at most that many entries, numbered by
    ``page``. Use it when a pair may have more check-ins than fit in one row.
    """
    keys = ["user_id", "business_id"]
    if page_size:
        numbered = OrderedGroups.of(checkins, keys, TIME_ORDER).with_position().rows
        checkins = numbered.withColumn("page", F.expr(f"position DIV {page_size}"))
        keys.append("page")
        entries = checkins.groupBy(*keys).agg(
            ordered_list(*TIME_ORDER).alias("entries")
        )
    else:
        entries = OrderedGroups.of(checkins, keys, TIME_ORDER).lists()
    return entries.select(
        *keys,
        F.col("entries.review_id").alias("review_ids"),
        F.col("entries.date").alias("dates"),
    )
