"""Temporal and random train, validation and test splits with exact sizes."""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import lookup
from footfall.functions.randomness import DEFAULT_SEED, random_bits
from footfall.functions.time import day_number, epoch_seconds
from footfall.operators.checkins import TIME_ORDER, is_positive
from footfall.operators.filters import drop_keys, keep_keys
from footfall.operators.groups import (
    OrderedGroups,
    prepare_for_skew_join,
    number_duplicates,
)
from footfall.plans.checkpoints import checkpoint

TRAIN_SHARE = 0.8


class Split(NamedTuple):
    """Rows labelled with a ``split`` column, and the row count of each split."""

    rows: DataFrame
    sizes: dict[str, int]

    def part(self, name: str) -> DataFrame:
        """Return the rows of the named split, without the ``split`` column."""
        return self.rows.filter(F.col("split") == name).drop("split")


def split_by_position(
    df: DataFrame,
    order: Sequence[str],
    bucket: Column,
    fractions: Mapping[str, float],
    remainder: str | None = None,
) -> Split:
    """Divide the ``n`` rows, in ``order``, into consecutive splits of ``int(fraction * n)`` rows.

    Leftover rows go to the split named ``remainder``, or are dropped if it is not set.

    This avoids a global sort. ``bucket`` must be a coarse, non-null integer with bounded
    cardinality that is non-decreasing along ``order``, such as the day. Its histogram locates the
    buckets containing a split boundary; only their rows are ranked, and the rest are labelled
    directly.
    """
    bucketed = df.withColumn("_bucket", bucket.cast("long"))
    histogram = dict(sorted(bucketed.groupBy("_bucket").count().collect()))
    bucket_starts = dict(zip(histogram, accumulate(histogram.values(), initial=0)))
    total = sum(histogram.values())
    splits = [(name, int(fraction * total)) for name, fraction in fractions.items()]
    if remainder:
        splits.append((remainder, total - sum(size for _, size in splits)))
    ends = list(accumulate(size for _, size in splits))
    boundary_buckets = {
        b: start
        for b, start in bucket_starts.items()
        if any(start < end < start + histogram[b] for end in ends)
    }

    def label_rows(rows: DataFrame, conditions: Sequence[Column]) -> DataFrame:
        label = F.coalesce(
            *(
                F.when(condition, name)
                for condition, (name, _) in zip(conditions, splits)
            )
        )
        return rows.filter(conditions[-1]).select(*df.columns, label.alias("split"))

    def bucket_starts_before(end: int) -> Column:
        last_bucket = max(
            (b for b, start in bucket_starts.items() if start < end), default=None
        )
        return F.col("_bucket") <= F.lit(last_bucket)

    is_boundary = F.col("_bucket").isin(list(boundary_buckets))
    rows = label_rows(
        bucketed.filter(~is_boundary), [bucket_starts_before(end) for end in ends]
    )
    if boundary_buckets:
        size = sum(histogram[b] for b in boundary_buckets)
        ranked = OrderedGroups.of(
            bucketed.filter(is_boundary), ["_bucket"], order, size
        )
        position = F.col("_rank") + lookup("_bucket", boundary_buckets)
        boundary_rows = label_rows(
            ranked.with_position("_rank").rows, [position < end for end in ends]
        )
        rows = rows.unionByName(boundary_rows)
    return Split(
        rows,
        {
            name: sum(n for split_name, n in splits if split_name == name)
            for name, _ in splits
        },
    )


def temporal_split(
    df: DataFrame,
    fractions: Mapping[str, float],
    remainder: str | None = None,
    order: Sequence[str] = TIME_ORDER,
) -> Split:
    """Split by time globally rather than per user. ``order`` must start with a timestamp column."""
    return split_by_position(df, order, day_number(order[0]), fractions, remainder)


def validation_split(train: DataFrame) -> Split:
    """Hold out the latest eighth of the training check-ins for validation."""
    return temporal_split(train, {"train": 7 / 8, "validation": 1 / 8})


def three_way_split(df: DataFrame, order: Sequence[str] = TIME_ORDER) -> Split:
    """Split by time into 70% train, 10% validation and 20% test."""
    return temporal_split(
        df, {"train": 0.7, "validation": 0.1, "test": 0.2}, order=order
    )


def split_cold_users(test: DataFrame, known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the test rows into those of users in ``known`` and those of cold-start users."""
    known_users = prepare_for_skew_join(known.select("user_id").distinct())
    return keep_keys(test, known_users, "user_id"), drop_keys(
        test, known_users, "user_id"
    )


def mark_cold_users(labelled: DataFrame) -> DataFrame:
    """Relabel test rows as ``cold`` if their user appears in no other split."""
    known = labelled.filter(F.col("split") != "test")
    warm, cold = split_cold_users(labelled.filter(F.col("split") == "test"), known)
    return known.unionByName(warm).unionByName(cold.withColumn("split", F.lit("cold")))


def split_checkins(checkins: DataFrame) -> DataFrame:
    """Label check-ins ``train``, ``test`` or ``cold`` using an 80/20 temporal split.

    Models train on positive feedback only, so other training rows are dropped, while the test
    period keeps every rating. A test row is cold if its user has no training rows left.
    """
    labelled = temporal_split(checkins, {"train": TRAIN_SHARE, "test": 0.2}).rows
    return mark_cold_users(
        checkpoint(labelled.filter((F.col("split") == "test") | is_positive()))
    )


def temporal_edge_split(edges: DataFrame, train_fraction: float = TRAIN_SHARE) -> Split:
    """Split edges by time into ``train`` and ``test``, which takes all remaining rows."""
    return temporal_split(edges, {"train": train_fraction}, remainder="test")


def start_of_test(split: Split) -> Column:
    """Return the earliest test date as a scalar subquery."""
    return split.part("test").agg(F.min("date")).scalar()


def with_visibility(split: Split) -> DataFrame:
    """Add ``epoch_seconds`` and ``visible_until``, each edge's inclusive point-in-time cutoff.

    A training edge may use data from before its own timestamp; a test edge may only use data from
    before the first test edge.
    """
    cutoff = F.when(F.col("split") == "train", F.col("date")).otherwise(
        start_of_test(split)
    )
    return split.rows.withColumns(
        {
            "epoch_seconds": epoch_seconds("date"),
            "visible_until": epoch_seconds(cutoff) - 1,
        }
    )


def random_split(
    df: DataFrame,
    validation_fraction: float = 0.1,
    test_fraction: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> Split:
    """Return a seeded uniform split with exact sizes. Duplicate rows are assigned independently."""
    random_key = random_bits(seed, "_nth_copy", *df.columns)
    keyed = checkpoint(
        number_duplicates(df, "_nth_copy").select(
            *df.columns, random_key.alias("_draw")
        )
    )
    rows, sizes = split_by_position(
        keyed,
        ["_draw", *df.columns],
        F.shiftright("_draw", 54),
        {"validation": validation_fraction, "test": test_fraction},
        remainder="train",
    )
    return Split(rows.drop("_draw"), sizes)
