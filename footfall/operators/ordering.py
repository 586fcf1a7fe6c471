"""Global sorting, row numbering and prefix sums without a single-partition shuffle."""

from collections import Counter
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.columns import array_literal, lookup
from footfall.plans.checkpoints import checkpoint
from footfall.session import get_max_collected_sizes, get_shuffle_partitions

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_BITS = 33
# Maximum number of range partitions in a prefix sum, regardless of row count.
_MAX_RANGES = 1024


class Numbered(NamedTuple):
    """Numbered rows, and the row count of each independently numbered group."""

    rows: DataFrame
    counts: Counter

    @property
    def total(self) -> int:
        """The total number of rows."""
        return self.counts.total()


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def sort_rows(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort ascending across partitions.

    A plain sort sends all rows with the same key to one task. Using the source partition id as a
    tiebreaker spreads even heavily duplicated keys, and is deterministic across retries.
    """
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order)
    )


def with_prefix_sum(
    df: DataFrame,
    order: Sequence[str],
    size_col: str,
    output_col: str = "offset",
    within: str | None = None,
) -> DataFrame:
    """Add the exclusive prefix sum of ``size_col`` in ``order``, which must have no ties.

    The sum has two levels: one window runs within each range partition, and another over the
    bounded set of partition totals. ``within`` names a non-null, low-cardinality column; the sum
    restarts for each of its values.
    """
    group_cols = [within] if within else []
    num_ranges = min(get_shuffle_partitions(df.sparkSession), _MAX_RANGES)
    partitioned = df.repartitionByRange(num_ranges, *group_cols, *order)
    checkpointed = checkpoint(partitioned.withColumn("_range", F.spark_partition_id()))

    def prefix_sum(group: Sequence[str], keys: Sequence[str]) -> Column:
        return F.sum(size_col).over(Window.partitionBy(*group).orderBy(*keys)) - F.col(
            size_col
        )

    range_keys = [*group_cols, "_range"]
    totals = checkpointed.groupBy(*range_keys).agg(F.sum(size_col).alias(size_col))
    offsets = totals.select(
        *range_keys, prefix_sum(group_cols, ["_range"]).alias("_base")
    )
    joined = checkpointed.withColumn(output_col, prefix_sum(range_keys, order)).join(
        F.broadcast(offsets), range_keys
    )
    return joined.select(
        *df.columns, (F.col("_base") + F.col(output_col)).alias(output_col)
    )


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    output_col: str = "position",
    within: str | None = None,
) -> Numbered:
    """Add a contiguous, zero-based row number in ascending ``order``.

    After a range sort, each partition numbers its rows locally and offsets them by the sizes of
    the preceding partitions. With few partitions the sizes are collected to the driver; otherwise
    they are summed in Spark and joined back. The sorted rows are checkpointed, so the result is
    cheap to reuse.

    ``within`` names a non-null, low-cardinality string or integer column, such as a split.
    Numbering restarts at 0 for each of its values. For many groups, use ``OrderedGroups``.
    """
    group_cols = [within] if within else []
    ordered = sort_rows(df, [*group_cols, *order])
    indexed = checkpoint(
        ordered.withColumn(output_col, F.monotonically_increasing_id())
    )
    partition = F.shiftright(output_col, _ROW_BITS).cast("int").alias("_partition")
    sizes = indexed.groupBy(partition, F.col(within) if within else F.lit("")).count()
    sizes = sizes.toDF("_partition", "value", "count")
    counts = Counter()

    if get_shuffle_partitions(df.sparkSession) <= get_max_collected_sizes(
        df.sparkSession
    ):
        partition_sizes = Counter()
        for index, value, count in sizes.collect():
            partition_sizes[index] += count
            counts[value] += count
        prior_sizes = (
            partition_sizes[index] for index in range(max(partition_sizes, default=0))
        )
        offset = array_literal([0, *accumulate(prior_sizes)])[partition]
    else:
        sizes = checkpoint(sizes)
        counts.update(dict(sizes.groupBy("value").sum("count").collect()))
        totals = sizes.groupBy("_partition").agg(F.sum("count").alias("count"))
        offsets = checkpoint(
            with_prefix_sum(totals, ["_partition"], "count", "_start").drop("count")
        )
        indexed = indexed.select("*", partition).join(offsets, "_partition")
        offset = F.col("_start")
    position = offset + F.col(output_col).bitwiseAND((1 << _ROW_BITS) - 1)
    if within:
        values = sorted(counts)
        group_offsets = accumulate((counts[value] for value in values), initial=0)
        position -= lookup(within, dict(zip(values, group_offsets)))
    return Numbered(
        indexed.withColumn(output_col, position).drop("_partition", "_start"), counts
    )
