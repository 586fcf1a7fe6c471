"""Skew-tolerant windows, rankings and joins, for data where one key may hold many of the rows."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from footfall.functions.columns import ColumnOrName, array_literal, lookup
from footfall.plans.checkpoints import checkpoint
from footfall.session import get_shuffle_partitions, get_max_task_rows

_SAMPLES_PER_SLICE = 20
_SLICES_PER_PARTITION = 4


class _HotGroups(NamedTuple):
    """Rows of the hot groups, plus the group key and id of each slice after a group's first."""

    rows: DataFrame
    slices: DataFrame


@dataclass(frozen=True)
class OrderedGroups:
    """Window functions over groups that may be too large for one task.

    Hot groups are detected by sampling and split into slices of consecutive rows. Windows run per
    slice, and state from earlier slices (row counts, trailing values) is carried over through a
    summary with one row per slice. There are only a few slices per shuffle partition, so the
    summary stays bounded regardless of data size. Without hot groups this is a plain window.

    Start with ``OrderedGroups.of``, chain ``with_*`` calls and finish with ``rows``.
    """

    sliced: DataFrame
    group: tuple[str, ...]
    order: tuple[str, ...]
    hot: _HotGroups | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
    ) -> "OrderedGroups":
        """Split the hot groups of ``df``. ``row_count`` is approximate, and computed if omitted.

        Inputs above ``get_max_task_rows`` rows are scanned repeatedly and should be cheap to read.
        """
        group, order = tuple(group), tuple(order)
        row_count = df.count() if row_count is None else row_count
        boundaries = _sample_slice_boundaries(df, group, order, row_count)
        if not boundaries:
            return cls(df.withColumn("_slice", F.lit(0)), group, order)
        if len(set(boundaries)) < len(boundaries):
            # Duplicate sort keys span more than one slice. Break ties with a checkpointed row id.
            with_row_id = checkpoint(
                df.withColumn("_copy", F.monotonically_increasing_id())
            )
            return cls.of(with_row_id, group, (*order, "_copy"), row_count)
        sliced, hot_groups = _assign_slices(df, group, order, boundaries)
        return cls(sliced, group, order, hot_groups)

    @property
    def rows(self) -> DataFrame:
        """The input with the columns added so far."""
        return self.sliced.drop("_slice", "_copy")

    def with_position(self, output_col: str = "position") -> "OrderedGroups":
        """Add a zero-based row number within each group."""
        slice_position = F.row_number().over(self._window()).cast("long") - 1
        numbered = self.sliced.withColumn(output_col, slice_position)
        if self.hot is None:
            return replace(self, sliced=numbered)
        running_total = F.sum("count").over(
            Window.partitionBy(*self.group).orderBy("_slice")
        )
        slice_sizes = self.hot.rows.groupBy(*self.group, "_slice").count()
        offsets = slice_sizes.select(
            "_slice", (running_total - F.col("count")).alias("_earlier")
        )
        position = F.col(output_col) + F.coalesce("_earlier", F.lit(0))
        return self._continued(numbered, offsets, output_col, position)

    def with_preceding(
        self, column: str, count: int, output_col: str
    ) -> "OrderedGroups":
        """Add an array of the previous ``count`` non-null values of ``column``, nearest first."""
        lagged = self.sliced.withColumn(
            output_col, _lagged_values(column, count, self._window())
        )
        if self.hot is None:
            return replace(self, sliced=lagged)
        keys = [*self.group, "_slice"]
        non_null = self.hot.rows.filter(F.col(column).isNotNull())
        tails = top_n_per_group(
            non_null, keys, [F.desc(key) for key in self.order], count, "_from_end"
        )
        start_markers = self.hot.slices.withColumn("_from_end", F.lit(count + 1))
        group_window = Window.partitionBy(*self.group).orderBy(
            "_slice", F.desc("_from_end")
        )
        carryover = (
            tails.select(*keys, "_from_end", column)
            .unionByName(start_markers, allowMissingColumns=True)
            .withColumn("_earlier", _lagged_values(column, count, group_window))
            .filter(F.col("_from_end") > count)
            .select("_slice", "_earlier")
        )
        merged = F.coalesce(
            F.slice(F.concat(output_col, "_earlier"), 1, count), F.col(output_col)
        )
        return self._continued(lagged, carryover, output_col, merged)

    def lists(self, *columns: str) -> DataFrame:
        """Collect each group into ``entries``, sorted structs of the sort keys and ``columns``.

        Hot groups are collected and sorted per slice, then the sorted slices are concatenated.
        """
        fields = [name for name in (*self.order, *columns) if name != "_copy"]
        keys = [*self.group, "_slice"] if self.hot else self.group
        slice_lists = self.sliced.groupBy(*keys).agg(
            ordered_list(*fields).alias("entries")
        )
        if self.hot is None:
            return slice_lists
        concatenated = F.flatten(ordered_list("_slice", "entries")["entries"])
        return slice_lists.groupBy(*self.group).agg(concatenated.alias("entries"))

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.group, "_slice").orderBy(*self.order)

    def _continued(
        self, df: DataFrame, carryover: DataFrame, output_col: str, value: Column
    ) -> "OrderedGroups":
        """Adjust a per-slice result using the state carried over from earlier slices."""
        broadcast_carryover = F.broadcast(carryover.filter(F.col("_slice") > 0))
        joined = df.join(broadcast_carryover, "_slice", "left").withColumn(
            output_col, value
        )
        return replace(self, sliced=joined.drop("_earlier"))


def _lagged_values(column: str, count: int, window: WindowSpec) -> Column:
    offsets = range(1, count + 1)
    lags = [
        F.expr(f"lag(`{column}`, {offset}) IGNORE NULLS").over(window)
        for offset in offsets
    ]
    return F.array_compact(F.array(*lags))


def _sort_key(group: Sequence[str], order: Sequence[str]) -> Column:
    return F.struct(F.struct(*group).alias("group"), F.struct(*order).alias("order"))


def _sample_slice_boundaries(
    df: DataFrame, group: Sequence[str], order: Sequence[str], row_count: int
) -> list[Row]:
    """Sample slice boundaries for hot groups, each a JSON sort ``key`` and its ``group_hash``.

    The boundaries only affect load balancing across tasks, never the result.
    """
    spark = df.sparkSession
    limit = get_max_task_rows(spark)
    if row_count <= limit:
        return []
    slice_rows = max(
        row_count / (_SLICES_PER_PARTITION * get_shuffle_partitions(spark)), limit / 16
    )
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    key = F.to_json(_sort_key(group, order))
    return (
        df.select(*group, *order)
        .sample(min(1.0, _SAMPLES_PER_SLICE / slice_rows), seed=0)
        .withColumn("_nth", row_number)
        .filter(F.col("_nth") % _SAMPLES_PER_SLICE == 0)
        .select(key.alias("key"), F.xxhash64(*group).alias("group_hash"))
        .collect()
    )


def _assign_slices(
    df: DataFrame, group: Sequence[str], order: Sequence[str], boundaries: Sequence[Row]
) -> tuple[DataFrame, _HotGroups]:
    """Add ``_slice``: the 1-based index of the last boundary reached in the row's group, or 0.

    Rows of hot groups find their boundary by binary search, unrolled into one projection per
    step so that it runs as generated code. All other rows skip the search.
    """
    key = _sort_key(group, order)
    bounds_json = F.lit(f"[{','.join(row.key for row in boundaries)}]")
    bounds = F.sort_array(
        F.from_json(bounds_json, ArrayType(df.select(key).schema[0].dataType))
    )
    is_hot = F.xxhash64(*group).isin(sorted({row.group_hash for row in boundaries}))

    index = F.col("_passed")
    search_df = df.withColumns(
        {"_key": F.when(is_hot, key), "_passed": F.when(is_hot, 0)}
    )
    for bit in reversed(range(len(boundaries).bit_length())):
        next_index = index + (1 << bit)
        is_reached = F.get(bounds, next_index - 1) <= F.col("_key")
        search_df = search_df.withColumn(
            "_passed", F.when(is_reached, next_index).otherwise(index)
        )
    slice_id = F.when(
        F.get(bounds, index - 1)["group"] == F.col("_key.group"), index
    ).otherwise(0)
    # The explode stops the optimiser from inlining the whole search into downstream filters.
    sliced = search_df.select(*df.columns, F.explode(F.array(slice_id)).alias("_slice"))
    slices = (
        df.sparkSession.range(1, numPartitions=1)
        .select(F.posexplode(bounds))
        .selectExpr("col.group.*", "pos + 1 AS _slice")
    )
    return sliced, _HotGroups(sliced.filter(is_hot), slices)


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked from 1.

    Spark pushes limits of up to 1,000 below the shuffle, so each task emits at most ``n`` rows
    of a hot group. For larger limits, ranking within each input partition has the same effect.
    """

    def rank_and_limit(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return rows.withColumn(rank_col, rank).filter(F.col(rank_col) <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = df.withColumn("_origin", F.spark_partition_id())
        df = rank_and_limit(with_partition_id, [*group, "_origin"]).drop(
            "_origin", rank_col
        )
    return rank_and_limit(df, group)


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    time: str,
    tiebreak: str,
    details: Sequence[str],
    count: int,
    row_count: int | None = None,
) -> DataFrame:
    """Add ``latest``, the last ``count`` events with the probe's key strictly before its time.

    Events are structs of their ``details`` columns, ordered newest first with ties broken by
    descending ``tiebreak``. Probes and events are unioned into one timeline per key, so the cost
    scales with the sum of their row counts rather than the product, as it would in a range join.
    """
    timeline = probes.unionByName(
        events.select(
            key, time, F.col(tiebreak).alias("_tie"), F.struct(*details).alias("_event")
        ),
        allowMissingColumns=True,
    ).withColumn("_is_event", F.col("_event").isNotNull())
    ordered = OrderedGroups.of(timeline, [key], [time, "_is_event", "_tie"], row_count)
    with_latest = ordered.with_preceding("_event", count, "latest").rows
    return with_latest.filter(~F.col("_is_event")).select(*probes.columns, "latest")


def explode_values(df: DataFrame, output_col: str, values: Iterable[int]) -> DataFrame:
    """Replicate each row for each of a few integer ``values``, stored in ``output_col``."""
    return df.withColumn(
        output_col, F.explode(array_literal(list(values)).cast("array<int>"))
    )


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, indexed from 0. Large counts are split across tasks."""
    spark = df.sparkSession
    chunk_size = get_max_task_rows(spark)
    last_index = F.col(count_col).cast("long") - 1

    def explode_chunk(rows: DataFrame, first_index: Column) -> DataFrame:
        indices = F.sequence(
            first_index, F.least(first_index + (chunk_size - 1), last_index)
        )
        return rows.select(*df.columns, F.explode(indices).alias(index_col))

    multi_chunk = (
        df.filter(last_index >= chunk_size)
        .withColumn(
            "_first", F.explode(F.sequence(F.lit(0), last_index, F.lit(chunk_size)))
        )
        .repartition(spark.sparkContext.defaultParallelism, "_first", count_col)
    )
    single_chunk = explode_chunk(
        df.filter(last_index.between(0, chunk_size - 1)), F.lit(0)
    )
    return single_chunk.unionByName(explode_chunk(multi_chunk, F.col("_first")))


def number_duplicates(df: DataFrame, index_col: str = "copy") -> DataFrame:
    """Number the duplicates of each distinct row from 0, giving every row a stable identity."""
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return repeat_rows(row_counts, "_copies", index_col).drop("_copies")


def ordered_list(*columns: ColumnOrName) -> Column:
    """Aggregate a group's rows into an array of structs, sorted by ``columns`` from left to right.

    The whole array must fit in one row, so use this only when the group size is bounded or the
    array itself is the required output.
    """
    return F.sort_array(F.collect_list(F.struct(*columns)))


def salted_join(
    left: DataFrame, right: DataFrame, key: str, counts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Run an inner or left join, salting the hot keys of ``left`` to reduce skew.

    ``counts`` holds the ``count`` of ``left`` rows per key and is read twice. A hot key must exceed
    one shuffle partition's share of the rows, so fewer keys than partitions are collected. Only
    ``right`` rows with hot keys are replicated per salt. The salt comes from the input partition
    id, which spreads even duplicate rows and is stable across retries if ``left`` is materialised.
    """
    spark, count = left.sparkSession, F.col("count")
    total = counts.agg(F.sum(count)).first()[0] or 0
    limit = max(total / get_shuffle_partitions(spark), get_max_task_rows(spark))
    hot_keys = (
        counts.filter(count > limit)
        .select(F.xxhash64(key), F.ceil(count / limit))
        .collect()
    )
    if not hot_keys:
        return left.join(right, key, how)
    num_salts = F.coalesce(lookup(F.xxhash64(key), dict(hot_keys)), F.lit(1)).cast(
        "int"
    )
    salted = left.withColumn("_lane", F.spark_partition_id() % num_salts)
    replicated = right.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [key, "_lane"], how).drop("_lane")


def prepare_for_skew_join(aggregate: DataFrame) -> DataFrame:
    """Repartition an aggregate, keyed by its first column, to allow AQE skew join optimisation.

    AQE only splits a hot key if both sides read directly from the join's own shuffle. An aggregate
    is already partitioned by the key, which would prevent that. It is therefore repartitioned by
    a different hash, which unlike round-robin partitioning is deterministic across retries.
    """
    return aggregate.repartition(F.xxhash64(aggregate.columns[0]))
