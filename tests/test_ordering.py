"""Tests for row numbering, windows over skewed groups and as-of joins against plain Python."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from footfall.functions.vectors import sum_vectors
from footfall.operators.groups import (
    OrderedGroups,
    prepare_for_skew_join,
    as_of_join,
    number_duplicates,
    top_n_per_group,
)
from footfall.operators.ids import first_seen_ids, sorted_ids
from footfall.operators.ordering import number_rows, sort_rows, with_prefix_sum
from footfall.operators.sums import sum_by_key
from footfall.session import COLLECTED_SIZES
from footfall.sources.lines import add_line_numbers, read_lines
from tests.support import LOW_LIMITS_CONF, collect_sorted_rows, settings


@pytest.fixture(autouse=True)
def cramped(spark):
    with settings(spark, LOW_LIMITS_CONF):
        yield


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(1)
    group_keys = ["hot"] * 6 + [None] * 3 + ["a", "b", "c"]
    values = [None, None, None, *range(5)]
    return [
        (rng.choice(group_keys), step, rng.choice(values))
        for step in rng.sample(range(9999), 900)
    ]


@pytest.mark.parametrize("collected", [0, 1000], ids=["summed by Spark", "collected"])
def test_rows_are_numbered_in_order_within_each_label(spark, frame, collected):
    rng = random.Random(2)
    rows = [
        (rng.choice("xxy😀￮"), rng.choice([None, 5, rng.randrange(99)]))
        for _ in range(300)
    ]
    with settings(spark, {COLLECTED_SIZES: collected}):
        numbered = number_rows(
            frame(rows, "label string, value int"), ["value"], within="label"
        )
        empty_result = number_rows(frame([], "value int"), ["value"])
    assert numbered.rows.columns == ["label", "value", "position"]
    assert empty_result.total == empty_result.rows.count() == 0
    assert numbered.counts == Counter(label for label, _ in rows)
    expected = [
        (label, position, value)
        for label in sorted(numbered.counts)
        for position, value in enumerate(
            sorted(
                (v for key, v in rows if key == label),
                key=lambda v: -1 if v is None else v,
            )
        )
    ]
    assert collect_sorted_rows(numbered.rows, "label", "position", "value") == expected


def test_offsets_are_exclusive_prefix_sums(frame):
    rng = random.Random(5)
    rows = [(rng.choice("aab"), key, rng.choice([0, 3, 2**40])) for key in range(200)]
    df = frame(rng.sample(rows, len(rows)), "label string, key int, size long")
    assert collect_sorted_rows(
        with_prefix_sum(df, ["key"], "size", within="label"), "key", "offset"
    ) == [
        (key, sum(row[2] for row in rows[:key] if row[0] == label))
        for label, key, _ in rows
    ]


def test_numbers_lines_across_file_splits_without_collecting_sizes(spark, tmp_path):
    for filename, start in (("a.txt", 1), ("b.txt", 301)):
        (tmp_path / filename).write_text(
            "".join(f"{n}\n" for n in range(start, start + 300))
        )
    with settings(
        spark, {COLLECTED_SIZES: 3, "spark.sql.files.maxPartitionBytes": 200}
    ):
        numbered_df = add_line_numbers(read_lines(spark, tmp_path))
    assert numbered_df.select("file", "block").distinct().count() > 10
    assert collect_sorted_rows(numbered_df, "line_no", "line") == [
        (n, str(n)) for n in range(1, 601)
    ]


def test_high_dimensional_vectors_are_summed_across_batches(spark):
    df = spark.range(500, numPartitions=3).selectExpr(
        "least(id % 50, 3) AS key", "id % 2 = 0 AS even", "array(1D, id) AS vec"
    )
    expected_df = df.groupBy("key", "even").agg(sum_vectors("vec", 2))
    assert collect_sorted_rows(sum_by_key(df, ["key", "even"])) == collect_sorted_rows(
        expected_df
    )


def test_sort_distributes_duplicate_keys_across_partitions(spark):
    skewed_df = spark.range(4000, numPartitions=8).select(
        F.least("id", F.lit(7)).alias("key")
    )
    partition_sizes_df = (
        sort_rows(skewed_df, ["key"]).groupBy(F.spark_partition_id()).count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) <= 1500


def test_ids_are_assigned_in_first_seen_or_key_order(frame):
    keys_df = frame(list(enumerate("cacb")), "time int, key string")
    assert collect_sorted_rows(first_seen_ids(keys_df, "key", ["time"]).rows) == [
        ("a", 1),
        ("b", 2),
        ("c", 0),
    ]
    assert collect_sorted_rows(sorted_ids(keys_df, "key").rows) == [
        ("a", 0),
        ("b", 1),
        ("c", 2),
    ]


def test_slicing_skewed_groups_preserves_positions_and_preceding_values(frame, skewed):
    groups = OrderedGroups.of(
        frame(skewed, "owner string, step int, value int"), ["owner"], ["step"]
    )
    assert (
        groups.sliced.groupBy("owner", "_slice").count().agg(F.max("count")).first()[0]
        < 100
    )

    expected = {}
    counts = Counter()
    values_by_owner = {}
    for owner, step, value in sorted(skewed, key=lambda row: row[1]):
        preceding = values_by_owner.setdefault(owner, [])
        expected[step] = (counts[owner], preceding[:-41:-1])
        counts[owner] += 1
        preceding.extend([] if value is None else [value])
    result_df = groups.with_position().with_preceding("value", 40, "before").rows
    assert {
        row.step: (row.position, row.before) for row in result_df.collect()
    } == expected


def test_skewed_group_of_duplicate_rows_is_sliced(frame):
    rows = [("hot", 5)] * 600 + [("hot", 1), ("hot", 9), ("cool", 5)]
    groups = OrderedGroups.of(
        frame(rows, "owner string, step int"), ["owner"], ["step"]
    )
    assert groups.sliced.select("_slice").distinct().count() > 10
    expected = [
        ("cool", 0, 5),
        *(("hot", n, s) for n, s in enumerate([1, *[5] * 600, 9])),
    ]
    assert (
        collect_sorted_rows(groups.with_position().rows, "owner", "position", "step")
        == expected
    )


def test_as_of_join_returns_strictly_earlier_events(frame):
    rng = random.Random(3)
    events = [(rng.choice("hhhab"), rng.randrange(40), n) for n in range(400)]
    probes = [
        (rng.choice("hhhaz"), rng.choice([20, rng.randrange(42)]), n)
        for n in range(400)
    ]
    joined_df = as_of_join(
        frame(probes, "key string, time int, probe int"),
        frame(events, "key string, time int, event int"),
        key="key",
        time="time",
        tiebreak="event",
        details=["time", "event"],
        count=3,
    )
    expected = {
        probe: sorted(
            [(t, e) for k, t, e in events if k == key and t < time], reverse=True
        )[:3]
        for key, time, probe in probes
    }
    assert {
        row.probe: list(map(tuple, row.latest)) for row in joined_df.collect()
    } == expected


def test_duplicates_are_numbered_consecutively_for_any_group_size(frame):
    group_sizes = {"a": 1, "b": 50, "c": 51, None: 170}
    duplicates_df = frame(
        [(key,) for key, size in group_sizes.items() for _ in range(size)], "key string"
    )
    expected = Counter(
        (key, n) for key, size in group_sizes.items() for n in range(size)
    )
    assert Counter(collect_sorted_rows(number_duplicates(duplicates_df))) == expected


def test_prepared_lookup_allows_aqe_skew_join(spark):
    df = spark.range(60_000, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, id, -1) AS key"
    )
    skew_join_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        joined_df = df.join(prepare_for_skew_join(df.groupBy("key").count()), "key")
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_top_n_per_group_above_window_group_limit_threshold(spark):
    df = spark.range(5000, numPartitions=3).withColumn("owner", F.col("id") % 2)
    top_n_df = top_n_per_group(df, ["owner"], ["id"], 1200)
    assert collect_sorted_rows(top_n_df, "id", "rank") == [
        (n, n // 2 + 1) for n in range(2400)
    ]
