"""A salted join spreads hot keys across partitions and returns the same rows as a regular join."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from footfall.operators.groups import salted_join
from tests.support import LOW_LIMITS_CONF, collect_sorted_rows, settings


@pytest.mark.parametrize("how", ["inner", "left"])
def test_distributes_duplicate_hot_key_rows_across_partitions(spark, frame, how):
    key_expr = "CASE WHEN id % 10 = 0 THEN id WHEN id % 10 < 8 THEN 1 END AS key"
    left_df = spark.range(1000, numPartitions=8).selectExpr(key_expr)
    right_df = frame(zip([1, 1, 20, None, 7], "abcde"), "key long, name string")
    with settings(spark, {**LOW_LIMITS_CONF, "spark.sql.shuffle.partitions": 16}):
        joined_df = salted_join(
            left_df, right_df, "key", left_df.groupBy("key").count(), how
        )
        actual = collect_sorted_rows(
            joined_df.withColumn("task", F.spark_partition_id())
        )
    assert [row[:2] for row in actual] == collect_sorted_rows(
        left_df.join(right_df, "key", how)
    )
    rows_per_partition = Counter(
        partition_id for key, _, partition_id in actual if key == 1
    )
    assert max(rows_per_partition.values()) <= rows_per_partition.total() / 2


def test_empty_inputs_return_no_rows(frame):
    empty_df = frame([], "key long")
    assert (
        collect_sorted_rows(
            salted_join(empty_df, empty_df, "key", empty_df.groupBy("key").count())
        )
        == []
    )
