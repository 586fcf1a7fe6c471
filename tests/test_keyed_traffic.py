"""Each write to a bucketed table requires a single shuffle."""

from footfall.schemas import LONG, STRING, struct
from footfall.sources.keyed import BucketedTable
from tests.support import LOW_LIMITS_CONF, executed_plans, collect_sorted_rows, settings

ROW_SCHEMA = struct(key=LONG, text=STRING)
NO_AQE_CONF = LOW_LIMITS_CONF | {"spark.sql.adaptive.enabled": "false"}


def test_create_and_upsert_each_shuffle_once(spark, frame, tmp_path):
    table = BucketedTable(spark, tmp_path, ROW_SCHEMA, ["key"], buckets=2)
    with settings(spark, NO_AQE_CONF), executed_plans(spark) as plans:
        table.create(
            frame([(None, "a"), (1, "b"), (2, "c"), (2, "c")], ROW_SCHEMA),
            one_per_key=True,
        )
        table.upsert(frame([(None, "d"), (1, "e"), (1, "f"), (3, None)], ROW_SCHEMA))
    write_plans = [plan for plan in plans if "InsertIntoHadoopFsRelation" in plan]
    assert [plan.count("Exchange ") for plan in write_plans] == [1, 1]
    expected = [(None, "a"), (None, "d"), (1, "e"), (1, "f"), (2, "c"), (3, None)]
    assert collect_sorted_rows(table.read()) == expected
