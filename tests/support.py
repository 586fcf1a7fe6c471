"""Shared test helpers for building small tables, overriding Spark config and comparing results."""

import os
import time
import uuid
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import takewhile
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from footfall.schemas import TABLES
from footfall.session import BLOCK_VALUES, TASK_ROWS

START = datetime(2020, 1, 1)

# Low thresholds that force small test tables through the large-table code paths.
LOW_LIMITS_CONF = {
    TASK_ROWS: 50,
    BLOCK_VALUES: 320,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
    "spark.sql.shuffle.partitions": 5,
}


def data_dir(name: str) -> str:
    """Return the path of the named dataset under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def timestamp_at(hours: float = 0, days: float = 0) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(hours=hours, days=days)


def arrow_table(rows, schema) -> pa.Table:
    """Build an Arrow table from tuples or dicts using a Spark schema. Dicts may omit columns."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_dataset(output_dir: Path, **tables) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_part_file_lines(directory) -> list[str]:
    """Read the lines of a directory's part files in filename order."""
    parts = sorted(Path(directory).glob("part-*"))
    return [
        line for part in parts for line in part.read_bytes().decode().split("\n")[:-1]
    ]


def mark_incomplete(table_dir: Path) -> None:
    """Delete a test table's ``_SUCCESS`` marker to simulate an interrupted write."""
    (table_dir / "_SUCCESS").unlink()


def wait_until(condition, timeout_seconds: float = 10) -> bool:
    """Poll ``condition()`` and return whether it became true in time. Use for async Spark work."""
    deadline = time.monotonic() + timeout_seconds
    while not condition() and time.monotonic() < deadline:
        time.sleep(0.05)
    return condition()


@contextmanager
def settings(spark, values: dict):
    """Override Spark session config for the duration of a ``with`` block."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def executed_plans(spark):
    """Yield a list that is filled on exit with the physical plans executed in the ``with`` block.

    Includes plans for checkpoints and writes, which do not appear in a result's own plan.
    """
    store = spark._jsparkSession.sharedState().statusStore()
    bus = spark._jsc.sc().listenerBus()

    def iter_latest_executions():
        bus.waitUntilEmpty()
        executions = store.executionsList()
        return (executions.apply(index) for index in reversed(range(executions.size())))

    last_id = next(
        (execution.executionId() for execution in iter_latest_executions()), -1
    )
    plans = []
    yield plans
    for execution in takewhile(
        lambda e: e.executionId() > last_id, iter_latest_executions()
    ):
        plans.append(execution.physicalPlanDescription())


def measure_io_bytes(spark, action) -> int:
    """Run ``action`` and return its total shuffle write, disk spill and output bytes."""
    context, tag = spark._jsc.sc(), uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    jobs = (tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag))
    stages = map(
        context.statusStore().lastStageAttempt, {n for j in jobs for n in j.stageIds()}
    )
    return sum(
        s.shuffleWriteBytes() + s.diskBytesSpilled() + s.outputBytes() for s in stages
    )


def sql_connection() -> duckdb.DuckDBPyConnection:
    """Open a single-threaded DuckDB connection, as its parallel hash joins fail intermittently."""
    connection = duckdb.connect()
    connection.execute("SET threads = 1")
    return connection


def run_sql(dataset_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL against a dataset's tables and any additional named Arrow tables."""
    with sql_connection() as connection:
        for name in TABLES:
            connection.read_parquet(
                os.path.join(dataset_dir, f"{name}.parquet")
            ).create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def scalar_sql(dataset_dir: str, sql: str, **extra_tables: pa.Table):
    """Run a one-row, one-column query and return its value."""
    return run_sql(dataset_dir, sql, **extra_tables)[0][0].as_py()


def read_rows(dataset_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(os.path.join(dataset_dir, f"{table_name}.parquet")).to_pylist()


def write_reversed_dataset(source_dir: str, output_dir: Path) -> str:
    """Copy a dataset with every table's rows in reverse order."""
    return write_dataset(
        output_dir, **{name: read_rows(source_dir, name)[::-1] for name in TABLES}
    )


def collect_ranked_items(rankings, item_col: str = "item_id") -> dict:
    """Validate the rankings and return each user's items in rank order."""
    entries_by_user = {}
    for user, *entry in collect_sorted_rows(
        rankings, "user_id", "rank", item_col, "score"
    ):
        entries_by_user.setdefault(user, []).append(entry)
    for entries in entries_by_user.values():
        ranks, items, scores = zip(*entries)
        assert ranks == tuple(range(1, len(entries) + 1))
        assert len(set(items)) == len(items)
        assert np.isfinite(scores).all() and (np.diff(scores) <= 0).all()
    return {
        user: [entry[1] for entry in entries]
        for user, entries in entries_by_user.items()
    }


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    assert actual.column_names == expected.column_names
    for actual_col, expected_col in zip(actual.schema, expected.schema):
        if pa.types.is_primitive(actual_col.type):
            assert actual_col.type == expected_col.type, actual_col.name
    assert len(actual) == len(expected)
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    scalar_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in scalar_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            assert [pair for pair in pairs if pair[0] != pair[1]][:3] == [], name
