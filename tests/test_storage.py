"""Tests for checkpoints, persisted tables and restartable stages."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from footfall.plans import checkpoints
from footfall.plans.stages import (
    Stage,
    run_concurrently,
    content_fingerprint,
    files_fingerprint,
    materialize,
    run_stages,
)
from footfall.schemas import LONG, STRING, struct
from footfall.sources.files import exists
from footfall.sources.keyed import BucketedTable
from footfall.sources.reports import RunLog
from footfall.sources.tables import append_batch, read_batches, write_table
from tests.support import executed_plans, mark_incomplete, collect_sorted_rows, settings

ROW_SCHEMA = struct(key=LONG, value=STRING)


def test_checkpoints_use_configured_dir_and_cleanup_preserves_other_files(
    spark, tmp_path
):
    (tmp_path / "unrelated").write_text("keep")
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {checkpoints.CHECKPOINT_SETTING: tmp_path}):
            checkpointed_df = checkpoints.checkpoint(spark.range(3, numPartitions=1))
            assert all(str(tmp_path) in file for file in checkpointed_df.inputFiles())
            assert collect_sorted_rows(checkpointed_df) == [(0,), (1,), (2,)]
            checkpoints.clear_scratch(spark)
    assert [path.name for path in tmp_path.iterdir()] == ["unrelated"]


def test_rolling_checkpoint_retains_only_latest(spark):
    rolling_checkpoint = checkpoints.RollingCheckpoint()
    first_df = rolling_checkpoint(spark.range(2, numPartitions=1))
    second_df = rolling_checkpoint(first_df.selectExpr("id + 1 AS id"))
    assert collect_sorted_rows(second_df) == [(1,), (2,)]
    assert not any(exists(spark, file) for file in first_df.inputFiles())


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoints.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("name", ["", ".", "..", "a/../.."])
def test_write_table_rejects_names_that_overwrite_parent_dir(frame, tmp_path, name):
    with pytest.raises(ValueError, match="plain output name"):
        write_table(frame([], ROW_SCHEMA), tmp_path / "a" / "b", name)


def test_materialized_table_is_reused_unless_incomplete(spark, frame, tmp_path):
    def materialize_value(value):
        return collect_sorted_rows(
            materialize(
                spark, tmp_path, "table", lambda: frame([(1, value)], ROW_SCHEMA)
            )
        )

    assert materialize_value("first") == materialize_value("second") == [(1, "first")]
    mark_incomplete(tmp_path / "table")
    assert materialize_value("third") == [(1, "third")]


def test_changed_inputs_or_settings_invalidate_materialized_results(
    spark, frame, tmp_path
):
    def materialize_rows(*rows):
        source_df = frame(rows, ROW_SCHEMA)
        return collect_sorted_rows(
            materialize(
                spark,
                tmp_path,
                "copy",
                lambda: source_df,
                content_fingerprint(source_df),
            )
        )

    assert [materialize_rows((1, value)) for value in "aba"] == [
        [(1, value)] for value in "aba"
    ]

    def run_stage(stage_settings):
        write = partial(write_table, frame([], ROW_SCHEMA), tmp_path, "out")
        stage = Stage("only", [tmp_path / "out"], write, stage_settings)
        return bool(
            run_stages(spark, [stage], files_fingerprint(spark, tmp_path / "copy"))
        )

    assert [run_stage(stage_settings) for stage_settings in (1, 1, 2, 1)] == [
        True,
        False,
        True,
        True,
    ]
    materialize_rows((2, "c"))
    assert run_stage(1)


def test_run_resumes_from_first_incomplete_stage(spark, frame, tmp_path):
    def make_stage(name):
        return Stage(
            name,
            [tmp_path / name],
            lambda: write_table(frame([], ROW_SCHEMA), tmp_path, name),
        )

    stages = [make_stage(name) for name in "abc"]
    assert run_stages(spark, stages) == ["a", "b", "c"]
    assert run_stages(spark, stages) == []
    mark_incomplete(tmp_path / "b")
    assert run_stages(spark, stages) == ["b", "c"]


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, lambda: 1, lambda: 2) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def _drop_nulls(changes, earlier):
    return changes.filter("value IS NOT NULL")


def test_upserts_deletes_and_replays(spark, frame, tmp_path):
    table = BucketedTable(spark, tmp_path, ROW_SCHEMA, ["key"])
    assert table.last_batch() is None and collect_sorted_rows(table.read()) == []
    table.create(frame([(1, "a"), (2, "b"), (3, "c")], ROW_SCHEMA))
    table.create(frame([(9, "ignored")], ROW_SCHEMA))
    table.upsert(frame([(1, None), (4, "d")], ROW_SCHEMA))
    table.upsert(frame([(2, None), (4, "e")], ROW_SCHEMA), _drop_nulls)
    table.upsert(frame([(4, "replayed")], ROW_SCHEMA), batch=2)
    table.upsert(frame([], ROW_SCHEMA))
    assert collect_sorted_rows(table.read()) == [(1, None), (3, "c"), (4, "e")]

    table.upsert(frame([(2, "back")], ROW_SCHEMA))
    assert collect_sorted_rows(table.read()) == [
        (1, None),
        (2, "back"),
        (3, "c"),
        (4, "e"),
    ]
    assert table.last_batch() == 4


def test_upsert_rewrites_only_affected_buckets_and_read_needs_no_join_or_shuffle(
    spark, frame, tmp_path
):
    expected = dict.fromkeys(range(40), "start")
    BucketedTable(spark, tmp_path, ROW_SCHEMA, ["key"], buckets=4).create(
        frame(expected.items(), ROW_SCHEMA)
    )
    table = BucketedTable(spark, tmp_path, ROW_SCHEMA, ["key"], buckets=7)
    snapshot_df = table.read()
    table.upsert(frame([(5, "new")], ROW_SCHEMA))
    with executed_plans(spark) as plans:
        assert collect_sorted_rows(table.read()) == list(
            (expected | {5: "new"}).items()
        )
    assert not any("Join" in plan or "Exchange" in plan for plan in plans)
    bucket_dirs = {Path(file).parent for file in table.read().inputFiles()}
    assert sorted(bucket_dir.parent.name for bucket_dir in bucket_dirs) == [
        "batch=0"
    ] * 3 + ["batch=1"]
    assert collect_sorted_rows(snapshot_df) == list(expected.items())


def test_emptied_bucket_does_not_return_stale_rows(spark, frame, tmp_path):
    table = BucketedTable(spark, tmp_path, ROW_SCHEMA, ["key"])
    table.upsert(frame([(1, "a")], ROW_SCHEMA))
    table.upsert(frame([(1, None)], ROW_SCHEMA), _drop_nulls)
    assert collect_sorted_rows(table.read()) == []


def test_merge_function_receives_existing_rows_for_changed_keys_once(
    spark, frame, tmp_path
):
    def sum_counts(changes, earlier):
        return changes.union(earlier).groupBy("key").sum("n").toDF("key", "n")

    counts_schema = struct(key=LONG, n=LONG)
    table = BucketedTable(spark, tmp_path, counts_schema, ["key"], buckets=1)
    table.create(frame([(key, 1) for key in range(4)], counts_schema))
    for batch_id, n in [(9, 10), (10, 100), (10, 100), (11, 1000)]:
        table.upsert(frame([(0, n)], counts_schema), sum_counts, batch_id)
    assert collect_sorted_rows(table.read()) == [(0, 1111), (1, 1), (2, 1), (3, 1)]


def test_interrupted_upsert_leaves_table_unchanged(spark, frame, tmp_path):
    table = BucketedTable(spark, tmp_path, ROW_SCHEMA, ["key"])
    table.create(frame([(1, "old")], ROW_SCHEMA))
    table.upsert(frame([(1, "half"), (2, "half")], ROW_SCHEMA))
    mark_incomplete(tmp_path / "batch=1")
    assert collect_sorted_rows(table.read()) == [(1, "old")]
    table.upsert(frame([(1, "new")], ROW_SCHEMA))
    assert collect_sorted_rows(table.read()) == [(1, "new")]


def test_batch_is_not_committed_until_empty_buckets_are_created(
    spark, frame, tmp_path, monkeypatch
):
    table = BucketedTable(spark, tmp_path, ROW_SCHEMA, ["key"])
    table.create(frame([(1, "old")], ROW_SCHEMA))
    monkeypatch.setattr("footfall.sources.keyed.make_folder", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        table.upsert(frame([(1, None), (2, "half")], ROW_SCHEMA), _drop_nulls)
    assert table.last_batch() == 0 and collect_sorted_rows(table.read()) == [(1, "old")]


def test_read_fails_when_buckets_are_missing(spark, frame, tmp_path):
    table = BucketedTable(spark, tmp_path, ROW_SCHEMA, ["key"])
    table.create(frame([(key, "start") for key in range(20)], ROW_SCHEMA))
    table.upsert(frame([(1, "new")], ROW_SCHEMA))
    mark_incomplete(tmp_path / "batch=0")
    with pytest.raises(FileNotFoundError, match="some buckets"):
        table.read()


def test_incomplete_append_is_ignored_and_overwritten(spark, frame, tmp_path):
    for value in ("first", "half"):
        append_batch(frame([(1, value)], ROW_SCHEMA), tmp_path)
    mark_incomplete(tmp_path / "batch=1")
    assert collect_sorted_rows(read_batches(spark, tmp_path, ROW_SCHEMA)) == [
        (1, "first")
    ]
    append_batch(frame([(1, "second")], ROW_SCHEMA), tmp_path)
    assert collect_sorted_rows(read_batches(spark, tmp_path, ROW_SCHEMA)) == [
        (1, "first"),
        (1, "second"),
    ]


def test_run_log_appends_without_duplicating_named_entries(spark, frame, tmp_path):
    log = RunLog(spark, tmp_path)
    assert collect_sorted_rows(log.read(ROW_SCHEMA)) == []
    for entry_name in ("named", "named", None, None):
        log.append(frame([(1, entry_name)], ROW_SCHEMA), entry_name)
    assert collect_sorted_rows(log.read()) == [(1, None), (1, None), (1, "named")]
