"""Tests that temporary checkpoints are deleted when their scope exits."""

from pathlib import Path
from urllib.parse import urlparse
from footfall.plans import checkpoints
from footfall.plans.stages import run_concurrently


def is_stored(df) -> bool:
    return any(Path(urlparse(uri).path).exists() for uri in df.inputFiles())


def test_scope_deletes_only_its_own_checkpoints_across_threads(spark):
    df = spark.range(3, numPartitions=1)
    rolling_checkpoint = checkpoints.RollingCheckpoint()
    existing_df = checkpoints.checkpoint(df)
    with checkpoints.temporary_checkpoints(spark):
        scoped_dfs = run_concurrently(spark, lambda: checkpoints.checkpoint(df))
        scoped_dfs.append(checkpoints.RollingCheckpoint()(df))
        outer_scope_df = rolling_checkpoint(df)
        assert all(map(is_stored, scoped_dfs))
    assert not any(map(is_stored, scoped_dfs))
    assert existing_df.count() == outer_scope_df.count() == 3
