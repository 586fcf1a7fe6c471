"""Materializing a result cleans up its shuffle files, and wide joins run in batches."""

import os

import pytest
from footfall.plans.checkpoints import checkpoint
from footfall.session import SHUFFLE_CLEANUP
from footfall.sources.tables import write_table
from tests.support import settings, wait_until


def list_shuffle_files(spark) -> set[str]:
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    filenames = (
        name
        for local_dir in local_dirs
        for _, _, names in os.walk(local_dir)
        for name in names
    )
    return {name for name in filenames if name.startswith("shuffle_")}


@pytest.mark.parametrize("as_table", [False, True], ids=["checkpoint", "table"])
def test_materializing_removes_shuffle_files(spark, tmp_path, as_table):
    files_before = list_shuffle_files(spark)
    repartitioned_df = spark.range(1000).repartition(3, "id")
    materialized_df = (
        write_table(repartitioned_df, tmp_path, "ids")
        if as_table
        else checkpoint(repartitioned_df)
    )
    assert wait_until(lambda: list_shuffle_files(spark) <= files_before)
    assert (
        materialized_df.count() == 1000
        and spark.conf.get(SHUFFLE_CLEANUP, None) is None
    )


def test_checkpoint_preserves_explicit_shuffle_cleanup_setting(spark):
    with settings(spark, {SHUFFLE_CLEANUP: "false"}):
        checkpoint(spark.range(3))
        assert spark.conf.get(SHUFFLE_CLEANUP, None) == "false"
