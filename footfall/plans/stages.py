"""Restartable job stages and concurrent Spark actions."""

import hashlib
import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources.files import exists, is_complete, join_path, require_inputs, touch
from footfall.sources.tables import write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """One step of a job, considered finished when all its output tables are complete.

    ``settings`` holds all settings that the outputs depend on, including those of upstream stages.
    """

    name: str
    outputs: Sequence[str]
    run: Callable[[], object]
    settings: object = None


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], key: object = None
) -> list[str]:
    """Run all stages from the first unfinished one onwards, and return the names of those run.

    Outputs are reused only if they were written with the same stage settings and the same
    ``key``, which should identify the input.
    """
    executed = []
    for stage in stages:
        cache_key = key, stage.settings
        if not executed and all(
            _is_current(spark, path, cache_key) for path in stage.outputs
        ):
            log.info("reusing finished stage %s", stage.name)
            continue
        log.info("running stage %s", stage.name)
        stage.run()
        for path in stage.outputs:
            touch(spark, _key_marker_path(path, cache_key))
        executed.append(stage.name)
    return executed


def materialize(
    spark: SparkSession,
    folder: str,
    name: str,
    build: Callable[[], DataFrame],
    key: object = None,
) -> DataFrame:
    """Return the table ``folder/name``, building it unless it is complete for the same ``key``."""
    path = join_path(folder, name)
    if _is_current(spark, path, key):
        log.info("reusing stored table %s", path)
        return spark.read.parquet(path)
    table = write_table(build(), folder, name)
    touch(spark, _key_marker_path(path, key))
    return table


def content_fingerprint(df: DataFrame) -> tuple:
    """Compute the row count and an order-independent checksum of ``df`` in a single scan."""
    checksum = F.sum(F.xxhash64(*df.columns).cast("decimal(19,0)"))
    return tuple(df.agg(F.count("*"), checksum).first())


def files_fingerprint(spark: SparkSession, folder: str) -> tuple:
    """Fingerprint the paths, sizes and modification times of the files under ``folder``."""
    require_inputs(spark, folder)
    files = spark.read.load(str(folder), "binaryFile", recursiveFileLookup=True)
    return content_fingerprint(files.drop("content"))


def settings_folder(folder: str, *settings: object) -> str:
    """Return a subfolder named by a hash of ``settings``, so only matching runs resume from it."""
    return join_path(folder, f"run-{_digest(settings)}")


def _digest(value: object) -> str:
    return hashlib.sha256(repr(value).encode()).hexdigest()[:12]


def _key_marker_path(path: str, key: object) -> str:
    """Return the marker file path for ``key``, inside the table so that an overwrite removes it."""
    return join_path(path, f"_ORIGIN-{_digest(key)}")


def _is_current(spark: SparkSession, path: str, key: object) -> bool:
    return is_complete(spark, path) and exists(spark, _key_marker_path(path, key))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], object], limit: int = 6
) -> list:
    """Run independent Spark actions concurrently, so stragglers do not leave the cluster idle.

    Returns the results in order, or raises the first error after all actions have finished.
    """
    with ThreadPoolExecutor(max_workers=limit) as pool:
        targets = (inheritable_thread_target(spark)(action) for action in actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
