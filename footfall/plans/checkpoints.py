"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from footfall.session import is_local, releasing_shuffles
from footfall.sources.files import join_path, locate

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_RUN_FOLDER = f"footfall-{uuid.uuid4().hex}"
_SETUP_LOCK = threading.Lock()
# Paths of the checkpoints created in the innermost ``temporary_checkpoints`` context.
_TEMPORARY_CHECKPOINTS: ContextVar[list[str]] = ContextVar("temporary_checkpoints")
# By default, Parquet buffers 100 rows before its first size check and reads thousands per batch.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.block.size": 8 << 20,
    "parquet.enable.dictionary": False,
}


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; also makes sure that MLlib can checkpoint.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        active_dir = sc.getCheckpointDir()
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if active_dir is None:
            if not configured_dir and not is_local(sc.master):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="footfall-"))
            active_dir = sc.getCheckpointDir()
    return configured_dir or active_dir


def scratch_folder(spark: SparkSession, prefix: str = "work") -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return join_path(
        shared_folder(spark), _RUN_FOLDER, f"{prefix}-{uuid.uuid4().hex[:16]}"
    )


def clear_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directory, invalidating any DataFrames that read from it."""
    _delete_scratch_path(spark, join_path(shared_folder(spark), _RUN_FOLDER))


def checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared checkpoint directory and read it back.

    Unlike a cached or RDD-checkpointed result, the copy has accurate size statistics and supports
    pruning. Spark therefore broadcasts it only if it really is small. A large copy is joined
    through a plain shuffle, which lets adaptive query execution split skewed keys.
    """
    return _write_and_reload(df, _checkpoint_folder(df.sparkSession))


def checkpoint_large_rows(df: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but tuned for rows that each hold many serialized vectors."""
    return _write_and_reload(
        df, _checkpoint_folder(df.sparkSession), **_LARGE_ROW_WRITE_OPTIONS
    )


@contextmanager
def temporary_checkpoints(spark: SparkSession) -> Iterator[None]:
    """Delete the checkpoints created in this context on exit.

    Results needed afterwards must be collected or written to a table inside the context. A
    ``RollingCheckpoint`` is scoped to the context it was created in, wherever it is called.
    """
    token = _TEMPORARY_CHECKPOINTS.set(paths := [])
    try:
        yield
    finally:
        _TEMPORARY_CHECKPOINTS.reset(token)
        for path in paths:
            _delete_scratch_path(spark, path)


class RollingCheckpoint:
    """Checkpoints a loop's state, retaining only the latest checkpoint to bound disk use."""

    def __init__(self, large_rows: bool = False):
        self._options = _LARGE_ROW_WRITE_OPTIONS if large_rows else {}
        self._path: str | None = None
        self._temporary = _TEMPORARY_CHECKPOINTS.get([])

    def __call__(self, state: DataFrame) -> DataFrame:
        """Checkpoint ``state``, invalidating the DataFrame returned by the previous call."""
        path = scratch_folder(state.sparkSession, "state")
        self._temporary.append(path)
        checkpointed = _write_and_reload(state, path, **self._options)
        if self._path:
            _delete_scratch_path(state.sparkSession, self._path)
        self._path = path
        return checkpointed


@contextmanager
def cached_states() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that eagerly caches a loop's state, and unpersist all states on exit.

    The context should span the few iterations between two checkpoints. All states stay cached
    until exit, so a lost partition is recomputed from the previous iteration, not from the first.
    """
    cached_dfs = []

    def cache_state(state: DataFrame) -> DataFrame:
        cached_dfs.append(state.persist(StorageLevel.MEMORY_AND_DISK))
        state.write.save(format="noop", mode="overwrite")
        return state

    try:
        yield cache_state
    finally:
        for state in reversed(cached_dfs):
            state.unpersist(blocking=True)


def _checkpoint_folder(spark: SparkSession) -> str:
    path = scratch_folder(spark, "checkpoint")
    _TEMPORARY_CHECKPOINTS.get([]).append(path)
    return path


def _write_and_reload(df: DataFrame, path: str, **options) -> DataFrame:
    with releasing_shuffles(df.sparkSession):
        df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _delete_scratch_path(spark: SparkSession, scratch_path: str) -> None:
    file_system, hadoop_path = locate(spark, scratch_path)
    file_system.delete(hadoop_path, True)
