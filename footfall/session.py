"""Spark session defaults and the library's task sizing settings."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle before the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column takes longer than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Training jobs rerun the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Use RocksDB because streaming state can far exceed the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}

# In local mode tasks are small and setup overhead dominates: large memory pages, one file per
# shuffle partition, one class loader per session and unused plan descriptions.
LOCAL_DEFAULTS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
        " -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.buffer.pageSize": "2m",
    "spark.shuffle.sort.bypassMergeThreshold": "1",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}

TASK_ROWS = "spark.footfall.taskRows"
BLOCK_VALUES = "spark.footfall.blockValues"
COLLECTED_SIZES = "spark.footfall.collectedSizes"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Number of active ``releasing_shuffles`` contexts per session, across all threads.
_SHUFFLE_CLEANUP_REF_COUNTS = Counter()
_SHUFFLE_CLEANUP_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("footfall").config(map=SESSION_DEFAULTS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_DEFAULTS if is_local(master) else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as each write in this context completes.

    Otherwise the files remain until their plan is garbage collected, and accumulate on disk
    during long jobs. If the session already sets this option explicitly, its value is preserved.
    """
    with _SHUFFLE_CLEANUP_LOCK:
        if (
            is_managed := spark in _SHUFFLE_CLEANUP_REF_COUNTS
            or spark.conf.get(SHUFFLE_CLEANUP, None) is None
        ):
            spark.conf.set(SHUFFLE_CLEANUP, True)
            _SHUFFLE_CLEANUP_REF_COUNTS[spark] += 1
    try:
        yield
    finally:
        if is_managed:
            with _SHUFFLE_CLEANUP_LOCK:
                _SHUFFLE_CLEANUP_REF_COUNTS[spark] -= 1
                if not _SHUFFLE_CLEANUP_REF_COUNTS[spark]:
                    del _SHUFFLE_CLEANUP_REF_COUNTS[spark]
                    spark.conf.unset(SHUFFLE_CLEANUP)


def is_local(master: str) -> bool:
    """Return whether ``master`` runs Spark in single-process local mode."""
    return master.split("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum rows per group for a single task. Larger groups must be split."""
    return int(spark.conf.get(TASK_ROWS, "250000"))


def get_max_block_values(spark: SparkSession) -> int:
    """Return the maximum number of values in a vector block held in one task's memory."""
    return int(spark.conf.get(BLOCK_VALUES, "2000000"))


def get_max_collected_sizes(spark: SparkSession) -> int:
    """How many sizes of partitions or file blocks may be collected, rather than summed by Spark."""
    return int(spark.conf.get(COLLECTED_SIZES, "1000"))
