"""Keyed Parquet tables that support upserts with a single shuffle of the affected buckets."""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.session import get_shuffle_partitions
from footfall.sources.files import (
    SUCCESS_MARKER,
    join_path,
    make_folder,
    list_partitions,
    touch,
)
from footfall.sources.tables import (
    batch_name,
    list_committed_batches,
    read_parquet_dirs,
)

# Takes a batch of changes and the existing rows for their keys, and returns the merged rows.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

_BUCKET_COLUMN_PREFIX = "bucket_of_"
_PARTITION_COLUMNS = ["_bucket", "_lane"]


def take_changes(changes: DataFrame, earlier: DataFrame) -> DataFrame:
    """Replace existing rows with the incoming ones. This is the default merge function."""
    return changes


@dataclass(frozen=True)
class BucketedTable:
    """A plain Parquet table partitioned by a hash of ``keys``, which must not be null.

    An upsert reads and rewrites only the buckets containing its keys, using paths such as
    ``batch=7/bucket_of_200=13``. The table consists of the latest committed directory of each
    bucket, so reads are plain scans and writes are atomic. Nothing is deleted: older bucket
    directories can be expired once no reader needs them. Concurrent writers are not supported.

    The first write fixes the number of ``buckets``, which defaults to the shuffle partition count.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    buckets: int | None = None

    def last_batch(self) -> int | None:
        """Return the last committed batch number: 0 for the initial load, None if there is none."""
        return max(list_committed_batches(self.spark, self.path), default=None)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return read_parquet_dirs(self.spark, self._folders().values(), self.schema)

    def create(self, df: DataFrame, one_per_key: bool = False) -> None:
        """Create the table if it is missing. ``one_per_key`` keeps an arbitrary row per key."""
        if self.last_batch() is None:
            num_buckets = self._first_buckets()
            bucketed = self._deal(df.select(*self.schema.names), num_buckets)
            if one_per_key:
                bucketed = bucketed.dropDuplicates([*_PARTITION_COLUMNS, *self.keys])
            self._write(bucketed, 0, num_buckets, range(num_buckets))

    def upsert(
        self,
        changes: DataFrame,
        merge_fn: MergeFunction = take_changes,
        batch: int | None = None,
    ) -> None:
        """Replace the rows for the keys in ``changes`` with the output of ``merge_fn``.

        Keys with no output rows are deleted. A ``batch`` number at or below the last committed one
        is treated as a replay and skipped.
        """
        next_batch = (self.last_batch() or 0) + 1
        if batch is not None and batch < next_batch:
            return
        bucket_dirs = self._folders()
        keys = list(self.keys)
        num_buckets = len(bucket_dirs) or self._first_buckets()
        changes.persist()
        try:
            affected = changes.agg(F.collect_set(self._bucket(num_buckets))).first()[0]
            paths = [
                bucket_dirs[bucket] for bucket in affected if bucket in bucket_dirs
            ]
            existing = read_parquet_dirs(self.spark, paths, self.schema)
            updates = merge_fn(changes, existing.join(changes, keys, "left_semi"))
            changed_keys = changes.select(*keys).filter(
                reduce(and_, map(F.isnotnull, keys))
            )
            merged = self._replace(existing, changed_keys, updates, num_buckets)
            self._write(
                merged,
                batch or next_batch,
                num_buckets,
                affected if bucket_dirs else range(num_buckets),
            )
        finally:
            changes.unpersist()

    def _replace(
        self,
        existing: DataFrame,
        changed_keys: DataFrame,
        updates: DataFrame,
        num_buckets: int,
    ) -> DataFrame:
        """Return ``updates`` plus the ``existing`` rows not in ``changed_keys``, bucketed."""
        combined = (
            existing.withColumn("_is_new", F.lit(False))
            .unionByName(
                updates.select(*self.schema.names, F.lit(True).alias("_is_new"))
            )
            .unionByName(changed_keys, allowMissingColumns=True)
        )
        is_replaced = F.max(F.isnull("_is_new")).over(
            Window.partitionBy(*_PARTITION_COLUMNS, *self.keys)
        )
        flagged = self._deal(combined, num_buckets).withColumn(
            "_is_ousted", is_replaced
        )
        return flagged.filter("_is_new OR NOT _is_ousted")

    def _deal(self, df: DataFrame, num_buckets: int) -> DataFrame:
        """Repartition once for both the per-key operations and the per-bucket write.

        Buckets are split into subpartitions when there are more shuffle partitions than buckets.
        """
        num_subpartitions = math.ceil(get_shuffle_partitions(self.spark) / num_buckets)
        partition_exprs = self._bucket(num_buckets), F.pmod(
            F.hash(*self.keys), F.lit(num_subpartitions)
        )
        return df.withColumns(
            dict(zip(_PARTITION_COLUMNS, partition_exprs))
        ).repartition(*_PARTITION_COLUMNS)

    def _first_buckets(self) -> int:
        return self.buckets or get_shuffle_partitions(self.spark)

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(num_buckets))

    def _write(
        self, df: DataFrame, batch: int, num_buckets: int, bucket_ids: Iterable[int]
    ) -> None:
        """Write a batch, committing it only after empty buckets also have a directory."""
        batch_dir = join_path(self.path, batch_name(batch))
        bucket_col = f"{_BUCKET_COLUMN_PREFIX}{num_buckets}"
        (
            df.select(*self.schema.names, F.col("_bucket").alias(bucket_col))
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
            .parquet(batch_dir, mode="overwrite", partitionBy=bucket_col)
        )
        for bucket in bucket_ids:
            make_folder(self.spark, join_path(batch_dir, f"{bucket_col}={bucket}"))
        touch(self.spark, join_path(batch_dir, SUCCESS_MARKER))

    def _folders(self) -> dict[int, str]:
        """Return the latest committed directory for each bucket."""
        bucket_dirs = {}
        for batch in reversed(list_committed_batches(self.spark, self.path)):
            batch_dir = join_path(self.path, batch_name(batch))
            for name in list_partitions(self.spark, batch_dir):
                num_buckets, bucket = map(
                    int, name.removeprefix(_BUCKET_COLUMN_PREFIX).split("=")
                )
                bucket_dirs.setdefault(bucket, join_path(batch_dir, name))
                if len(bucket_dirs) == num_buckets:
                    return bucket_dirs
        if bucket_dirs:
            raise FileNotFoundError(f"missing input: some buckets of {self.path}")
        return bucket_dirs
