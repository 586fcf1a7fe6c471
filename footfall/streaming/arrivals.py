"""Streaming sources that watch a directory for new Parquet files."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.sources.files import join_path
from footfall.sources.tables import write_table


def read_file_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream existing and new Parquet files found recursively under ``folder``."""
    reader = spark.readStream.schema(schema)
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).parquet(str(folder))


def create_backfill_stream(
    df: DataFrame, folder: str, num_batches: int = 3
) -> DataFrame:
    """Stream ``df`` in roughly ``num_batches`` equal micro-batches to backfill a job.

    Each task distributes its rows round-robin across the batch files, which avoids a shuffle.
    """
    batched = df.withColumn("delivery", F.monotonically_increasing_id() % num_batches)
    files = write_table(
        batched, folder, "backfill", partition_by="delivery"
    ).inputFiles()
    files_per_batch = max(math.ceil(len(files) / num_batches), 1)
    return read_file_stream(
        df.sparkSession, join_path(folder, "backfill"), df.schema, files_per_batch
    )
