"""Read and write Parquet tables: dataset inputs and typed job outputs."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.schemas import TABLES
from footfall.session import releasing_shuffles
from footfall.sources.files import (
    list_complete_tables,
    join_path,
    output_path,
    require_inputs,
)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in the dataset at ``data_dir``."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, failing if it is missing."""
    require_inputs(spark, table_path(data_dir, name))
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to ``folder/name``, overwriting any existing table, and read it back."""
    path = output_path(folder, name)
    with releasing_shuffles(df.sparkSession):
        df.write.parquet(path, mode="overwrite", partitionBy=partition_by)
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    return written.select(*df.columns) if partition_by else written


def batch_name(number: int) -> str:
    """Return the directory name for a numbered batch of an incremental table."""
    return f"batch={number}"


def list_committed_batches(spark: SparkSession, table_dir: str) -> list[int]:
    """Return the committed batch numbers in ``table_dir`` in ascending order."""
    return sorted(
        int(name.partition("=")[2]) for name in list_complete_tables(spark, table_dir)
    )


def read_parquet_dirs(
    spark: SparkSession, paths: Iterable[str], schema: StructType
) -> DataFrame:
    """Read zero or more Parquet directories, any of which may be empty."""
    paths = list(paths)
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_small_df(spark, [], schema)
    )


def append_batch(df: DataFrame, table_dir: str) -> None:
    """Atomically add a batch to an append-only table. Readers never see a partial write."""
    next_batch = max(list_committed_batches(df.sparkSession, table_dir), default=-1) + 1
    write_table(df, table_dir, batch_name(next_batch))


def read_batches(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """Read all batches that ``append_batch`` has committed to ``table_dir``."""
    names = map(batch_name, list_committed_batches(spark, table_dir))
    return read_parquet_dirs(
        spark, (join_path(table_dir, name) for name in names), schema
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows of settings or results."""
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
    return spark.createDataFrame(table, schema).coalesce(1)
