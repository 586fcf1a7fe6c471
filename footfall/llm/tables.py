"""Schemas and readers for the input tables of a text corpus."""

from pyspark.sql import DataFrame, SparkSession

from footfall.sources.files import locate, require_inputs
from footfall.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}

_SMALL_FILE_BYTES = 32 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, failing if the table is missing."""
    path = table_path(data_dir, name)
    require_inputs(spark, path)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning a single small file to avoid running on only one core."""
    docs = read_corpus_table(spark, data_dir, "documents")
    file_system, path = locate(spark, table_path(data_dir, "documents"))
    status = file_system.getFileStatus(path)
    if status.isFile() and status.getLen() <= _SMALL_FILE_BYTES:
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs
