"""Readers and writers for CSV with a header and headerless TSV.

Each writer takes a folder and an output name, and overwrites only that output.
"""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from footfall.functions.text import maps_as_json
from footfall.operators.ordering import sort_rows
from footfall.schemas import LONG, STRING, TIMESTAMP_FORMAT, struct
from footfall.sources.files import output_path

# RFC 4180 quoting: embedded quotes are doubled, and backslash is not an escape character.
_CSV_OPTIONS = {
    "escape": '"',
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def sanitize_csv_name(name: str) -> str:
    """Keep only word characters, spaces, dots and hyphens, and ensure a ``.csv`` suffix."""
    return re.sub(r"[^\w .-]", "", name).removesuffix(".csv") + ".csv"


def write_csv(df: DataFrame, folder: str, name: str, order: Sequence[str] = ()) -> str:
    """Write UTF-8 CSV with a header, serializing nested columns as JSON, and return the path.

    If ``order`` is given, rows are globally sorted across part files read in filename order.
    """
    path = output_path(folder, sanitize_csv_name(name))
    output_df = maps_as_json(sort_rows(df, order) if order else df)
    for field in df.schema:
        if isinstance(field.dataType, ArrayType | StructType):
            output_df = output_df.withColumn(field.name, F.to_json(field.name))
    output_df.write.options(header=True, lineSep="\n", **_CSV_OPTIONS).csv(
        path, mode="overwrite"
    )
    return path


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    multiline: bool = False,
    keep_empty_text: bool = True,
) -> DataFrame:
    """Read CSV with a header, failing fast if the header or a value does not match ``schema``.

    ``multiline`` allows line breaks in quoted fields, but limits parallelism to one task per file.
    ``keep_empty_text`` distinguishes quoted empty strings from nulls.
    """
    options = {"header": True, "enforceSchema": False}
    if multiline:
        options.update(multiLine=True, lineSep="\n")
    return (
        _build_reader(spark, schema, keep_empty_text).options(**options).csv(str(path))
    )


def write_tsv(
    df: DataFrame,
    folder: str,
    name: str,
    columns: Sequence[str],
    order: Sequence[str] = (),
) -> str:
    """Write ``columns`` as headerless TSV, optionally sorted by ``order``."""
    path = output_path(folder, name)
    output_df = (sort_rows(df, order) if order else df).select(*columns)
    output_df.write.options(sep="\t", lineSep="\n", **_CSV_OPTIONS).csv(
        path, mode="overwrite"
    )
    return path


def read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``write_tsv`` output, failing fast if a line does not match ``schema``."""
    return _build_reader(spark, schema, keep_empty_text=True).csv(str(path), sep="\t")


def write_dictionary(
    dictionary: DataFrame, folder: str, name: str, number: str, key: str
) -> str:
    """Write an index-to-key mapping as TSV, sorted by the index column ``number``."""
    return write_tsv(dictionary, folder, name, [number, key], [number])


def read_dictionary(spark: SparkSession, path: str, number: str, key: str) -> DataFrame:
    """Read ``write_dictionary`` output using the given column names."""
    return read_tsv(spark, path, struct(**{number: LONG, key: STRING}))


def _build_reader(spark: SparkSession, schema: StructType, keep_empty_text: bool):
    # With the default charToEscapeQuoteEscaping, the parser drops a NUL next to a quote.
    options = {**_CSV_OPTIONS, "mode": "FAILFAST", "charToEscapeQuoteEscaping": '"'}
    reader = spark.read.schema(schema).options(**options)
    # Spark reads "" as null unless nullValue is set to a sentinel that never occurs in the data.
    return reader.option("nullValue", uuid.uuid4().hex) if keep_empty_text else reader
