"""Read, number and write the lines of plain text files."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.ordering import sort_rows, with_prefix_sum
from footfall.plans.checkpoints import checkpoint
from footfall.schemas import LONG, STRING, struct
from footfall.session import get_max_collected_sizes
from footfall.sources.files import output_path
from footfall.sources.tables import create_small_df

_BLOCK_KEY = ["file", "block"]
_BLOCK_OFFSETS_SCHEMA = struct(file=STRING, block=LONG, shift=LONG)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` of a file or directory, with its ``file`` path and ``block`` offset."""
    return spark.read.text(str(path), lineSep="\n").selectExpr(
        "value AS line",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
    )


def add_line_numbers(lines: DataFrame, within: str | None = None) -> DataFrame:
    """Add a 1-based ``line_no`` to the output of ``read_lines``, across files in name order.

    Each block is read sequentially by one task, so the lines need no sorting: the task's row
    counter is offset using the line counts of the preceding blocks. ``within`` names a column that
    identifies separate inputs, each of which is numbered from 1.
    """
    indexed = checkpoint(lines.withColumn("_counter", F.monotonically_increasing_id()))
    blocks = indexed.groupBy(*_BLOCK_KEY, within or F.lit("")).agg(
        F.min("_counter"), F.count("*")
    )
    with_offsets = indexed.join(
        _compute_block_offsets(blocks.toDF(*_BLOCK_KEY, "source", "first", "size")),
        _BLOCK_KEY,
    )
    return with_offsets.select(
        (F.col("_counter") + F.col("shift")).alias("line_no"), *lines.columns
    )


def _compute_block_offsets(blocks: DataFrame) -> DataFrame:
    """Compute each block's counter offset on the driver, or in Spark if there are many blocks."""
    spark = blocks.sparkSession
    block_rows = blocks.take(get_max_collected_sizes(spark) + 1)
    if len(block_rows) > get_max_collected_sizes(spark):
        prefix_sums = with_prefix_sum(blocks, _BLOCK_KEY, "size", within="source")
        return checkpoint(
            prefix_sums.selectExpr(*_BLOCK_KEY, "offset + 1 - first AS shift")
        )
    offsets, lines_before = [], Counter()
    for file, block, source, first_id, num_lines in sorted(block_rows):
        offsets.append(
            {"file": file, "block": block, "shift": lines_before[source] + 1 - first_id}
        )
        lines_before[source] += num_lines
    return create_small_df(spark, offsets, _BLOCK_OFFSETS_SCHEMA)


def write_lines(
    lines: DataFrame, folder: str, name: str, partition_by: str, order: Sequence[str]
) -> str:
    """Write ``line`` as UTF-8 text, sorted by ``order`` and partitioned by ``partition_by``."""
    path = output_path(folder, name)
    ordered = sort_rows(lines, [partition_by, *order]).select(partition_by, "line")
    ordered.write.mode("overwrite").partitionBy(partition_by).text(path)
    return path
