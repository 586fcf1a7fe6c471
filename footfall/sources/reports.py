"""Small result tables: job reports and append-only run logs."""

import logging
import uuid
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.schemas import DOUBLE, INT, struct
from footfall.sources.files import list_complete_tables, join_path
from footfall.sources.tables import create_small_df, write_table

log = logging.getLogger(__name__)

REPORTS_DIR = "reports"


def publish_report(report: DataFrame, folder: str, name: str) -> None:
    """Write a small report to ``folder/reports/name`` and log it at INFO level."""
    _log_report(write_table(report, join_path(folder, REPORTS_DIR), name), name)


def _log_report(report: DataFrame, title: str) -> None:
    if log.isEnabledFor(logging.INFO):
        for row in sorted(
            report.collect(), key=lambda row: [(v is None, v) for v in row]
        ):
            log.info(
                "%s: %s", title, ", ".join(f"{k}={v}" for k, v in row.asDict().items())
            )


def read_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a published report from a job's output directory."""
    return spark.read.parquet(join_path(folder, REPORTS_DIR, name))


def build_loss_table(spark: SparkSession, losses: Mapping[int, float]) -> DataFrame:
    """Build a DataFrame of the training ``loss`` per ``epoch``, sorted by epoch."""
    rows = ({"epoch": epoch, "loss": loss} for epoch, loss in sorted(losses.items()))
    return create_small_df(spark, rows, struct(epoch=INT, loss=DOUBLE))


def round_metrics(
    df: DataFrame, columns: Sequence[str], decimals: int = 5
) -> DataFrame:
    """Round ``columns`` to the precision used for logging metrics."""
    return df.withColumns({name: F.bround(name, decimals) for name in columns})


class RunLog:
    """An append-only log of settings and metrics.

    Each entry is a separate table that becomes visible once committed. Writing an entry under an
    existing name overwrites it, so a restarted job never duplicates rows.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str = "run_log"):
        self.spark = spark
        self.name = name
        self.path = join_path(folder, name)

    def entries(self) -> list[str]:
        """Return the sorted names of the committed entries."""
        return list_complete_tables(self.spark, self.path)

    def append(self, df: DataFrame, entry: str | None = None) -> None:
        """Append ``df`` as one entry, named after the current time unless ``entry`` is given."""
        entry = entry or f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        _log_report(write_table(df, self.path, entry), self.name)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read all committed entries. ``schema`` is required if the log may be empty."""
        paths = [join_path(self.path, entry) for entry in self.entries()]
        if schema is None:
            return self.spark.read.parquet(*paths, mergeSchema=True)
        if not paths:
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)
