"""Base class for streaming jobs that perform exactly-once upserts into a table."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from footfall.sources.files import join_path
from footfall.sources.keyed import BucketedTable


class TableStream(ABC):
    """A streaming job that incrementally updates the table in its ``folder``.

    Each micro-batch is written to its own numbered directory. On restart Spark replays the last
    batch, and the write is skipped if it was already committed, so no row is lost or duplicated.
    There is no watermark, so late data is never dropped.
    """

    schema: StructType
    keys: Sequence[str]
    buckets: int | None = None
    # Whether ``changes`` uses its batch more than once, which makes caching it worthwhile.
    rereads_batch = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        path = join_path(folder, "table")
        self.table = BucketedTable(spark, path, self.schema, self.keys, self.buckets)

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Each output micro-batch is passed to ``changes``."""

    def changes(self, batch_df: DataFrame, batch_number: int) -> DataFrame:
        """Return the rows to upsert for one micro-batch."""
        return batch_df

    def resolve(self, changes: DataFrame, existing: DataFrame) -> DataFrame:
        """Return the replacement rows for the changed keys, given their ``existing`` rows."""
        return changes

    def current(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        return self.table.read()

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``, or with ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", join_path(self.folder, "progress"))
            .foreachBatch(self._store_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        return self.current()

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_number = batch_id + 1
        if batch_number <= (self.table.last_batch() or 0):
            # A replayed batch must still be evaluated so that Spark updates its state store.
            batch_df.write.format("noop").mode("append").save()
            return
        if self.rereads_batch:
            batch_df.persist()
        try:
            self.table.upsert(
                self.changes(batch_df, batch_number), self.resolve, batch_number
            )
        finally:
            batch_df.unpersist()
