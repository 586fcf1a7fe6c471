"""Maintain each node's latest positive edges for serving a graph model."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import neighborhoods
from footfall.operators.checkins import filter_positive, to_checkins
from footfall.schemas import INT, STRING, TIMESTAMP_NTZ, struct
from footfall.streaming.base import TableStream


class RecentNeighbors(TableStream):
    """Keeps the ``n`` latest positive edges per user and business, by event time, not arrival time.

    An edge in the overall top ``n`` is also in the top ``n`` of its own batch. Each batch therefore
    contributes at most ``n`` rows per node, even for high-degree nodes, and these are re-ranked
    together with the existing rows.
    """

    schema = struct(
        node=STRING, neighbor=STRING, date=TIMESTAMP_NTZ, review_id=STRING, rank=INT
    )
    keys = ("node",)

    def __init__(
        self, spark: SparkSession, folder: str, n: int = neighborhoods.NEIGHBORS
    ):
        super().__init__(spark, folder)
        self.n = n

    def prepare(self, stream: DataFrame) -> DataFrame:
        return neighborhoods.incident_edges(filter_positive(to_checkins(stream)))

    def changes(self, batch_df: DataFrame, batch_number: int) -> DataFrame:
        return neighborhoods.latest_edges(batch_df, self.n)

    def resolve(self, changes: DataFrame, existing: DataFrame) -> DataFrame:
        return neighborhoods.latest_edges(changes.unionByName(existing), self.n)

    def current(self) -> DataFrame:
        return self.table.read().select(
            neighborhoods.node_type("node").alias("node_type"),
            neighborhoods.node_id("node").alias("node_id"),
            "rank",
            "review_id",
            neighborhoods.node_id("neighbor").alias("neighbor_id"),
            "date",
        )
