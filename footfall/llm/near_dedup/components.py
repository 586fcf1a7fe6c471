"""Connected components of a graph stored as an edge list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.groups import prepare_for_skew_join
from footfall.plans.checkpoints import RollingCheckpoint


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` (the smallest node in its component) for each non-root node.

    ``links`` has the columns ``left`` and ``right``. Edges are directed from the larger node to
    the smaller. Each iteration redirects a node's lowest edge to its grandparent (pointer jumping),
    which halves long chains, and moves its other edges to its smallest parent. The edge count never
    grows, and iteration stops once every component is a star. High-degree nodes are only used as
    keys in partial aggregations and in joins whose skewed partitions can be split.
    """
    rolling_checkpoint = RollingCheckpoint()
    edges = rolling_checkpoint(
        _build_edges(links, F.col("left"), F.col("right"), F.lit(True))
    )
    node, parent = F.col("node"), F.col("parent")
    while not edges.filter("moved").isEmpty():
        min_parents = prepare_for_skew_join(
            edges.groupBy("node").agg(F.min("parent").alias("lowest"))
        )
        joined = edges.join(min_parents, "node").join(
            min_parents.toDF("parent", "above"), "parent", "left"
        )
        source = F.when(parent == F.col("lowest"), node).otherwise(F.col("lowest"))
        target = F.coalesce("above", "parent")
        edges = rolling_checkpoint(
            _build_edges(joined, source, target, (source != node) | (target != parent))
        )
    return edges.select(node, parent.alias("root"))


def _build_edges(
    df: DataFrame, left: Column, right: Column, moved: Column
) -> DataFrame:
    endpoints = F.greatest(left, right).alias("node"), F.least(left, right).alias(
        "parent"
    )
    directed_edges = df.filter(left != right).select(*endpoints, moved.alias("moved"))
    return directed_edges.groupBy("node", "parent").agg(
        F.bool_or("moved").alias("moved")
    )
