"""Mapping tables from keys to dense zero-based indices, applied through joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.ordering import Numbered, number_rows

CHECKIN_NODES = ("user", "business")
VISIT_NODES = ("user", "item")


def sorted_ids(
    df: DataFrame, key: str, idx_col: str = "idx", within: str | None = None
) -> Numbered:
    """Index the distinct values of ``key`` in ascending order."""
    distinct_keys = df.select(*filter(None, [within, key])).distinct()
    return number_rows(distinct_keys, [key], idx_col, within)


def first_seen_ids(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    idx_col: str = "idx",
    within: str | None = None,
) -> Numbered:
    """Index the distinct values of ``key`` by their first occurrence in ``order``."""
    earliest = df.groupBy(*filter(None, [within, key])).agg(
        F.min(F.struct(*order)).alias("_first")
    )
    rows, counts = number_rows(earliest, ["_first", key], idx_col, within)
    return Numbered(rows.drop("_first"), counts)


def endpoints(
    df: DataFrame, *extra_cols: str, types: Sequence[str] = CHECKIN_NODES
) -> DataFrame:
    """Unpivot ``<type>_id`` columns into a ``node_type``, ``node_id`` row per edge endpoint."""
    structs = ", ".join(
        f"struct('{kind}' AS node_type, `{kind}_id` AS node_id)" for kind in types
    )
    return df.selectExpr(f"inline(array({structs}))", *extra_cols)


def number_nodes(
    df: DataFrame, order: Sequence[str] = (), types: Sequence[str] = CHECKIN_NODES
) -> Numbered:
    """Index the nodes of each type from 0, handling all types in one pass.

    Nodes are ordered by first occurrence in ``order``, or by id if ``order`` is empty.
    """
    nodes = endpoints(df, *order, types=types)
    if order:
        return first_seen_ids(nodes, "node_id", order, within="node_type")
    return sorted_ids(nodes, "node_id", within="node_type")


def node_id_mapping(nodes: Numbered, kind: str) -> DataFrame:
    """Return the ``<kind>_id`` to ``<kind>_idx`` mapping for one node type."""
    return nodes.rows.filter(F.col("node_type") == kind).selectExpr(
        f"node_id AS `{kind}_id`", f"idx AS `{kind}_idx`"
    )


def encode_edges(
    df: DataFrame, nodes: Numbered, types: Sequence[str] = CHECKIN_NODES
) -> DataFrame:
    """Add ``<type>_idx`` for each ``<type>_id``. Edges with an unknown endpoint are dropped."""
    for kind in types:
        df = df.join(node_id_mapping(nodes, kind), f"{kind}_id")
    return df


def decode_edges(
    df: DataFrame, nodes: Numbered, types: Sequence[str] = CHECKIN_NODES
) -> DataFrame:
    """Replace each ``<type>_idx`` with its original ``<type>_id``."""
    for kind in types:
        df = df.join(node_id_mapping(nodes, kind), f"{kind}_idx").drop(f"{kind}_idx")
    return df
