"""Find links within hot LSH buckets without materializing all candidate pairs.

A bucket is hot either because of a large cluster of near duplicates or because unrelated texts
share a passage. Prefix filtering (Bayardo et al., 2007) separates these cases without losing a
link: with shingles sorted by ascending frequency, two linked texts must share a prefix shingle.
Regrouping by those shingles isolates the texts that only share a passage.

Each group is then split into tiles of bounded size, and its most representative text, the pivot, is
replicated to every tile. Texts connected to the pivot within their tile ("settled") need no
comparison with each other. Only the rest are compared against the other tiles. Each tile returns a
spanning forest rather than all matching pairs.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.randomness import random_index
from footfall.llm.batches import map_texts
from footfall.llm.near_dedup import hyperminhash
from footfall.llm.near_dedup.shingles import SimilarityRule
from footfall.llm.rows import has_duplicates
from footfall.operators.groups import prepare_for_skew_join
from footfall.plans.checkpoints import checkpoint

# Fixed per-text overhead, in shingles. Limits the number of short texts in a tile.
_TEXT_COST = 600


def find_hot_bucket_links(
    hot_texts: DataFrame, sketches: DataFrame, rule: SimilarityRule, tile_shingles: int
) -> DataFrame:
    """Return enough links (``left``, ``right``) to span each connected component of ``hot_texts``.

    Both inputs have one row per text: ``hot_texts`` has columns ``node``, ``size`` and ``text``,
    and ``sketches`` has ``node`` and ``registers``.
    """
    # Pivots are hot keys in the tile-to-text join. Spark can only split them on a materialized table.
    texts = checkpoint(hot_texts.join(sketches, "node"))
    members = checkpoint(_prefix_groups(hot_texts, rule))
    tiles_needed = F.ceil(F.sum(F.col("size") + _TEXT_COST) / tile_shingles)
    tile_count = F.least(tiles_needed, F.count("*"))
    pivot = F.max_by("node", F.struct("typical", "node")).alias("pivot")
    groups = members.groupBy("anchor").agg(
        tile_count.alias("tiles"), pivot, has_duplicates()
    )
    members = members.join(prepare_for_skew_join(groups.where("repeated")), "anchor")

    is_pivot = F.col("node") == F.col("pivot")
    tile_ids = F.when(is_pivot, _all_indices("tiles")).otherwise(
        F.array(_random_node_index("tiles"))
    )
    assignments = members.select(
        "anchor",
        "node",
        "tiles",
        is_pivot.alias("settled"),
        F.explode(tile_ids).alias("tile"),
    )
    assignments = assignments.withColumns({"strip": F.lit(0), "probes": F.lit(True)})
    forest = checkpoint(_link_tiles(assignments, texts, rule))
    multi_tile = forest.where("tiles > 1").drop("root")
    if not multi_tile.where("NOT settled").isEmpty():
        forest = forest.unionByName(
            _link_tiles(_assign_tiles(multi_tile, tile_count), texts, rule)
        )
    return forest.select(F.col("node").alias("left"), F.col("root").alias("right"))


def _prefix_groups(hot_texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return (``node``, ``anchor``) rows such that any two linked texts share an anchor.

    A shingle's anchor is the smallest node containing it, so a cluster's many shingles map to only
    a few groups. A shingle can be the rarest one shared by a pair only if enough higher-frequency
    shingles remain to reach the minimum overlap required for the two set sizes.
    """
    hashes = map_texts(
        lambda texts: pa.array(
            [row.view(np.int64) for row in rule.hashed_shingles(texts)],
            pa.list_(pa.int64()),
        ),
        pa.list_(pa.int64()),
        "text",
    )
    shingles = hot_texts.select(
        "node", "size", F.explode_outer(hashes).alias("shingle")
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        F.count("*").alias("texts"),
        F.min("node").alias("anchor"),
        F.min("size").alias("least"),
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("texts"), "shingle")
    size = F.col("size")
    remaining = F.col("remaining")
    return (
        shingles.join(
            prepare_for_skew_join(shingle_stats.where("texts > 1")), "shingle"
        )
        .withColumn("remaining", F.row_number().over(frequency_window).cast("long"))
        .where(100 * remaining >= rule.percent * size)
        .where(
            (100 + rule.percent) * remaining >= rule.percent * (size + F.col("least"))
        )
        .groupBy("node", "size", "anchor")
        .agg(F.max(remaining / size).alias("typical"))
    )


def _assign_tiles(members: DataFrame, tile_count: Column) -> DataFrame:
    """Split each group's unsettled texts into strips and pair every strip with every tile."""
    strip_counts = (
        members.where("NOT settled").groupBy("anchor").agg(tile_count.alias("strips"))
    )
    members = (
        members.distinct()
        .join(prepare_for_skew_join(strip_counts), "anchor")
        .drop("size")
    )
    probe_side = (
        members.where("NOT settled")
        .withColumn("tile", F.explode(_all_indices("tiles")))
        .withColumns({"strip": _random_node_index("strips"), "probes": F.lit(True)})
    )
    target_side = members.withColumn(
        "strip", F.explode(_all_indices("strips"))
    ).withColumns({"tile": _random_node_index("tiles"), "probes": F.lit(False)})
    return probe_side.unionByName(target_side)


def _link_tiles(
    assignments: DataFrame, texts: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Find each text's ``root`` in its tile and flag whether it connects to a ``settled`` text."""

    def link_tile(tile: pd.DataFrame) -> pd.DataFrame:
        labels = _label_components(tile, rule)
        components = tile.groupby(labels)
        return tile[["anchor", "node", "size", "tiles"]].assign(
            root=components["node"].transform("min"),
            settled=components["settled"].transform("any"),
        )

    tiles = assignments.join(texts, "node").groupBy("anchor", "strip", "tile")
    return tiles.applyInPandas(
        link_tile,
        "anchor long, node long, size long, tiles long, root long, settled boolean",
    )


def _label_components(tile: pd.DataFrame, rule: SimilarityRule) -> np.ndarray:
    """Return a connected component label for each text in a tile.

    Candidates are verified by descending estimated similarity, skipping already connected pairs.
    """
    labels = np.where(tile["settled"], -1, np.arange(len(tile)))
    is_probe = tile["probes"].to_numpy()
    sizes = tile["size"].to_numpy()
    left, right = np.triu_indices(len(tile), 1)
    should_compare = (is_probe[left] != is_probe[right]) | is_probe.all()
    left = left[should_compare]
    right = right[should_compare]

    registers = hyperminhash.as_matrix(tile["registers"].tolist())
    estimates, used_buckets = hyperminhash.estimate_jaccard(
        registers[left], registers[right], sizes[left], sizes[right]
    )
    candidates = np.flatnonzero(
        hyperminhash.may_reach_threshold(estimates, used_buckets, rule.percent / 100)
    )
    order = candidates[np.argsort(-estimates[candidates])]
    shingle_sets = [rule.shingles(text) for text in tile["text"]]
    for i, j in zip(left[order].tolist(), right[order].tolist()):
        if labels[i] != labels[j] and rule.links(shingle_sets[i], shingle_sets[j]):
            labels[labels == labels[i]] = labels[j]
    return labels


def _all_indices(count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1)


def _random_node_index(count_col: str) -> Column:
    return random_index(F.col(count_col), count_col, "node")
