"""Near-duplicate document detection.

1. Sketch every text and deduplicate identical texts into one node.
2. Apply LSH banding to the sketches' compressed registers. Nodes that share a band are candidates.
3. Prune candidates whose collision-corrected Jaccard estimate is far below the threshold.
4. Verify the rest on their full shingle sets, so there are no false-positive links.
5. Group linked nodes using connected components.

Steps 2 and 3 miss about one in a million links exactly at the threshold, and far fewer above it.
Only small buckets are expanded into pairs; the ``crowds`` module handles hot buckets.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.arrow import to_numpy
from footfall.llm.batches import map_texts, sanitize_text
from footfall.llm.near_dedup import hyperminhash
from footfall.llm.near_dedup.components import connected_components
from footfall.llm.near_dedup.crowds import find_hot_bucket_links
from footfall.llm.near_dedup.shingles import SimilarityRule
from footfall.llm.rows import (
    fetch_documents,
    filter_by_verdict,
    has_duplicates,
    row_key,
    materialize_lookup,
)
from footfall.operators.groups import prepare_for_skew_join
from footfall.plans.checkpoints import checkpoint

_SKETCH_TYPE = pa.struct({"size": pa.int64(), "registers": pa.binary()})


@dataclass(frozen=True)
class WorkLimits:
    """Limits that control how work is partitioned. They do not affect the result.

    A bucket with more than ``bucket_texts`` texts is treated as hot, and each tile holds about
    ``tile_shingles`` shingles.
    """

    bucket_texts: int = 8
    tile_shingles: int = 120_000


def find_near_duplicates(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    limits: WorkLimits = WorkLimits(),
) -> DataFrame:
    """Assign each document to a near-duplicate group.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    its connected component, including its own) and ``kept`` (whether it is that document).

    Texts that are null or have no words never match, even each other. Long texts are not truncated.
    A null id is kept only if all ids in its group are null. Rows with the same id and text get the
    same result; ties on id alone are broken by a hash of the text. Other columns are ignored, and
    empty input returns no rows.
    """
    return _verdicts(docs, rule, limits).select(
        F.col("key.id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.col("winner.id").alias("component_id"),
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    limits: WorkLimits = WorkLimits(),
) -> DataFrame:
    """Keep one unmodified row of ``docs`` per group found by ``find_near_duplicates``."""
    return filter_by_verdict(docs, _verdicts(docs, rule, limits))


def _verdicts(docs: DataFrame, rule: SimilarityRule, limits: WorkLimits) -> DataFrame:
    """Return each row's ``key``, ``size``, group representative (``winner``) and ``kept`` flag."""
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    sketched = docs.select(row_key(), digest, _sketch(rule).alias("sketch"))
    rows = checkpoint(sketched.select("key", "digest", "sketch.*"))
    nodes = _build_nodes(rows, rule)

    components = nodes.select("node", "digest", "key").join(
        connected_components(_find_links(docs, nodes, rule, limits)), "node", "left"
    )
    components = checkpoint(components.withColumn("root", F.coalesce("root", "node")))
    representatives = prepare_for_skew_join(
        components.groupBy("root").agg(F.min("key").alias("winner"))
    )
    return (
        rows.select("key", "digest", "size")
        .join(
            components.join(representatives, "root").select("digest", "winner"),
            "digest",
            "left",
        )
        .withColumn("winner", F.coalesce("winner", "key"))
        .withColumn("kept", F.col("key") == F.col("winner"))
    )


def _build_nodes(rows: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Assign a node id and LSH band keys to each distinct text with at least one word."""

    @F.arrow_udf("array<long>")
    def compute_band_keys(registers: pa.Array) -> pa.Array:
        keys = hyperminhash.band_keys(
            hyperminhash.as_matrix(registers), rule.percent / 100
        )
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
        )

    agg_exprs = F.min("key").alias("key"), F.first("registers").alias("registers")
    texts = (
        rows.filter("size > 0")
        .groupBy("digest", "size")
        .agg(*agg_exprs, has_duplicates())
    )
    node_columns = {
        "bands": compute_band_keys("registers"),
        "node": F.monotonically_increasing_id(),
    }
    return checkpoint(texts.withColumns(node_columns))


def _find_links(
    docs: DataFrame, nodes: DataFrame, rule: SimilarityRule, limits: WorkLimits
) -> DataFrame:
    """Return enough verified links between nodes to connect every near-duplicate group."""
    entries = nodes.select("node", F.explode("bands").alias("band"))
    is_hot = (F.col("count") > limits.bucket_texts).alias("crowded")
    buckets = entries.groupBy("band").count().filter("count > 1").select("band", is_hot)
    collisions = checkpoint(entries.join(materialize_lookup(buckets), "band"))

    hot_flags = materialize_lookup(
        collisions.groupBy("node").agg(F.bool_or("crowded").alias("crowded"))
    )
    candidate_nodes = nodes.select("node", "key", "repeated", "size").join(
        hot_flags, "node"
    )
    candidate_docs = fetch_documents(docs.select("doc_id", "text"), candidate_nodes)
    texts = checkpoint(
        candidate_docs.select(
            "node", "crowded", "size", sanitize_text("row.text").alias("text")
        )
    )
    # Sketches are several times wider than keys, so exclude them from what ``fetch_documents`` may broadcast.
    sketches = checkpoint(
        nodes.select("node", "size", "registers").join(hot_flags, "node")
    )

    pairs = _bucket_pairs(
        collisions.filter("NOT crowded").drop("crowded").join(hot_flags, "node")
    )
    hot_texts = texts.filter("crowded").drop("crowded")
    hot_sketches = sketches.filter("crowded").select("node", "registers")
    return _verify_pairs(
        _filter_pairs_by_sketch(pairs, sketches, rule), texts, rule
    ).unionByName(
        find_hot_bucket_links(hot_texts, hot_sketches, rule, limits.tile_shingles)
    )


def _bucket_pairs(entries: DataFrame) -> DataFrame:
    """Return distinct pairs within small buckets, unless both nodes are also in hot buckets."""
    return (
        entries.groupBy("band")
        .agg(F.collect_list(F.struct("node", "crowded")).alias("members"))
        .select(F.explode("members").alias("one"), "members")
        .select("one", F.explode("members").alias("other"))
        .filter("one.node < other.node AND NOT (one.crowded AND other.crowded)")
        .select(F.col("one.node").alias("left"), F.col("other.node").alias("right"))
        .distinct()
    )


def _filter_pairs_by_sketch(
    pairs: DataFrame, sketches: DataFrame, rule: SimilarityRule
) -> DataFrame:
    @F.arrow_udf("boolean")
    def is_candidate(left: pa.Array, right: pa.Array) -> pa.Array:
        registers = (
            hyperminhash.as_matrix(side.field("registers")) for side in (left, right)
        )
        sizes = (to_numpy(side.field("size")) for side in (left, right))
        estimates, used_buckets = hyperminhash.estimate_jaccard(*registers, *sizes)
        return pa.array(
            hyperminhash.may_reach_threshold(
                estimates, used_buckets, rule.percent / 100
            )
        )

    return _filter_pairs(
        is_candidate, pairs, sketches.select("node", F.struct("size", "registers"))
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, rule: SimilarityRule
) -> DataFrame:
    @F.arrow_udf("boolean")
    def is_near_duplicate(left: pa.Array, right: pa.Array) -> pa.Array:
        shingle_sets = (
            (rule.shingles(text.as_py()) for text in pair) for pair in zip(left, right)
        )
        return pa.array([rule.links(*pair) for pair in shingle_sets], pa.bool_())

    return _filter_pairs(is_near_duplicate, pairs, texts.select("node", "text"))


def _filter_pairs(predicate, pairs: DataFrame, node_values: DataFrame) -> DataFrame:
    """Join (node, value) rows to both sides of each pair and filter by ``predicate`` on the values."""
    for side in ("left", "right"):
        pairs = pairs.join(node_values.toDF(side, f"{side}_value"), side)
    return pairs.filter(predicate("left_value", "right_value")).select("left", "right")


def _sketch(rule: SimilarityRule) -> Column:
    def build_sketches(texts: pa.Array) -> pa.Array:
        shingle_sets = rule.hashed_shingles(texts)
        return pa.array(
            [(len(row), hyperminhash.build_sketch(row)) for row in shingle_sets],
            _SKETCH_TYPE,
        )

    return map_texts(build_sketches, _SKETCH_TYPE, "text")
