"""Benchmark contamination detection, using only built-in Spark functions.

1. Slide windows of roughly the items' length over each document, one word at a time, and compute a
   SimHash of each window's bigrams. Widths come from a fixed set, and each item uses the largest
   width that fits in the shortest passage that could count as a copy of it.
2. Use a multi-index to find every window whose fingerprint is within a Hamming radius of one of an
   item's fingerprints.
3. Verify all passages around each candidate window against the item, using exact, weighted word
   shingles.

There are no false positives, and verbatim or truncated copies are always found. An edited copy is
found if one of its windows stays within the radius.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm import simhash
from footfall.llm.rows import (
    fetch_all_documents,
    row_key,
    materialize_lookup,
    exclude_by_key,
)
from footfall.llm.simhash import MultiIndex
from footfall.operators.groups import prepare_for_skew_join
from footfall.plans.checkpoints import checkpoint

# Window widths in words. All but the first have an odd bigram count, so SimHash votes cannot tie.
WIDTHS = (1, 2, 4, 6, 12, 24, 48)

_DIGITS = 9
# Document windows use a stride of one word, so item windows can use a larger stride.
_STRIDES_PER_WIDTH = 4
# Unicode blocks of scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana and Han.
_UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
_LETTERS = r"\p{L}\p{M}\p{N}"
_WORD = rf"[a-z0-9]++(?![^\x00-\x7F])|[{_LETTERS}&&[^{_UNSPACED}]]++|[{_LETTERS}&&[{_UNSPACED}]]"


@dataclass(frozen=True)
class OverlapRules:
    """Configuration for matching passages to benchmark items.

    A match must contain at least ``threshold`` of the total weight of the item's distinct
    ``shingle_words``-word shingles. Shingles are IDF-weighted, ln(1 + items / items containing the
    shingle), to downweight instructions shared by many items. To allow for inserted words, a
    passage may exceed the item's length by a fraction of ``1 - threshold`` at either end. An index
    of up to ``index_rows`` entries is broadcast; a larger one is shuffle-joined with the document
    fingerprints.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    index: MultiIndex = MultiIndex()
    index_rows: int = 2_000_000


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``similarity`` and the best ``passage`` per matching pair.

    Words are lowercased runs of letters, marks and digits, or single characters in scripts without
    spaces. Texts are never truncated. Texts and items that are null or have no words match nothing,
    and an item shorter than a shingle must occur verbatim. The earliest passage is reported on
    ties. Documents and items are deduplicated, and null IDs are preserved. Other columns are
    ignored, and no rows are returned if either input is empty.
    """
    overlaps = _compute_overlaps(docs, benchmark, rules)
    return overlaps.select(
        F.col("key.id").alias("doc_id"), "item_id", "similarity", "passage"
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Return one row per input row: ``doc_id``, ``contaminated``, ``n_items`` matched, and the
    ``item_id`` and ``similarity`` of the best match (smallest ID on ties, null if no match).

    See ``find_overlaps`` for the matching rules.
    """
    best_item_id = F.min_by("item_id", F.struct(-F.col("similarity"), "item_id"))
    summary = (
        _compute_overlaps(docs, benchmark, rules)
        .groupBy("key")
        .agg(
            F.count("*").alias("n_items"),
            best_item_id.alias("item_id"),
            F.max("similarity").alias("similarity"),
        )
    )
    return (
        docs.select(row_key())
        .join(materialize_lookup(summary), "key", "left")
        .select(
            F.col("key.id").alias("doc_id"),
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "item_id",
            "similarity",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Drop the documents that ``find_overlaps`` matches, leaving the other rows unchanged."""
    return exclude_by_key(
        docs, _compute_overlaps(docs, benchmark, rules).select("key").distinct()
    )


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapRules
) -> DataFrame:
    length = F.size("words")
    item_columns = {
        "item": F.monotonically_increasing_id(),
        "length": length,
        "span": F.least(length, F.lit(rules.shingle_words)),
        "reach": length
        + 2 * F.ceil(F.round(length * (1 - rules.threshold), _DIGITS)).cast("int"),
    }
    items = benchmark.select("item_id", _tokenize("text").alias("words")).filter(
        length > 0
    )
    items = checkpoint(items.distinct().withColumns(item_columns))
    shingles = _weighted_shingles(items)
    items_with_widths = items.join(_window_widths(shingles, rules.threshold), "item")
    regions = checkpoint(_candidate_regions(docs, items_with_widths, rules))

    candidate_docs = fetch_all_documents(
        docs.select("doc_id", "text"), regions.select("key").distinct()
    )
    tokenized = checkpoint(
        candidate_docs.select("key", _tokenize("row.text").alias("words"))
    )
    best_matches = _find_best_passage_starts(
        tokenized.join(materialize_lookup(regions), "key"), shingles
    )
    best_matches = materialize_lookup(
        best_matches.filter(F.col("similarity") >= rules.threshold)
    )
    passage = F.array_join(F.slice("words", F.col("start") + 1, F.col("reach")), " ")
    return (
        tokenized.join(best_matches, "key")
        .groupBy("key", "item_id")
        .agg(
            F.max(
                F.struct("similarity", -F.col("start"), passage.alias("passage"))
            ).alias("best")
        )
        .select("key", "item_id", "best.similarity", "best.passage")
    )


def _weighted_shingles(items: DataFrame) -> DataFrame:
    """Return each distinct ``shingle`` per item, with its normalized IDF weight as ``share``."""
    exploded = items.withColumn(
        "at", F.explode(_start_indices(F.col("words"), F.col("span")))
    )
    shingles = checkpoint(
        exploded.select("item", "item_id", "span", _shingle_hash()).distinct()
    )
    idf = F.log1p(items.count() / F.count("*")).alias("weight")
    weighted = shingles.join(
        prepare_for_skew_join(shingles.groupBy("shingle").agg(idf)), "shingle"
    )
    normalized_weight = F.col("weight") / F.sum("weight").over(
        Window.partitionBy("item")
    )
    return checkpoint(weighted.withColumn("share", normalized_weight).drop("weight"))


def _window_widths(shingles: DataFrame, threshold: float) -> DataFrame:
    """Choose each item's window ``width`` and ``stride`` so any unedited copy contains a window.

    The minimum copy length follows from the number of shingles needed to reach the threshold when
    taken in descending order of weight.
    """
    by_weight_desc = Window.partitionBy("item").orderBy(F.desc("share"), "shingle")
    preceding_weight = F.round(
        F.sum("share").over(by_weight_desc) - F.col("share"), _DIGITS
    )
    top_shingles = shingles.withColumn("before", preceding_weight).filter(
        F.col("before") < threshold
    )
    min_length = F.count("*") + F.max("span") - 1
    width = F.coalesce(*(F.when(min_length >= size, size) for size in reversed(WIDTHS)))
    stride = F.least(F.ceil(width / _STRIDES_PER_WIDTH), min_length - width + 1)
    return top_shingles.groupBy("item").agg(
        width.alias("width"), stride.alias("stride")
    )


def _candidate_regions(
    docs: DataFrame, items: DataFrame, rules: OverlapRules
) -> DataFrame:
    """Return word ranges (``first`` to ``last``) around SimHash matches, by ``key`` and ``item``.

    The documents are scanned once. If the index is broadcast, their windows are never shuffled.
    """
    items = checkpoint(items)
    widths = sorted(
        row.width for row in items.select("width").distinct().collect()
    ) or [1]
    item_windows = _explode_windows(
        items.withColumnRenamed("width", "own_width"), widths
    ).filter("width = own_width")
    item_windows = item_windows.filter(
        "start % stride = 0 OR start + width = length"
    ).selectExpr(
        "item",
        "length",
        "span",
        "reach",
        "width",
        "start AS offset",
        "fingerprint AS filed",
    )
    item_windows = checkpoint(item_windows)
    width = F.col("width")
    item_fingerprint = F.col("filed")
    index = item_windows.withColumn(
        "block", F.explode(rules.index.nearby_keys(item_fingerprint, width))
    ).drop("width")
    if item_windows.count() * rules.index.keys_per_fingerprint <= rules.index_rows:
        index = F.broadcast(index)

    doc_fingerprint = F.col("fingerprint")
    probes = _explode_windows(
        docs.select(row_key(), _tokenize("text").alias("words")), widths
    ).select(
        "key",
        "start",
        doc_fingerprint,
        F.explode(rules.index.keys(doc_fingerprint, width)).alias("block"),
    )
    is_within_radius = (
        simhash.hamming_distance(doc_fingerprint, item_fingerprint)
        <= rules.index.radius
    )
    candidates = probes.join(index, "block").filter(is_within_radius)
    # Round down the item's implied start so that windows from one copy map to the same region.
    item_start = "int(floor((start - offset) / length)) * length"
    bounds = (
        f"greatest({item_start} - reach, 0) AS first",
        f"{item_start} + 2 * length + reach AS last",
    )
    return candidates.selectExpr("key", "item", "span", "reach", *bounds).distinct()


def _explode_windows(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode ``words`` into sliding windows with a ``start``, ``width`` and ``fingerprint``."""
    start = F.col("start")
    bigram_counts = [width - 1 for width in widths if width > 1]
    bigram_hashes = F.transform(
        "words", lambda word, i: F.xxhash64(word, F.get("words", i + 1))
    )
    features = [
        F.coalesce(F.get("pairs", start + i), F.lit(0)) for i in range(widths[-1] - 1)
    ]
    fingerprints = simhash.prefix_fingerprints(features, bigram_counts)
    if widths[0] == 1:
        unigram_hash = F.shiftrightunsigned(
            F.xxhash64(F.get("words", start)), 64 - simhash.BITS
        )
        fingerprints.insert(0, unigram_hash)
    names = [f"fingerprint_{width}" for width in widths]
    return (
        texts.withColumn("pairs", bigram_hashes)
        .withColumn(
            "start", F.explode(_start_indices(F.col("pairs"), F.lit(widths[0])))
        )
        .select("*", *(column.alias(name) for name, column in zip(names, fingerprints)))
        .select("*", F.posexplode(F.array(*names)).alias("place", "fingerprint"))
        .withColumn("width", F.lit(list(widths))[F.col("place")])
        .filter(start + F.col("width") <= F.size("pairs"))
    )


def _find_best_passage_starts(regions: DataFrame, shingles: DataFrame) -> DataFrame:
    """Find the ``start`` and ``similarity`` of the best ``reach``-word passage per doc and item.

    Each shingle occurrence contributes to a range of start positions, which begins after the
    previous occurrence to avoid double counting. Similarity is therefore a running sum that adds
    the shingle's weight where its range begins and subtracts it where the range ends.
    """
    positions = F.explode(
        F.sequence("first", F.greatest("first", F.least("last", F.size("words"))))
    )
    shingle_weights = materialize_lookup(shingles.drop("span"))
    matches = (
        regions.withColumn("at", positions)
        .select("key", "item", "at", "reach", "span", _shingle_hash())
        .join(shingle_weights, ["item", "shingle"])
        .distinct()
        .repartition("key", "item")
    )
    group_keys = ["key", "item", "item_id", "reach"]
    previous_position = F.lag("at").over(
        Window.partitionBy(*group_keys, "shingle").orderBy("at")
    )
    weight_deltas = """inline(array(
        struct(greatest(previous + 1, at + span - reach, 0) AS start, share),
        struct(at + 1 AS start, -share AS share)
    ))"""
    similarity = F.round(
        F.sum("share").over(Window.partitionBy(*group_keys).orderBy("start")), _DIGITS
    )
    return (
        matches.withColumn("previous", previous_position)
        .selectExpr(*group_keys, weight_deltas)
        .withColumn("similarity", similarity)
        .groupBy(*group_keys)
        .agg(F.expr("min_by(struct(similarity, start), (-similarity, start)) AS best"))
        .select(*group_keys, "best.*")
    )


def _tokenize(text_col: str) -> Column:
    return F.regexp_extract_all(F.lower(text_col), F.lit(_WORD), 0)


def _shingle_hash() -> Column:
    """Hash the ``span`` words starting at ``at``, so that every shingle has a fixed size."""
    words = F.slice("words", F.col("at") + 1, F.col("span"))
    return F.unhex(F.sha2(F.array_join(words, " "), 256)).alias("shingle")


def _start_indices(values: Column, length: Column) -> Column:
    """Return the zero-based start of each ``length``-element slice, or null if none fits."""
    last_start = F.size(values) - length
    return F.when(last_start >= 0, F.sequence(F.lit(0), last_start))
