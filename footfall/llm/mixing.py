"""Mix sources to target weights using systematic sampling.

Each source's documents are assigned consecutive intervals whose length is their expected number of
copies. The intervals are shifted by one random offset, and a document is emitted once for every
integer in its interval. This rounds the expected number of copies up or down without bias.

Documents are sorted by size so that the rounding errors of adjacent documents cancel. A source's
sampled word count then differs from its target by less than the size of its largest document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.randomness import DEFAULT_SEED, random_bits, random_fraction
from footfall.llm.rows import fetch_documents, has_duplicates, row_key
from footfall.operators.ordering import number_rows
from footfall.plans.checkpoints import checkpoint

WORD = r"[^\x20\x09-\x0D]+"

# Use decimal arithmetic so that adjacent intervals share exactly the same boundary.
_COPIES_TYPE = "decimal(17,12)"


@dataclass(frozen=True)
class Mixture:
    """Target composition of a mixed corpus.

    ``weights`` is either a mapping from source to weight (0 if missing) or a sequence assigned
    round-robin to the sources in code point order, nulls last. The total word budget is ``volume``
    times the corpus word count. Each target is capped at ``max_epochs`` times its source's size.
    The excess is redistributed to the other sources by weight, or dropped once all are capped.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 3.0
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(*values, self.volume, self.max_epochs) < 0:
            raise ValueError(
                "a mixture needs weights, and none of its numbers may be negative"
            )


def plan_mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute how many times each document is sampled.

    Returns one row per input row: ``doc_id``, ``size`` (word count), ``source_size``, ``target``
    (the source's target word count), ``taken`` (words sampled, including repeats), ``source`` and
    ``copies``.

    A null source is treated as a separate source, and null ids are passed through. Null or empty
    texts have size 0 and are never sampled; long texts are counted in full. Duplicate rows are
    counted and sampled individually. Ties in size are broken by a seeded hash, so results are
    deterministic under any partitioning. Empty input returns no rows, and other columns are ignored.
    """
    return _compute_copy_counts(docs, mixture).select(
        F.col("key.id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        F.col("origin.source").alias("source"),
        "copies",
    )


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the mixed corpus, with each document repeated as specified by ``plan_mix``.

    Copies are numbered from 0 in ``copy``, which replaces any existing column of that name. Copy
    counts are summed across rows with the same id, source and text.
    """
    grouped = _compute_copy_counts(docs, mixture).groupBy("key")
    copy_counts = grouped.agg(has_duplicates(), F.sum("copies").alias("copies"))
    sampled = fetch_documents(
        docs.drop("copy"), copy_counts.filter("copies > 0"), row_key("source")
    )
    return sampled.select(
        "row.*", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy")
    )


def _compute_copy_counts(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each row's ``key``, ``origin``, ``size``, source-level statistics and ``copies``."""
    doc_sizes = docs.select(
        row_key("source"),
        F.struct(F.col("source").isNull().alias("unnamed"), "source").alias("origin"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD))
        .cast("long")
        .alias("size"),
    )
    doc_sizes = checkpoint(
        doc_sizes.withColumn("lot", random_bits(mixture.seed, "key"))
    )
    # Range partitioning spreads a hot source across partitions in proportion to its row count.
    ordered = number_rows(doc_sizes, ["origin", "size", "lot", "key"]).rows
    has_words = F.col("size") > 0
    sources = ordered.groupBy("origin").agg(
        F.sum("size").alias("source_size"),
        F.min(F.when(has_words, F.col("position"))).alias("first"),
    )
    targets = _with_targets(
        _with_weights(checkpoint(sources), mixture.weights), mixture
    )

    # The expected copy count is constant within a source, so its prefix sum is a product.
    expected_copies = F.try_divide("target", "source_size").cast(_COPIES_TYPE)
    prefix_sum = (F.col("position") - F.col("first")).cast(
        "decimal(18,0)"
    ) * expected_copies
    start = prefix_sum + random_fraction(mixture.seed, "origin").cast(_COPIES_TYPE)
    num_copies = (F.floor(start + expected_copies) - F.floor(start)).cast("long")
    joined = ordered.join(checkpoint(targets), "origin")
    return joined.withColumn("copies", F.when(has_words, num_copies).otherwise(0))


def _with_weights(sources: DataFrame, weights: Mapping | Sequence[float]) -> DataFrame:
    if isinstance(weights, Mapping):
        return sources.withColumn(
            "weight", _named_weight(F.col("origin.source"), weights)
        )
    weight_idx = (F.col("position") % len(weights)).cast("int")
    weight_array = F.lit([float(weight) for weight in weights])
    return (
        number_rows(sources, ["origin"])
        .rows.withColumn("weight", weight_array[weight_idx])
        .drop("position")
    )


def _named_weight(source: Column, weights: Mapping[str | None, float]) -> Column:
    cases = (
        F.when(source.eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(0.0))


def _with_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Add ``target`` by raising the words per unit of weight until no more sources hit the cap."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(mixture.max_epochs)
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > cap
        total_words, capped_words, uncapped_weight, num_capped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(weight * words_per_weight, cap))
        words_per_weight = (
            mixture.volume * total_words - capped_words
        ) / uncapped_weight
        prev_num_capped = num_capped
