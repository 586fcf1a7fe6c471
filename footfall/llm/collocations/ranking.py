"""Scoring and ranking of frequent phrases per language."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.collocations.graph import PhraseGraph, first_words, last_words
from footfall.llm.collocations.pieces import weighted_pieces
from footfall.operators.groups import top_n_per_group

_PHRASE_KEYS = ["lang", "phrase"]
# 38-digit decimals keep these products exact for up to 10^17 words.
_SCORE_SQL = "CAST(1000 * a AS DECIMAL(19)) * n DIV (CAST(l AS DECIMAL(19)) * r)"


@dataclass(frozen=True)
class PhraseRules:
    """Configuration for collocation mining.

    Candidates have 2 to ``max_words`` words and occur at least ``min_count`` times. A candidate is
    dropped if it is nested in a longer one that has at least ``nested_percent`` percent of its
    count. The ``top`` phrases are returned per language.

    Two settings affect only performance: ``max_buckets`` caps the size of the bitmap used to prune
    rare words, and ``compaction_rounds`` caps the rounds of unary path compaction.
    """

    max_words: int = 5
    min_count: int = 100
    nested_percent: int = 100
    top: int = 2000
    max_buckets: int = 1 << 29
    compaction_rounds: int = 8

    def __post_init__(self):
        if self.max_words < 2 or min(self.min_count, self.top) < 1:
            raise ValueError(
                "need phrases of two words or more, and a positive count and top"
            )


def find_collocations(docs: DataFrame, rules: PhraseRules = PhraseRules()) -> DataFrame:
    """Return the top-scoring phrases per language.

    Output columns are ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.
    ``a`` is the phrase count and ``n`` is the language's total word count. Each two-way split of
    the phrase has left and right counts ``l`` and ``r``, and scores ``1000 * a * n / (l * r)``
    rounded down. The lowest-scoring split is used, the earliest on ties. Phrases are ranked by
    score, then count, then byte order. All counts are exact and include overlapping occurrences.

    Words are split on spaces and tabs, with ASCII letters lowercased. Phrases never cross a line
    break or any of ``.,;:!?``. Null texts are treated as empty, long texts are not truncated, and
    a null ``lang`` defaults to ``und``. Rows are not deduplicated. Other columns are ignored, and
    empty input returns no rows.
    """
    pieces = weighted_pieces(docs, rules.min_count, rules.max_buckets)
    graph = PhraseGraph.of(
        pieces, rules.max_words, rules.min_count, rules.compaction_rounds
    )
    counts, totals = graph.counts()
    candidates = counts.filter("size > 1").withColumnRenamed("weight", "a")

    splits = _drop_nested_phrases(candidates, rules.nested_percent).join(totals, "lang")
    splits = splits.withColumn("cut", F.expr("explode(sequence(1, size - 1))"))
    parts = {"l": first_words("phrase", "cut"), "r": last_words("phrase", "size - cut")}
    for name, part in parts.items():
        part_counts = counts.selectExpr("lang", "phrase AS part", f"weight AS {name}")
        splits = splits.withColumn("part", part).join(part_counts, ["lang", "part"])
    min_score_split = F.expr(
        f"min(struct({_SCORE_SQL} AS score, cut, l, r)) AS weakest"
    )
    scored = (
        splits.groupBy(*_PHRASE_KEYS, "a", "n")
        .agg(min_score_split)
        .select("*", "weakest.*")
    )
    top_phrases = top_n_per_group(
        scored, ["lang"], [F.desc("score"), F.desc("a"), "phrase"], rules.top
    )
    return top_phrases.selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def _drop_nested_phrases(candidates: DataFrame, nested_percent: int) -> DataFrame:
    """Drop each candidate nested in a longer one with at least ``nested_percent``% of its count.

    A phrase is at least as frequent as any phrase containing it, so only candidates one word longer
    need to be checked.
    """
    subphrases = F.array(
        first_words("phrase", "size - 1"), last_words("phrase", "size - 1")
    )
    max_parent_counts = (
        candidates.filter("size > 2")
        .select("lang", F.explode(subphrases).alias("phrase"), "a")
        .groupBy(*_PHRASE_KEYS)
        .agg(F.max("a").alias("longer"))
    )
    is_subsumed = F.coalesce(
        100 * F.col("longer") >= nested_percent * F.col("a"), F.lit(False)
    )
    return (
        candidates.join(max_parent_counts, _PHRASE_KEYS, "left")
        .filter(~is_subsumed)
        .drop("longer")
    )
