"""N-gram counting up to a maximum order, using a weighted de Bruijn graph of the longest n-grams.

An edge is a phrase of ``order`` words, weighted by its count. Its source node is its first
``order - 1`` words and its target node is its last ``order - 1``. Counts of shorter phrases are
derived without scanning the text: a phrase occurs once each time it is the prefix of a phrase one
word longer, and once for each piece it ends. A node's count is therefore its outgoing weight plus
its piece-end count, and the same recurrence gives each lower order.

Phrases are space-joined words, and everything is computed per ``lang``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.ordering import union_by_name
from footfall.plans.checkpoints import checkpoint

_NODE_KEYS = ["lang", "node"]


def first_words(phrase: str, num_words: int | str) -> Column:
    """Return the first ``num_words`` words of a phrase. Both arguments may be column names."""
    return F.expr(f"substring_index({phrase}, ' ', {num_words})")


def last_words(phrase: str, num_words: int | str) -> Column:
    """Return the last ``num_words`` words of a phrase."""
    return first_words(phrase, f"-({num_words})")


@dataclass(frozen=True)
class PhraseGraph:
    """A compacted, weighted de Bruijn graph of phrases.

    ``paths`` holds chains of edges with equal ``weight``, each stored as one ``phrase``.
    ``rare_edges`` holds edges below ``min_count``, left uncompacted because they only contribute
    to the counts of shorter phrases. ``ends`` holds the last ``order - 1`` words of each piece (or
    the whole piece, if shorter), with the word count as ``size``. An end of size 0 represents
    words that belong to no piece.
    """

    paths: DataFrame
    rare_edges: DataFrame
    ends: DataFrame
    order: int
    min_count: int

    @classmethod
    def of(
        cls, pieces: DataFrame, order: int, min_count: int, max_rounds: int
    ) -> "PhraseGraph":
        """Build the graph from weighted pieces and compact unary paths for up to ``max_rounds``.

        Each round at most doubles a path's length. Longer paths stay split across several rows,
        which does not affect the counts.
        """
        tokenized = pieces.withColumn("words", F.split("piece", " "))
        edges = F.coalesce(_ngrams("words", order), F.array())
        phrases = F.explode(
            F.array_append(edges, last_words("piece", order - 1))
        ).alias("phrase")
        ngrams = _sum_phrase_weights(tokenized.select("lang", phrases, "weight"))
        size = F.coalesce(F.array_size(F.split("phrase", " ")), F.lit(0))
        ngrams = checkpoint(ngrams.withColumn("size", size))
        edges = ngrams.filter(f"size = {order}").drop("size")
        ends = ngrams.filter(f"size < {order}")
        is_frequent = F.col("weight") >= min_count
        paths = _compact_paths(edges.filter(is_frequent), ends, order - 1, max_rounds)
        return cls(paths, edges.filter(~is_frequent), ends, order, min_count)

    def counts(self) -> tuple[DataFrame, DataFrame]:
        """Return two tables: each ``phrase`` occurring at least ``min_count`` times, with its
        ``size`` and its count as ``weight``; and the total word count ``n`` per language.
        """
        paths = self.paths.withColumn("words", F.split("phrase", " "))
        phrase = F.explode(_ngrams("words", self.order)).alias("phrase")
        is_frequent = F.col("weight") >= self.min_count
        counts_by_size = {
            self.order: paths.select("lang", phrase, "weight").union(self.rare_edges)
        }
        for size in range(self.order - 1, 0, -1):
            prefixes = counts_by_size[size + 1].withColumn(
                "phrase", first_words("phrase", size)
            )
            piece_ends = self.ends.filter(F.col("size") >= size)
            suffixes = piece_ends.withColumn("phrase", last_words("phrase", size))
            counts_by_size[size] = checkpoint(
                _sum_phrase_weights(union_by_name(prefixes, suffixes))
            )

        phrases = union_by_name(
            *(df.withColumn("size", F.lit(size)) for size, df in counts_by_size.items())
        )
        word_counts = union_by_name(counts_by_size[1], self.ends.filter("size = 0"))
        totals = word_counts.groupBy("lang").agg(F.sum("weight").alias("n"))
        return checkpoint(phrases.filter(is_frequent)), checkpoint(totals)


def _ngrams(words_col: str, size: int) -> Column:
    """Return all n-grams of length ``size`` from a word array, or null if it is too short."""
    last_start = F.size(words_col) - size + 1
    starts = F.when(last_start >= 1, F.sequence(F.lit(1), last_start))
    return F.transform(
        starts, lambda start: F.array_join(F.slice(words_col, start, size), " ")
    )


def _sum_phrase_weights(df: DataFrame) -> DataFrame:
    return df.groupBy("lang", "phrase").agg(F.sum("weight").alias("weight"))


def _compact_paths(
    edges: DataFrame, ends: DataFrame, overlap: int, max_rounds: int
) -> DataFrame:
    """Merge edges across unary nodes: one in-edge, one out-edge of equal weight and no piece end.

    A path endpoint is open if its node is unary. In each round, every path picks its open endpoint
    with the lower hash, and two paths that pick the same node are merged. Paths with no open
    endpoint are finished and excluded from later shuffles.
    """
    source = first_words("phrase", overlap)
    target = last_words("phrase", overlap)
    endpoints = union_by_name(
        edges.select("lang", source.alias("node"), F.col("weight").alias("out")),
        edges.select("lang", target.alias("node"), F.col("weight").alias("in")),
        ends.filter(F.col("size") == overlap).selectExpr("lang", "phrase AS node"),
    )
    is_unary = F.expr(
        "count(*) = 2 AND count(`in`) = 1 AND sum(`in`) = sum(out) AS open"
    )
    unary_nodes = checkpoint(
        endpoints.groupBy(*_NODE_KEYS).agg(is_unary).filter("open")
    )
    paths = edges
    for flag_col, node in (("open_start", source), ("open_end", target)):
        paths = paths.withColumn("node", node).join(
            unary_nodes.toDF(*_NODE_KEYS, flag_col), _NODE_KEYS, "left"
        )
    paths = checkpoint(paths.drop("node").fillna(False))

    is_open = F.col("open_start") | F.col("open_end")
    finished_paths = []
    for round_index in range(max_rounds):
        if paths.filter(is_open).isEmpty():
            break
        finished_paths.append(paths.filter(~is_open))
        target_hash_is_lower = F.xxhash64(F.lit(round_index), target) < F.xxhash64(
            F.lit(round_index), source
        )
        joins_at_target = F.col("open_end") & (
            ~F.col("open_start") | target_hash_is_lower
        )
        path = F.struct("phrase", "weight", "open_start", "open_end")
        heads = paths.filter(joins_at_target).select(
            "lang", target.alias("node"), path.alias("head")
        )
        tails = paths.filter(is_open & ~joins_at_target)
        tails = tails.select("lang", source.alias("node"), path.alias("tail"))
        paths = checkpoint(
            heads.join(tails, _NODE_KEYS, "full").selectExpr(
                "lang",
                "coalesce(head.phrase, node)"
                " || coalesce(substring(tail.phrase, length(node) + 1), '') AS phrase",
                "coalesce(head.weight, tail.weight) AS weight",
                "coalesce(head.open_start, true) AS open_start",
                "coalesce(tail.open_end, true) AS open_end",
            )
        )
    return union_by_name(*finished_paths, paths).select("lang", "phrase", "weight")
