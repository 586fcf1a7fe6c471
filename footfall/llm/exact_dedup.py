"""Exact deduplication against a history of previously accepted documents.

The history's distinct SHA-256 digests are indexed with a minimal perfect hash that maps each digest
to the key of its canonical document. New documents are looked up by digest, and those not in the
index are deduplicated among themselves. Before a document is marked as a duplicate, its text is
compared byte for byte with the canonical document's text.

Texts are compared after collapsing each run of ASCII whitespace to a single space.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import ColumnOrName
from footfall.llm.perfect_hash import SHARD_DIGESTS, DigestIndex
from footfall.llm.rows import fetch_all_documents, filter_by_verdict, row_key
from footfall.operators.groups import prepare_for_skew_join
from footfall.operators.ordering import union_by_name
from footfall.plans.checkpoints import checkpoint

# Columns that identify a candidate match: the canonical key, whether the canonical document is in
# the history, and the text it is expected to have.
_CLAIM = ["winner", "elsewhere", "text"]


@dataclass(frozen=True)
class History:
    """Previously accepted documents and their digest index."""

    docs: DataFrame
    index: DigestIndex

    @classmethod
    def of(cls, docs: DataFrame, shard_digests: int = SHARD_DIGESTS) -> "History":
        """Index ``docs``. Persist ``index.shards`` to skip this step for later batches."""
        return cls(
            docs,
            DigestIndex.build(
                checkpoint(_select_canonical_keys(_digests(docs))), shard_digests
            ),
        )


def find_exact_duplicates(docs: DataFrame, history: History | None = None) -> DataFrame:
    """Return one row per input row with ``doc_id``, ``keep_id`` (its canonical document),
    ``group_size`` (number of rows in ``docs`` with the same text), ``kept`` and ``text_sha256``.

    If a text is in ``history``, the historical document is canonical; otherwise the smallest id
    is. Without a history, the older half of ``docs`` by id is indexed instead, so the smallest id
    is always kept. A stale index entry (its document was changed or deleted) removes no rows.

    Null text is treated as empty, and long texts are compared in full. A row with a null id is
    kept only if none of its duplicates has an id. Rows with the same id and text get the same
    result; ties on id alone are broken by a hash of the raw text. Other columns are ignored, and
    empty input returns no rows.
    """
    return _verdicts(docs, history).select(
        F.col("key.id").alias("doc_id"),
        F.col("winner.id").alias("keep_id"),
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, history: History | None = None) -> DataFrame:
    """Return one unchanged row of ``docs`` for each text that ``find_exact_duplicates`` keeps."""
    return filter_by_verdict(docs, _verdicts(docs, history))


def normalize(text: ColumnOrName) -> Column:
    """Collapse each run of whitespace to one space. The pattern skips single spaces."""
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )


def _verdicts(docs: DataFrame, history: History | None) -> DataFrame:
    """Compute each row's ``key``, ``digest``, ``winner``, ``group_size`` and ``kept`` flag."""
    digests = checkpoint(_digests(docs))
    digests = digests.withColumn(
        "is_old", F.lit(False) if history else _in_older_half(digests)
    )
    old_keys = checkpoint(_select_canonical_keys(digests.filter("is_old")))
    new_rows = digests.filter("NOT is_old")
    index = history.index if history else DigestIndex.build(old_keys)
    index_hits = checkpoint(index.lookup(new_rows.select("digest").distinct()))
    canonical_keys = union_by_name(
        old_keys.withColumn("is_old", F.lit(True)),
        index_hits.withColumn("elsewhere", F.lit(history is not None)),
        _select_canonical_keys(new_rows.join(index_hits, "digest", "left_anti")),
    ).fillna(False)
    group_sizes = digests.groupBy("digest").agg(F.count("*").alias("group_size"))
    groups = checkpoint(canonical_keys.join(group_sizes, "digest"))
    verdicts = checkpoint(digests.join(groups, ["digest", "is_old"]).drop("is_old"))
    texts = _get_candidate_texts(docs, verdicts.filter("group_size > 1 OR elsewhere"))
    collisions = checkpoint(_find_hash_collisions(texts, verdicts, history))
    if not collisions.isEmpty():
        mismatched = (
            texts.join(collisions, _CLAIM, "left_semi").select("key", "text").distinct()
        )
        verdicts = _regroup_collisions(verdicts, checkpoint(mismatched))
    return verdicts.withColumn("kept", _is_kept())


def _is_kept() -> Column:
    return (F.col("key") == F.col("winner")) & ~F.col("elsewhere")


def _digests(docs: DataFrame) -> DataFrame:
    return docs.select(
        row_key(), F.unhex(F.sha2(normalize("text"), 256)).alias("digest")
    )


def _select_canonical_keys(digests: DataFrame) -> DataFrame:
    """Select the smallest key per digest. Partial aggregation reduces hot digests map-side."""
    return digests.groupBy("digest").agg(F.min("key").alias("winner"))


def _in_older_half(df: DataFrame) -> Column:
    median = df.agg(F.percentile_approx("key.id", 0.5, 100)).first()[0]
    return F.coalesce(F.col("key.id") <= F.lit(median), F.lit(False))


def _find_hash_collisions(
    texts: DataFrame, verdicts: DataFrame, history: History | None
) -> DataFrame:
    """Return the distinct candidates in ``texts`` that do not match their canonical document.

    The comparison is done by grouping on the full text: a match is confirmed if the canonical
    document is in the same group. This reduces duplicates to one text per task before the shuffle.
    """
    candidates = texts.withColumn("is_winner", _is_kept())
    if history:
        history_keys = verdicts.filter("elsewhere").withColumn("key", F.col("winner"))
        history_texts = _get_candidate_texts(history.docs, history_keys)
        candidates = candidates.unionByName(
            history_texts.withColumn("is_winner", F.lit(True))
        )
    checked = candidates.groupBy(*_CLAIM).agg(F.bool_or("is_winner").alias("holds"))
    return checked.filter("NOT holds").drop("holds")


def _get_candidate_texts(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return ``key`` and the ``_CLAIM`` columns for the rows of ``docs`` listed in ``verdicts``."""
    candidate_keys = verdicts.select("key", "winner", "elsewhere").distinct()
    candidate_docs = fetch_all_documents(docs.select("doc_id", "text"), candidate_keys)
    return candidate_docs.withColumn("text", normalize("row.text")).drop("row")


def _regroup_collisions(verdicts: DataFrame, mismatched: DataFrame) -> DataFrame:
    """Regroup the mismatched rows by full text and recompute all group sizes."""
    canonical_keys = prepare_for_skew_join(
        mismatched.groupBy("text").agg(F.min("key").alias("first"))
    )
    regrouped = verdicts.join(
        mismatched.join(canonical_keys, "text").drop("text"), "key", "left"
    ).select(
        "key",
        "digest",
        F.coalesce("first", "winner").alias("winner"),
        (F.col("elsewhere") & F.col("first").isNull()).alias("elsewhere"),
    )
    group_sizes = regrouped.groupBy("winner").agg(F.count("*").alias("group_size"))
    return regrouped.join(prepare_for_skew_join(group_sizes), "winner")
