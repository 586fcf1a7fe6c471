"""Late materialization: select documents by narrow keys, then join back to fetch the wide rows.

The join strategy depends on the number of keys and never affects the result:

- Up to ``spark.footfall.broadcastRows`` keys are broadcast, and no text is shuffled.
- Up to 128 times as many go into a Bloom filter whose row count stays within that limit. Only the
  texts that pass the filter are shuffled for the join.
- Beyond that, all texts are shuffled once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm import bloom
from footfall.plans.checkpoints import checkpoint

BROADCAST_ROWS = "spark.footfall.broadcastRows"


def row_key(*extra_cols: str) -> Column:
    """Build a document's join key from its id and a hash of its text and ``extra_cols``.

    Ids may be duplicated or null. The key itself is never null, so it needs no null-safe join. It
    sorts by id, nulls last.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.col("doc_id").cast("long").alias("id"),
        F.xxhash64("text", F.col("text").isNull(), *extra_cols).alias("content"),
    ).alias("key")


def broadcast_if_small(keys: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow, fixed-width table if ``row_count`` is within the limit.

    Above ``spark.footfall.broadcastRows``, it is returned unchanged for a regular shuffle join.
    """
    return F.broadcast(keys) if row_count <= _get_broadcast_row_limit(keys) else keys


def materialize_lookup(keys: DataFrame) -> DataFrame:
    """Checkpoint a narrow, fixed-width lookup table and mark it for broadcast if it is small."""
    lookup_df = checkpoint(keys)
    return broadcast_if_small(lookup_df, lookup_df.count())


def fetch_all_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Join ``keys`` to every matching row of ``docs``, which is added as the struct ``row``."""
    keys = checkpoint(keys)
    return _join_on_key(_with_row_key(docs), keys, keys.count())


def fetch_documents(
    docs: DataFrame, keys: DataFrame, key_col: Column | None = None
) -> DataFrame:
    """Join each row of ``keys`` to one document, as a struct ``row`` of all columns of ``docs``.

    ``keys`` has one row per ``key``, and ``repeated`` flags keys that may match multiple rows of
    ``docs``. Only those keys incur the cost of deduplication, which is partially applied map-side
    before any shuffle.
    """
    keys = checkpoint(keys)
    keyed_docs = _with_row_key(docs, key_col)
    key_count, duplicate_count = keys.agg(F.count("*"), F.count_if("repeated")).first()
    matched_df = _join_on_key(
        keyed_docs, keys.filter("NOT repeated"), key_count - duplicate_count
    )
    duplicate_keys = keys.filter("repeated")
    if duplicate_count > _get_broadcast_row_limit(docs):
        deduped_df = _bloom_prefilter(
            keyed_docs, duplicate_keys, duplicate_count
        ).possible.dropDuplicates(["key"])
        matched_df = matched_df.unionByName(deduped_df.join(duplicate_keys, "key"))
    elif duplicate_count:
        matched_df = matched_df.unionByName(
            _join_on_key(keyed_docs, duplicate_keys, duplicate_count).dropDuplicates(
                ["key"]
            )
        )
    return matched_df.drop("repeated")


def exclude_by_key(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the distinct ``excluded_keys``, leaving other rows unchanged."""
    keys = checkpoint(excluded_keys.select("key"))
    key_count = keys.count()
    candidates_df, unmatched_df = _bloom_prefilter(_with_row_key(docs), keys, key_count)
    anti_joined_df = candidates_df.join(
        broadcast_if_small(keys, key_count), "key", "left_anti"
    )
    return anti_joined_df.unionByName(unmatched_df).select("row.*")


def has_duplicates() -> Column:
    """Return an aggregate that flags multi-row groups, aliased as ``fetch_documents`` expects."""
    return (F.count("*") > 1).alias("repeated")


def filter_by_verdict(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per ``key`` marked ``kept``, given a verdict for every row.

    Most documents are retained, so only the rejected and duplicated keys are joined to ``docs``.
    """
    keys = verdicts.groupBy("key", "kept").agg(has_duplicates())
    excluded_keys = checkpoint(keys.filter("repeated OR NOT kept"))
    unique_docs = exclude_by_key(docs, excluded_keys)
    duplicate_keys = excluded_keys.filter("kept")
    if duplicate_keys.isEmpty():
        return unique_docs
    return unique_docs.union(fetch_documents(docs, duplicate_keys).select("row.*"))


def text_hash() -> Column:
    """Hash ``text``. The smallest hashes give a deterministic random sample of distinct texts."""
    return F.xxhash64("text").alias("text_hash")


def attach_sample_texts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Add ``text`` to the distinct rows of ``sample`` by joining on ``text_hash``."""
    texts = docs.select(text_hash(), "text").join(
        materialize_lookup(sample), "text_hash"
    )
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    return checkpoint(
        texts.dropDuplicates(sample.columns).repartition(num_partitions, "text_hash")
    )


def _with_row_key(docs: DataFrame, key_col: Column | None = None) -> DataFrame:
    return docs.select(
        row_key() if key_col is None else key_col, F.struct("*").alias("row")
    )


def _join_on_key(df: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    return _bloom_prefilter(df, keys, key_count).possible.join(
        broadcast_if_small(keys, key_count), "key"
    )


def _bloom_prefilter(
    df: DataFrame, keys: DataFrame, key_count: int
) -> bloom.BloomSplit:
    """Split off rows that cannot match ``keys``, when a Bloom filter avoids shuffling them."""
    limit = _get_broadcast_row_limit(df)
    if limit < key_count <= limit * bloom.MAX_KEYS_PER_BLOCK:
        return bloom.split_by_bloom_filter(df, keys, key_count, limit)
    return bloom.BloomSplit(df, df.filter(F.lit(False)))


def _get_broadcast_row_limit(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_ROWS, "500000"))
