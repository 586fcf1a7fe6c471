"""Tests for exact deduplication and its minimal perfect hash index."""

import hashlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.llm import exact_dedup
from footfall.llm.exact_dedup import (
    History,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from footfall.llm.perfect_hash import DigestIndex, PerfectHash
from footfall.llm.queries import exact_duplicates
from footfall.llm.queries_sql import EXACT_DUPLICATES
from footfall.llm.rows import row_key
from tests.llm.support import (
    DOCS_SCHEMA,
    NO_BROADCAST_CONF,
    random_text,
    run_corpus_sql,
    add_conflicting_columns,
)
from tests.support import assert_same_table, data_dir, collect_sorted_rows, settings


def _digest(number: int) -> bytes:
    return hashlib.sha256(str(number).encode()).digest()


@pytest.mark.parametrize("count", [1, 2, 3, 20_000])
def test_hash_is_perfect_minimal_and_compact(count):
    digests = pa.array(map(_digest, range(count)))
    perfect_hash = PerfectHash.build(digests)
    assert sorted(perfect_hash.slots(digests)) == list(range(count))
    assert 8 * len(perfect_hash.bits) < 3.5 * count + 64


def test_persisted_index_matches_only_indexed_digests(spark, frame, tmp_path):
    entries = frame([(_digest(n), n) for n in range(300)], "digest binary, winner long")
    DigestIndex.build(entries, shard_digests=40).shards.write.parquet(
        str(tmp_path / "index")
    )
    index = DigestIndex(spark.read.parquet(str(tmp_path / "index")))
    probes = frame([(_digest(n),) for n in range(200, 900)], "digest binary")
    matches = index.lookup(probes, batch_digests=25).collect()
    assert sorted((row.winner, bytes(row.digest)) for row in matches) == [
        (n, _digest(n)) for n in range(200, 300)
    ]


def test_query_matches_reference_sql(spark):
    data_path = data_dir("sf0.01")
    with settings(spark, NO_BROADCAST_CONF):
        result = exact_duplicates(spark, data_path).toArrow()
    assert_same_table(result, run_corpus_sql(data_path, EXACT_DUPLICATES))


def test_newer_rows_match_older_rows_only_via_index_lookup(frame, monkeypatch):
    docs = frame(list(enumerate("abcadd")), DOCS_SCHEMA)
    assert [row[1] for row in collect_sorted_rows(find_exact_duplicates(docs))] == [
        0,
        1,
        2,
        0,
        4,
        4,
    ]
    original_lookup = DigestIndex.lookup
    monkeypatch.setattr(
        DigestIndex, "lookup", lambda *args: original_lookup(*args).limit(0)
    )
    assert [row[1] for row in collect_sorted_rows(find_exact_duplicates(docs))] == [
        0,
        1,
        2,
        3,
        4,
        4,
    ]


def test_historical_record_takes_precedence_unless_its_text_changed(frame):
    indexed_docs = frame(
        [(50, "old"), (51, "was edited"), (52, "was deleted"), (53, "resent")],
        DOCS_SCHEMA,
    )
    current_docs = frame(
        [(50, "old"), (50, "old"), (51, "something else"), (53, "resent")], DOCS_SCHEMA
    )
    new_rows = [
        (1, "old"),
        (2, "was edited"),
        (3, "was\nedited"),
        (4, "was deleted"),
        (53, "resent"),
    ]
    result = find_exact_duplicates(
        frame(new_rows, DOCS_SCHEMA),
        History(current_docs, History.of(indexed_docs).index),
    )
    assert collect_sorted_rows(result, "doc_id", "keep_id", "group_size", "kept") == [
        (1, 50, 1, False),
        (2, 2, 2, True),
        (3, 2, 2, False),
        (4, 4, 1, True),
        (53, 53, 1, False),
    ]


def test_hash_collisions_do_not_merge_distinct_texts(frame, monkeypatch):
    # Simulate a hash collision by giving every text the same digest.
    digest = F.lit(_digest(0)).alias("digest")
    monkeypatch.setattr(
        exact_dedup, "_digests", lambda docs: docs.select(row_key(), digest)
    )
    docs = frame(
        [(1, "a b"), (2, "a\tb"), (3, "c"), (4, "c"), (4, "c"), (5, "d")], DOCS_SCHEMA
    )
    assert collect_sorted_rows(
        find_exact_duplicates(docs), "doc_id", "keep_id", "group_size"
    ) == [
        (1, 1, 2),
        (2, 1, 2),
        (3, 3, 3),
        (4, 3, 3),
        (4, 3, 3),
        (5, 5, 1),
    ]


def test_handles_edge_case_rows(frame):
    long_text = random_text("long", 100_000)
    large_id = 2**62
    rows = [
        (2, None),
        (1, ""),
        (3, " "),
        (4, "\t\x0b"),
        (None, "a b"),
        (large_id, "a\r\nb"),
    ]
    rows += [(5, " a b"), (None, "alone"), (6, "twice"), (6, "twice")]
    rows += [(7, long_text), (8, long_text), (9, f"{long_text}.")]
    docs = add_conflicting_columns(frame(rows, DOCS_SCHEMA), "kept", "repeated")
    assert collect_sorted_rows(
        find_exact_duplicates(docs), "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (None, None, 1, True),
        (None, large_id, 2, False),
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 2, True),
        (4, 3, 2, False),
        (5, 5, 1, True),
        (6, 6, 2, True),
        (6, 6, 2, True),
        (7, 7, 2, True),
        (8, 7, 2, False),
        (9, 9, 1, True),
        (large_id, large_id, 2, True),
    ]
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [row[0] for row in collect_sorted_rows(deduplicated, "doc_id")] == [
        None,
        1,
        3,
        5,
        6,
        7,
        9,
        large_id,
    ]
    assert drop_exact_duplicates(docs.limit(0)).count() == 0
