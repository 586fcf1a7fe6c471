"""Tests that near-duplicate clusters match a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm.near_dedup import crowds, hyperminhash
from footfall.llm.near_dedup.components import connected_components
from footfall.llm.near_dedup.detection import (
    WorkLimits,
    drop_near_duplicates,
    find_near_duplicates,
)
from footfall.llm.near_dedup.shingles import SimilarityRule
from footfall.llm.queries import near_duplicates
from footfall.llm.queries_sql import NEAR_DUPLICATES
from tests.llm.support import (
    DOCS_SCHEMA,
    NO_BROADCAST_CONF,
    replace_words,
    random_text,
    run_corpus_sql,
    run_sql_on_dataframes,
    add_conflicting_columns,
    words,
)
from tests.support import assert_same_table, data_dir, collect_sorted_rows, settings


def _make_sketch_pairs(num_pairs: int, num_shared: int, num_unique: int):
    """Sketch pairs of random sets, each with ``num_shared`` common and ``num_unique`` exclusive elements."""
    hashes = np.random.default_rng(0).integers(
        0, 2**64, (num_pairs, num_shared + 2 * num_unique), np.uint64
    )
    return [
        hyperminhash.as_matrix(
            [hyperminhash.build_sketch(np.sort(row)) for row in side]
        )
        for side in (hashes[:, num_unique:], hashes[:, : num_shared + num_unique])
    ]


@pytest.mark.parametrize("shared, own", [(12, 1), (34, 3), (340, 30), (3400, 300)])
def test_pairs_at_threshold_share_lsh_band_and_pass_prefilter(shared, own):
    left, right = _make_sketch_pairs(500, shared, own)
    sizes = np.full(500, shared + own)
    estimates, used_registers = hyperminhash.estimate_jaccard(left, right, sizes, sizes)
    assert estimates.mean() == pytest.approx(shared / (shared + 2 * own), abs=0.01)
    assert hyperminhash.may_reach_threshold(estimates, used_registers, 0.85).all()
    band_matches = hyperminhash.band_keys(left, 0.85) == hyperminhash.band_keys(
        right, 0.85
    )
    assert band_matches.any(axis=1).all()


def test_collision_correction_matches_observed_collisions_for_disjoint_sets():
    left, right = _make_sketch_pairs(4_000, 0, 1_000)
    expected = hyperminhash.expected_collisions(np.array([1_000]), np.array([1_000]))[0]
    assert ((left == right) & (left > 0)).sum() == pytest.approx(
        4_000 * expected, rel=0.25
    )
    assert not (
        hyperminhash.band_keys(left, 0.85) == hyperminhash.band_keys(right, 0.85)
    ).any()


def test_hashing_preserves_shingle_set_sizes():
    texts = [
        "",
        " \n",
        "One",
        "a b c d",
        "a b c d e",
        "A a a a a a a",
        "É é\u00a0x y z u v w",
    ]
    rule = SimilarityRule()
    assert [len(row) for row in rule.hashed_shingles(pa.array(texts))] == [
        0,
        0,
        1,
        1,
        1,
        1,
        3,
    ]
    assert [len(rule.shingles(text)) for text in texts] == [0, 0, 1, 1, 1, 1, 3]


def test_connected_components_of_shuffled_chain_and_star_graph(frame):
    chain = random.Random(0).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(100, 400)), (7, 7)]
    assert collect_sorted_rows(
        connected_components(frame(edges, "left long, right long"))
    ) == [
        *((node, 0) for node in range(1, 60)),
        *((node, 100) for node in (*range(101, 400), 999)),
    ]


def test_query_matches_reference_sql(spark):
    data_path = data_dir("sf0.01")
    result = near_duplicates(spark, data_path).toArrow()
    assert_same_table(result, run_corpus_sql(data_path, NEAR_DUPLICATES))


def test_oversized_buckets_chains_and_threshold_boundary_match_brute_force(
    spark, frame
):
    rng = random.Random(0)
    base_text = random_text("base", 150)
    chain_words = words("ribbon", 400)
    texts = [
        replace_words(
            base_text, *rng.sample(range(150), rng.randint(1, 4)), mark=f"by{n % 90}x"
        )
        for n in range(200)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 6)]
    texts += [
        f"{random_text('passage', 80)} {random_text(n % 30, 12)} end{n}"
        for n in range(50)
    ]
    texts += [
        " ".join(words(seed, 104)[:length])
        for seed, prefix_length in (("on", 89), ("under", 88))
        for length in (104, prefix_length)
    ]
    docs = frame(list(zip(rng.sample(range(10**6), len(texts)), texts)), DOCS_SCHEMA)
    with settings(spark, NO_BROADCAST_CONF):
        result = find_near_duplicates(
            docs, limits=WorkLimits(3, tile_shingles=6_000)
        ).toArrow()
    assert_same_table(result, run_sql_on_dataframes(NEAR_DUPLICATES, documents=docs))


def test_prefix_filter_prunes_texts_sharing_only_a_passage(frame):
    rows = [
        (n, 96, f"{random_text('passage', 80)} {random_text(n, 20)}")
        for n in range(100)
    ]
    bucket_docs = frame(rows, "node long, size long, text string")
    assert crowds._prefix_groups(bucket_docs, SimilarityRule()).count() == 0


def test_handles_edge_case_rows(frame):
    long_text = random_text("long", 60_000)
    large_id = 2**62
    rows = [
        (1, None),
        (2, ""),
        (3, ""),
        (large_id, "Two words"),
        (None, "two\nWORDS"),
        (None, "alone"),
    ]
    rows += [
        (4, "twice"),
        (4, "twice"),
        (6, long_text),
        (5, replace_words(long_text, 59_000)),
    ]
    docs = add_conflicting_columns(
        frame(rows, DOCS_SCHEMA), "kept", "sketch", "registers"
    )
    assert collect_sorted_rows(find_near_duplicates(docs)) == [
        (None, 1, None, True),
        (None, 1, large_id, False),
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 0, 3, True),
        (4, 1, 4, True),
        (4, 1, 4, True),
        (5, 59_996, 5, True),
        (6, 59_996, 5, False),
        (large_id, 1, large_id, True),
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [row[0] for row in collect_sorted_rows(deduplicated, "doc_id")] == [
        None,
        1,
        2,
        3,
        4,
        5,
        large_id,
    ]
    assert find_near_duplicates(docs.limit(0)).count() == 0
