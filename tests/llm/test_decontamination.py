"""Tests that decontamination detects benchmark items at any offset and keeps clean documents."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from footfall.llm import simhash
from footfall.llm.decontamination import (
    OverlapRules,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from footfall.llm.queries import benchmark_contamination
from tests.llm.support import (
    DOCS_SCHEMA,
    replace_words,
    random_text,
    add_conflicting_columns,
    words,
)
from tests.support import data_dir, executed_plans, read_rows, collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"


def test_fingerprint_is_bitwise_majority_of_feature_hashes(frame):
    rng = random.Random(0)
    counts = (1, 2, 7, 10, 62, simhash.MAX_FEATURES)
    windows = [
        [rng.getrandbits(64) - 2**63 for _ in range(counts[-1])],
        [-1] * counts[-1],
    ]
    features = [F.get("hashes", i) for i in range(counts[-1])]
    hashes_df = frame([(window,) for window in windows], "hashes array<long>")
    fingerprints = simhash.prefix_fingerprints(features, counts)
    for hashes, *values in hashes_df.select("*", *fingerprints).collect():
        for count, value in zip(counts, values):
            votes = [
                sum(h >> bit & 1 for h in hashes[:count]) for bit in range(simhash.BITS)
            ]
            assert value == sum(
                1 << bit for bit, ones in enumerate(votes) if 2 * ones > count
            )


@pytest.mark.parametrize(
    "index", [simhash.MultiIndex(), simhash.MultiIndex(radius=8, blocks=3)]
)
def test_multi_index_finds_all_fingerprints_within_hamming_radius(frame, index):
    rng, pairs = random.Random(1), []
    for _ in range(2_000):
        value = rng.getrandbits(simhash.BITS)
        flipped_bits = rng.sample(range(simhash.BITS), index.radius)
        pairs.append((value, value ^ sum(1 << bit for bit in flipped_bits)))
    index_keys = index.nearby_keys(F.col("a"), F.lit(9))
    probe_keys = index.keys(F.col("b"), F.lit(9))
    assert (
        frame(pairs, "a long, b long")
        .where(~F.arrays_overlap(index_keys, probe_keys))
        .count()
        == 0
    )


def test_detects_copies_at_every_length_and_offset(frame):
    items = {
        length: random_text(f"item {length}", length) for length in (*range(2, 90), 400)
    }
    cases = [(length, offset) for length in items for offset in range(22)]
    rows = [
        (
            n,
            f"{random_text(n, offset)} {items[length].upper().replace(' ', ', ')}. {random_text(-n, offset % 3)}",
        )
        for n, (length, offset) in enumerate(cases, start=1)
    ]
    rows += [
        (-1, replace_words(items[400], 100, 300)),
        (-2, items[400][:900]),
        (-3, random_text("clean", 500)),
    ]
    rows += [(-4, items[400].replace(items[400].split()[200], "three more words", 1))]
    partitioned_rules = OverlapRules(index_rows=100_000)
    overlaps = find_overlaps(
        frame(rows, DOCS_SCHEMA),
        frame(list(items.items()), ITEMS_SCHEMA),
        partitioned_rules,
    )
    assert collect_sorted_rows(overlaps, "doc_id", "item_id", "similarity") == [
        (-4, 400, pytest.approx(391 / 396)),
        (-1, 400, pytest.approx(386 / 396)),
        *[(n, length, 1.0) for n, (length, _) in enumerate(cases, start=1)],
    ]


def _brute_force_matches(
    docs: list[list[str]], items: dict[int, list[str]]
) -> list[tuple]:
    """Find matches by comparing every item with every passage, using the default rules."""

    def get_shingles(tokens):
        return {tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)}

    item_shingles = {item_id: get_shingles(item) for item_id, item in items.items()}
    counts = Counter(
        shingle for shingles in item_shingles.values() for shingle in shingles
    )

    def sum_idf(shingles):
        return sum(math.log1p(len(items) / counts[shingle]) for shingle in shingles)

    matches = []
    for doc_id, doc in enumerate(docs):
        doc_shingles = get_shingles(doc)
        for item_id in (
            item_id for item_id in items if item_shingles[item_id] & doc_shingles
        ):
            window_size = len(items[item_id]) + 2 * math.ceil(len(items[item_id]) / 5)
            overlaps = (
                item_shingles[item_id] & get_shingles(doc[i : i + window_size])
                for i in range(len(doc))
            )
            similarity = round(
                max(map(sum_idf, overlaps)) / sum_idf(item_shingles[item_id]), 9
            )
            if similarity >= 0.8:
                matches.append((doc_id, item_id, pytest.approx(similarity)))
    return matches


def test_edited_and_truncated_copies_match_brute_force(frame):
    items = {length: words(f"item {length}", length) for length in range(15, 61)}
    items |= {61: items[30][:20] + words("own end", 9), 62: words("refrain", 8) * 4}
    # The copies are synthetic and deliberately corrupted for this test.
    copies = []
    for item in items.values():
        for i in range(0, len(item), 3):
            before, after = item[:i], item[i + 1 :]
            copies += [[*before, "changed", *after], before + after]
            copies.append(before + words("inserted", i + 1) + item[i:])
        for trim_count in range(1, len(item) // 4):
            copies += [item[trim_count:], item[:-trim_count]]
    docs = [words(n, n % 23) + copy + words(-n, n % 5) for n, copy in enumerate(copies)]
    tables = (
        frame([(n, " ".join(doc)) for n, doc in enumerate(docs)], DOCS_SCHEMA),
        frame(
            [(item_id, " ".join(item)) for item_id, item in items.items()], ITEMS_SCHEMA
        ),
    )
    expected = {row[:2]: row[2] for row in _brute_force_matches(docs, items)}
    assert len(docs) / 2 < len(expected) < len(docs)
    matches, zero_radius_matches = (
        {row[:2]: row.similarity for row in find_overlaps(*tables, rules).collect()}
        for rules in (OverlapRules(), OverlapRules(index=simhash.MultiIndex(radius=0)))
    )
    assert matches == {pair: expected[pair] for pair in matches}
    assert len(matches) >= 0.95 * len(expected)
    assert set(zero_radius_matches) < set(matches) and len(matches) - len(
        zero_radius_matches
    ) > 0.05 * len(expected)


def test_detects_single_word_items_and_items_without_spaces(frame):
    items = [(1, "Photosynthesis"), (2, "下列哪一个选项最能概括这段文字的主要内容？")]
    rows = [
        (1, "On photosynthesis, again"),
        (2, f"第3题：{items[1][1]}请作答"),
        (3, "photo 这段文字"),
    ]
    overlaps = find_overlaps(frame(rows, DOCS_SCHEMA), frame(items, ITEMS_SCHEMA))
    assert collect_sorted_rows(overlaps, "doc_id", "item_id", "similarity") == [
        (1, 1, 1.0),
        (2, 2, 1.0),
    ]


def test_downweights_shingles_shared_across_items(frame):
    instruction = random_text("instruction", 26)
    items = [(n, f"{instruction} {random_text(n, 2)}") for n in range(50)]
    docs = frame([(1, f"{instruction} and so on")], DOCS_SCHEMA)
    shared_weight = 22 * math.log(2)
    unique_weight = 2 * math.log(51)
    overlaps = find_overlaps(
        docs, frame(items, ITEMS_SCHEMA), OverlapRules(threshold=0.5)
    ).collect()
    assert [row.similarity for row in overlaps] == [
        pytest.approx(shared_weight / (shared_weight + unique_weight))
    ] * 50
    assert overlaps[0].similarity < 0.8 < 22 / 24


def test_query_matches_substring_search_without_python_udfs(spark):
    data_path = data_dir("sf0.01")

    def normalize_text(row):
        return f" {' '.join(re.findall(r'[^\W_]+', row['text'].lower()))} "

    items = [normalize_text(row) for row in read_rows(data_path, "benchmark")]
    texts = {
        row["doc_id"]: normalize_text(row) for row in read_rows(data_path, "documents")
    }
    expected = sorted(
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    )
    with executed_plans(spark) as plans:
        assert (
            collect_sorted_rows(
                benchmark_contamination(spark, data_path), "doc_id", "contaminated"
            )
            == expected
        )
    assert any(flag for _, flag in expected)
    assert plans and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans)
    )


def test_handles_edge_case_rows(frame):
    item = random_text("item", 12)
    rows = [(1, item), (1, item), (1, "clean"), (None, item), (2, None), (3, "")]
    rows.append((4, f"{random_text('long', 60_000)} {item}"))
    docs = add_conflicting_columns(
        frame(rows, DOCS_SCHEMA), "item_id", "hashes", "passage"
    )
    items = add_conflicting_columns(
        frame([(8, item), (7, item), (7, item), (9, None), (5, "?!")], ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(
        flag_contamination(docs, items), "doc_id", "n_items", "item_id"
    ) == [
        (None, 2, 7),
        (1, 0, None),
        (1, 2, 7),
        (1, 2, 7),
        (2, 0, None),
        (3, 0, None),
        (4, 2, 7),
    ]
    clean_docs = drop_contaminated(docs, frame([(None, item)], ITEMS_SCHEMA))
    assert clean_docs.columns == docs.columns
    assert collect_sorted_rows(clean_docs, "doc_id", "text") == [
        (1, "clean"),
        (2, None),
        (3, ""),
    ]
    assert drop_contaminated(docs, items.limit(0)).count() == len(rows)
    assert flag_contamination(docs.limit(0), items).count() == 0
