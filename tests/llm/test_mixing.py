"""Tests that source mixing meets its targets, respects the epoch cap and is deterministic."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from footfall.llm.mixing import Mixture, mix_sources, plan_mix
from footfall.llm.queries import source_mix
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    NO_BROADCAST_CONF,
    random_text,
    run_corpus_sql,
    add_conflicting_columns,
)
from tests.support import data_dir, collect_sorted_rows, settings

SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"


def test_redistributes_excess_until_no_source_exceeds_its_cap(frame):
    # In code point order, B, a, é and null get weights 5, 2, 1 and 5. Capping B at 30 words raises
    # a's target from 154 to 242, above its cap of 180. The remaining 790 words are split 1:5.
    doc_counts = {"B": 1, "a": 6, "é": 43, None: 50}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    docs = frame(
        [(n, random_text(n, 10), source) for n, source in enumerate(sources)],
        SOURCE_DOCS_SCHEMA,
    )
    plan = plan_mix(docs, Mixture((5, 2, 1))).collect()
    targets = {row.source: row.target for row in plan}
    assert targets == pytest.approx(
        {"B": 30, "a": 180, "é": 790 / 6, None: 790 * 5 / 6}
    )
    assert {row.copies for row in plan if row.source in ("B", "a")} == {3}
    assert {row.copies for row in plan if row.source is None} == {1, 2}
    for source, target in targets.items():
        assert abs(sum(row.taken for row in plan if row.source == source) - target) < 10


def test_each_source_is_within_one_document_of_its_target_under_any_partitioning(spark):
    data_path = data_dir("sf0.01")
    plan = source_mix(spark, data_path)
    word_counts = run_corpus_sql(
        data_path,
        r"SELECT doc_id, len(regexp_extract_all(text, '[^ \x09-\x0D]+')) FROM documents",
    )
    assert collect_sorted_rows(plan, "doc_id", "size") == sorted(
        zip(*word_counts.to_pydict().values())
    )
    rows_by_source = defaultdict(list)
    for row in plan.collect():
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        assert rows[0].source_size == sum(row.size for row in rows)
        assert abs(sum(row.taken for row in rows) - rows[0].target) < max(
            row.size for row in rows
        )
        assert all(abs(row.copies - row.target / row.source_size) < 1 for row in rows)
    with settings(spark, NO_BROADCAST_CONF):
        assert collect_sorted_rows(source_mix(spark, data_path)) == collect_sorted_rows(
            plan
        )


def test_plan_and_mix_handle_edge_case_rows(frame):
    rows = [
        (1, "a\tb", "x"),
        (1, "a\tb", "x"),
        (None, "c d", "x"),
        (2, None, "x"),
        (3, " ", "x"),
    ]
    rows += [
        (4, random_text(4, 50_000), None),
        (5, "left out", "unlisted"),
        (6, "", "wordless"),
    ]
    docs = add_conflicting_columns(
        frame(rows, SOURCE_DOCS_SCHEMA), "copy", "copies", "origin", "position"
    )
    mixture = Mixture({"x": 1, None: 1, "wordless": 1}, volume=5, max_epochs=2)
    assert collect_sorted_rows(plan_mix(docs, mixture), "doc_id", "size", "taken") == [
        (None, 2, 4),
        (1, 2, 4),
        (1, 2, 4),
        (2, 0, 0),
        (3, 0, 0),
        (4, 50_000, 100_000),
        (5, 2, 0),
        (6, 0, 0),
    ]
    mixed = mix_sources(docs, mixture).collect()
    assert Counter(row.doc_id for row in mixed) == {None: 2, 1: 4, 4: 2}
    assert sorted(row["copy"] for row in mixed if row.doc_id == 1) == [0, 1, 2, 3]
    assert {
        row[name] for row in mixed for name in (*CONFLICTING_COLUMNS, "copies")
    } == {"extra"}


def test_empty_input_returns_empty_mix(frame):
    assert mix_sources(frame([], SOURCE_DOCS_SCHEMA), Mixture((1,))).count() == 0


@pytest.mark.parametrize("weights", [(), (1, -1)])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        Mixture(weights)


def test_copy_counts_follow_systematic_sampling(frame):
    docs = frame(
        [(n, random_text(n, n), "ab"[n % 2]) for n in range(1, 120)], SOURCE_DOCS_SCHEMA
    )
    plan = sorted(plan_mix(docs, Mixture((5, 2))).collect())
    for source in "ab":
        rows = [row for row in plan if row.source == source]
        cumulative_targets = (
            np.arange(1, len(rows) + 1) * rows[0].target / rows[0].source_size
        )
        cumulative_copies = np.cumsum([row.copies for row in rows])
        offset = max((cumulative_copies - cumulative_targets).max(), 0) + 1e-9
        assert (
            offset < 1
            and np.floor(cumulative_targets + offset).tolist()
            == cumulative_copies.tolist()
        )
