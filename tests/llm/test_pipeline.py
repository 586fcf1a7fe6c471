"""Each corpus pipeline stage removes exactly the documents injected for that stage."""

from collections import Counter

import corpus_pipeline
from tests.llm.support import (
    replace_words,
    random_text,
    add_conflicting_columns,
    write_corpus,
)

BENCHMARK_ITEM = random_text("item", 30)
CLEAN_DOCS = [(n, random_text(n, 100), "en", f"source{n % 3}", None) for n in range(90)]
EDGE_CASE_DOCS = [
    (None, random_text("no id", 9), None, None, None),
    (90, None),
    (91, random_text("long", 30_000)),
]
# "grobnak" is an insult made up for the test.
INJECTED_DOCS_BY_STAGE = {
    "toxicity": [(n, f"{random_text(n, 50)} grobnak") for n in range(100, 120)],
    "exact_dedup": [
        (200, CLEAN_DOCS[0][1].replace(" ", "\n")),
        (201, ""),
        CLEAN_DOCS[1],
    ],
    "near_dedup": [
        (300, replace_words(CLEAN_DOCS[2][1], 40)),
        (301, replace_words(CLEAN_DOCS[2][1], 20, 70)),
    ],
    "decontamination": [
        (
            400,
            f"{random_text('before', 50)} {BENCHMARK_ITEM} {random_text('after', 50)}",
        )
    ],
}


def test_each_stage_produces_expected_rows(spark, tmp_path):
    rows = [
        *CLEAN_DOCS,
        *EDGE_CASE_DOCS,
        *(row for injected in INJECTED_DOCS_BY_STAGE.values() for row in injected),
    ]
    labels = [(n, 1, int(n >= 100)) for n in (*range(70), *range(100, 116))]
    corpus_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, BENCHMARK_ITEM)]
    )
    docs = add_conflicting_columns(
        spark.read.parquet(f"{corpus_dir}/documents.parquet"), "score", "kept"
    )
    columns = docs.columns
    expected_ids = Counter(row[0] for row in rows)

    *filter_stages, (_, mixing_stage) = corpus_pipeline.STAGES
    assert [name for name, _ in filter_stages] == list(INJECTED_DOCS_BY_STAGE)
    for name, stage in filter_stages:
        stage(spark, docs, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        docs = spark.read.parquet(f"{corpus_dir}/{name}")
        expected_ids -= Counter(row[0] for row in INJECTED_DOCS_BY_STAGE[name])
        assert docs.columns == columns
        assert Counter(row.doc_id for row in docs.collect()) == expected_ids, name

    counts = Counter(
        row.source for row in mixing_stage(spark, docs, corpus_dir).collect()
    )
    assert (
        counts["source0"] == 90 and abs(counts["source1"] - 2 * counts["source2"]) <= 2
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    mixed = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert mixed.columns == ["doc_id", "text", "lang", "source", "n_chars", "copy"]
    assert mixed.count() == 0
