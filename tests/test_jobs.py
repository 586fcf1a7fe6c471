"""Tests for data preparation job outputs and reruns. Malformed records are synthetic."""

import json
from pathlib import Path

import pytest

from footfall import cli
from footfall.jobs import ingest, splitting, visit_tables
from footfall.schemas import BUSINESSES, CHECKINS, PHOTOS, USERS
from footfall.sources.delimited import read_csv, write_csv
from tests.support import timestamp_at, read_part_file_lines, collect_sorted_rows


def _run_job(spark, *args):
    return cli.run_job(spark, cli.build_parser().parse_args(list(map(str, args))))


def _list_part_files(directory: Path) -> set:
    return set(directory.rglob("part-*"))


@pytest.mark.parametrize("job", cli.JOBS)
def test_job_raises_on_missing_input(spark, tmp_path, job):
    missing_path = tmp_path / "nowhere"
    required_params = [
        param
        for param in cli._get_job_parameters(cli.JOBS[job])
        if param.default is param.empty
    ]
    args_by_job = {"query": ["monthly_counts"], "stream": ["monthly-counts"]}
    leading_args = args_by_job.get(job, [missing_path] * (len(required_params) - 2))
    with pytest.raises(FileNotFoundError, match="missing input"):
        _run_job(spark, job, *leading_args, missing_path, tmp_path / "output")
    assert not (tmp_path / "output").exists()


def test_job_settings_are_exposed_as_cli_options():
    options = cli.build_parser().parse_args(
        ["curate", "in", "out", "--min-user-reviews", "5"]
    )
    assert (options.min_user_reviews, options.max_kmh, options.input_format) == (
        5,
        900,
        "json",
    )


def test_export_knowledge_graph_writes_tsv_files(spark, frame, tmp_path):
    rows = [
        (f"r{n}", "xy"[n % 2], "yz"[n // 5], 1.0, timestamp_at(n)) for n in range(10)
    ]
    write_csv(frame([*rows, rows[0]], CHECKINS), tmp_path, "checkin")
    splitting.export_knowledge_graph(spark, tmp_path, tmp_path)
    assert read_part_file_lines(tmp_path / "train.tsv")[:2] == ["x\ty\t2", "y\ty\t1"]
    assert read_part_file_lines(tmp_path / "test.tsv") == ["x\tz\t1", "y\tz\t1"]
    assert read_part_file_lines(tmp_path / "entities.tsv") == [
        "0\tx",
        "1\ty",
        "2\ty_poi",
        "3\tz",
    ]
    assert read_part_file_lines(tmp_path / "relations.tsv") == ["0\treview"]


def test_shard_feed_preserves_valid_records_in_order(spark, tmp_path):
    records = [json.dumps({"user_id": f"é{n}"}, ensure_ascii=False) for n in range(10)]
    (tmp_path / "user.json").write_text(
        "\n".join(["{}", *records[:4], "oops", *records[4:]])
    )
    _run_job(spark, "shard-feed", tmp_path, tmp_path, "--shards", 3, "--after-line", 1)
    shards = [
        read_part_file_lines(tmp_path / "shards" / f"shard={n}") for n in (1, 2, 3)
    ]
    assert shards == [records[:3], records[3:6], records[6:]]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "rejected")), "line_no", "line"
    ) == [(6, "oops")]


def test_merge_feed_is_idempotent(spark, tmp_path):
    records = [
        {"review_id": r, "business_id": "b", "stars": s}
        for r, s in [("r", 1), ("s", 2), ("r", 3)]
    ]
    (tmp_path / "review.json").write_text("\n".join(map(json.dumps, records)))
    for _ in range(2):
        merged_df = ingest.merge_feed(spark, tmp_path, tmp_path)
        assert collect_sorted_rows(merged_df, "review_id", "stars", "source_line") == [
            ("r", 3, 3),
            ("s", 2, 2),
        ]


def test_merge_covisitation_is_idempotent(frame, tmp_path):
    existing_df = frame([(1, 10), (2, 30)], "user_id long, item_id long")
    incoming_df = frame([(1, 10), (1, 20)], "user_id long, item_id long")
    expected = [
        (10, 10, False),
        (10, 20, True),
        (20, 10, True),
        (20, 20, True),
        (30, 30, False),
    ]
    for _ in range(2):
        assert (
            collect_sorted_rows(
                visit_tables.merge_covisitation(existing_df, incoming_df, tmp_path)
            )
            == expected
        )


def test_export_cold_start_writes_cohort(spark, tmp_path):
    train = "".join(f"{user} 1 1\n" * user for user in range(1, 15))
    for split, text in {
        "train": train,
        "validation": "",
        "test": "2 9 4\n3 5 1\n2 7 1\n",
    }.items():
        (tmp_path / f"{split}.tsv").write_text(text)
    exported_df = visit_tables.export_cold_start(spark, tmp_path, tmp_path)
    assert collect_sorted_rows(
        exported_df, "position", "item_id", "history_length"
    ) == [(0, 9, 4), (2, 7, 4)]
    assert read_part_file_lines(tmp_path / "cold_start_test.tsv") == [
        "2\t9\t4",
        "2\t7\t1",
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / visit_tables.COHORT))
    ) == [(1, 1), (2, 4)]
