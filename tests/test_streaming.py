"""Tests that streaming results match batch results after late data, restarts and replays."""

import re

import pyarrow.parquet as pq
import pytest

from footfall.jobs.streams import run_stream
from footfall.queries import streams_sql
from footfall.schemas import CHECKINS
from tests.support import (
    arrow_table,
    assert_same_table,
    timestamp_at,
    executed_plans,
    collect_sorted_rows,
    run_sql,
    scalar_sql,
    write_dataset,
)


def remove_last_batch_commit(output_dir) -> None:
    """Delete the latest commit log entry to simulate a crash between batch write and commit."""
    commits_dir = output_dir / "progress" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "name",
    [
        "review-feed",
        "monthly-counts",
        "impossible-travel",
        "recent-neighbors",
        "business-eligibility",
    ],
)
def test_restart_does_not_lose_or_duplicate_rows(spark, awkward, tmp_path, name):
    source_name = "feed_lines" if name == "review-feed" else "reviews"
    rows = pq.read_table(f"{awkward}/{source_name}.parquet")
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    pq.write_table(rows.slice(len(rows) // 3), input_dir / "first.parquet")
    run_stream(spark, name, input_dir, output_dir, awkward)
    remove_last_batch_commit(output_dir)
    pq.write_table(rows.slice(0, len(rows) // 3), input_dir / "second.parquet")
    result = run_stream(spark, name, input_dir, output_dir, awkward).toArrow()

    sql = getattr(streams_sql, f"STREAM_{name.upper().replace('-', '_')}")
    assert_same_table(result, run_sql(awkward, sql))
    if name == "review-feed":
        line_count = scalar_sql(
            awkward, "SELECT count(*) FROM feed_lines WHERE feed = 'review'"
        )
        quarantined_count = spark.read.parquet(str(output_dir / "quarantine")).count()
        assert quarantined_count == line_count - sum(result["versions"].to_pylist())


def test_late_checkin_can_retract_impossible_travel_result(spark, tmp_path):
    businesses = [
        {"business_id": business_id, "latitude": 0, "longitude": lon}
        for business_id, lon in [("a", 0), ("b", 90)]
    ]
    data_dir = write_dataset(tmp_path / "tables", businesses=businesses)
    (tmp_path / "inbox").mkdir()

    def ingest_checkins(*checkins):
        rows = [
            (f"r{hour}", "u", business_id, 5.0, timestamp_at(hour))
            for business_id, hour in checkins
        ]
        pq.write_table(
            arrow_table(rows, CHECKINS), tmp_path / "inbox" / f"{rows[0][0]}.parquet"
        )
        return collect_sorted_rows(
            run_stream(
                spark,
                "impossible-travel",
                tmp_path / "inbox",
                tmp_path / "out",
                data_dir,
            )
        )

    assert ingest_checkins(("a", -2), ("b", 1)) == [("u", 2, 1, timestamp_at(1), False)]
    with executed_plans(spark) as plans:
        assert ingest_checkins(("unknown", -1)) == []
    # Partition pruning and predicate pushdown limit the state scan to the late row's year and month.
    plan_text = "".join(plans)
    assert re.search(r"PartitionFilters: \[[^]]*shelf#\d+L = 403[89]\)", plan_text)
    assert "EqualTo(month,2019-12-31)" in plan_text
