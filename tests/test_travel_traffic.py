"""Tests that an impossible-travel micro-batch materializes its trajectory stops only once."""

from footfall.operators import trajectories
from footfall.schemas import CHECKINS
from footfall.session import TASK_ROWS
from footfall.streaming.travel import ImpossibleTravel
from tests.support import timestamp_at, collect_sorted_rows, settings


def test_large_batch_skips_redundant_checkpoint(spark, frame, tmp_path, monkeypatch):
    monkeypatch.delattr(trajectories, "checkpoint")
    locations = [("b0", 0.0, 0.0), ("b1", 0.0, 90.0)]
    businesses_df = frame(
        locations, "business_id string, latitude double, longitude double"
    )
    checkins = [
        (f"r{n}", f"u{n // 10}", f"b{n % 10 // 9}", 5.0, timestamp_at(n))
        for n in range(30)
    ]
    job = ImpossibleTravel(spark, tmp_path, businesses_df)
    with settings(spark, {TASK_ROWS: 29}):
        changes_df = job.changes(job.prepare(frame(checkins, CHECKINS)), 1)
    assert collect_sorted_rows(changes_df) == [
        (f"u{n}", 10, 1, timestamp_at(10 * n + 9), False) for n in range(3)
    ]
