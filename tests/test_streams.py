"""Tests for streaming jobs: batch boundaries, crash recovery, late data and corrections."""

import os
import uuid

import pytest
from dockpulse.sources import data_folder
from dockpulse.sources.data_folder import read_feed
from dockpulse.streaming import aggregates, alerts, rows
from tests.rows import (
    FEED_ARROW_SCHEMA,
    at,
    delivered,
    collect_records,
    snapshot,
    stored_rows,
    table,
    write_parquet,
)
from tests.stops import stop_at_commit
from tests.together import run_concurrently

# These jobs use a bounded lookback, so they are the most sensitive to many small micro-batches.
ON_TIME_JOBS = {
    "stream_drop_repeats": rows.DeduplicateSnapshots,
    "stream_network_bins": aggregates.NetworkBins,
    "stream_sliding_issue_rate": aggregates.SlidingIssueRate,
    "stream_outage_alerts": alerts.OutageAlerts,
    "stream_silent_stations": alerts.SilentStations,
}


class Collector:
    """Test harness that writes feed files to a streaming job's input directory and runs the job."""

    def __init__(self, kind, spark, folder):
        self.job = kind(spark, str(folder / "job"))
        self.inbox = folder / "inbox"

    def drop(self, minute, *snapshots):
        delivery = table(delivered({minute: snapshots}), FEED_ARROW_SCHEMA)
        write_parquet(self.inbox / f"{uuid.uuid4().hex}.parquet", delivery)

    def deliver(self, minute, *snapshots):
        self.drop(minute, *snapshots)
        return self.catch_up()

    def catch_up(self):
        self.job.catch_up(str(self.inbox))
        return self.job.read()


@pytest.fixture(scope="module")
def in_small_batches(spark, awkward_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("streams")
    feed_df = read_feed(spark, awkward_dir)
    return run_concurrently(
        lambda name: ON_TIME_JOBS[name](spark, str(folder / name)).replay(
            feed_df, batches=9
        ),
        ON_TIME_JOBS,
    )


@pytest.fixture(scope="module")
def from_disordered_files(spark, awkward_dir, tmp_path_factory):
    """Run each job with one file per batch: the feed's later half, then two overlapping in time."""
    folder = tmp_path_factory.mktemp("disorder")
    feed_rows = stored_rows(awkward_dir, data_folder.FEED)
    feed_rows.sort(key=lambda row: row["delivered_at"])
    midpoint = len(feed_rows) // 2
    for index, batch in enumerate(
        (feed_rows[midpoint:], feed_rows[:midpoint:2], feed_rows[1:midpoint:2])
    ):
        path = write_parquet(
            folder / f"inbox/{index}.parquet", table(batch, FEED_ARROW_SCHEMA)
        )
        os.utime(path, (index, index))

    def run_job(name):
        job = ON_TIME_JOBS[name](spark, str(folder / name))
        job.catch_up(str(folder / "inbox"), files_per_batch=1)
        return job.read()

    return run_concurrently(run_job, ON_TIME_JOBS)


@pytest.mark.parametrize(
    "after", [False, True], ids=["before the commit", "after the commit"]
)
def test_aggregate_counts_interrupted_batch_exactly_once(spark, tmp_path, after):
    collector = Collector(aggregates.StationPriority, spark, tmp_path)
    collector.deliver(15, snapshot(bikes=0))
    with stop_at_commit(1, after):
        collector.deliver(30, snapshot(minute=15), snapshot(minute=20))
    collector.catch_up()
    result_df = collector.deliver(45, snapshot(minute=30))
    assert collect_records(
        result_df, "total_observations", "rebalancing_priority_score"
    ) == [(4, 25)]


@pytest.mark.parametrize(
    "kind, column, expected",
    [
        (rows.DeduplicateSnapshots, "station_id", [(1,), (2,), (3,)]),
        (aggregates.NetworkBins, "observed_stations", [(3,)]),
    ],
)
def test_deduplication_is_idempotent_on_batch_replay(
    spark, tmp_path, kind, column, expected
):
    collector = Collector(kind, spark, tmp_path)
    collector.deliver(15, snapshot(1))
    collector.deliver(30, snapshot(1), snapshot(2), snapshot(2))
    # Simulate a crash after writing the batch but before committing the checkpoint.
    for filename in ("1", ".1.crc"):
        (tmp_path / "job/progress/table/commits" / filename).unlink()
    collector.catch_up()
    assert (
        collect_records(collector.deliver(45, snapshot(2), snapshot(3)), column)
        == expected
    )


def test_alert_is_raised_once_after_crash_between_commits(spark, tmp_path):
    collector = Collector(alerts.OutageAlerts, spark, tmp_path)
    collector.deliver(15, *[snapshot(minute=minute, bikes=0) for minute in (0, 5, 10)])
    with stop_at_commit(1, after=True):
        collector.deliver(
            30, *[snapshot(minute=minute, bikes=0) for minute in (15, 20, 25)]
        )
    assert collect_records(collector.catch_up(), "first_bin", "alert_bin") == [
        (at(0), at(25))
    ]


def test_correction_retracts_alert_and_long_outage_keeps_start_time(spark, tmp_path):
    def make_full_snapshots(station_id, start, end):
        return [
            snapshot(station_id, minute, bikes=10) for minute in range(start, end, 5)
        ]

    def collect_alerts(df):
        return collect_records(df, "station_id", "first_bin", "last_bin")

    collector = Collector(alerts.OutageAlerts, spark, tmp_path)
    alerts_df = collector.deliver(
        100, *make_full_snapshots(1, 0, 100), *make_full_snapshots(2, 70, 100)
    )
    assert collect_alerts(alerts_df) == [(1, at(0), at(95)), (2, at(70), at(95))]
    collector.deliver(
        200, *make_full_snapshots(1, 100, 200), snapshot(2, 85, second=20)
    )
    assert collect_alerts(
        collector.deliver(300, *make_full_snapshots(1, 200, 300))
    ) == [(1, at(0), at(295))]
    assert (
        collector.job.logged_since(collector.job.log.properties()["horizon"]).count()
        < 40
    )


def test_reporting_gap_is_detected_without_station_events_and_can_be_backfilled(
    spark, tmp_path
):
    def collect_gaps(df):
        return collect_records(df.filter("station_id = 1"), "last_seen_bin", "back_bin")

    collector = Collector(alerts.SilentStations, spark, tmp_path)
    assert collect_gaps(collector.deliver(40, snapshot(1, 0), snapshot(2, 35))) == [
        (at(0), None)
    ]
    assert collect_gaps(collector.deliver(60, snapshot(1, 55))) == [(at(0), at(55))]
    assert collect_gaps(collector.deliver(75, snapshot(1, 30))) == []
    assert collect_gaps(collector.deliver(2000, snapshot(1, 1995))) == [
        (at(55), at(1995))
    ]


def test_late_rows_are_quarantined_and_future_timestamps_do_not_close_bins(
    spark, tmp_path
):
    collector = Collector(aggregates.NetworkBins, spark, tmp_path)
    collector.deliver(15, snapshot(1, 0), snapshot(9, 5000))
    collector.deliver(30, snapshot(1, 0), snapshot(3, tbin_utc=None))
    collector.drop(120, snapshot(2, 0))
    result_df = collector.deliver(121, snapshot(4, 0))
    counts = collect_records(
        result_df, "time_bin", "observed_stations", "operational_stations"
    )
    assert counts == [(at(0), 2, 3), (at(5000), 1, 1)]
    assert collect_records(collector.job.read_left_out(), "station_id") == [(3,), (4,)]


def test_deduplication_does_not_read_expired_snapshots(spark, tmp_path):
    collector = Collector(rows.DeduplicateSnapshots, spark, tmp_path)
    pre_epoch_minute = -60 * 365 * 24 * 60
    assert (
        collector.deliver(
            pre_epoch_minute + 15, *[snapshot(1, pre_epoch_minute)] * 2
        ).count()
        == 1
    )
    # Corrupt the file so that any batch that still reads the expired snapshot fails.
    [expired_file] = (tmp_path / "job/table").rglob("*.parquet")
    original_bytes = expired_file.read_bytes()
    expired_file.write_bytes(bytes(len(original_bytes)))
    for minute in (0, 300, 300, 600):
        collector.deliver(
            minute + 15, *[snapshot(station_id, minute) for station_id in range(10)] * 2
        )
    expired_file.write_bytes(original_bytes)
    assert collector.job.read().count() == 31


def test_staged_rows_are_partitioned_by_date(spark, tmp_path):
    collector = Collector(rows.StageSnapshots, spark, tmp_path)
    assert collector.deliver(200, snapshot(minute=0), snapshot(minute=180)).count() == 2
    partitions = sorted(
        path.name for path in (tmp_path / "job/table").glob("observation_date=*")
    )
    assert partitions == ["observation_date=2025-12-02", "observation_date=2025-12-03"]
