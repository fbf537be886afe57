"""Queries that replay the stored feed through a streaming job and return its final output."""

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from dockpulse.sources.data_folder import read_feed, read_history
from dockpulse.storage.workspace import create_output_folder
from dockpulse.streaming import aggregates, alerts, rows
from dockpulse.streaming.job import StreamJob

Job = TypeVar("Job", bound=StreamJob)


def _create_job(job_cls: type[Job], spark: SparkSession, feed: DataFrame) -> Job:
    """Create a job in a new folder, capping state partitions at max(core count, feed file count)."""
    max_partitions = max(spark.sparkContext.defaultParallelism, len(feed.inputFiles()))
    num_partitions = min(
        max_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return job_cls(spark, create_output_folder(spark, "stream"), num_partitions)


def _replay_feed(
    job_cls: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    feed = read_feed(spark, data_dir)
    return _create_job(job_cls, spark, feed).replay(feed)


def stream_stage_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and append every feed row exactly once."""
    return _replay_feed(rows.StageSnapshots, spark, data_dir)


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent and copied snapshots in the feed, dropping late rows."""
    return _replay_feed(rows.DeduplicateSnapshots, spark, data_dir)


def stream_baseline_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed rows whose stock is far from the historical baseline for that station and hour."""
    feed = read_feed(spark, data_dir)
    job = _create_job(rows.BaselineDeviation, spark, feed)
    return job.learn(read_history(spark, data_dir)).replay(feed)


def stream_network_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate network counts per five-minute bin, finalizing each bin after two hours."""
    return _replay_feed(aggregates.NetworkBins, spark, data_dir)


def stream_network_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly mart from the feed, updating hours as late rows arrive."""
    return _replay_feed(aggregates.NetworkHourly, spark, data_dir)


def stream_station_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's rebalancing score and priority level from the feed."""
    return _replay_feed(aggregates.StationPriority, spark, data_dir)


def stream_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known state of each station."""
    return _replay_feed(aggregates.CurrentState, spark, data_dir)


def stream_sliding_issue_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's issue rate over a one-hour window that slides every 15 minutes."""
    return _replay_feed(aggregates.SlidingIssueRate, spark, data_dir)


def stream_outage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per outage in which a station stays empty or full for 30 minutes."""
    return _replay_feed(alerts.OutageAlerts, spark, data_dir)


def stream_silent_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stations that stopped reporting for more than 30 minutes, and when they resumed."""
    return _replay_feed(alerts.SilentStations, spark, data_dir)
