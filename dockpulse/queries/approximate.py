"""Approximate queries that accept a bounded error in exchange for lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from dockpulse.operators import sketches
from dockpulse.session import bounded_tasks
from dockpulse.sources.data_folder import read_feed, read_history
from dockpulse.sources.snapshots import with_row_id
from dockpulse.storage.catalog import create_job_database, publish_table


def approx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stations, bins and their pairs, daily and overall, from stored daily sketches."""
    table = f"{create_job_database(spark, 'sketches')}.daily_coverage"
    sketches_df = publish_table(
        sketches.coverage_sketches(read_history(spark, data_dir)), table
    )
    return sketches.coverage_by_date(sketches_df)


def approx_occupancy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower, middle and upper occupancy quantiles for each station."""
    return sketches.occupancy_quantiles(read_history(spark, data_dir))


def approx_feed_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate snapshot arrival latency per hour."""
    return sketches.approx_feed_delay(read_feed(spark, data_dir))


def approx_chatty_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter stations whose row volume skews network metrics."""
    return sketches.approx_chatty_stations(read_history(spark, data_dir))


def sampled_issue_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate issue rates from a stored sample of 1,000 rows per station."""
    history = read_history(spark, data_dir)
    table = f"{create_job_database(spark, 'samples')}.sampled_snapshots"
    with bounded_tasks(history):
        sample_df = publish_table(
            sketches.sample_per_station(with_row_id(history)), table
        )
    return sketches.sampled_issue_rates(history, sample_df)
