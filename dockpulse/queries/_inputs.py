"""Input DataFrames shared across queries, each derived from a data folder's history table."""

from pyspark.sql import DataFrame, SparkSession

from dockpulse.operators.network import network_hourly
from dockpulse.operators.readings import latest_readings
from dockpulse.operators.staging import stage_snapshots
from dockpulse.operators.stations import station_performance
from dockpulse.sources.data_folder import read_history


def staged_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all history rows with the staging transformations applied."""
    return stage_snapshots(read_history(spark, data_dir))


def station_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station mart without materializing it, so Spark can prune unused columns."""
    return station_performance(staged_history(spark, data_dir))


def hourly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly mart without materializing it, so Spark can prune unused columns."""
    return network_hourly(staged_history(spark, data_dir))


def history_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading per station and bin, with its counts and status."""
    return latest_readings(read_history(spark, data_dir))
