"""Queries that build a table from the history and refresh it incrementally from the feed."""

from pyspark.sql import DataFrame, SparkSession

from dockpulse.plans import backfill
from dockpulse.plans.incremental import CurrentReadings, HourlyMart, StationMart
from dockpulse.schema import RAW_COLUMNS
from dockpulse.sources.data_folder import read_feed, read_history
from dockpulse.sources.deliveries import delivery_batches
from dockpulse.storage.workspace import create_output_folder


def _run_incremental_refresh(
    table_cls: type[CurrentReadings | StationMart | HourlyMart],
    spark: SparkSession,
    data_dir: str,
) -> DataFrame:
    target = table_cls(spark, create_output_folder(spark, "refresh"))
    target.apply(read_history(spark, data_dir), "history")
    for batch_id, batch in delivery_batches(read_feed(spark, data_dir)):
        target.apply(batch, batch_id)
    return target.read()


def upsert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's late rows and corrections, keeping one row per station and bin."""
    return _run_incremental_refresh(CurrentReadings, spark, data_dir)


def refresh_station_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the station mart incrementally with each feed batch."""
    return _run_incremental_refresh(StationMart, spark, data_dir)


def refresh_network_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the hourly mart incrementally, updating the hours affected by each feed batch."""
    return _run_incremental_refresh(HourlyMart, spark, data_dir)


def backfill_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily station table, then backfill the dates affected by the feed."""
    history = read_history(spark, data_dir).select(*RAW_COLUMNS)
    feed = read_feed(spark, data_dir).select(*RAW_COLUMNS)
    path = f"{create_output_folder(spark, 'backfill')}/station_days"
    backfill.build_station_days(history, path)
    return backfill.backfill_station_days(history.unionByName(feed), feed, path)
