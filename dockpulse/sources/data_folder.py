"""Paths and readers for the data folder, which stores five tables as ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from dockpulse.sources.snapshots import scan_snapshots

HISTORY = "station_snapshots"
FEED = "snapshot_feed"
DISTRICT = "district_snapshots"
SOURCE_FILES = "source_files"
LAKE_OBJECTS = "lake_objects"
SNAPSHOT_TABLES = (HISTORY, FEED, DISTRICT)
TABLES = (*SNAPSHOT_TABLES, SOURCE_FILES, LAKE_OBJECTS)


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical snapshots."""
    return scan_snapshots(spark, table_path(data_dir, HISTORY))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incremental snapshot feed, including record ID, delivery ID and arrival time."""
    return scan_snapshots(spark, table_path(data_dir, FEED))


def read_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incoming export files, with their bytes in the ``content`` column."""
    return spark.read.parquet(table_path(data_dir, SOURCE_FILES))


def read_lake_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the names and metadata of the lake objects that predate the incoming files."""
    return spark.read.parquet(table_path(data_dir, LAKE_OBJECTS))
