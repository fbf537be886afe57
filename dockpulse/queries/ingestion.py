"""Queries on source files, the lake and the batch build."""

from collections.abc import Iterable
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from dockpulse.plans.build import STATION_MART, Destination, StepResult, build_steps
from dockpulse.plans.sync import sync_steps
from dockpulse.schema import RAW_COLUMNS
from dockpulse.sources import files, lake, snapshots
from dockpulse.sources.data_folder import (
    DISTRICT,
    FEED,
    HISTORY,
    SNAPSHOT_TABLES,
    read_lake_objects,
    read_source_files,
    table_path,
)
from dockpulse.sources.deliveries import delivery_batches
from dockpulse.storage.catalog import create_report_df
from dockpulse.storage.workspace import create_output_folder


def batch_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch build on the history, and report on each step even if one fails."""
    steps = build_steps(spark, table_path(data_dir, HISTORY), Destination.new(spark))
    rows = [(step.step, step.action, step.row_count) for step in steps]
    return create_report_df(spark, rows, "step string, action string, row_count bigint")


def _report_on_runs(
    spark: SparkSession, runs: Iterable[Iterable[StepResult]]
) -> DataFrame:
    rows = [
        (run_number, step.step, step.action, step.row_count)
        for run_number, steps in enumerate(runs, start=1)
        for step in steps
    ]
    return create_report_df(
        spark, rows, "run bigint, step string, action string, row_count bigint"
    )


def batch_build_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: interrupt a build after landing, restart it, and then rerun it."""
    source = table_path(data_dir, DISTRICT)
    destination = Destination.new(spark)
    interrupted_run = list(islice(build_steps(spark, source, destination), 2))
    restarted_run = list(build_steps(spark, source, destination))
    repeated_run = list(build_steps(spark, source, destination))
    return _report_on_runs(spark, [interrupted_run, restarted_run, repeated_run])


def batch_build_changed_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a source change: build, then rerun on different data without and with overwrite."""
    destination, runs = Destination.new(spark), []
    for table, overwrite in ((DISTRICT, False), (FEED, False), (FEED, True)):
        steps = list(
            build_steps(
                spark, table_path(data_dir, table), destination, table, overwrite
            )
        )
        runs.append(steps)
        if steps[0].action == "failed":
            break
    return _report_on_runs(spark, runs)


def scan_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the district export, normalizing its timestamps and narrow integers to the raw schema."""
    return snapshots.scan_snapshots(spark, table_path(data_dir, DISTRICT)).select(
        *RAW_COLUMNS
    )


def validate_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each snapshot table for landing, and report row and column counts if it is valid."""
    rows = []
    for table in SNAPSHOT_TABLES:
        try:
            source_info = files.validate_source(spark, table_path(data_dir, table))
            rows.append((table, True, source_info.row_count, source_info.column_count))
        except files.InvalidSourceError:
            rows.append((table, False, None, None))
    schema = "source string, is_valid boolean, row_count bigint, column_count bigint"
    return create_report_df(spark, rows, schema)


def land_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each snapshot table in a new lake, and return the lake's manifest."""
    folder = create_output_folder(spark, "lake")
    for table in SNAPSHOT_TABLES:
        lake.land_raw(
            spark, table_path(data_dir, table), folder, f"raw/{table}.parquet", table
        )
    return lake.Lake(spark, folder).manifest().drop("landed_at")


def land_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the incoming files in a lake seeded with the existing objects; report on each file."""
    target_lake = lake.Lake(spark, create_output_folder(spark, "lake"))
    target_lake.adopt(read_lake_objects(spark, data_dir))
    return target_lake.land_offers(read_source_files(spark, data_dir))


def sync_lake_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and load the incoming files in three runs, and return the station mart."""
    destination = Destination.new(spark)
    lake.Lake(spark, destination.lake).adopt(read_lake_objects(spark, data_dir))
    for _, incoming_files in delivery_batches(
        read_source_files(spark, data_dir), arrived="offered_at"
    ):
        list(sync_steps(incoming_files, destination))
    return spark.table(destination.table(STATION_MART))


def validate_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each incoming file exists, is Parquet, has the raw columns and is not empty."""
    validation_df = files.validate_incoming_files(read_source_files(spark, data_dir))
    return validation_df.select(
        "file_id", "verdict", "missing_columns", "row_count", "column_count"
    )


def fingerprint_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming file's checksum and how many times the same content was received."""
    return files.fingerprint_incoming_files(read_source_files(spark, data_dir))


def profile_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each incoming file's size, shape and schema to detect small files and schema drift."""
    return files.profile_incoming_files(read_source_files(spark, data_dir))


def source_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the schemas received from each provider to show when an exporter changed."""
    return files.summarize_incoming_schemas(read_source_files(spark, data_dir))


def scan_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all incoming files into a single raw DataFrame with row-level lineage."""
    return files.read_incoming_files(read_source_files(spark, data_dir))
