"""Recurring job that syncs a raw table and the marts with a lake, for multi-file sources.

Changes are detected by comparing the lake's manifest with the raw table itself. The job needs no
other state, so it can simply be rerun after an interruption at any point.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from dockpulse.functions.columns import hash_bucket, sum_or_zero
from dockpulse.operators.staging import stage_snapshots
from dockpulse.plans.build import (
    Destination,
    MartConfig,
    StepResult,
    run_steps,
    mart_steps,
)
from dockpulse.sources.lake import OBJECT_VERSION_COLUMNS, Lake
from dockpulse.storage.catalog import create_database, get_table_location
from dockpulse.storage.versioned import VersionedTable
from dockpulse.storage.workspace import materialize

LAKE_TABLE = "lake_snapshots"
# Number of hash partitions. An object's rows share one, so deleting them rewrites only that one.
TABLE_PARTS = 32


def lake_table(spark: SparkSession, destination: Destination) -> VersionedTable:
    """Return the table of raw rows from each object's current file, with object name and checksum."""
    folder = get_table_location(spark, destination.table(LAKE_TABLE))
    return VersionedTable(spark, folder, hash_bucket("object_name", TABLE_PARTS))


def _load_changes(lake: Lake, raw_table: VersionedTable) -> StepResult:
    """Insert rows from new and replaced objects and delete superseded rows in a single commit."""
    current_df = lake.manifest().filter("folder IS NOT NULL")
    if raw_table.exists():
        loaded_df = materialize(
            raw_table.read().select(*OBJECT_VERSION_COLUMNS).distinct()
        )
        pending_df = materialize(
            current_df.join(loaded_df, OBJECT_VERSION_COLUMNS, "left_anti")
        )
        stale_df = materialize(
            loaded_df.join(current_df, OBJECT_VERSION_COLUMNS, "left_anti")
        )
        partitions = raw_table.partitions_of(stale_df)
        retained_df = raw_table.read(partitions).join(
            stale_df, OBJECT_VERSION_COLUMNS, "left_anti"
        )
        raw_table.replace(
            lake.read_objects(pending_df).unionByName(retained_df),
            partitions=partitions,
        )
    else:
        pending_df = current_df
        raw_table.replace(lake.read_objects(pending_df))
    inserted_count = pending_df.agg(sum_or_zero("row_count")).first()[0]
    return StepResult(
        "load", "updated" if inserted_count else "unchanged", inserted_count
    )


def sync_steps(
    incoming_files: DataFrame,
    destination: Destination,
    config: MartConfig = MartConfig(),
) -> Iterator[StepResult]:
    """Run the sync on ``incoming_files``, yielding each step's result as it completes.

    The land step reports the number of changed objects; the load step reports inserted rows.
    """
    spark = incoming_files.sparkSession
    lake = Lake(spark, destination.lake)
    changed_count = lake.land_offers(incoming_files).filter("is_current").count()
    yield StepResult("land", "updated" if changed_count else "unchanged", changed_count)

    create_database(spark, destination.database, destination.database_folder)
    raw_table = lake_table(spark, destination)
    yield _load_changes(lake, raw_table)
    yield from mart_steps(stage_snapshots(raw_table.read()), destination, config)


def sync_lake(
    incoming_files: DataFrame,
    destination: Destination,
    config: MartConfig = MartConfig(),
) -> list[StepResult]:
    """Land the files, update the raw table, and rebuild and check the marts; return step results.

    Failed checks raise ``BuildFailedError``, but do not roll back writes or block later runs.
    """
    return run_steps(sync_steps(incoming_files, destination, config))
