"""Tests for syncing the raw table and marts with the lake across overwrites, retries and crashes."""

import pytest

from dockpulse.operators.staging import stage_snapshots
from dockpulse.operators.stations import station_performance
from dockpulse.plans.build import (
    HOURLY_MART,
    STATION_MART,
    BuildFailedError,
    Destination,
)
from dockpulse.plans.sync import lake_table, sync_lake
from dockpulse.queries import ingestion
from dockpulse.sources import data_folder, files
from dockpulse.sources.lake import plan_landings
from tests.compare import assert_same_rows
from tests.rows import (
    INCOMING_FILES_ARROW_SCHEMA,
    as_district_export,
    at,
    create_df,
    make_incoming_file,
    parquet_bytes,
    collect_records,
    snapshot,
    table,
)
from tests.stops import stop_at_commit


@pytest.mark.parametrize("folder", ["tiny_dir", "empty_dir"])
def test_synced_mart_matches_full_recompute_from_current_files(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    source_files_df = data_folder.read_source_files(spark, data_dir)
    plan_df = plan_landings(
        source_files_df, data_folder.read_lake_objects(spark, data_dir)
    )
    raw_df = files.read_incoming_files(
        source_files_df.join(plan_df.filter("is_current"), "file_id", "left_semi")
    )
    expected_df = station_performance(stage_snapshots(raw_df))
    assert_same_rows(ingestion.sync_lake_marts(spark, data_dir), expected_df)


def test_sync_removes_replaced_rows_despite_crash_and_failed_quality_checks(spark):
    def make_export(*rows):
        return parquet_bytes(as_district_export(table(rows)))

    destination = Destination.new(spark)
    initial_files = [
        make_incoming_file(1, "a", make_export(snapshot(1, 0))),
        make_incoming_file(2, "b", make_export(snapshot(2, 60))),
    ]
    assert sync_lake(
        create_df(spark, initial_files, INCOMING_FILES_ARROW_SCHEMA), destination
    )[1][:3] == ("load", "updated", 2)

    duplicates_parquet = parquet_bytes(table([snapshot(3, 60)] * 2))
    overwrite_df = create_df(
        spark,
        [make_incoming_file(3, "a", duplicates_parquet, allow_overwrite=True)],
        INCOMING_FILES_ARROW_SCHEMA,
    )
    with stop_at_commit(2):
        sync_lake(overwrite_df, destination)
    for expected_load in (("updated", 2), ("unchanged", 0)):
        with pytest.raises(BuildFailedError, match="unique_key") as exc_info:
            sync_lake(overwrite_df, destination)
        assert exc_info.value.report[1][1:3] == expected_load
    raw_df = lake_table(spark, destination).read()
    assert collect_records(raw_df, "object_name", "station_id") == [
        ("a", 3),
        ("a", 3),
        ("b", 2),
    ]
    assert collect_records(
        spark.table(destination.table(STATION_MART)), "station_id"
    ) == [(2,), (3,)]
    assert collect_records(
        spark.table(destination.table(HOURLY_MART)), "hour_start_utc"
    ) == [(at(60),)]
