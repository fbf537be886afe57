"""Tests for reading and staging snapshots."""

from datetime import UTC, date, datetime

import pyarrow as pa
import pytest

from dockpulse.operators import staging
from dockpulse.schema import RAW_COLUMNS
from dockpulse.sources.snapshots import scan_snapshots
from dockpulse.storage.catalog import publish_table, publish_view
from tests.compare import assert_same_rows
from tests.edge_cases import EDGE_ROWS
from tests.rows import (
    as_district_export,
    create_df,
    collect_records,
    snapshot,
    table,
    write_parquet,
)


def stage_row(spark, **overrides):
    return collect_records(
        staging.stage_snapshots(create_df(spark, [snapshot(**overrides)]))
    )[0]


@pytest.mark.parametrize(
    "nanos, instant",
    [
        (1764633649123456999, datetime(2025, 12, 2, 0, 0, 49, 123456, UTC)),
        (-1999, datetime(1969, 12, 31, 23, 59, 59, 999999, UTC)),
        (None, None),
    ],
)
def test_timestamps_are_truncated_toward_zero(spark, nanos, instant):
    assert stage_row(spark, ts_utc=nanos)["observed_at"] == instant


def test_calendar_columns_use_utc_time_bin(spark):
    row = stage_row(spark, minute=115, second=600)
    calendar = row["observation_date"], row["observation_hour"], row["weekday_name"]
    assert calendar == (date(2025, 12, 2), 23, "Tuesday")


@pytest.mark.parametrize(
    "changes, flags",
    [
        ({"bikes": 0}, (False, True, False)),
        ({"bikes": 12}, (False, False, True)),
        ({"bikes": 0, "capacity": 0}, (False, True, False)),
        ({"bikes": 0, "status": "CLOSED"}, (True, False, False)),
        ({"bikes": 0, "status": "ok"}, (False, False, False)),
        ({"bikes": 0, "status": None}, (None, None, False)),
        ({"bikes": None}, (False, None, None)),
    ],
)
def test_state_flags_follow_three_valued_logic(spark, changes, flags):
    row = stage_row(spark, **changes)
    assert (row["is_closed"], row["is_empty"], row["is_full"]) == flags


def test_invalid_counts_are_flagged_but_not_corrected(spark):
    row = stage_row(spark, bikes=12, mechanical=None, ebike=-1)
    assert row["available_docks"] == -2
    assert row["has_bikes_over_capacity"] and row["has_negative_count"]
    assert row["has_inconsistent_bike_total"] is None


def test_chained_transforms_match_stage_snapshots(spark):
    raw_df = create_df(spark, EDGE_ROWS)
    transformed_df = (
        raw_df.transform(staging.decode_timestamps)
        .transform(staging.utc_calendar)
        .transform(staging.derive_docks)
        .transform(staging.state_flags)
        .transform(staging.quality_flags)
        .transform(staging.standardize_columns)
    )
    assert_same_rows(
        transformed_df.select(*staging.STAGED_COLUMNS), staging.stage_snapshots(raw_df)
    )


def test_staging_view_is_not_materialized_and_reflects_source_updates(spark, database):
    raw_table = f"{database}.raw"
    view = f"{database}.staged"
    publish_table(create_df(spark, EDGE_ROWS[:2]), raw_table)
    assert staging.create_staging_view(spark, raw_table, view).count() == 2
    publish_table(create_df(spark, EDGE_ROWS), raw_table)
    assert spark.catalog.getTable(view).tableType == "VIEW"
    assert_same_rows(
        spark.table(view), staging.stage_snapshots(create_df(spark, EDGE_ROWS))
    )


def test_published_view_can_be_queried_by_name(spark):
    publish_view(staging.stage_snapshots(create_df(spark, EDGE_ROWS)), "edge_rows")
    assert spark.sql("SELECT count_if(is_empty) FROM edge_rows").first()[0] == 2


def cast_timestamps(raw, dtype):
    timestamps = {
        name: raw[name].cast(pa.timestamp("ns")).cast(dtype)
        for name in ("ts_utc", "tbin_utc")
    }
    return pa.table(
        {name: timestamps.get(name, raw[name]) for name in raw.column_names}
    )


@pytest.mark.parametrize(
    "export",
    [
        as_district_export,
        lambda raw: cast_timestamps(raw, pa.timestamp("ns", "UTC")),
        lambda raw: cast_timestamps(raw, pa.timestamp("ns")),
        lambda raw: cast_timestamps(raw, pa.timestamp("ms")),
    ],
    ids=[
        "district",
        "nanoseconds",
        "nanoseconds without zone",
        "milliseconds without zone",
    ],
)
def test_scan_normalizes_export_formats_to_raw_schema(spark, tmp_path, export):
    path = write_parquet(tmp_path / "export.parquet", export(table(EDGE_ROWS)))
    assert_same_rows(scan_snapshots(spark, path).select(*RAW_COLUMNS), table(EDGE_ROWS))
