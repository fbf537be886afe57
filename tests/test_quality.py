"""Tests for the audit, profiler and data quality checks, covering passing and failing cases."""

import math

import pytest
from pyspark.sql import functions as F

from dockpulse.operators import audit, checks, profiling
from dockpulse.operators.network import HOURLY_RATES, network_hourly
from dockpulse.operators.staging import stage_snapshots
from dockpulse.operators.stations import STATION_RATES, station_performance
from dockpulse.storage.workspace import materialize
from tests.edge_cases import EDGE_ROWS
from tests.rows import at, create_df, collect_records, snapshot, make_valid_rows


def build_staging_and_marts(spark, rows):
    staged = stage_snapshots(create_df(spark, rows))
    return (
        staged,
        materialize(station_performance(staged)),
        materialize(network_hourly(staged)),
    )


def failures(staged, stations, hourly):
    results = collect_records(checks.run_checks(staged, stations, hourly))
    assert len(results) == 29
    assert all(check["passed"] == (check["failures"] == 0) for check in results)
    return {
        (check["relation"], check["kind"], check["subject"]): check["failures"]
        for check in results
        if not check["passed"]
    }


@pytest.fixture(scope="module")
def sound(spark):
    return build_staging_and_marts(spark, make_valid_rows())


def test_audit_handles_edge_cases(spark):
    report = audit.raw_quality_report(create_df(spark, EDGE_ROWS))
    assert tuple(report.first()) == (13, 6, 4, 0, 2, 1, 1, 1, 2, 1, 1)


def test_profiler_is_stricter_than_audit(spark):
    raw = create_df(
        spark,
        [snapshot(), snapshot(), snapshot(temp_C=math.nan), snapshot(2, ebike=None)],
    )
    report = audit.raw_quality_report(raw).first()
    assert (report.duplicate_rows, profiling.profile_duplicates(raw).first()[0]) == (
        2,
        3,
    )
    assert report.inconsistent_bike_totals == 0
    assert profiling.profile_validity(raw).first().inconsistent_total == 1
    assert report.rows_with_missing_values == 1
    missing = profiling.profile_missing(raw)
    assert collect_records(missing, "column_name", "missing_count") == [
        ("ebike", 1),
        ("temp_C", 1),
    ]


def test_all_checks_pass_on_valid_rows(sound):
    assert failures(*sound) == {}


def test_dirty_rows_fail_expected_checks(spark):
    assert failures(*build_staging_and_marts(spark, EDGE_ROWS)) == {
        ("staging", "not_null", "station_name"): 1,
        ("staging", "not_null", "is_empty"): 1,
        ("staging", "not_null", "is_full"): 1,
        ("staging", "accepted_values", "status"): 1,
        ("staging", "unique_key", "*"): 1,
        ("hourly", "not_null", "availability_issue_rate"): 1,
    }


def test_corrupted_marts_fail_expected_checks(sound):
    staged, stations, hourly = sound
    invalid_values = {
        "rebalancing_priority_level": F.lit("URGENT"),
        "closed_rate": F.lit(-0.1),
    }
    stations = stations.union(
        stations.filter("station_id < 2").withColumns(invalid_values)
    )
    hourly = hourly.union(hourly.limit(1).withColumn("full_station_rate", F.lit(1.5)))
    assert failures(staged, stations, hourly) == {
        ("stations", "unique", "station_id"): 2,
        ("stations", "accepted_values", "rebalancing_priority_level"): 1,
        ("stations", "rate_range", "*"): 2,
        ("stations", "totals", "*"): 1,
        ("hourly", "unique", "hour_start_utc"): 1,
        ("hourly", "rate_range", "*"): 1,
        ("hourly", "totals", "*"): 1,
    }


def test_nulls_count_as_duplicates_only_in_composite_keys(spark):
    staged = stage_snapshots(
        create_df(spark, [snapshot(None), snapshot(None, status=None)])
    )
    assert checks.check_unique(staged, "station_id").isEmpty()
    assert checks.check_accepted_values(staged, "status", ["OK"]).isEmpty()
    assert checks.check_not_null(staged, "status").count() == 1
    duplicates = checks.check_unique_key(staged)
    assert collect_records(duplicates, "station_id", "time_bin", "record_count") == [
        (None, at(0), 2)
    ]


def test_empty_mart_reconciles_unless_strict(sound):
    staged, stations, hourly = sound
    for reconcile, mart in (
        (checks.reconcile_station_totals, stations),
        (checks.reconcile_hourly_bins, hourly),
    ):
        assert reconcile(staged, mart, strict=True).isEmpty()
        assert reconcile(staged, mart.limit(1)).count() == 1
        assert reconcile(staged, mart.limit(0)).isEmpty()
        assert reconcile(staged, mart.limit(0), strict=True).count() == 1


RATE_VALUES = (0.0, 1.0, None, -1e-9, 1 + 1e-9)


def make_rate_mart(spark, key_col, rate_cols):
    """Build a mart where row ``10 * i + j`` has ``RATE_VALUES[j]`` in rate i and 0.5 in the rest."""
    rows = [
        (
            10 * i + j,
            *[value if rate_col == target_col else 0.5 for rate_col in rate_cols],
        )
        for i, target_col in enumerate(rate_cols)
        for j, value in enumerate(RATE_VALUES)
    ]
    return spark.createDataFrame(
        rows, ", ".join([f"{key_col} long", *(f"{r} double" for r in rate_cols)])
    )


def test_rate_checks_accept_bounds_and_nulls_and_reject_out_of_range_values(spark):
    stations = make_rate_mart(spark, "station_id", STATION_RATES)
    hourly = make_rate_mart(spark, "hour_start_utc", HOURLY_RATES)
    invalid_keys = [(10 * i + j,) for i in range(5) for j in (3, 4)]
    assert (
        collect_records(checks.check_station_rates(stations), "station_id")
        == invalid_keys
    )
    assert (
        collect_records(checks.check_hourly_rates(hourly), "hour_start_utc")
        == invalid_keys[:6]
    )
    violations = checks.rate_range_violations(stations, hourly)
    assert collect_records(violations, "relation", "rate_name", "rate_value") == sorted(
        (relation, rate_col, value)
        for relation, rate_cols in (
            ("stations", STATION_RATES),
            ("hourly", HOURLY_RATES),
        )
        for rate_col in rate_cols
        for value in RATE_VALUES[3:]
    )


def test_reports_duplicate_non_null_mart_keys(spark):
    stations = spark.createDataFrame(
        [(1,), (1,), (1,), (2,), (None,), (None,)], "station_id long"
    )
    hours = [(at(0),), (at(60),), (at(60),), (None,), (None,)]
    hourly = spark.createDataFrame(hours, "hour_start_utc timestamp")
    violations = checks.mart_key_violations(stations, hourly)
    assert collect_records(violations, *violations.columns) == [
        ("hourly", None, at(60), 2),
        ("stations", 1, None, 3),
    ]
