"""Tests for the station and hourly marts and their reports, using hand-calculated values."""

from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dockpulse.operators import reports
from dockpulse.operators.network import HOURLY_RATES, network_hourly
from dockpulse.operators.staging import stage_snapshots
from dockpulse.operators.stations import STATION_RATES, station_performance
from tests.compare import assert_same_rows
from tests.edge_cases import EDGE_ROWS
from tests.rows import at, create_df, collect_records, snapshot


def staged(spark, rows):
    return stage_snapshots(create_df(spark, rows))


def test_station_mart_handles_edge_cases(spark):
    mart = station_performance(staged(spark, EDGE_ROWS))
    kinds = ("total", "operational", "closed", "empty", "full")
    count_cols = [f"{kind}_observations" for kind in kinds]
    assert collect_records(
        mart, "station_id", *count_cols, "quality_issue_observations"
    ) == [
        (1, 3, 3, 0, 1, 1, 1),
        (2, 3, 3, 0, 0, 1, 2),
        (3, 2, 0, 2, 0, 0, 0),
        (4, 1, 1, 0, 1, 0, 0),
        (5, 3, 2, 0, 0, 0, 0),
        (6, 1, 1, 0, 0, 0, 0),
    ]
    avg_cols = ("avg_available_bikes", "avg_available_docks", "avg_capacity")
    priority_cols = ("rebalancing_priority_score", "rebalancing_priority_level")
    assert collect_records(mart, "station_id", *avg_cols, *priority_cols) == [
        (1, 5, 5, 10, 66.67, "HIGH"),
        (2, 4, 16, 15, 33.33, "HIGH"),
        (3, None, None, None, None, "NO_OPERATIONAL_DATA"),
        (4, 0, 0, 0, 100, "HIGH"),
        (5, 3, 7, 10, 0, "LOW"),
        (6, None, None, None, 0, "LOW"),
    ]


def test_station_attributes_use_latest_non_null_value(spark):
    rows = [
        snapshot(minute=0, name="First", lat=1.0, lon=1.0),
        snapshot(minute=5, name="Tie a", lat=None, lon=2.0),
        snapshot(minute=5, name="Tie b", lat=None, lon=None),
        snapshot(minute=10, name=None, lat=None, lon=None),
        snapshot(minute=15, name="Undated", lat=9.0, lon=9.0, ts_utc=None),
    ]
    mart = station_performance(staged(spark, rows))
    assert collect_records(mart, "station_name", "latitude", "longitude") == [
        ("Tie b", 1.0, 2.0)
    ]


def test_priority_level_uses_rounded_score(spark):
    cases = {
        (1, 10): (10.0, "HIGH"),
        (99, 1000): (9.9, "MEDIUM"),
        (1, 20): (5.0, "MEDIUM"),
        (1, 21): (4.76, "LOW"),
        (200, 2001): (10.0, "HIGH"),
        (50, 1001): (5.0, "MEDIUM"),
        (1999, 20000): (9.99, "MEDIUM"),
    }
    rows = [
        snapshot(station_id, bikes=0 if i < issues else 5)
        for station_id, (issues, total) in enumerate(cases)
        for i in range(total)
    ]
    mart = station_performance(staged(spark, rows))
    actual = collect_records(
        mart, "station_id", "rebalancing_priority_score", "rebalancing_priority_level"
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_priority_thresholds_are_configurable(spark):
    mart = station_performance(staged(spark, EDGE_ROWS[:6]), high=70, medium=40)
    assert collect_records(mart, "station_id", "rebalancing_priority_level") == [
        (1, "MEDIUM"),
        (2, "LOW"),
    ]


def test_supports_string_station_ids(spark):
    raw = create_df(spark, EDGE_ROWS).withColumn(
        "station_id", F.format_string("s-%d", "station_id")
    )
    top = reports.top_problem_stations(
        station_performance(stage_snapshots(raw)), ["issue"], k=2
    )
    assert collect_records(top, "rank", "station_id") == [(1, "s-4"), (2, "s-1")]


def test_hourly_mart_weights_bins_equally_and_computes_rates_from_sums(spark):
    mart = network_hourly(staged(spark, EDGE_ROWS))
    assert collect_records(
        mart,
        "hour_start_utc",
        "weekday_name",
        "time_bins_observed",
        "avg_observed_stations",
        "avg_operational_stations",
        "avg_network_available_bikes",
        "avg_network_available_docks",
        "availability_issue_rate_pct",
        "avg_temperature_c",
    ) == [
        (at(0), "Tuesday", 2, 4, 3, 5, 5, 66.67, 5),
        (at(60), "Wednesday", 1, 3, 4, 15, 35, 0, 8),
        (at(120), "Wednesday", 1, 1, 0, 0, 0, None, 2),
    ]


@pytest.mark.parametrize(
    "day, zone, clocks",
    [
        ((2025, 3, 30), "Europe/Paris", ["01:00", "03:00"]),
        ((2025, 10, 26), "Europe/Paris", ["02:00", "02:00"]),
        ((2025, 10, 26), "Asia/Kolkata", ["05:30", "06:30"]),
    ],
)
def test_hourly_mart_has_one_row_per_utc_hour_across_dst_and_offsets(
    spark, day, zone, clocks
):
    rows = [
        snapshot(minute=minute, start=datetime(*day, tzinfo=UTC))
        for minute in (0, 45, 60)
    ]
    hours = collect_records(
        network_hourly(staged(spark, rows), zone), "hour_start_utc", "hour_start_local"
    )
    assert [f"{local:%H:%M}" for _, local in hours] == clocks


def test_correlation_is_null_for_constant_weather(spark):
    rows = [
        snapshot(minute=60 * hour, bikes=hour % 2, temp_C=hour % 2 * 3.0)
        for hour in range(4)
    ]
    result = reports.weather_relationship(network_hourly(staged(spark, rows)))
    assert collect_records(result, "metric", "hours", "correlation") == [
        ("precipitation", 4, None),
        ("temperature", 4, pytest.approx(-1)),
    ]


COUNTS = st.none() | st.integers(-1, 4)
ROWS = st.builds(
    snapshot,
    station_id=st.none() | st.integers(1, 3),
    minute=st.sampled_from([0, 5, 55, 60, 240]),
    bikes=COUNTS,
    capacity=COUNTS,
    ebike=COUNTS,
    status=st.sampled_from(["OK", "OK", "CLOSED", "", None]),
    name=st.none() | st.text("aAé", max_size=2),
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(ROWS, min_size=10, max_size=40))
def test_marts_reconcile_with_input_regardless_of_row_order(spark, rows):
    ordered = staged(spark, rows)
    shuffled = staged(spark, reversed(rows)).repartition(3)
    stations = station_performance(ordered).toArrow()
    hourly = network_hourly(ordered).toArrow()
    assert_same_rows(station_performance(shuffled), stations)
    assert_same_rows(network_hourly(shuffled), hourly)
    assert sum(stations["total_observations"].to_pylist()) == len(rows)
    assert sum(hourly["time_bins_observed"].to_pylist()) == len(
        {row["tbin_utc"] for row in rows}
    )
    for rates in (*stations.select(STATION_RATES), *hourly.select(HOURLY_RATES)):
        assert all(0 <= rate <= 1 for rate in rates.drop_null().to_pylist())
