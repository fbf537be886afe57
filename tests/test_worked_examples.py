"""Small test cases with hand-calculated expected results. Minute 0 is Tuesday, 23:00 in Paris."""

import pytest

from dockpulse.operators import coverage, outages, patterns, reports, weather
from dockpulse.operators.readings import full_readings, latest_readings
from tests.rows import at, create_df, collect_records, snapshot


def make_station_series(station_id, *bike_counts, first_minute=0, **overrides):
    return [
        snapshot(station_id, first_minute + 5 * index, bikes, **overrides)
        for index, bikes in enumerate(bike_counts)
    ]


def test_state_outlook_for_empty_station_with_50_percent_recovery_probability(spark):
    result_df = outages.state_outlook(
        create_df(spark, make_station_series(1, 0, 0, 5, 10))
    )
    assert collect_records(result_df, "state", "transitions", "p_empty", "p_full") == [
        ("empty", 2, 2**-12, 1 - 2**-11),
        ("full", 0, 0, 1),
        ("normal", 1, 0, 1),
    ]


def test_censored_outage_does_not_reduce_survival_probability(spark):
    episodes = [(0, 5), (0,), (0, 0, 5), (0, 0, 0)]
    rows = [
        row
        for station_id, bikes in enumerate(episodes)
        for row in make_station_series(station_id, *bikes)
    ]
    result_df = outages.outage_survival_curve(create_df(spark, rows))
    assert collect_records(
        result_df, "minutes", "at_risk", "ended", "censored", "survival"
    ) == [
        (5, 4, 1, 1, pytest.approx(3 / 4)),
        (10, 2, 1, 0, pytest.approx(3 / 8)),
        (15, 1, 0, 1, pytest.approx(3 / 8)),
    ]


def test_rollup_subtotals_count_distinct_stations(spark):
    rows = [snapshot(1, 0, 0), snapshot(1, 60, 10), snapshot(2, 60), snapshot(2, 60)]
    result_df = reports.availability_rollup(create_df(spark, rows)).filter(
        "local_hour IS NULL"
    )
    assert collect_records(
        result_df, "priority_level", "weekday_name", "stations", "issue_rate"
    ) == [
        (None, None, 2, 1 / 2),
        (None, "Tuesday", 1, 1),
        (None, "Wednesday", 2, 1 / 3),
        ("HIGH", None, 1, 1),
        ("HIGH", "Tuesday", 1, 1),
        ("HIGH", "Wednesday", 1, 1),
        ("LOW", None, 1, 0),
        ("LOW", "Wednesday", 1, 0),
    ]


def test_outlier_day_is_flagged_by_deviation_from_median(spark):
    rows = [
        row
        for day, num_empty in enumerate((0, 10, 150))
        for row in make_station_series(
            1, *[0] * num_empty, *[5] * (200 - num_empty), first_minute=60 + 1440 * day
        )
    ]
    result_df = patterns.unusual_station_days(latest_readings(create_df(spark, rows)))
    assert collect_records(
        result_df, "issue_rate", "usual_rate", "spread", "is_unusual"
    ) == [
        (0, 0.05, 0.05, False),
        (0.05, 0.05, 0.05, False),
        (0.75, 0.05, 0.05, True),
    ]


def test_rain_effect_weights_dry_baseline_by_hourly_wet_reading_count(spark):
    rows = [
        *make_station_series(1, 0, 0, 5, precip_mm=1.0),
        *make_station_series(1, 5, first_minute=15),
        *make_station_series(1, 5, first_minute=60, precip_mm=1.0),
        *make_station_series(1, 0, 5, first_minute=65),
        *make_station_series(1, 0, first_minute=120, precip_mm=1.0),
    ]
    result_df = weather.station_rain_effect(full_readings(create_df(spark, rows)))
    assert collect_records(result_df, *result_df.columns) == [(1, 2, 4, 2 / 4, 0.5 / 4)]


def test_last_known_state_becomes_stale_while_other_stations_report(spark):
    rows = [snapshot(1, 45, 3), snapshot(1, 60, 4), snapshot(2, 120, 7, second=0)]
    result_df = coverage.network_state_as_of(create_df(spark, rows))
    assert collect_records(result_df, "station_id", "as_of", "bikes", "is_stale") == [
        (1, at(60), 3, False),
        (1, at(120), 4, True),
        (2, at(120), 7, False),
    ]
