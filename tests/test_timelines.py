"""Tests for station time series. Minute 120 is midnight, a partition boundary for each series."""

from dockpulse.operators import coverage, directory, flows, outages
from tests.rows import at, create_df, collect_records, snapshot

MIDNIGHT_MINUTE = 120
DAY_MINUTES = 24 * 60


def stocks(first_minute, *bike_counts):
    """Return snapshots for station 1 at five-minute intervals with the given bike counts."""
    return [
        snapshot(1, first_minute + 5 * index, bikes)
        for index, bikes in enumerate(bike_counts)
    ]


def test_outage_episode_spans_day_boundaries_and_ends_at_gap(spark):
    two_days = 2 * DAY_MINUTES
    rows = [
        *stocks(MIDNIGHT_MINUTE - 5, *[0] * (two_days // 5 + 1), 10),
        snapshot(1, 5000, 10),
    ]
    result_df = outages.outage_episodes(create_df(spark, rows))
    assert collect_records(
        result_df, "first_bin", "state", "minutes", "next_state"
    ) == [
        (at(MIDNIGHT_MINUTE - 5), "empty", two_days + 5, "full"),
        (at(MIDNIGHT_MINUTE + two_days), "full", 5, None),
        (at(5000), "full", 5, None),
    ]


def test_forward_fill_is_limited_to_30_minutes_and_stops_at_last_reading(spark):
    minutes = [
        MIDNIGHT_MINUTE - 10,
        MIDNIGHT_MINUTE + 5,
        MIDNIGHT_MINUTE + 9 * DAY_MINUTES,
    ]
    result_df = coverage.fill_short_gaps(
        create_df(spark, [snapshot(1, minute) for minute in minutes])
    )
    expected_ages = {
        minutes[0]: range(0, 15, 5),
        minutes[1]: range(0, 35, 5),
        minutes[2]: [0],
    }
    assert collect_records(result_df, "time_bin", "source_bin", "is_filled") == [
        (at(minute + age), at(minute), age > 0)
        for minute, ages in expected_ages.items()
        for age in ages
    ]


def test_midnight_rebalancing_visit_links_to_next_issue_days_later(spark):
    rows = [*stocks(MIDNIGHT_MINUTE - 5, 0, 8, 1), snapshot(1, 9000, 10)]
    result_df = flows.rebalancing_visits(create_df(spark, rows))
    assert collect_records(result_df, *result_df.columns) == [
        (1, at(MIDNIGHT_MINUTE), "drop_off", 0, 8, at(9000))
    ]


def test_target_stock_leaves_equal_margin_for_rentals_and_returns(spark):
    # Riders rent four bikes, then return six; a van removes eight in the last hour.
    hourly_stock = [7, 3, 9, 1]
    rows = stocks(
        MIDNIGHT_MINUTE, *[stock for stock in hourly_stock for _ in range(12)]
    )
    result_df = flows.target_stock_levels(create_df(spark, rows))
    assert collect_records(
        result_df, "bikes_needed", "docks_needed", "target_bikes"
    ) == [(4, 2, 6)]


def test_target_stock_handles_intra_hour_changes_and_single_step_series(spark):
    rows = [
        *stocks(MIDNIGHT_MINUTE, 5, 0, 5),
        snapshot(2, 0, bikes=0),
        snapshot(2, 5, bikes=9),
    ]
    result_df = flows.target_stock_levels(create_df(spark, rows))
    columns = ("station_id", "steps", "bikes_needed", "target_bikes")
    assert collect_records(result_df, *columns) == [(1, 2, 5, 7), (2, 1, 0, 5)]


def test_attribute_version_spans_gaps_and_reverted_name_starts_new_version(spark):
    names = {0: "Mill", 3000: "Mill", 3005: None, 3010: "Quay", 6000: "Mill"}
    rows = [snapshot(1, minute, name=name) for minute, name in names.items()]
    result_df = directory.station_attribute_history(create_df(spark, rows))
    assert collect_records(
        result_df, "version", "station_name", "valid_from", "valid_to", "readings"
    ) == [
        (1, "Mill", at(0), at(3010), 2),
        (2, "Quay", at(3010), at(6000), 1),
        (3, "Mill", at(6000), None, 1),
    ]


def test_name_matching_ignores_case_padding_and_unicode_form_but_not_accents(spark):
    names = ["Cafe"] * 5 + [
        "Caf\u00e9",
        "Caf\u00e9",
        "Cafe\u0301",
        " CAF\u00c9 ",
        " ",
        None,
    ]
    rows = [snapshot(1, 5 * index, name=name) for index, name in enumerate(names)]
    result_df = directory.canonical_station_names(
        create_df(spark, [*rows, snapshot(2, name=None)])
    )
    assert collect_records(result_df, *result_df.columns) == [(1, "Caf\u00e9", 2, 4)]
