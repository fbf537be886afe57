"""Test that sketch and sample estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from dockpulse.operators import sketches
from dockpulse.queries import approximate
from dockpulse.sources.data_folder import read_history
from dockpulse.sources.snapshots import with_row_id
from tests.compare import assert_same_rows, run_reference_query
from tests.rows import collect_records, snapshot, write_data_folder


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(estimates, probabilities, values, tolerance):
    values = sorted(values)
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert estimate in values
        assert bisect_left(values, estimate) <= (probability + tolerance) * len(values)
        assert bisect_right(values, estimate) >= (probability - tolerance) * len(values)


COVERAGE_SQL = """
    count(), count(DISTINCT station_id), count(DISTINCT time_bin),
    count(DISTINCT (station_id, time_bin))
    FROM history WHERE station_id IS NOT NULL AND time_bin IS NOT NULL
"""


def assert_coverage(actual, expected):
    assert actual[0] == expected[0]
    assert actual[1:] == pytest.approx(expected[1:], rel=0.05, abs=2)


def test_coverage_per_date_and_overall(spark, data_dir):
    expected = run_reference_query(
        f"SELECT time_bin::DATE AS day, {COVERAGE_SQL} GROUP BY ROLLUP (day)", data_dir
    )
    result = approximate.approx_coverage(spark, data_dir)
    actual = {row[0]: row[1:] for row in collect_records(result, *result.columns)}
    assert len(actual) == len(expected)
    for row in expected:
        assert_coverage(actual[row[0]], row[1:])


def test_date_range_coverage_from_daily_sketches(spark, sample_dir):
    daily = sketches.coverage_sketches(read_history(spark, sample_dir))
    dates = [date for (date,) in collect_records(daily, "observation_date")]
    date_filter = f"time_bin::DATE BETWEEN '{dates[1]}' AND '{dates[3]}'"
    [expected] = run_reference_query(
        f"SELECT {COVERAGE_SQL} AND {date_filter}", sample_dir
    )
    assert_coverage(
        tuple(sketches.coverage_between(daily, dates[1], dates[3]).first()), expected
    )


def test_occupancy_quantiles(spark, data_dir):
    sql = """
        SELECT station_id, list(bikes / capacity) FROM history
        WHERE is_valid AND capacity > 0 AND station_id IS NOT NULL GROUP BY ALL
    """
    occupancies = dict(run_reference_query(sql, data_dir))
    result = approximate.approx_occupancy_quantiles(spark, data_dir)
    actual = collect_records(result, *result.columns)
    assert [row[0] for row in actual] == sorted(occupancies)
    for station_id, observations, *estimates in actual:
        assert observations == len(occupancies[station_id])
        assert_quantiles(estimates, (0.1, 0.5, 0.9), occupancies[station_id], 0.01)


def test_feed_delay_quantiles(spark, data_dir):
    sql = """
        SELECT epoch(date_trunc('hour', delivered_at)),
            list((epoch_us(delivered_at) - epoch_us(observed_at)) / 1e6)
        FROM feed WHERE ts_utc IS NOT NULL GROUP BY ALL
    """
    delays = dict(run_reference_query(sql, data_dir))
    result = approximate.approx_feed_delay(spark, data_dir)
    actual = collect_records(result, *result.columns)
    assert [row[0].timestamp() for row in actual] == sorted(delays)
    for hour, row_count, *estimates, max_delay in actual:
        hour_delays = delays[hour.timestamp()]
        assert (row_count, max_delay) == (len(hour_delays), max(hour_delays))
        assert_quantiles(estimates, (0.5, 0.9, 0.99), hour_delays, 0.005)


def test_coverage_estimates_ignore_duplicates_and_row_order(spark, sample_dir):
    def estimate_coverage(df):
        return sketches.coverage_by_date(sketches.coverage_sketches(df)).drop(
            "total_rows"
        )

    raw = read_history(spark, sample_dir)
    assert_same_rows(
        estimate_coverage(raw.union(raw).repartition(5)), estimate_coverage(raw)
    )


def assert_heavy_hitters(result, exact_counts):
    total = sum(exact_counts.values())
    actual = collect_records(result, "station_id", "approx_rows", "total_rows")
    assert {row[0] for row in actual} >= {
        key for key, count in exact_counts.items() if count > total / 100
    }
    for station_id, approx_rows, total_rows in actual:
        assert total_rows == total and exact_counts[station_id] >= total / 200
        assert abs(approx_rows - exact_counts[station_id]) <= total / 200


def test_heavy_hitter_stations(spark, data_dir):
    exact_counts = dict(
        run_reference_query(
            "SELECT station_id, total_observations FROM known_stations", data_dir
        )
    )
    assert_heavy_hitters(
        approximate.approx_chatty_stations(spark, data_dir), exact_counts
    )


def test_heavy_hitters_when_station_count_exceeds_sketch_capacity(spark):
    station_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 99 = 1 THEN -2 WHEN id % 201 = 2 THEN -3"
    raw = spark.range(200_000, numPartitions=5).selectExpr(
        f"{station_expr} ELSE id END AS station_id"
    )
    exact_counts = Counter(raw.toArrow()["station_id"].to_pylist())
    assert_heavy_hitters(sketches.approx_chatty_stations(raw), exact_counts)


def test_sampled_issue_rates(spark, data_dir):
    sql = """
        SELECT station_id, operational_observations, availability_issue_rate
        FROM known_stations WHERE operational_observations > 0
    """
    result = approximate.sampled_issue_rates(spark, data_dir)
    assert collect_records(result, *result.columns) == [
        (
            key,
            count,
            min(count, 1000),
            pytest.approx(rate, abs=0.1 if count > 1000 else 1e-12),
        )
        for key, count, rate in sorted(run_reference_query(sql, data_dir))
    ]


def test_sample_depends_on_seed_not_partitioning(spark, awkward_dir):
    raw = with_row_id(read_history(spark, awkward_dir))
    sample = sketches.sample_per_station(raw, 50, seed=1)
    assert sample.exceptAll(raw.drop("row_id")).isEmpty()
    assert_same_rows(
        sketches.sample_per_station(raw.repartition(5), 50, seed=1), sample
    )
    assert not sketches.sample_per_station(raw, 50, seed=2).exceptAll(sample).isEmpty()


def test_duplicates_are_sampled_as_separate_rows(spark, tmp_path):
    duplicates = [snapshot(bikes=0)] * 3000
    unique_rows = [snapshot(minute=5 * i) for i in range(6000)]
    raw = read_history(spark, write_data_folder(tmp_path, duplicates + unique_rows))
    sample = sketches.sample_per_station(with_row_id(raw), 900)
    frequencies = Counter(sample.toArrow()["bikes"].to_pylist())
    assert frequencies.total() == 900 and frequencies[0] == pytest.approx(300, abs=50)
