"""Model tests using holdout data, synthetic effects and reference computations."""

import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockpulse.models import (
    clusters,
    faults,
    forecasts,
    least_squares,
    lost_demand,
    weather_effect,
)
from dockpulse.operators.readings import full_readings, latest_readings
from dockpulse.queries import learning, sql_definition
from dockpulse.queries.learning import HOLDOUT_START
from dockpulse.sources.data_folder import read_history
from tests.compare import assert_same_rows, run_reference_query, run_sql
from tests.rows import FEED_ARROW_SCHEMA, create_df, collect_records, snapshot

FOLDERS = ["large_dir", "awkward_dir", "empty_dir"]
HOLDOUT_FILTER = f"time_bin >= TIMESTAMP '{HOLDOUT_START:%F %T}'"


def mean_squared_error(errors):
    return np.mean(np.square(errors))


def get_hour_ahead_pairs(condition, columns, data_dir):
    """Return pairs of same-station holdout readings one hour apart that both meet the condition."""
    sql = f"""
        WITH usable AS (FROM readings WHERE {condition} AND {HOLDOUT_FILTER})
        SELECT now.station_id, epoch_us(now.time_bin), {columns}
        FROM usable AS now
        JOIN usable AS later
            ON later.station_id = now.station_id AND later.time_bin = now.time_bin + INTERVAL 1 HOUR
    """
    return sorted(run_reference_query(sql, data_dir))


def collect_with_epoch_micros(df):
    station_col, timestamp_col, *other_cols = df.columns
    micros_df = df.withColumn(timestamp_col, F.unix_micros(timestamp_col))
    return collect_records(micros_df, station_col, timestamp_col, *other_cols)


@pytest.mark.parametrize("folder", FOLDERS)
def test_hour_ahead_forecast_beats_persistence_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pairs = get_hour_ahead_pairs(
        "is_valid", "now.bikes, later.bikes, now.capacity", data_dir
    )
    actual = collect_with_epoch_micros(learning.forecast_station_bikes(spark, data_dir))
    assert [row[:4] for row in actual] == [row[:4] for row in pairs]
    assert all(0 <= row[4] <= pair[4] for row, pair in zip(actual, pairs))
    if folder == "large_dir":
        current, target, predicted = np.array([row[2:] for row in actual]).T
        assert mean_squared_error(predicted - target) <= 0.95**2 * mean_squared_error(
            current - target
        )


@pytest.mark.parametrize("folder", FOLDERS)
def test_issue_probabilities_beat_persistence_and_constant_baselines(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    actual = collect_with_epoch_micros(learning.predict_station_issues(spark, data_dir))
    pairs = get_hour_ahead_pairs(
        "is_operational", "now.is_issue, later.is_issue", data_dir
    )
    assert [row[:4] for row in actual] == pairs
    assert all(0 <= row[4] <= 1 for row in actual)
    if folder == "large_dir":
        current, target, probability = np.array([row[2:] for row in actual], float).T
        assert mean_squared_error(probability - target) < min(
            0.85 * mean_squared_error(current - target), target.var()
        )


@pytest.mark.parametrize("folder", FOLDERS)
def test_day_ahead_forecast_beats_station_mean_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = f"""
        WITH past AS (
            SELECT station_id, avg(bikes) AS mean FROM readings
            WHERE is_valid AND NOT {HOLDOUT_FILTER} GROUP BY ALL
        ),
        hours (hour) AS (SELECT TIMESTAMP '{HOLDOUT_START:%F %T}' + to_hours(range) FROM range(24)),
        actual AS (
            SELECT station_id, date_trunc('hour', time_bin) AS hour, avg(bikes) AS bikes
            FROM readings WHERE is_valid GROUP BY ALL
        )
        SELECT station_id, epoch_us(hour), bikes, mean
        FROM (FROM past, hours) LEFT JOIN actual USING (station_id, hour)
    """
    expected = sorted(run_reference_query(sql, data_dir))
    actual = collect_with_epoch_micros(
        learning.forecast_day_ahead_stock(spark, data_dir)
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx([row[2] for row in expected])
    assert all(row[3] >= 0 for row in actual)
    if folder == "large_dir":
        target, predicted = np.array([row[2:] for row in actual], float).T
        means = np.array([row[3] for row in expected])
        assert np.nanmean(abs(predicted - target)) <= 0.8 * np.nanmean(
            abs(means - target)
        )


@pytest.mark.parametrize(
    "model, hours",
    [
        (forecasts.forecast_station_bikes, 3),
        (forecasts.predict_station_issues, 3),
        (forecasts.forecast_day_ahead_stock, 0),
    ],
)
def test_forecasts_do_not_leak_future_data(spark, awkward_dir, model, hours):
    readings = latest_readings(read_history(spark, awkward_dir))
    is_past = F.col("time_bin") < HOLDOUT_START + timedelta(hours=hours)
    future_zeroed = readings.withColumn(
        "bikes", F.when(is_past, F.col("bikes")).otherwise(0)
    )

    def forecast(df):
        result = model(df, HOLDOUT_START)
        predictions = result.filter(is_past) if hours else result
        return predictions.select(*result.columns[:2], result.columns[-1])

    assert_same_rows(forecast(future_zeroed), forecast(readings))


@pytest.mark.parametrize("folder", ["tiny_dir", "awkward_dir"])
def test_weather_coefficients_match_ols_with_station_hour_fixed_effects(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    sql = """
        SELECT temp_C, precip_mm, wind_mps, is_issue,
            dense_rank() OVER (ORDER BY station_id, hour(local_time))
        FROM readings WHERE is_operational AND isfinite(temp_C + precip_mm + wind_mps)
    """
    rows = np.array(run_reference_query(sql, data_dir), float)
    design_matrix = np.hstack([rows[:, :3], rows[:, [4]] == np.unique(rows[:, 4])])
    coefficients = np.linalg.lstsq(design_matrix, rows[:, 3])[0]
    result = learning.weather_effect_model(spark, data_dir)
    assert collect_records(result, "factor", "readings", "coefficient") == sorted(
        (factor, len(rows), pytest.approx(coefficient, rel=1e-7))
        for factor, coefficient in zip(weather_effect.FACTORS, coefficients)
    )


@pytest.mark.parametrize(
    "count, wind",
    [(0, float), (40, lambda n: 0.1), (40, lambda n: 0.3 * (n % 5) + 1)],
    ids=["no rows", "constant", "collinear"],
)
def test_weather_coefficients_are_null_when_rank_deficient(spark, count, wind):
    rows = [
        snapshot(
            1, 5 * n, n % 2, temp_C=n % 5 / 3, precip_mm=n % 3 / 7, wind_mps=wind(n)
        )
        for n in range(count)
    ]
    result = weather_effect.weather_effect_model(full_readings(create_df(spark, rows)))
    assert collect_records(result, "readings", "coefficient") == [(count, None)] * 3


@pytest.mark.parametrize("folder", FOLDERS)
def test_stations_are_assigned_to_nearest_centroid(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = """
        SELECT station_id, list(fill ORDER BY hour)
        FROM (
            SELECT station_id, hour(local_time) AS hour, avg(bikes / capacity) AS fill
            FROM readings WHERE is_valid AND capacity > 0 GROUP BY ALL
        )
        GROUP BY ALL HAVING count() = 24
    """
    profiles = {
        key: np.array(profile) for key, profile in run_reference_query(sql, data_dir)
    }
    result = learning.station_usage_clusters(spark, data_dir)
    actual = collect_records(result, "station_id", "cluster_id", "distance")
    assert [row[0] for row in actual] == sorted(profiles)

    members = defaultdict(list)
    for station_id, cluster_id, _ in actual:
        members[cluster_id].append(station_id)
    assert len(members) == min(4, len(profiles))
    centroids = {
        key: np.mean([profiles[member] for member in ids], axis=0)
        for key, ids in members.items()
    }
    for station_id, cluster_id, distance in actual:
        distances = {
            key: np.linalg.norm(profiles[station_id] - centroids[key])
            for key in centroids
        }
        assert cluster_id == min(members[cluster_id])
        assert distance == pytest.approx(distances[cluster_id], abs=1e-9)
        assert distance <= min(distances.values()) + 1e-9
    if folder == "large_dir":
        total_variance = np.var(list(profiles.values()), axis=0).sum()
        assert mean_squared_error([row[2] for row in actual]) <= total_variance / 2


def test_cluster_count_is_limited_by_distinct_profiles(spark):
    rows = [
        snapshot(key, 60 * hour, bikes=key % 2)
        for key in range(1, 7)
        for hour in range(24)
    ]
    result = clusters.station_usage_clusters(
        latest_readings(create_df(spark, rows[:-1]))
    )
    assert collect_records(result, "station_id", "cluster_id") == [
        (1, 1),
        (2, 2),
        (3, 1),
        (4, 2),
        (5, 1),
    ]


def test_no_empty_clusters_when_most_profiles_are_identical(spark):
    bike_counts = [1, 2, 3, 10**6, *[0] * 40]
    rows = [
        snapshot(key, 60 * hour, bikes, capacity=10**6)
        for key, bikes in enumerate(bike_counts)
        for hour in range(24)
    ]
    result = clusters.station_usage_clusters(latest_readings(create_df(spark, rows)))
    assert len(set(collect_records(result, "cluster_id"))) == 4


def simulate_station_demand(rng, station_id, rental_rate, return_rate, bins):
    """Simulate a station under constant demand; return (snapshots, (lost rentals, lost returns))."""
    bikes, rows, lost_trips = 5, [], {-1: 0, 1: 0}
    for bin_index in range(bins):
        rows.append(snapshot(station_id, 5 * bin_index, bikes))
        [delta] = rng.choices(
            [-1, 1, 0], [rental_rate, return_rate, 1 - rental_rate - return_rate]
        )
        if 0 <= bikes + delta <= 10:
            bikes += delta
        else:
            lost_trips[delta] += 1
    return rows, (lost_trips[-1], lost_trips[1])


def test_lost_demand_estimates_match_simulation(spark):
    rng = random.Random(5)
    demand = {1: (0.5, 0.1), 2: (0.1, 0.3), 3: (0.15, 0.1), 4: (0.0, 0.0)}
    stations = {
        key: simulate_station_demand(rng, key, *rates, bins=6000)
        for key, rates in demand.items()
    }
    raw = create_df(spark, [row for rows, _ in stations.values() for row in rows])
    result = lost_demand.estimate_lost_demand(raw)
    actual = collect_records(
        result, "rank", "station_id", "lost_rentals", "lost_returns"
    )
    assert [row[:2] for row in actual] == [(1, 1), (2, 2), (3, 3), (4, 4)]
    for _, station_id, *estimates in actual:
        assert tuple(estimates) == pytest.approx(
            stations[station_id][1], rel=0.15, abs=15
        )


def test_detects_and_classifies_injected_faults(spark):
    rng = random.Random(9)
    series = {
        key: simulate_station_demand(rng, key, 0.3, 0.3, bins=2 * 288)[0]
        for key in range(20)
    }
    # Inject each synthetic fault into a different station.
    fault_injectors = {
        "impossible_counts": lambda row: [{**row, "ebike": rng.choice([0, 3])}],
        "repeated_reports": lambda row: [row] * 3,
        "clock_drift": lambda row: [{**row, "ts_utc": row["ts_utc"] + 3600 * 10**9}],
        "stuck_counter": lambda row: [{**row, "bikes": 4, "mechanical": 4}],
        "quieter_than_neighbors": lambda row: [row] * (rng.random() < 0.4),
        "temperature_unlike_neighbors": lambda row: [{**row, "temp_C": 30.0}],
    }
    for key, inject_fault in enumerate(fault_injectors.values()):
        series[key] = [report for row in series[key] for report in inject_fault(row)]
    history = create_df(spark, [row for rows in series.values() for row in rows])
    scores = faults.detect_faulty_terminals(
        history, create_df(spark, [], FEED_ARROW_SCHEMA)
    )
    assert collect_records(
        scores.filter("is_suspect"), "station_id", "symptom"
    ) == list(enumerate(fault_injectors))


def test_detects_faults_in_sparse_offline_and_isolated_terminals(spark):
    rng = random.Random(9)
    series = {
        key: simulate_station_demand(rng, key, 0.3, 0.3, bins=4 * 288)[0]
        for key in range(10)
    }
    # Inject sparse invalid rows, a day-long gap, and high temperatures at an isolated station.
    series[0] = [{**row, "bikes": -7} for row in series[0][::10]]
    series[1] = series[1][:280] + series[1][650:]
    series[2] = [{**row, "lat": 46.0, "temp_C": 30.0} for row in series[2]]
    series[3] = [{**series[3][500], "bikes": -7}]
    history = create_df(spark, [row for rows in series.values() for row in rows])
    scores = faults.detect_faulty_terminals(
        history, create_df(spark, [], FEED_ARROW_SCHEMA)
    )
    assert collect_records(scores.filter("is_suspect"), "station_id", "symptom") == [
        (0, "impossible_counts"),
        (1, "quieter_than_neighbors"),
        (2, "temperature_unlike_neighbors"),
    ]


def test_flags_frozen_counters_without_flagging_most_stations(spark, large_dir):
    frozen_ids = set(
        run_sql(sql_definition("frozen_counters"), large_dir)["station_id"].to_pylist()
    )
    scores = learning.detect_faulty_terminals(spark, large_dir)
    suspect_flags = dict(collect_records(scores, "station_id", "is_suspect"))
    assert np.mean([suspect_flags[station_id] for station_id in frozen_ids]) >= 0.75
    assert np.mean(list(suspect_flags.values())) <= 0.25


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    "query, score",
    [
        (learning.estimate_lost_demand, "riders_affected"),
        (learning.detect_faulty_terminals, "fault_score"),
    ],
)
def test_every_station_has_finite_score_on_dirty_data(
    spark, request, folder, query, score
):
    data_dir = request.getfixturevalue(folder)
    actual = collect_records(query(spark, data_dir), "station_id", score)
    stations = run_reference_query("SELECT DISTINCT station_id FROM readings", data_dir)
    assert [row[:1] for row in actual] == sorted(stations)
    assert all(0 <= value < np.inf for _, value in actual)


def test_fit_from_group_stats_matches_row_level_fit(spark):
    df = spark.range(500).selectExpr(
        "id % 7 AS level", "sin(id) AS wave", "cos(id / 3) AS noise"
    )
    df = df.withColumn("label", F.expr("2 * level - 3 * wave + noise"))
    group_stats = df.groupBy("level").agg(
        F.count("*").alias("row_count"),
        *[F.avg(name).alias(name) for name in ("wave", "label")],
        *[
            F.covar_pop("wave", name).alias(f"with_{name}")
            for name in ("wave", "label")
        ],
    )
    covariances = {("wave", name): F.col(f"with_{name}") for name in ("wave", "label")}
    weights = least_squares.fit_from_group_stats(
        group_stats, ["level", "wave"], "label", covariances
    )
    assert weights == pytest.approx(least_squares.fit(df, ["level", "wave"], "label"))
    assert weights == pytest.approx({"level": 2, "wave": -3}, abs=0.05)
