"""Tests for spatial searches, graphs, dispatch and routing against brute-force references."""

import math
import random
from collections import Counter, defaultdict

import pytest

from dockpulse.algorithms import proximity
from dockpulse.algorithms.graph import connected_components
from dockpulse.functions.geo import to_cartesian
from dockpulse.operators import dispatch, routes
from dockpulse.operators.directory import locate_stations
from dockpulse.operators.neighbors import nearest_alternative
from dockpulse.operators.readings import latest_readings
from dockpulse.queries import all_queries, spatial, sql_definition
from dockpulse.sources.data_folder import read_history
from tests.compare import assert_same_rows, run_reference_query, run_sql
from tests.rows import (
    METRES_PER_DEGREE,
    create_df,
    collect_records,
    snapshot,
    write_data_folder,
)
from tests.together import run_concurrently

SPATIAL_QUERIES = (
    "nearest_stations",
    "nearest_alternative",
    "neighbor_correlation",
    "walking_zones",
    "priority_hotspots",
    "outage_spread_events",
)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a synthetic network: a third of the stations co-located, the rest at varying densities."""
    rng = random.Random(7)
    offsets = [(0.0, 0.0)] * 70 + [
        (rng.gauss(0, stddev_m), rng.gauss(0, stddev_m))
        for stddev_m, count in ((2, 20), (300, 40), (1500, 70), (500_000, 10))
        for _ in range(count)
    ]
    rng.shuffle(offsets)
    history = [
        snapshot(
            station_id,
            minute,
            rng.choice([0, 0, 3, 8, 10] if station_id % 4 else [3, 9]),
            lat=45 + north / METRES_PER_DEGREE,
            lon=1 + east / METRES_PER_DEGREE,
        )
        for station_id, (north, east) in enumerate(offsets)
        for minute in (0, 55, 60, 65)
    ]
    return write_data_folder(tmp_path_factory.mktemp("crowded"), history)


@pytest.fixture(scope="module")
def crowded_results(spark, crowded_dir):
    return run_concurrently(
        lambda name: all_queries()[name](spark, crowded_dir).toArrow(), SPATIAL_QUERIES
    )


@pytest.mark.parametrize("name", SPATIAL_QUERIES)
def test_spatial_queries_match_reference_sql_across_densities(
    crowded_results, crowded_dir, name
):
    assert_same_rows(
        crowded_results[name].result(), run_sql(sql_definition(name), crowded_dir)
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_connected_components_handles_path_star_and_degenerate_edges(
    spark, as_if_large, partitions
):
    path = random.Random(3).sample(range(100), 100)
    star = [(500, leaf) for leaf in range(501, 560)]
    edges = [
        *zip(path, path[1:]),
        *star,
        (700, 701),
        (701, 700),
        (800, 800),
        (None, 500),
    ]
    edges_df = spark.createDataFrame(edges, "a long, b long").repartition(partitions)
    assert collect_records(connected_components(edges_df), "node", "component") == [
        *[(node, 0) for node in range(1, 100)],
        *[(leaf, 500) for leaf in range(501, 560)],
        (701, 700),
    ]


def match_sequentially(data_dir):
    pairs_sql = """
        WITH candidates AS (
            FROM readings
            WHERE is_valid AND capacity >= 2 AND time_bin = date_trunc('hour', time_bin)
        )
        SELECT epoch_us(r.time_bin), r.station_id, d.station_id, distance_m,
            least(r.capacity // 2, d.bikes - d.capacity // 2)
        FROM candidates AS r
        JOIN distances USING (station_id)
        JOIN candidates AS d ON d.station_id = neighbor_id AND d.time_bin = r.time_bin
        WHERE r.bikes = 0 AND 4 * d.bikes >= 3 * d.capacity AND distance_m <= 1500
    """
    matched_keys, matches = set(), []
    for match in sorted(
        run_reference_query(pairs_sql, data_dir),
        key=lambda row: (row[3], row[1], row[2]),
    ):
        hour, receiver, donor = match[:3]
        if matched_keys.isdisjoint(pair_keys := {(hour, receiver), (hour, donor)}):
            matched_keys |= pair_keys
            matches.append(match)
    return sorted(matches)


def collect_matches(matches_df):
    matches_df = matches_df.selectExpr(
        "unix_micros(time_bin) AS hour", *matches_df.columns[1:]
    )
    return collect_records(matches_df, *matches_df.columns)


@pytest.mark.parametrize(
    "folder", ["sample_dir", "awkward_dir", "crowded_dir", "empty_dir"]
)
def test_dispatch_matches_nearest_pairs_first(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    matches_df = spatial.match_surplus_to_empty(spark, data_dir)
    assert collect_matches(matches_df) == match_sequentially(data_dir)


def test_dispatch_matches_reference_with_minimum_dense_cell_threshold(
    spark, crowded_dir, monkeypatch
):
    monkeypatch.setattr(proximity, "_DENSE_CELL_TARGETS", 1)
    raw_df = read_history(spark, crowded_dir)
    matches_df = dispatch.match_surplus_to_empty(raw_df, locate_stations(raw_df))
    assert collect_matches(matches_df) == match_sequentially(crowded_dir)


def test_nearest_alternative_matches_reference_with_minimum_dense_cell_threshold(
    spark, crowded_dir, monkeypatch
):
    monkeypatch.setattr(proximity, "_DENSE_CELL_TARGETS", 1)
    raw_df = read_history(spark, crowded_dir)
    result_df = nearest_alternative(latest_readings(raw_df), locate_stations(raw_df))
    assert_same_rows(
        result_df, run_sql(sql_definition("nearest_alternative"), crowded_dir)
    )


def make_random_stations(spark, num_stations, side_m):
    """Generate alternating empty and full stations at random positions within a square."""
    rng = random.Random(5)
    side_deg = side_m / METRES_PER_DEGREE
    rows = [
        snapshot(
            i,
            0,
            i % 2 * 10,
            lat=rng.uniform(0, side_deg),
            lon=1 + rng.uniform(0, side_deg),
        )
        for i in range(num_stations)
    ]
    return create_df(spark, rows)


def test_candidate_search_prunes_pairs_in_dense_cluster(spark):
    cluster_df = locate_stations(make_random_stations(spark, 2000, 200)).selectExpr(
        "spot", "1L needs", "1L helps"
    )
    pairs_df = proximity.find_nearest_candidates(
        cluster_df.drop("helps"), cluster_df, 500, on=[]
    )
    assert pairs_df.count() < 2000 * 2000 / 10


def test_routes_fully_serve_balanced_network_with_short_transfers(spark):
    raw_df = make_random_stations(spark, 1000, 4000)
    needs_df = routes.station_needs(latest_readings(raw_df), locate_stations(raw_df))
    totals_df = routes.plan_van_routes(needs_df).groupBy("action").sum("bikes", "leg_m")
    drop_offs, pick_ups = collect_records(totals_df, *totals_df.columns)
    assert (drop_offs[:2], pick_ups[:2]) == (("drop_off", 2500), ("pick_up", 2500))
    assert drop_offs[2] / 500 < 500


@pytest.mark.parametrize(
    "folder, fleet",
    [
        ("sample_dir", routes.Fleet()),
        ("awkward_dir", routes.Fleet()),
        ("crowded_dir", routes.Fleet(van_bikes=7, shift_minutes=60)),
    ],
)
def test_routes_respect_fleet_limits_and_account_for_every_shortage(
    spark, request, folder, fleet
):
    raw_df = read_history(spark, request.getfixturevalue(folder))
    needs_df = routes.station_needs(latest_readings(raw_df), locate_stations(raw_df))
    needs_by_key = {
        (need["service_date"], need["station_id"]): need
        for need in collect_records(needs_df)
    }
    stops_by_route = defaultdict(list)
    net_bikes = Counter()
    for stop in collect_records(routes.plan_van_routes(needs_df, fleet)):
        stop["loaded"] = (
            stop["bikes"] if stop["action"] == "pick_up" else -stop["bikes"]
        )
        net_bikes[stop["service_date"], stop["station_id"]] += stop["loaded"]
        if stop["action"] != "unserved":
            stops_by_route[stop["service_date"], stop["route_id"]].append(stop)

    assert stops_by_route and net_bikes.keys() <= needs_by_key.keys()
    for key, need in needs_by_key.items():
        assert (
            net_bikes[key] == need["surplus"] or 0 <= net_bikes[key] < need["surplus"]
        )
    for (date, _), stops in stops_by_route.items():
        stops.sort(key=lambda stop: stop["stop_number"])
        assert [stop["stop_number"] for stop in stops] == list(range(1, len(stops) + 1))
        positions = [
            list(needs_by_key[date, stop["station_id"]]["spot"].values())
            for stop in stops
        ]
        load = minutes = 0
        for stop, origin, destination in zip(
            stops, [positions[0], *positions], positions
        ):
            load += stop["loaded"]
            minutes += fleet.leg_minutes(math.dist(origin, destination))
            assert 0 <= load == stop["load_after"] <= fleet.van_bikes
            assert stop["shift_minutes"] == pytest.approx(minutes)
        assert load == 0 and minutes <= fleet.shift_minutes


@pytest.mark.parametrize(
    "surpluses, van_bikes, expected",
    [
        ([10, -6, -4], 20, [(0, 10), (1, 4), (2, 0)]),
        ([6, 4, -10], 20, [(0, 6), (1, 10), (2, 0)]),
        ([10, -6, -4], 8, [(0, 6), (1, 0), (0, 4), (2, 0)]),
    ],
)
def test_routes_consolidate_loads_within_van_capacity(
    spark, surpluses, van_bikes, expected
):
    stations_df = spark.createDataFrame(
        enumerate(surpluses), "station_id long, surplus long"
    )
    needs_df = stations_df.selectExpr(
        "*",
        "DATE '2025-10-20' AS service_date",
        "48.85D + station_id / 100000 AS latitude",
        "2.35D AS longitude",
        "1L AS urgency",
    ).withColumn("spot", to_cartesian("latitude", "longitude"))
    stops_df = routes.plan_van_routes(needs_df, routes.Fleet(van_bikes=van_bikes))
    sorted_stops = collect_records(stops_df, "stop_number", "station_id", "load_after")
    assert [stop[1:] for stop in sorted_stops] == expected


def test_empty_input_produces_no_routes(spark, empty_dir):
    assert spatial.plan_van_routes(spark, empty_dir).isEmpty()
