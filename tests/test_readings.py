"""Tests for deduplicating readings by station and time bin, including heavily skewed keys."""

import math
from itertools import product

import pytest

from dockpulse.operators.readings import full_readings
from dockpulse.queries import all_queries, sql_definition
from tests import awkward
from tests.compare import assert_same_rows, run_sql
from tests.rows import create_df, collect_records, snapshot, table, write_data_folder
from tests.together import run_concurrently

READINGS_QUERIES = (
    "dedupe_snapshots",
    "outage_episodes",
    "fill_short_gaps",
    "station_hourly_flows",
    "weather_bands",
    "upsert_feed",
)


@pytest.mark.parametrize(
    "winner, loser",
    [
        (snapshot(second=20, bikes=0), snapshot(second=10, bikes=9)),
        (snapshot(second=20, bikes=None), snapshot(second=10)),
        (snapshot(bikes=0), snapshot(ts_utc=None)),
        (snapshot(bikes=-1), snapshot(bikes=None)),
        (snapshot(status="ok"), snapshot(status="OK", lat=89.0)),
        (snapshot(temp_C=math.nan), snapshot(temp_C=math.inf)),
    ],
    ids=["later", "later but faulty", "timed", "not null", "code point", "NaN"],
)
def test_deduplication_keeps_latest_row_and_breaks_ties(spark, winner, loser):
    null_key_rows = [snapshot(None), snapshot(tbin_utc=None)]
    reading = full_readings(
        create_df(spark, [loser, winner, loser, *null_key_rows])
    ).toArrow()
    expected = table([winner])
    assert_same_rows(reading.select(expected.column_names), expected)
    assert reading["rows_merged"].to_pylist() == [3]


def test_merges_any_number_of_duplicates_per_bin_and_block(spark):
    row_counts = {
        (station_id, bin_index): count
        for station_id, counts in enumerate(product(range(1, 6), repeat=3))
        for bin_index, count in enumerate(counts)
    }
    rows = [
        snapshot(
            station_id, 5 * bin_index, bikes=bin_index, second=second, ebike=second
        )
        for (station_id, bin_index), count in row_counts.items()
        for second in range(1, count + 1)
    ]
    result = full_readings(create_df(spark, rows).repartition(3))
    assert collect_records(result, "station_id", "bikes", "ebike", "rows_merged") == [
        (*key, count, count) for key, count in row_counts.items()
    ]


@pytest.fixture(scope="module")
def flooded_dir(tmp_path_factory):
    """Write synthetic data with two hot keys: one with exact duplicates, one with varying values."""
    tables = awkward.generate_tables(seed=2)
    complete_rows = [row for row in tables["history"] if None not in row.values()]
    duplicate_row = complete_rows[0]
    base_row = next(
        row for row in complete_rows if row["station_id"] != duplicate_row["station_id"]
    )
    for i in range(40_000):
        updated_row = {
            **base_row,
            "ts_utc": base_row["ts_utc"] + i // 7,
            "bikes": i % 13,
        }
        tables["history"] += [duplicate_row, updated_row]
    return write_data_folder(tmp_path_factory.mktemp("flooded"), **tables)


@pytest.fixture(scope="module")
def flooded_results(spark, flooded_dir):
    queries = all_queries()
    return run_concurrently(
        lambda name: queries[name](spark, flooded_dir).toArrow(), READINGS_QUERIES
    )


@pytest.mark.parametrize("name", READINGS_QUERIES)
def test_query_matches_sql_definition_on_skewed_data(
    flooded_results, flooded_dir, name
):
    assert_same_rows(
        flooded_results[name].result(), run_sql(sql_definition(name), flooded_dir)
    )
