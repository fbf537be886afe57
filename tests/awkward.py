"""A small, random, fully synthetic station network with deliberate data quality issues."""

import hashlib
import math
import random
from collections import defaultdict
from datetime import UTC, datetime

from dockpulse.schema import RAW_COLUMNS
from tests.rows import (
    METRES_PER_DEGREE,
    as_district_export,
    at,
    delivered,
    make_incoming_file,
    parquet_bytes,
    snapshot,
    table,
)

# The history spans two UTC midnights and the end of local daylight saving time.
START = datetime(2025, 10, 25, 9, tzinfo=UTC)
HISTORY_MINUTES = 50 * 60
FEED_MINUTES = 16 * 60
MINUTE_NANOS = 60 * 10**9

EDGE_CASE_VALUES = {
    "bikes": [-1, 0, 99],
    "capacity": [-1, 0, 1, 30],
    "mechanical": [-2, 40],
    "ebike": [-1, 7],
    "status": ["CLOSED", "MAINT", "ok", "OK ", ""],
    "lat": [math.nan, 999.0],
    "lon": [math.inf, -181.0],
    "name": ["", "Gare", "gare", "Café", "Café", "～", "\U0001f6b2"],
    "temp_C": [-0.1, -5.0, 40.0],
    "precip_mm": [-1.0, -0.0, 2.5],
    "wind_mps": [math.nan, math.inf],
}


def _generate_positions(rng):
    """Generate station coordinates that cover spatial edge cases.

    These include a dense cluster with co-located stations, a chain spaced at the walking distance
    limit, and points near the antimeridian, the North Pole and the equator.
    """
    cluster = [
        (45 + rng.uniform(0, 0.009), 1 + rng.uniform(0, 0.012)) for _ in range(9)
    ]
    chain = [(45.02 + metres / METRES_PER_DEGREE, 1.0) for metres in (0, 300.4, 601.0)]
    boundaries = [
        (10.0, 179.999),
        (10.0, -179.999),
        (89.999, 0.0),
        (89.999, 180.0),
        (-0.001, 0.0),
    ]
    return [
        *cluster,
        cluster[0],
        cluster[0],
        cluster[0],
        cluster[0],
        cluster[1],
        *chain,
        *boundaries,
        (0.0, 0.0),
    ]


def _generate_station_series(rng, station_id, lat, lon):
    """Yield (minute, snapshot) pairs: a random walk with stuck, empty, full and closed periods.

    The series also contains reporting gaps.
    """
    minute, bikes = rng.choice([0, 0, 0, 600]), 6
    end_minute = HISTORY_MINUTES + rng.choice(
        [FEED_MINUTES, FEED_MINUTES, FEED_MINUTES, 200, -300]
    )
    modes = ["wander"] * rng.choice([3, 3, 40])
    modes += ["empty", "empty", "full", "closed", "silent", "stuck"]
    while minute < end_minute:
        mode = rng.choice(modes)
        run_length = rng.choice(
            [70, 72, 110] if mode == "stuck" else [1, 2, 5, 6, 7, 12, 45]
        )
        for _ in range(run_length):
            if mode == "wander":
                bikes = min(12, max(0, bikes + rng.choice([-9, -1, -1, 0, 0, 1, 1, 8])))
            bikes = {"empty": 0, "full": 12, "stuck": 4}.get(mode, bikes)
            if mode != "silent" and minute < end_minute:
                yield minute, snapshot(
                    station_id,
                    minute,
                    bikes,
                    START,
                    second=rng.choice([0, 30, 290]),
                    capacity=12,
                    mechanical=bikes - bikes // 3,
                    ebike=bikes // 3,
                    status="CLOSED" if mode == "closed" else "OK",
                    lat=lat,
                    lon=lon,
                    temp_C=round(8 * math.sin(minute / 300) + rng.random(), 1),
                    precip_mm=max(0.0, round(4 * math.sin(minute / 130), 1)),
                    wind_mps=round(rng.uniform(0, 9), 1),
                )
            minute += 5


def _corrupt_row(rng, row):
    """Return a copy of ``row`` with one null, edge-case value or shifted timestamp."""
    column = rng.choice(RAW_COLUMNS)
    if column in EDGE_CASE_VALUES and rng.random() < 0.7:
        return {**row, column: rng.choice(EDGE_CASE_VALUES[column])}
    if column in ("ts_utc", "tbin_utc") and rng.random() < 0.8:
        shift = rng.choice(
            [1, 999, 2 * MINUTE_NANOS, -180 * MINUTE_NANOS, 420 * MINUTE_NANOS]
        )
        return {**row, column: row[column] + shift}
    return {**row, column: None}


def _generate_reports(rng, row):
    """Return a terminal's reports for one bin, occasionally corrupted, duplicated or corrected."""
    draw = rng.random()
    if draw < 0.015:
        return [_corrupt_row(rng, row)]
    if draw < 0.04:
        correction = {
            **row,
            "ts_utc": row["ts_utc"] + 1,
            "bikes": rng.choice([0, 3, 12]),
        }
        return [row, rng.choice([row, correction, _corrupt_row(rng, row)])]
    return [row]


def _generate_incoming_files(rng, history):
    """Generate valid and invalid files with colliding names to cover landing rule interactions."""
    valid_tables = [table(rng.sample(history, 40)) for _ in range(3)]
    contents = [
        *map(parquet_bytes, valid_tables * 3),
        parquet_bytes(as_district_export(valid_tables[0])),
        parquet_bytes(valid_tables[1].slice(0, 0)),
        parquet_bytes(valid_tables[1].drop_columns(["lon", "bikes"])),
        parquet_bytes(valid_tables[2].rename_columns({"temp_C": "temp_c"})),
        parquet_bytes(valid_tables[2])[:-9],
        b"station_id,bikes\n1,2\n",
        b"",
        None,
    ]
    names = ["a/x.parquet"] * 6
    names += ["a/X.parquet", "a", "relevé 1", "../up", "", "/b//*:%", "n" * 300]
    incoming_files = [
        make_incoming_file(
            file_id,
            rng.choice(names),
            rng.choice(contents),
            rng.randrange(12),
            overwrite,
        )
        for file_id, overwrite in enumerate(rng.choices([True, False, None], k=150))
    ]
    checksum = hashlib.sha256(contents[0]).hexdigest()
    tags = {"source_sha256": checksum, "row_count": "40", "source": "old"}
    existing_objects = [
        {"object_name": "a/X.parquet", **tags},
        {"object_name": "a"},
        {
            "object_name": "never offered",
            "source_sha256": checksum,
            "row_count": "many",
        },
    ]
    return incoming_files, [
        {"landed_at": at(-60), **entry} for entry in existing_objects
    ]


def generate_tables(seed):
    """Generate rows for the five tables of a data folder."""
    rng = random.Random(seed)
    history, deliveries = [], defaultdict(list)
    positions = _generate_positions(rng)
    station_ids = rng.sample([*range(-2, 20), *range(2**40, 2**40 + 9)], len(positions))
    for station_id, (lat, lon) in zip(station_ids, positions):
        for minute, row in _generate_station_series(rng, station_id, lat, lon):
            for report in _generate_reports(rng, row):
                if minute < HISTORY_MINUTES:
                    history.append(report)
                if minute >= HISTORY_MINUTES or rng.random() < 0.01:
                    delay = rng.choices(
                        [0, 45, 105, 120, 400], weights=[80, 8, 8, 2, 2]
                    )[0]
                    deliveries[
                        max(minute + delay, HISTORY_MINUTES) // 15 * 15 + 15
                    ].append(report)
    rng.shuffle(history)
    incoming_files, existing_objects = _generate_incoming_files(rng, history)
    return {
        "history": history,
        "feed": delivered(deliveries, START),
        "district": history[:500],
        "offers": incoming_files,
        "objects": existing_objects,
    }
