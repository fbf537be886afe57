"""Builders for small synthetic snapshots, files and data folders."""

import io
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from dockpulse.schema import FEED_SCHEMA, RAW_SCHEMA
from dockpulse.sources import data_folder

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
START = datetime(2025, 12, 2, 22, tzinfo=UTC)
METRES_PER_DEGREE = 111_194.93

RAW_ARROW_SCHEMA = to_arrow_schema(RAW_SCHEMA)
FEED_ARROW_SCHEMA = to_arrow_schema(FEED_SCHEMA)
TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
INCOMING_FILES_ARROW_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "object_name": pa.string(),
        "source": pa.string(),
        "offered_at": TIMESTAMP_TYPE,
        "allow_overwrite": pa.bool_(),
        "content": pa.binary(),
    }
)
OBJECTS_ARROW_SCHEMA = pa.schema(
    {
        "object_name": pa.string(),
        "landed_at": TIMESTAMP_TYPE,
        "source_sha256": pa.string(),
        "row_count": pa.string(),
        "source": pa.string(),
    }
)


def at(minute, start=START):
    return start + timedelta(minutes=minute)


def nanos(timestamp):
    return (timestamp - EPOCH) // timedelta(microseconds=1) * 1000


def snapshot(station_id=1, minute=0, bikes=5, start=START, second=10, **changes):
    """Build a valid raw row in the bin ``minute`` minutes after ``start``, with column overrides."""
    return {
        "ts_utc": nanos(at(minute, start) + timedelta(seconds=second)),
        "tbin_utc": nanos(at(minute, start)),
        "station_id": station_id,
        "bikes": bikes,
        "capacity": 10,
        "mechanical": bikes,
        "ebike": 0,
        "status": "OK",
        "lat": 45.0,
        "lon": 1.0,
        "name": f"Station {station_id}",
        "temp_C": 8.0,
        "precip_mm": 0.0,
        "wind_mps": 1.0,
        **changes,
    }


def make_valid_rows(stations=3, bins=30):
    """Build a valid row for every station and time bin, with stations cycling from empty to full."""
    return [
        snapshot(station_id, 5 * bin_index, (station_id + bin_index) % 11)
        for station_id in range(stations)
        for bin_index in range(bins)
    ]


def delivered(deliveries, start=START):
    """Build feed rows from a mapping of arrival minute to raw rows."""
    rows = [
        {"delivery_id": delivery_id, "delivered_at": at(minute, start), **row}
        for delivery_id, (minute, delivery) in enumerate(sorted(deliveries.items()))
        for row in delivery
    ]
    return [{"record_id": record_id, **row} for record_id, row in enumerate(rows)]


def make_incoming_file(file_id, object_name, content, minute=0, allow_overwrite=None):
    return {
        "file_id": file_id,
        "object_name": object_name,
        "source": "operator",
        "offered_at": at(minute),
        "allow_overwrite": allow_overwrite,
        "content": content,
    }


def table(rows, schema=RAW_ARROW_SCHEMA):
    return pa.Table.from_pylist(list(rows), schema)


def create_df(spark, rows, schema=RAW_ARROW_SCHEMA):
    return spark.createDataFrame(table(rows, schema))


def collect_records(df, *columns):
    """Collect rows as dictionaries, or as sorted tuples of ``columns``. Timestamps are in UTC."""
    rows = df.toArrow().to_pylist()
    if not columns:
        return rows
    tuples = [tuple(row[name] for name in columns) for row in rows]
    return sorted(
        tuples, key=lambda values: [(value is not None, value) for value in values]
    )


def as_district_export(raw):
    """Convert a raw table to the district export schema: timestamps, int32 counts, extra column."""
    columns = {name: raw[name] for name in reversed(raw.column_names)}
    for name in ("ts_utc", "tbin_utc"):
        columns[name] = (
            raw[name].cast(pa.timestamp("ns", "UTC")).cast(TIMESTAMP_TYPE, safe=False)
        )
    for name in ("bikes", "capacity", "mechanical", "ebike"):
        columns[name] = raw[name].cast(pa.int32())
    return pa.table({**columns, "firmware": pa.array(["1.0"] * len(raw), pa.string())})


def parquet_bytes(rows):
    buffer = io.BytesIO()
    pq.write_table(rows, buffer)
    return buffer.getvalue()


def write_parquet(path, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, path)
    return str(path)


def write_data_folder(folder, history=(), feed=(), district=(), offers=(), objects=()):
    tables = {
        data_folder.HISTORY: table(history),
        data_folder.FEED: table(feed, FEED_ARROW_SCHEMA),
        data_folder.DISTRICT: as_district_export(table(district)),
        data_folder.SOURCE_FILES: table(offers, INCOMING_FILES_ARROW_SCHEMA),
        data_folder.LAKE_OBJECTS: table(objects, OBJECTS_ARROW_SCHEMA),
    }
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, data_folder.table_path(str(folder), name))
    return str(folder)


def stored_rows(data_dir, table_name):
    """Read a table from a data folder as a list of dictionaries."""
    return pq.read_table(data_folder.table_path(data_dir, table_name)).to_pylist()


def get_file_mtimes(folder):
    """Map each file under a folder to its modification time, for detecting changes."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }
