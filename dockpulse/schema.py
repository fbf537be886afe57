"""Schemas and column groups for raw snapshots and the snapshot feed."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Required columns for every source. Both time columns are epoch nanoseconds: ts_utc is the
# observation time and tbin_utc is the start of the five-minute bin assigned by the source.
RAW_SCHEMA = StructType(
    [
        StructField("ts_utc", LongType()),
        StructField("tbin_utc", LongType()),
        StructField("station_id", LongType()),
        StructField("bikes", LongType()),
        StructField("capacity", LongType()),
        StructField("mechanical", LongType()),
        StructField("ebike", LongType()),
        StructField("status", StringType()),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
        StructField("name", StringType()),
        StructField("temp_C", DoubleType()),
        StructField("precip_mm", DoubleType()),
        StructField("wind_mps", DoubleType()),
    ]
)

FEED_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("delivery_id", LongType()),
        StructField("delivered_at", TimestampType()),
        *RAW_SCHEMA.fields,
    ]
)

RAW_COLUMNS = tuple(RAW_SCHEMA.names)
TIME_COLUMNS = ("ts_utc", "tbin_utc")
KEY_COLUMNS = (*TIME_COLUMNS, "station_id")
VALUE_COLUMNS = tuple(name for name in RAW_COLUMNS if name not in KEY_COLUMNS)
COUNT_COLUMNS = ("bikes", "capacity", "mechanical", "ebike")
WEATHER_COLUMNS = ("temp_C", "precip_mm", "wind_mps")

# The two statuses a terminal is expected to report.
STATUS_OK = "OK"
STATUS_CLOSED = "CLOSED"
STATUSES = (STATUS_OK, STATUS_CLOSED)
