"""Stage raw rows with typed timestamps, standard column names, and state and quality flags.

No rows are dropped, merged or corrected, and no step shuffles. Columns are defined as SQL strings
so that batch DataFrames, streams and a permanent catalog view share the same definitions.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.functions import conditions
from dockpulse.functions.clock import (
    DAY,
    HOUR,
    NANOS_PER_MICRO,
    WEEKDAYS,
    from_nanos_sql,
)
from dockpulse.sources.snapshots import build_cast_exprs

STAGED_COLUMNS = (
    "observed_at",
    "time_bin",
    "observation_date",
    "observation_hour",
    "weekday_name",
    "station_id",
    "station_name",
    "latitude",
    "longitude",
    "status",
    "available_bikes",
    "capacity",
    "available_mechanical_bikes",
    "available_ebikes",
    "available_docks",
    "temperature_c",
    "precipitation_mm",
    "wind_speed_mps",
    "is_closed",
    "is_empty",
    "is_full",
    "has_inconsistent_bike_total",
    "has_bikes_over_capacity",
    "has_negative_count",
)

# Maps raw column names to the standard names used in staging and downstream.
STANDARD_NAMES = {
    "name": "station_name",
    "lat": "latitude",
    "lon": "longitude",
    "bikes": "available_bikes",
    "mechanical": "available_mechanical_bikes",
    "ebike": "available_ebikes",
    "temp_C": "temperature_c",
    "precip_mm": "precipitation_mm",
    "wind_mps": "wind_speed_mps",
}

_TIMESTAMP_EXPRS = {
    "observed_at": from_nanos_sql("ts_utc"),
    "time_bin": from_nanos_sql("tbin_utc"),
}
_DOCK_EXPRS = {"available_docks": "try_subtract(capacity, bikes)"}
_STATE_FLAGS = {
    "is_closed": conditions.CLOSED,
    "is_empty": conditions.EMPTY,
    "is_full": conditions.FULL,
}
_QUALITY_FLAGS = {
    "has_inconsistent_bike_total": conditions.INCONSISTENT_TOTAL,
    "has_bikes_over_capacity": conditions.OVER_CAPACITY,
    "has_negative_count": conditions.NEGATIVE_COUNT,
}

# Predicates on staged rows. When bikes exceed capacity, capacity is still usable but stock is not.
HAS_USABLE_CAPACITY = f"({conditions.OPERATIONAL} AND NOT has_negative_count)"
HAS_USABLE_STOCK = f"({HAS_USABLE_CAPACITY} AND NOT has_bikes_over_capacity)"
HAS_QUALITY_ISSUE = "(" + " OR ".join(_QUALITY_FLAGS) + ")"
STATE_CONDITIONS = {
    "operational": conditions.OPERATIONAL,
    **{flag.removeprefix("is_"): flag for flag in _STATE_FLAGS},
}


def _calendar_exprs(micros: str) -> dict[str, str]:
    since_midnight = f"pmod({micros}, {DAY})"
    date = f"date_from_unix_date(CAST(({micros} - {since_midnight}) div {DAY} AS INT))"
    return {
        "observation_date": date,
        "observation_hour": f"{since_midnight} div {HOUR}",
        "weekday_name": f"get(array{WEEKDAYS}, weekday({date}))",
    }


def _select_list() -> list[str]:
    column_exprs = {
        **_TIMESTAMP_EXPRS,
        **_calendar_exprs(f"(tbin_utc div {NANOS_PER_MICRO})"),
        **{standard: raw for raw, standard in STANDARD_NAMES.items()},
        **_DOCK_EXPRS,
        **_STATE_FLAGS,
        **_QUALITY_FLAGS,
    }
    return [f"{column_exprs.get(name, name)} AS {name}" for name in STAGED_COLUMNS]


def _with_sql_columns(rows: DataFrame, column_exprs: Mapping[str, str]) -> DataFrame:
    return rows.withColumns({name: F.expr(sql) for name, sql in column_exprs.items()})


def decode_timestamps(raw: DataFrame) -> DataFrame:
    """Add ``observed_at`` and ``time_bin``, truncating epoch nanoseconds to microseconds."""
    return _with_sql_columns(raw, _TIMESTAMP_EXPRS)


def utc_calendar(rows: DataFrame) -> DataFrame:
    """Add the UTC date, hour and weekday of ``time_bin``."""
    return _with_sql_columns(rows, _calendar_exprs("unix_micros(time_bin)"))


def derive_docks(raw: DataFrame) -> DataFrame:
    """Add ``available_docks``, which is negative when the bike count exceeds capacity."""
    return _with_sql_columns(raw, _DOCK_EXPRS)


def state_flags(raw: DataFrame) -> DataFrame:
    """Add ``is_closed``, ``is_empty`` and ``is_full``; null if unknown due to missing values."""
    return _with_sql_columns(raw, _STATE_FLAGS)


def quality_flags(raw: DataFrame) -> DataFrame:
    """Add the three ``has_`` flags for invalid counts, regardless of station status."""
    return _with_sql_columns(raw, _QUALITY_FLAGS)


def standardize_columns(raw: DataFrame) -> DataFrame:
    """Rename raw columns to their standard names. Apply last, as the other steps read raw names."""
    return raw.withColumnsRenamed(STANDARD_NAMES)


def stage_snapshots(raw: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Apply all staging steps in one projection: ``passthrough_cols``, then ``STAGED_COLUMNS``."""
    return raw.selectExpr(*passthrough_cols, *_select_list())


def create_staging_view(spark: SparkSession, raw_table: str, view: str) -> DataFrame:
    """Create or replace a permanent, non-materialized staging view over a raw table."""
    cast_sql = ", ".join(build_cast_exprs(spark.table(raw_table).schema))
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS "
        f"SELECT {', '.join(_select_list())} FROM (SELECT {cast_sql} FROM {raw_table})"
    )
    return spark.table(view)
