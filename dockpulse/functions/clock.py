"""Timestamp arithmetic that is independent of the session time zone.

Spark's date and time functions depend on ``spark.sql.session.timeZone``. These helpers use epoch
microseconds instead, so results are the same on every cluster. Durations are in microseconds.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockpulse.functions.columns import ColumnOrName, as_column, floor_div

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
BIN_MINUTES = 5
BIN = BIN_MINUTES * MINUTE
NANOS_PER_MICRO = 1000

UTC = "UTC"
LOCAL_ZONE = "Europe/Paris"
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def from_nanos_sql(column: str) -> str:
    """Return SQL converting epoch nanoseconds to a microsecond timestamp, truncated toward zero."""
    return f"timestamp_micros({column} div {NANOS_PER_MICRO})"


def observed_at() -> Column:
    """Return the observation timestamp of a raw row."""
    return F.expr(from_nanos_sql("ts_utc"))


def time_bin() -> Column:
    """Return the five-minute time bin of a raw row."""
    return F.expr(from_nanos_sql("tbin_utc"))


def add_duration(timestamp: ColumnOrName, duration: Column | int) -> Column:
    """Add ``duration`` microseconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + duration)


def elapsed(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def period_number(timestamp: ColumnOrName, width: int) -> Column:
    """Return the index, counted from the epoch, of the period containing the timestamp."""
    return floor_div(F.unix_micros(timestamp), width)


def next_period_number(timestamp: ColumnOrName, width: int) -> Column:
    """Return the index of the first period that starts at or after the timestamp."""
    return floor_div(F.unix_micros(timestamp) + (width - 1), width)


def period_start(period_index: ColumnOrName, width: int) -> Column:
    """Return the start timestamp of the period with the given index."""
    return F.timestamp_micros(as_column(period_index) * width)


def floor_to(timestamp: ColumnOrName, width: int) -> Column:
    """Round a timestamp down to the start of its UTC-aligned period."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def _wall_clock_micros(timestamp: ColumnOrName, zone: str) -> Column:
    return F.unix_micros(
        timestamp if zone == UTC else F.from_utc_timestamp(timestamp, zone)
    )


def to_local_timestamp(timestamp: ColumnOrName, zone: str) -> Column:
    """Convert a timestamp to local time in ``zone``, as a ``TIMESTAMP_NTZ``."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", _wall_clock_micros(timestamp, zone), epoch)


def date_of(timestamp: ColumnOrName, zone: str = UTC) -> Column:
    """Return the calendar date in ``zone``."""
    return F.date_from_unix_date(
        floor_div(_wall_clock_micros(timestamp, zone), DAY).cast("int")
    )


def period_of_day(timestamp: ColumnOrName, width: int, zone: str = UTC) -> Column:
    """Return the index of the timestamp's period within the day, by wall-clock time in ``zone``."""
    return F.call_function(
        "div", F.pmod(_wall_clock_micros(timestamp, zone), F.lit(DAY)), F.lit(width)
    )


def hour_of(timestamp: ColumnOrName, zone: str = UTC) -> Column:
    """Return the hour of day (0 to 23) in ``zone``."""
    return period_of_day(timestamp, HOUR, zone)


def weekday_name(date: ColumnOrName) -> Column:
    """Return the full English weekday name of a date."""
    return F.get(F.expr(f"array{WEEKDAYS}"), F.weekday(date))


def is_weekend(timestamp: ColumnOrName, zone: str) -> Column:
    """Check whether the timestamp falls on a Saturday or Sunday in ``zone``."""
    return F.weekday(date_of(timestamp, zone)) >= WEEKDAYS.index("Saturday")
