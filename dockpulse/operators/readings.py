"""Deduplicate raw rows into readings: one row per station and time bin.

Terminals send duplicates, corrections and retries. The row with the latest observation time is
kept, even if its values are invalid. Ties are broken by the subsequent columns in schema order,
descending, with null lowest and NaN highest, so the result never depends on row order.

Rows with a unique station and bin bypass the sort and shuffle. Each task partially aggregates the
remaining rows to one per station and bin before the shuffle, so a terminal that sends many
duplicates does not cause data skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.algorithms.presence import split_duplicate_candidates
from dockpulse.algorithms.series import assign_overlapping_slices, assign_time_slices
from dockpulse.functions import clock
from dockpulse.functions.clock import BIN
from dockpulse.schema import RAW_COLUMNS

# Ordering columns for deduplication. Each column only breaks ties on the preceding ones, so a job
# does not need to read or shuffle any columns after the last one it uses.
PRECEDENCE = tuple(name for name in RAW_COLUMNS if name != "station_id")
STATE_PRECEDENCE = PRECEDENCE[: PRECEDENCE.index("status") + 1]
NAME_PRECEDENCE = PRECEDENCE[: PRECEDENCE.index("name") + 1]


def with_arrival_tiebreak(order_by: Sequence[str]) -> tuple[str, ...]:
    """Add ``record_id`` to the ordering so observation time ties go to the last feed row received."""
    return (order_by[0], "record_id", *order_by[1:])


def filter_keyed_rows(raw: DataFrame) -> DataFrame:
    """Keep raw rows with a non-null station and bin, and add ``time_bin``."""
    keyed_rows = raw.filter("station_id IS NOT NULL AND tbin_utc IS NOT NULL")
    return keyed_rows.withColumn("time_bin", clock.time_bin())


def get_latest_per_bin(keyed_rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row by ``order_by`` per station and bin, with a ``rows_merged`` count.

    Partial aggregation means each task emits one row per station and bin, regardless of group size.
    """
    latest_row = F.expr(f"max(struct({', '.join(order_by)})) AS newest")
    return (
        keyed_rows.groupBy("time_bin", "station_id")
        .agg(latest_row, F.expr("count(*) AS rows_merged"))
        .selectExpr("station_id", "time_bin", "newest.*", "rows_merged")
    )


def deduplicate_per_bin(keyed_rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the same result as ``get_latest_per_bin``, aggregating only potential duplicates.

    ``keyed_rows`` is scanned three times, so it must be deterministic.
    """
    duplicate_candidates, unique_rows = split_duplicate_candidates(keyed_rows)
    unique_readings = unique_rows.selectExpr(
        "station_id", "time_bin", *order_by, "1L AS rows_merged"
    )
    return get_latest_per_bin(duplicate_candidates, order_by).unionByName(
        unique_readings
    )


def latest_readings(
    raw: DataFrame, order_by: Sequence[str] = STATE_PRECEDENCE
) -> DataFrame:
    """Return the latest row by ``order_by`` for each ``station_id`` and ``time_bin``.

    The result includes the ordering columns and ``rows_merged``, the row count before deduplication.
    """
    return assign_time_slices(deduplicate_per_bin(filter_keyed_rows(raw), order_by))


def reading_series(raw: DataFrame, back: int = BIN, ahead: int = BIN) -> DataFrame:
    """Return readings in overlapping time slices, for windows that compare adjacent readings."""
    return assign_overlapping_slices(latest_readings(raw), back=back, ahead=ahead)


def full_readings(raw: DataFrame) -> DataFrame:
    """Return deduplicated readings with all raw columns, including weather."""
    return latest_readings(raw, PRECEDENCE)
