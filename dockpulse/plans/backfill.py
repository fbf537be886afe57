"""Build a daily station table and backfill late rows by overwriting only affected partitions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.functions import clock
from dockpulse.functions.clock import DAY, LOCAL_ZONE, NANOS_PER_MICRO
from dockpulse.operators.patterns import station_days
from dockpulse.operators.readings import filter_keyed_rows


def _overwrite_date_partitions(
    df: DataFrame, path: str, zone: str, rewritten: bool
) -> DataFrame:
    """Overwrite the partitions for the dates in ``df`` and return the full stored table."""
    daily = station_days(df, zone).withColumn("rewritten", F.lit(rewritten))
    writer = daily.hint("rebalance", "local_date").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy="local_date")
    return (
        df.sparkSession.read.schema(daily.schema).parquet(path).select(*daily.columns)
    )


def _midnight_nanos(day: date, offset_days: int) -> int:
    """Return UTC midnight of ``day`` plus ``offset_days`` in epoch nanos, clamped to int64."""
    nanos = ((day - date(1970, 1, 1)).days + offset_days) * DAY * NANOS_PER_MICRO
    return max(-(2**63), min(nanos, 2**63 - 1))


def build_station_days(raw: DataFrame, path: str, zone: str = LOCAL_ZONE) -> DataFrame:
    """Write the counts and issue rate per station and local date, partitioned by date."""
    return _overwrite_date_partitions(
        filter_keyed_rows(raw), path, zone, rewritten=False
    )


def backfill_station_days(
    raw: DataFrame, late_rows: DataFrame, path: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Recompute the dates in ``late_rows`` from ``raw``, which must already include those rows.

    Other partitions are left untouched. Affected dates are fully recomputed, so the backfill is
    idempotent and safe to rerun after an interruption.
    """
    local_date = clock.date_of("time_bin", zone)
    dates = [
        row[0]
        for row in filter_keyed_rows(late_rows).select(local_date).distinct().collect()
    ]
    if dates:
        # Filter on the stored column for predicate pushdown, padded by a day for the time zone.
        bounds = _midnight_nanos(min(dates), -1), _midnight_nanos(max(dates), 2)
        raw = raw.filter(F.col("tbin_utc").between(*bounds))
    return _overwrite_date_partitions(
        filter_keyed_rows(raw).filter(local_date.isin(dates)),
        path,
        zone,
        rewritten=True,
    )
