"""Data quality audit of a raw table: size, missing values, invalid counts, statuses and duplicates.

The audit follows SQL semantics: NaN is a value, and a comparison with null never matches. The
profiler in ``profiling`` is stricter on both. Counts are 0, never null, when nothing matches.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.algorithms.presence import block_start, seen_slots_bitmap
from dockpulse.functions import clock, conditions
from dockpulse.functions.columns import sum_or_zero, sum_aggregates, union_all
from dockpulse.schema import RAW_COLUMNS

_MISSING_VALUE_RULES = {
    "missing_key_values": conditions.MISSING_KEY,
    "rows_with_missing_values": conditions.MISSING_VALUE,
}
_INVALID_COUNT_RULES = {
    "rows_with_negative_counts": conditions.NEGATIVE_COUNT,
    "bikes_exceeding_capacity": conditions.OVER_CAPACITY,
    "inconsistent_bike_totals": conditions.INCONSISTENT_TOTAL,
}
_STATUS_RULES = {
    "closed_station_observations": conditions.CLOSED,
    "unexpected_status_values": conditions.UNEXPECTED_STATUS,
}
_ROW_RULES = {**_MISSING_VALUE_RULES, **_INVALID_COUNT_RULES, **_STATUS_RULES}


def _rule_counts(rules: Mapping[str, str]) -> list[Column]:
    return [F.expr(f"count_if({rule}) AS {name}") for name, rule in rules.items()]


def audit_cardinality(raw: DataFrame) -> DataFrame:
    """Count the total rows and the distinct non-null stations and time bins."""
    return raw_quality_report(raw).select(
        "total_rows", "unique_stations", "unique_time_bins"
    )


def audit_missing(raw: DataFrame) -> DataFrame:
    """Count rows missing a station or timestamp, and rows missing any other value."""
    return raw.agg(*_rule_counts(_MISSING_VALUE_RULES))


def audit_counts(raw: DataFrame) -> DataFrame:
    """Count rows with negative counts, more bikes than docks, or inconsistent bike type totals."""
    return raw.agg(*_rule_counts(_INVALID_COUNT_RULES))


def audit_status(raw: DataFrame) -> DataFrame:
    """Count rows with a closed status and rows with an unexpected one. Null counts as neither."""
    return raw.agg(*_rule_counts(_STATUS_RULES))


def audit_duplicates(
    raw: DataFrame, keys: Sequence[str] = ("station_id", "tbin_utc")
) -> DataFrame:
    """Count duplicate rows beyond the first for each key, treating nulls as equal."""
    return (
        raw.groupBy(*keys)
        .count()
        .agg(sum_or_zero(F.col("count") - 1).alias("duplicate_rows"))
    )


def raw_quality_report(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the full audit as one row, or one row per ``by`` group, using one scan and no joins.

    The input is aggregated to one presence bitmap per station and block. Rolling those up by station
    gives the station and distinct key counts, and rolling them up by block gives the bin count.
    """
    # The audit distinguishes bins at nanosecond precision.
    binned = raw.withColumns(
        {
            "time_bin": clock.time_bin(),
            "nanos": F.col("tbin_utc") % clock.NANOS_PER_MICRO,
        }
    )
    blocks = binned.groupBy(*by, "station_id", block_start(), "nanos").agg(
        seen_slots_bitmap(), F.count("*").alias("total_rows"), *_rule_counts(_ROW_RULES)
    )
    station_keys = [*by, "station_id"]
    block_keys = [*by, "block_start", "nanos"]
    rolled_up = blocks.groupingSets(
        [station_keys, block_keys], *block_keys, "station_id"
    ).agg(
        F.expr("grouping(station_id) = 0 AS is_station"),
        F.expr("bit_count(bit_or(seen)) AS bins"),
        F.expr("sum(total_rows - bit_count(seen)) AS duplicate_rows"),
        *sum_aggregates(["total_rows", *_ROW_RULES]),
    )

    def sum_over_stations(name: str) -> Column:
        return F.expr(f"coalesce(sum({name}) FILTER (WHERE is_station), 0) AS {name}")

    return rolled_up.groupBy(*by).agg(
        sum_over_stations("total_rows"),
        F.count("station_id").alias("unique_stations"),
        sum_or_zero(F.when(F.isnotnull("block_start"), F.col("bins"))).alias(
            "unique_time_bins"
        ),
        *[sum_over_stations(name) for name in (*_ROW_RULES, "duplicate_rows")],
    )


def daily_quality_trend(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Run the audit per named source and UTC date of the time bin. Null bins get a null date."""
    labelled = union_all(
        raw.select(F.lit(name).alias("source"), *RAW_COLUMNS)
        for name, raw in sources.items()
    )
    with_dates = labelled.withColumn(
        "observation_date", clock.date_of(clock.time_bin())
    )
    return raw_quality_report(with_dates, by=["source", "observation_date"])
