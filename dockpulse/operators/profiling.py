"""Data profiling for a source before ingestion.

The profiler is stricter than the audit: NaN counts as missing, a total with a missing operand
counts as inconsistent, and every row with a non-unique key counts as a duplicate.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from dockpulse.algorithms.presence import (
    block_start,
    count_rows_in_duplicate_slots,
    seen_slots_bitmap,
    slot,
)
from dockpulse.functions import clock, conditions
from dockpulse.functions.columns import quote_identifier, sum_or_zero

_VALIDITY_RULES = {
    "negative_bikes": "bikes < 0",
    "negative_capacity": "capacity < 0",
    "inconsistent_total": f"{conditions.INCONSISTENT_TOTAL} IS NOT FALSE",
    "over_capacity": conditions.OVER_CAPACITY,
}


def _missing_counts(rows: DataFrame) -> dict[str, Column]:
    counts = {}
    for field in rows.schema:
        quoted_name = quote_identifier(field.name)
        nan_check = (
            f" OR isnan({quoted_name})"
            if isinstance(field.dataType, (FloatType, DoubleType))
            else ""
        )
        counts[field.name] = F.expr(f"count_if({quoted_name} IS NULL{nan_check})")
    return counts


def _validity_counts() -> dict[str, Column]:
    return {name: F.expr(f"count_if({rule})") for name, rule in _VALIDITY_RULES.items()}


def _metric_struct(section: str, item: Column, value: Column) -> Column:
    return F.struct(
        F.lit(section).alias("section"), item.alias("item"), value.alias("value")
    )


def _compute_metrics(
    rows: DataFrame | GroupedData, *metrics: Column, **sections: dict[str, Column]
) -> DataFrame:
    """Compute ``metrics`` and all sections in one aggregation, as (section, item, value) rows."""
    section_metrics = [
        _metric_struct(section, F.lit(item), value)
        for section, items in sections.items()
        for item, value in items.items()
    ]
    return rows.agg(F.array(*metrics, *section_metrics).alias("measures")).select(
        F.inline("measures")
    )


def profile_coverage(raw: DataFrame) -> DataFrame:
    """Return the observation time range in nanoseconds and the distinct bin and station counts."""
    return raw.agg(
        F.min("ts_utc").alias("earliest_ts"),
        F.max("ts_utc").alias("latest_ts"),
        F.count_distinct("tbin_utc").alias("time_bins"),
        F.count_distinct("station_id").alias("stations"),
    )


def profile_distribution(rows: DataFrame, column: str = "status") -> DataFrame:
    """Return the value counts of a column, including null, in descending order of frequency."""
    counts = rows.groupBy(F.col(column).alias("value")).agg(
        F.count("*").alias("row_count")
    )
    return counts.orderBy(F.desc("row_count"), "value")


def profile_missing(rows: DataFrame) -> DataFrame:
    """Count null or NaN values for each column that has any, sorted by descending count."""
    return (
        _compute_metrics(rows, missing=_missing_counts(rows))
        .filter("value > 0")
        .selectExpr("item AS column_name", "value AS missing_count")
        .orderBy(F.desc("missing_count"), "column_name")
    )


def profile_duplicates(
    rows: DataFrame, keys: tuple[str, ...] = ("station_id", "tbin_utc")
) -> DataFrame:
    """Count all rows with a non-unique key, treating nulls as equal."""
    duplicate_keys = rows.groupBy(*keys).count().filter("count > 1")
    return duplicate_keys.agg(sum_or_zero("count").alias("duplicated_rows"))


def profile_validity(raw: DataFrame) -> DataFrame:
    """Count rows with negative bikes or capacity, an inconsistent total, or bikes over capacity."""
    return raw.agg(*[count.alias(name) for name, count in _validity_counts().items()])


def _key_profile(raw: DataFrame, **constants: dict[str, Column]) -> DataFrame:
    """Compute coverage and duplicate metrics, shuffling one row per station and block of bins."""
    # Keep the sub-microsecond remainder so bins are compared at nanosecond precision.
    nanos = (F.col("tbin_utc") % clock.NANOS_PER_MICRO).alias("nanos")
    keys = raw.select("station_id", "ts_utc", clock.time_bin().alias("time_bin"), nanos)
    station_keys = ["station_id"]
    block_keys = ["block_start", "nanos"]
    blocks = (
        keys.select("*", block_start(), slot())
        .groupBy(*station_keys, *block_keys)
        .agg(
            seen_slots_bitmap(),
            count_rows_in_duplicate_slots().alias("duplicated"),
            F.min("ts_utc").alias("earliest"),
            F.max("ts_utc").alias("latest"),
        )
    )
    subtotals = blocks.groupingSets(
        [station_keys, block_keys], *station_keys, *block_keys
    ).agg(
        F.expr("if(block_start IS NULL, 0, bit_count(bit_or(seen))) AS bins"),
        F.expr("if(grouping(station_id) = 0, sum(duplicated), 0) AS duplicated"),
        F.min("earliest").alias("earliest"),
        F.max("latest").alias("latest"),
    )
    coverage = {
        "earliest_ts": F.min("earliest"),
        "latest_ts": F.max("latest"),
        "time_bins": sum_or_zero("bins"),
        "stations": F.count("station_id"),
    }
    duplicates = {"rows": sum_or_zero("duplicated")}
    return _compute_metrics(
        subtotals, coverage=coverage, duplicates=duplicates, **constants
    )


def profile_source(raw: DataFrame) -> DataFrame:
    """Return the full profile as one (section, item, value) row per metric.

    One scan counts rows and data quality issues per status. A second reads only the station ID and
    the two timestamps to compute coverage and duplicates. Nothing is cached, joined or broadcast.
    """
    status_metrics = _compute_metrics(
        raw.groupBy("status"),
        _metric_struct("status", F.col("status").cast("string"), F.count("*")),
        shape={"rows": F.count("*")},
        missing=_missing_counts(raw),
        validity=_validity_counts(),
    )
    # An empty source has no status groups, so add zero defaults to still report its counts.
    zero = F.lit(0).cast("long")
    global_metrics = _key_profile(
        raw,
        shape={"rows": zero, "columns": zero + len(raw.columns)},
        validity=dict.fromkeys(_VALIDITY_RULES, zero),
    )
    totals = (
        global_metrics.union(status_metrics)
        .groupBy("section", "item")
        .agg(F.sum("value").alias("value"))
    )
    return totals.filter("section != 'missing' OR value > 0")
