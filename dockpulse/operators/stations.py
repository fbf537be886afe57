"""The station mart: how often each station is empty, full, closed or inconsistent.

All staged rows are counted, including duplicates, and null station IDs form their own group. The
mart is built from mergeable totals, so full builds and incremental refreshes share one definition.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.functions.columns import sum_aggregates
from dockpulse.functions.rates import HIGH_SCORE, MEDIUM_SCORE, level_of, percent
from dockpulse.operators.staging import (
    HAS_QUALITY_ISSUE,
    HAS_USABLE_CAPACITY,
    HAS_USABLE_STOCK,
    STATE_CONDITIONS,
)

_ATTRIBUTES = ("station_name", "latitude", "longitude")
_TIME_RANGE_AGGS = {
    "first_observation_at": "min(observed_at)",
    "last_observation_at": "max(observed_at)",
}
_STATE_COUNTS = {
    "total_observations": "count(*)",
    **{
        f"{state}_observations": f"count_if({condition})"
        for state, condition in STATE_CONDITIONS.items()
    },
}
_QUALITY_COUNTS = {"quality_issue_observations": f"count_if({HAS_QUALITY_ISSUE})"}

# Maps each averaged column to the predicate that filters its input rows.
_AVERAGE_FILTERS = {
    "available_bikes": HAS_USABLE_STOCK,
    "available_docks": HAS_USABLE_STOCK,
    "capacity": HAS_USABLE_CAPACITY,
}
_AVERAGE_PARTIAL_AGGS = {
    f"{name}_{agg}": f"{agg}(CASE WHEN {condition} THEN CAST({name} AS DOUBLE) END)"
    for name, condition in _AVERAGE_FILTERS.items()
    for agg in ("sum", "count")
}
_ADDITIVE_AGGS = {**_STATE_COUNTS, **_AVERAGE_PARTIAL_AGGS, **_QUALITY_COUNTS}

# Maps each rate to its numerator and denominator.
_RATIOS = {
    "empty_rate": ("empty_observations", "operational_observations"),
    "full_rate": ("full_observations", "operational_observations"),
    "closed_rate": ("closed_observations", "total_observations"),
    "availability_issue_rate": (
        "empty_observations + full_observations",
        "operational_observations",
    ),
    "quality_issue_rate": ("quality_issue_observations", "total_observations"),
}
STATION_RATES = tuple(_RATIOS)

# Intermediate columns that are needed to merge totals but are not part of the mart schema.
MERGE_COLUMNS = (*(f"latest_{name}" for name in _ATTRIBUTES), *_AVERAGE_PARTIAL_AGGS)


def _aliased_exprs(column_exprs: Mapping[str, str]) -> list[Column]:
    return [F.expr(f"{sql} AS {name}") for name, sql in column_exprs.items()]


def _attributes() -> list[Column]:
    return _aliased_exprs({name: f"latest_{name}.value" for name in _ATTRIBUTES})


def _averages() -> list[Column]:
    return _aliased_exprs(
        {
            f"avg_{name}": f"try_divide({name}_sum, {name}_count)"
            for name in _AVERAGE_FILTERS
        }
    )


def station_totals(staged: DataFrame) -> DataFrame:
    """Compute mergeable totals per station.

    Aggregating the latest string value forces Spark to sort the entire input. Names and
    coordinates rarely change, so rows are first hash-aggregated by station and attribute values,
    and the latest values are selected from the few resulting variants.
    """
    variants = staged.groupBy("station_id", *_ATTRIBUTES).agg(
        *_aliased_exprs({**_TIME_RANGE_AGGS, **_ADDITIVE_AGGS})
    )
    timestamped_attributes = {
        f"latest_{name}": F.expr(
            f"CASE WHEN {name} IS NOT NULL "
            f"THEN struct(last_observation_at AS seen_at, {name} AS value) END"
        )
        for name in _ATTRIBUTES
    }
    return merge_station_totals(variants.withColumns(timestamped_attributes))


def merge_station_totals(totals: DataFrame) -> DataFrame:
    """Merge partial totals into one row per station."""
    return totals.groupBy("station_id").agg(
        *_aliased_exprs(
            {f"latest_{name}": f"max(latest_{name})" for name in _ATTRIBUTES}
        ),
        F.min("first_observation_at").alias("first_observation_at"),
        F.max("last_observation_at").alias("last_observation_at"),
        *sum_aggregates(_ADDITIVE_AGGS),
    )


def latest_attributes(staged: DataFrame) -> DataFrame:
    """Return each station's latest non-null name, latitude and longitude, selected independently.

    Null timestamps are treated as oldest, and ties are broken by the greatest value.
    """
    return station_totals(staged).select("station_id", *_attributes())


def observation_span(staged: DataFrame) -> DataFrame:
    """Return each station's first and last observation times, regardless of status."""
    return staged.groupBy("station_id").agg(*_aliased_exprs(_TIME_RANGE_AGGS))


def station_state_counts(staged: DataFrame) -> DataFrame:
    """Count each station's rows in total and by state. Unknown statuses count only in the total."""
    return staged.groupBy("station_id").agg(*_aliased_exprs(_STATE_COUNTS))


def station_averages(staged: DataFrame) -> DataFrame:
    """Compute each station's mean bikes, docks and capacity over rows with usable values."""
    partial_aggs = staged.groupBy("station_id").agg(
        *_aliased_exprs(_AVERAGE_PARTIAL_AGGS)
    )
    return partial_aggs.select("station_id", *_averages())


def station_quality_counts(staged: DataFrame) -> DataFrame:
    """Count each station's rows with any quality flag set, including rows with a closed status."""
    return staged.groupBy("station_id").agg(*_aliased_exprs(_QUALITY_COUNTS))


def station_rates(counts: DataFrame) -> DataFrame:
    """Add the five ``STATION_RATES``; each is null where its denominator is 0."""
    return counts.withColumns(
        {
            name: F.expr(f"try_divide({num}, {denom})")
            for name, (num, denom) in _RATIOS.items()
        }
    )


def priority_score(rates: DataFrame) -> DataFrame:
    """Add each rate as a percentage, and a priority score equal to the issue percentage."""
    percentages = {f"{name}_pct": percent(name) for name in STATION_RATES}
    score = percentages["availability_issue_rate_pct"]
    return rates.withColumns({**percentages, "rebalancing_priority_score": score})


def priority_level(
    scored: DataFrame, high: float = HIGH_SCORE, medium: float = MEDIUM_SCORE
) -> DataFrame:
    """Add the priority level based on the ``high`` and ``medium`` score thresholds."""
    level = level_of("rebalancing_priority_score", high, medium)
    return scored.withColumn("rebalancing_priority_level", level)


def mart_from_totals(
    totals: DataFrame,
    *passthrough_cols: str,
    high: float = HIGH_SCORE,
    medium: float = MEDIUM_SCORE,
) -> DataFrame:
    """Derive the mart columns from ``station_totals``, preceded by any ``passthrough_cols``."""
    counts = totals.select(
        *passthrough_cols,
        "station_id",
        *_attributes(),
        *_TIME_RANGE_AGGS,
        *_STATE_COUNTS,
        *_averages(),
        *_QUALITY_COUNTS,
    )
    return priority_level(priority_score(station_rates(counts)), high, medium)


def station_performance(
    staged: DataFrame, high: float = HIGH_SCORE, medium: float = MEDIUM_SCORE
) -> DataFrame:
    """Build the station mart, one row per station, in a single scan with no joins."""
    return mart_from_totals(station_totals(staged), high=high, medium=medium)
