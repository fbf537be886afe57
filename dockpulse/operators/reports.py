"""Dashboard reports, computed from the station and hourly marts where possible.

Mart rows with a null key represent snapshots with no station or time bin, and are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.algorithms.ordering import with_global_rank, total
from dockpulse.functions import clock
from dockpulse.functions.clock import LOCAL_ZONE
from dockpulse.functions.columns import is_finite, unpivot_columns, sum_aggregates
from dockpulse.functions.conditions import is_issue
from dockpulse.functions.rates import (
    HIGH,
    STATE_COUNTS,
    issue_rate,
    level_of,
    percent,
    state_counts,
)
from dockpulse.functions.statistics import correlation
from dockpulse.operators.staging import HAS_USABLE_STOCK

# Maps each ranking metric to its column in the station mart.
METRICS = {
    "issue": "availability_issue_rate",
    "empty": "empty_rate",
    "full": "full_rate",
}

_KNOWN_STATION = "station_id IS NOT NULL"
_KNOWN_HOUR = "hour_start_utc IS NOT NULL"


def network_kpis(stations: DataFrame) -> DataFrame:
    """Return the total and high-priority station counts, and the mean and maximum issue rate."""
    return stations.filter(_KNOWN_STATION).agg(
        F.count("*").alias("stations"),
        F.count_if(F.col("rebalancing_priority_level") == HIGH).alias(
            "high_priority_stations"
        ),
        F.avg("availability_issue_rate").alias("avg_issue_rate"),
        F.max("availability_issue_rate").alias("max_issue_rate"),
    )


def top_problem_stations(
    stations: DataFrame, metrics: Sequence[str] = tuple(METRICS), k: int = 10
) -> DataFrame:
    """Return the top ``k`` stations by rate per metric, with nulls last and ties broken by lowest ID.

    Spark applies the rank limit in every task before the shuffle.
    """
    rates = unpivot_columns(
        "metric", "rate", {metric: METRICS[metric] for metric in metrics}
    )
    rank_window = Window.partitionBy("metric").orderBy(
        F.desc_nulls_last("rate"), "station_id"
    )
    return (
        stations.filter(_KNOWN_STATION)
        .select("station_id", "station_name", rates)
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
        .select(
            "metric", F.col("rank").cast("long"), "station_id", "station_name", "rate"
        )
    )


def rebalancing_list(stations: DataFrame, levels: Sequence[str] = (HIGH,)) -> DataFrame:
    """Rank stations at the given levels by score and label whether they need bikes, docks or both."""
    need = (
        F.when(F.expr("empty_observations > full_observations"), "bikes")
        .when(F.expr("empty_observations < full_observations"), "docks")
        .otherwise("both")
    )
    score_column = "rebalancing_priority_score"
    detail_columns = (
        "station_name",
        "latitude",
        "longitude",
        "empty_rate",
        "full_rate",
        score_column,
    )
    candidates = (
        stations.filter(_KNOWN_STATION)
        .filter(F.col("rebalancing_priority_level").isin(*levels))
        .select("station_id", *detail_columns, need.alias("need"))
    )
    return with_global_rank(candidates, [F.desc(score_column), "station_id"]).select(
        "rank", *candidates.columns
    )


def closure_summary(stations: DataFrame) -> DataFrame:
    """Return closure counts and rates for stations with any closures, flagging those always closed."""
    return stations.filter(f"{_KNOWN_STATION} AND closed_observations > 0").selectExpr(
        "station_id",
        "station_name",
        "closed_observations",
        "total_observations",
        "closed_rate",
        "closed_observations = total_observations AS always_closed",
    )


def bike_type_availability(staged: DataFrame) -> DataFrame:
    """Compute each station's mean bikes by type and mechanical-only rate over its valid rows."""
    bike_counts = staged.filter(_KNOWN_STATION).selectExpr(
        "station_id",
        "available_bikes AS bikes",
        f"CASE WHEN {HAS_USABLE_STOCK} THEN available_mechanical_bikes END AS mechanical",
        f"CASE WHEN {HAS_USABLE_STOCK} THEN available_ebikes END AS ebike",
    )
    return bike_counts.groupBy("station_id").agg(
        F.expr("count(ebike) AS valid_observations"),
        F.expr("avg(mechanical) AS avg_mechanical_bikes"),
        F.expr("avg(ebike) AS avg_ebikes"),
        F.expr("try_divide(avg(ebike), avg(mechanical) + avg(ebike)) AS ebike_share"),
        F.expr(
            "try_divide(count_if(bikes > 0 AND ebike = 0), count(ebike)) AS no_ebike_rate"
        ),
    )


def _mean_rates() -> list[Column]:
    return [
        F.count("*").alias("hours"),
        F.avg("empty_station_rate").alias("avg_empty_rate"),
        F.avg("full_station_rate").alias("avg_full_rate"),
        F.avg("availability_issue_rate").alias("avg_issue_rate"),
    ]


def hour_of_day_profile(hourly: DataFrame) -> DataFrame:
    """Average the empty, full and overall issue rates by local hour of day."""
    return hourly.filter(_KNOWN_HOUR).groupBy("observation_hour").agg(*_mean_rates())


def daily_trend(hourly: DataFrame) -> DataFrame:
    """Average rates, temperature and precipitation by local date, weighting each hour equally."""
    weather_means = [
        F.avg(name).alias(name)
        for name in ("avg_temperature_c", "avg_precipitation_mm")
    ]
    return (
        hourly.filter(_KNOWN_HOUR)
        .groupBy("observation_date")
        .agg(*_mean_rates(), *weather_means)
    )


def weather_relationship(hourly: DataFrame) -> DataFrame:
    """Compute the correlation of the hourly issue rate with temperature and with precipitation."""

    def build_correlation_struct(metric: str, column: str) -> Column:
        weather = F.col(column)
        rate = F.col("availability_issue_rate")
        both_finite = is_finite(weather) & is_finite(rate)
        return F.struct(
            F.lit(metric).alias("metric"),
            F.count_if(both_finite).alias("hours"),
            correlation(F.when(both_finite, weather), F.when(both_finite, rate)).alias(
                "correlation"
            ),
        )

    metrics = F.array(
        build_correlation_struct("temperature", "avg_temperature_c"),
        build_correlation_struct("precipitation", "avg_precipitation_mm"),
    )
    return (
        hourly.filter(_KNOWN_HOUR)
        .agg(metrics.alias("metrics"))
        .select(F.inline("metrics"))
    )


def availability_rollup(raw: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Aggregate availability by priority level, local weekday and local hour, with all subtotals.

    Rolled-up dimensions are null. Rows are pre-aggregated by station and hour of the week, so the
    window and the cube process at most 169 rows per station.
    """
    time_bin = clock.time_bin()
    hour_of_week_counts = (
        raw.filter(_KNOWN_STATION)
        .groupBy(
            "station_id",
            clock.weekday_name(clock.date_of(time_bin, zone)).alias("weekday_name"),
            clock.hour_of(time_bin, zone).alias("local_hour"),
        )
        .agg(*state_counts())
    )
    # Rows with a null bin count toward the station's priority level but are excluded from the cube.
    station_window = Window.partitionBy("station_id")
    issue_count = F.sum(F.col("empty") + F.col("full")).over(station_window)
    priority_level = level_of(
        percent(F.try_divide(issue_count, F.sum("operational").over(station_window)))
    )
    return (
        hour_of_week_counts.withColumn("priority_level", priority_level)
        .filter("local_hour IS NOT NULL")
        .cube("priority_level", "weekday_name", "local_hour")
        .agg(
            F.count_distinct("station_id").alias("stations"),
            *sum_aggregates(STATE_COUNTS),
        )
        .withColumn("issue_rate", issue_rate())
        .withColumnsRenamed({name: f"{name}_observations" for name in STATE_COUNTS})
        .withColumnRenamed("total_observations", "observations")
    )


def issue_concentration(readings: DataFrame) -> DataFrame:
    """Rank stations by count of empty and full readings, with their share and cumulative share."""
    issues_by_station = readings.filter(is_issue()).groupBy("station_id")
    ranked_stations = with_global_rank(
        issues_by_station.agg(F.count("*").alias("issue_readings")),
        [F.desc("issue_readings"), "station_id"],
        earlier=total("issue_readings"),
    )
    total_issues = ranked_stations.agg(F.sum("issue_readings")).scalar()
    return ranked_stations.withColumn("overall", total_issues).selectExpr(
        "station_id",
        "rank",
        "issue_readings",
        "issue_readings / overall AS share",
        "(earlier + issue_readings) / overall AS cumulative_share",
    )
