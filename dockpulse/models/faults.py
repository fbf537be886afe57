"""Anomaly scoring to detect faulty terminals.

Each station-day gets one value per *symptom*. A symptom's baseline is its median and spread over
all historical station-days, both of which are robust to faulty terminals. A day's score is the
highest one-sided robust z-score, (value - median) / spread, among its symptoms.

Every day between a station's first and last report is scored, including days without reports. Rates
are smoothed with an extra hour of valid reports, so a few anomalous rows have little effect while
many still count almost in full.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.algorithms.presence import seen_slots_bitmap
from dockpulse.algorithms.skew import with_group_aggregates
from dockpulse.functions import clock, conditions
from dockpulse.functions.clock import BIN, DAY, HOUR
from dockpulse.functions.columns import is_finite, sum_aggregates
from dockpulse.functions.geo import grid_cell
from dockpulse.operators.directory import locate_stations
from dockpulse.operators.readings import filter_keyed_rows
from dockpulse.schema import RAW_COLUMNS
from dockpulse.storage.workspace import materialize

NEIGHBORHOOD_M = 2000
SUSPECT_SCORE = 6.0
# Minimum stations for an area baseline; smaller areas fall back to the network-wide baseline.
_TYPICAL_OF = 3
_BINS_PER_HOUR = HOUR // BIN
# The 84th percentile of a normal distribution lies one standard deviation above its median.
_ONE_SIGMA_QUANTILE = 0.84

# Symptom -> (SQL expression per station-day, minimum spread). The spread needs a floor because
# the value is exactly zero for most terminals.
SYMPTOMS = {
    "impossible_counts": (f"impossible / (row_count + {_BINS_PER_HOUR})", 0.02),
    "repeated_reports": (f"(row_count - bins) / (row_count + {_BINS_PER_HOUR})", 0.02),
    "clock_drift": (f"mistimed / (row_count + {_BINS_PER_HOUR})", 0.02),
    "stuck_counter": ("stillness_surprise", 2.0),
    "stiller_than_neighbors": ("(still_share - usual_still_share) * evidence", 0.05),
    "quieter_than_neighbors": (
        f"(least(usual_bins, bins_in_service) - bins) / (usual_bins + {_BINS_PER_HOUR})",
        0.08,
    ),
    "temperature_unlike_neighbors": (
        "abs(temperature - usual_temperature) * evidence",
        1.0,
    ),
}


def _aggregate_station_days(raw: DataFrame) -> DataFrame:
    """Aggregate the symptom inputs per station and UTC date. Inactivity is measured in hours."""
    invalid_condition = (
        f"{conditions.NEGATIVE_COUNT} OR {conditions.OVER_CAPACITY}"
        f" OR {conditions.INCONSISTENT_TOTAL} OR {conditions.UNEXPECTED_STATUS}"
    )
    has_clock_drift = ~clock.elapsed("time_bin", clock.observed_at()).between(
        -BIN, 2 * BIN
    )
    stock = F.when(conditions.is_valid(), F.col("bikes"))
    stock_can_change = F.count_if(conditions.is_valid() & ~conditions.is_issue()) > 1
    hourly_stats = (
        filter_keyed_rows(raw)
        .groupBy("station_id", clock.floor_to("time_bin", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("row_count"),
            F.bit_count(seen_slots_bitmap()).alias("bins"),
            F.expr(f"count_if({invalid_condition}) AS impossible"),
            F.count_if(has_clock_drift).alias("mistimed"),
            F.when(stock_can_change, F.min(stock) == F.max(stock)).alias("is_still"),
            F.avg(F.when(is_finite("temp_C"), F.col("temp_C"))).alias("temperature"),
            F.max("is_history").alias("is_history"),
        )
    )
    return hourly_stats.groupBy("station_id", clock.date_of("hour").alias("date")).agg(
        *sum_aggregates(["row_count", "bins", "impossible", "mistimed"]),
        F.expr("count_if(is_still) / count(*) AS still_share"),
        F.collect_list(F.when(F.col("is_still"), clock.hour_of("hour"))).alias(
            "still_hours"
        ),
        F.avg("temperature").alias("temperature"),
        F.max("is_history").alias("is_history"),
        F.min("hour").alias("first_hour"),
        F.max("hour").alias("last_hour"),
    )


def _fill_missing_days(station_days: DataFrame) -> DataFrame:
    """Add rows for in-service days without reports, and a ``bins_in_service`` column."""
    service_periods = station_days.groupBy("station_id").agg(
        F.unix_micros(F.min("first_hour")).alias("since"),
        (F.unix_micros(F.max("last_hour")) + HOUR).alias("until"),
        F.sequence(F.min("date"), F.max("date")).alias("dates"),
    )
    midnight = F.unix_date("date").cast("long") * DAY
    bins_in_service = (
        F.least("until", midnight + DAY) - F.greatest("since", midnight)
    ) / BIN
    return (
        service_periods.withColumn("date", F.explode("dates"))
        .select("station_id", "date", bins_in_service.alias("bins_in_service"))
        .join(station_days, ["station_id", "date"], "left")
    )


def _with_daily_baselines(station_days: DataFrame) -> DataFrame:
    """Add ``usual_<measure>``, the daily median over reporting stations in the area or network."""
    measures = ("still_share", "bins", "temperature")

    def build_median_aggs(scope: str) -> list[Column]:
        return [
            F.percentile_approx(name, 0.5).alias(f"{scope}_{name}") for name in measures
        ]

    area_aggs = [*build_median_aggs("area"), F.count("bins").alias("area_stations")]
    has_neighbors = F.col("area_stations") >= _TYPICAL_OF
    baselines = {
        f"usual_{name}": F.coalesce(
            F.when(has_neighbors, F.col(f"area_{name}")), f"all_{name}"
        )
        for name in measures
    }
    return (
        with_group_aggregates(
            station_days, ["area", "date"], area_aggs, spread_by="station_id"
        )
        .join(
            materialize(station_days.groupBy("date").agg(*build_median_aggs("all"))),
            "date",
        )
        .withColumns(baselines)
    )


def _inactivity_surprisal(station_days: DataFrame) -> Column:
    """Return the surprisal of a day's ``still_hours``, given historical inactivity rates by hour.

    Many stations are idle at night and very few at rush hour, so idle nights carry little weight.
    """
    weights = [
        F.expr(
            f"-ln((count_if(array_contains(still_hours, {hour})) + 1) / (count(*) + 2))"
        )
        for hour in range(DAY // HOUR)
    ]
    surprisal_by_hour = F.lit(
        list(station_days.filter("is_history").agg(*weights).first())
    )
    return F.aggregate(
        "still_hours", F.lit(0.0), lambda acc, hour: acc + surprisal_by_hour[hour]
    )


def daily_symptoms(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one row per station, date and ``symptom``, with a null ``value`` if undetermined."""
    raw = history.select(*RAW_COLUMNS, F.lit(True).alias("is_history")).unionByName(
        feed.select(*RAW_COLUMNS, F.lit(False).alias("is_history"))
    )
    areas = locate_stations(raw).select(
        "station_id", grid_cell("spot", NEIGHBORHOOD_M).alias("area")
    )
    reported_days = materialize(_aggregate_station_days(raw))
    station_days = materialize(
        _fill_missing_days(reported_days).join(areas, "station_id", "left")
    )
    symptoms = [
        F.expr(
            f"struct('{name}' AS symptom, {value_sql} AS value, {min_spread}D AS least_spread)"
        )
        for name, (value_sql, min_spread) in SYMPTOMS.items()
    ]
    return (
        _with_daily_baselines(station_days)
        .fillna(0, "bins")
        .withColumn("evidence", F.sqrt(F.least(F.col("bins") / (DAY // BIN), F.lit(1))))
        .withColumn("stillness_surprise", _inactivity_surprisal(station_days))
        .select("station_id", "date", "is_history", F.inline(F.array(*symptoms)))
    )


def detect_faulty_terminals(
    history: DataFrame, feed: DataFrame, score_threshold: float = SUSPECT_SCORE
) -> DataFrame:
    """Return each station's highest ``fault_score`` over both tables, with its symptom and date.

    ``suspect_days`` and ``last_suspect_date`` distinguish persistent faults from resolved ones.
    """
    symptoms = materialize(daily_symptoms(history, feed))
    quantiles = F.percentile_approx("value", [0.5, _ONE_SIGMA_QUANTILE])
    baselines = (
        symptoms.filter("is_history")
        .groupBy("symptom")
        .agg(
            quantiles[0].alias("median"), (quantiles[1] - quantiles[0]).alias("spread")
        )
    )
    excess = F.greatest(F.col("value") - F.zeroifnull("median"), F.lit(0.0))
    # Safe to broadcast: one row per symptom.
    scored = symptoms.join(F.broadcast(baselines), "symptom", "left").withColumn(
        "score", excess / F.greatest("spread", "least_spread")
    )
    suspect_date = F.when(F.col("score") >= score_threshold, F.col("date"))
    top_anomaly = F.max(
        F.when(F.col("score") > 0, F.struct("score", "date", "symptom"))
    )
    return scored.groupBy("station_id").agg(
        F.max("score").alias("fault_score"),
        (F.max("score") >= score_threshold).alias("is_suspect"),
        top_anomaly["symptom"].alias("symptom"),
        top_anomaly["date"].alias("worst_date"),
        F.count_distinct(suspect_date).alias("suspect_days"),
        F.max(suspect_date).alias("last_suspect_date"),
    )
