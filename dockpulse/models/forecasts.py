"""Forecasts of each station's stock and issues, trained on the readings before a cutoff.

Stock tends to revert to the station's daily seasonal baseline. All three forecasts start from that
baseline, and the hour-ahead ones add a linear model, shared by all stations, of how the current
state persists. Each forecast includes the actual outcome where available.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.algorithms.series import (
    SLICE_KEYS,
    in_own_slice,
    assign_overlapping_slices,
)
from dockpulse.functions import clock
from dockpulse.functions.clock import HOUR, LOCAL_ZONE
from dockpulse.functions.conditions import ISSUE, is_operational, is_valid
from dockpulse.models import least_squares
from dockpulse.models.rhythm import evidence, add_seasonal_baselines
from dockpulse.operators.readings import reading_series
from dockpulse.storage.workspace import materialize

# Approximate fraction of the stock's deviation from its baseline that persists after an hour.
CARRY_OVER = 0.5

_HOUR_START_COLUMN = "hour_start_utc"
_STATION_HOUR_KEYS = ["station_id", _HOUR_START_COLUMN]
_STOCK_FEATURES = {
    "usual_change": "coalesce(usual_bikes_later - usual_bikes, 0)",
    "departure": "coalesce(bikes - usual_bikes, 0)",
}


def _hour_start() -> Column:
    return clock.floor_to("time_bin", HOUR).alias(_HOUR_START_COLUMN)


def _clamp(value: Column, upper_bound: Column) -> Column:
    return F.greatest(F.lit(0.0), F.least(value, upper_bound))


def _with_next_hour_values(
    series: DataFrame, time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``<name>_later``, the value an hour ahead or null. Slices must overlap by an hour."""
    # SQL supports interval window frames, which can reuse the readings' existing sort order.
    window_sql = (
        f"(PARTITION BY {', '.join(SLICE_KEYS)} ORDER BY {time_col}"
        " RANGE BETWEEN INTERVAL 1 HOUR FOLLOWING AND INTERVAL 1 HOUR FOLLOWING)"
    )
    lead_cols = {
        f"{name}_later": F.expr(f"first({name}) OVER {window_sql}") for name in columns
    }
    return series.withColumns(lead_cols).filter(in_own_slice(time_col)).drop("slice")


def _current_and_next_hour_baselines(
    readings: DataFrame, measures: Sequence[str], cutoff: datetime, zone: str
) -> DataFrame:
    """Return each measure's current and next-hour baseline per station-hour with readings."""
    hourly_stats = readings.groupBy("station_id", _hour_start()).agg(
        *evidence(measures, F.col("time_bin") < cutoff)
    )
    # The hour after a station's last reading has no observations, but still needs a baseline.
    next_hours = hourly_stats.select(
        "station_id",
        clock.add_duration(_HOUR_START_COLUMN, HOUR).alias(_HOUR_START_COLUMN),
    )
    baselines = add_seasonal_baselines(
        hourly_stats.join(next_hours, _STATION_HOUR_KEYS, "full"), measures, zone
    )
    baseline_cols = [f"usual_{name}" for name in measures]
    series = assign_overlapping_slices(
        baselines.select(*_STATION_HOUR_KEYS, *baseline_cols),
        _HOUR_START_COLUMN,
        back=0,
        ahead=HOUR,
    )
    return _with_next_hour_values(series, _HOUR_START_COLUMN, baseline_cols)


def _hour_ahead_examples(
    series: DataFrame, measures: Sequence[str], cutoff: datetime, zone: str
) -> tuple[DataFrame, DataFrame]:
    """Return the readings with each measure's next-hour value, and the station-hour baselines."""
    examples = materialize(_with_next_hour_values(series, "time_bin", measures))
    baselines = materialize(
        _current_and_next_hour_baselines(examples, measures, cutoff, zone)
    )
    return examples.select("*", _hour_start()), baselines


def _examples_before_cutoff(
    examples: DataFrame, measure: str, cutoff: datetime
) -> DataFrame:
    """Return examples whose outcome precedes the cutoff, labelled with the measure's ``change``."""
    before_cutoff = examples.filter(
        F.col("time_bin") < clock.add_duration(F.lit(cutoff), -HOUR)
    )
    labelled = before_cutoff.withColumn(
        "change", F.expr(f"{measure}_later - {measure}")
    )
    return labelled.filter("change IS NOT NULL")


def _with_stock_features(df: DataFrame, baselines: DataFrame) -> DataFrame:
    features = {name: F.expr(sql) for name, sql in _STOCK_FEATURES.items()}
    return df.join(baselines, _STATION_HOUR_KEYS, "left").withColumns(features)


def _fit_stock_weights(
    training_examples: DataFrame, baselines: DataFrame
) -> dict[str, float]:
    """Fit the stock model, aggregating before the join as only stock varies in a station-hour."""
    hourly_stats = training_examples.groupBy(*_STATION_HOUR_KEYS).agg(
        F.count("*").alias("row_count"),
        F.avg("bikes").alias("bikes"),
        F.avg("change").alias("change"),
        F.var_pop("bikes").alias("with_departure"),
        F.covar_pop("bikes", "change").alias("with_change"),
    )
    covariances = {
        ("departure", name): F.expr(f"if(usual_bikes IS NULL, 0, with_{name})")
        for name in ("departure", "change")
    }
    groups = _with_stock_features(hourly_stats, baselines)
    return least_squares.fit_from_group_stats(
        groups, list(_STOCK_FEATURES), "change", covariances
    )


def forecast_station_bikes(
    raw: DataFrame, cutoff: datetime, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Forecast the bike count one hour ahead for each valid reading from the cutoff on.

    For a station without history, the forecast is its current stock.
    """
    readings = reading_series(raw, back=0, ahead=HOUR)
    series = readings.filter(is_valid()).select(
        *SLICE_KEYS, "time_bin", "bikes", "capacity"
    )
    examples, baselines = _hour_ahead_examples(series, ["bikes"], cutoff, zone)
    weights = _fit_stock_weights(
        _examples_before_cutoff(examples, "bikes", cutoff), baselines
    )
    prediction = F.col("bikes") + least_squares.linear_prediction(weights)
    return _with_stock_features(
        examples.filter(F.col("time_bin") >= cutoff), baselines
    ).select(
        "station_id",
        "time_bin",
        F.col("bikes").alias("bikes_now"),
        "bikes_later",
        _clamp(prediction, F.col("capacity")).alias("predicted_bikes"),
    )


def _stock_limit_proximity(stock: Column) -> Column:
    """Return 1 for an empty or full station, decreasing with distance from the nearer limit."""
    margin = F.greatest(F.least(stock, F.col("capacity") - stock), F.lit(0))
    return F.when(stock.isNull(), F.col("issue")).otherwise(1 / (margin + 1.0))


def predict_station_issues(
    raw: DataFrame, cutoff: datetime, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Predict the hour-ahead issue probability for each operational reading from the cutoff on.

    The model directly minimises the Brier score, the squared error of that probability.
    """
    readings = reading_series(raw, back=0, ahead=HOUR)
    series = readings.filter(is_operational()).select(
        *SLICE_KEYS,
        "time_bin",
        "capacity",
        F.when(is_valid(), F.col("bikes")).alias("stock"),
        F.expr(f"if({ISSUE}, 1, 0) AS issue"),
    )
    expected_stock = F.expr(
        f"coalesce(usual_stock_later + {CARRY_OVER} * (stock - usual_stock), stock)"
    )
    next_baseline = F.zeroifnull("usual_issue_later")
    limit_proximity = _stock_limit_proximity(F.col("stock"))
    features = {
        "intercept": F.lit(1.0),
        "issue_now": F.col("issue"),
        "usual_now": F.zeroifnull("usual_issue"),
        "usual_later": next_baseline,
        "near_now": limit_proximity,
        "near_later": _stock_limit_proximity(expected_stock),
        "issue_and_usual": F.col("issue") * next_baseline,
        "near_and_usual": limit_proximity * next_baseline,
    }
    examples, baselines = _hour_ahead_examples(series, ["issue", "stock"], cutoff, zone)
    examples = examples.join(baselines, _STATION_HOUR_KEYS, "left").withColumns(
        features
    )
    weights = least_squares.fit(
        _examples_before_cutoff(examples, "issue", cutoff), list(features), "change"
    )
    probability = F.col("issue") + least_squares.linear_prediction(weights)
    return examples.filter(F.col("time_bin") >= cutoff).select(
        "station_id",
        "time_bin",
        F.expr("issue = 1 AS issue_now"),
        F.expr("issue_later = 1 AS issue_later"),
        _clamp(probability, F.lit(1.0)).alias("probability"),
    )


def forecast_day_ahead_stock(
    readings: DataFrame, cutoff: datetime, hours: int = 24, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Forecast the hourly mean bike count for every station with history.

    The forecast covers ``hours`` hours from ``cutoff``, which must fall on the hour.
    """
    start = F.lit(cutoff)
    hourly_stats = materialize(
        readings.filter(is_valid())
        .groupBy(*SLICE_KEYS, _hour_start())
        .agg(
            F.avg("bikes").alias("actual_bikes"),
            *evidence(["bikes"], F.col("time_bin") < start),
        )
        .drop("slice")
    )
    horizon = (
        hourly_stats.filter("bikes_count > 0")
        .select("station_id")
        .distinct()
        .withColumn("ahead", F.expr(f"explode(sequence(0L, {hours - 1}))"))
        .select(
            "station_id",
            clock.add_duration(start, F.col("ahead") * HOUR).alias(_HOUR_START_COLUMN),
        )
    )
    all_hours = hourly_stats.join(
        horizon.withColumn("is_wanted", F.lit(True)), _STATION_HOUR_KEYS, "full"
    )
    return (
        add_seasonal_baselines(all_hours, ["bikes"], zone)
        .filter("is_wanted")
        .select(
            *_STATION_HOUR_KEYS,
            "actual_bikes",
            F.col("usual_bikes").alias("predicted_bikes"),
        )
    )
