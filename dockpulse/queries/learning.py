"""Queries that train models on the history."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from dockpulse.models import clusters, faults, forecasts, lost_demand, weather_effect
from dockpulse.operators.readings import full_readings
from dockpulse.queries._inputs import history_readings
from dockpulse.sources.data_folder import read_feed, read_history

# Forecast models are trained on readings before this cutoff and evaluated on those after it.
HOLDOUT_START = datetime(2025, 10, 27, tzinfo=UTC)


def predict_station_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a station is empty or full one hour ahead, alongside actuals."""
    predictions = forecasts.predict_station_issues(
        read_history(spark, data_dir), HOLDOUT_START
    )
    return predictions.filter("issue_later IS NOT NULL")


def forecast_station_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's bike count one hour ahead, alongside actuals."""
    predictions = forecasts.forecast_station_bikes(
        read_history(spark, data_dir), HOLDOUT_START
    )
    return predictions.filter("bikes_later IS NOT NULL")


def forecast_day_ahead_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's hourly stock for the next day, alongside actuals."""
    return forecasts.forecast_day_ahead_stock(
        history_readings(spark, data_dir), HOLDOUT_START
    )


def weather_effect_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of temperature, rain and wind on issue probability."""
    return weather_effect.weather_effect_model(
        full_readings(read_history(spark, data_dir))
    )


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by their daily occupancy profile."""
    return clusters.station_usage_clusters(history_readings(spark, data_dir))


def estimate_lost_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by estimated rentals and returns lost while empty or full."""
    return lost_demand.estimate_lost_demand(read_history(spark, data_dir))


def detect_faulty_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fault score for each terminal from its counts, timing and neighbours."""
    return faults.detect_faulty_terminals(
        read_history(spark, data_dir), read_feed(spark, data_dir)
    )
