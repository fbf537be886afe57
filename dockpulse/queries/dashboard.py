"""Queries for the operations dashboard."""

from pyspark.sql import DataFrame, SparkSession

from dockpulse.operators import reports
from dockpulse.operators.network import hourly_conditions
from dockpulse.queries._inputs import history_readings, staged_history, station_mart
from dockpulse.sources.data_folder import read_history


def network_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return network KPIs: total and high-priority station counts, mean and max issue rate."""
    return reports.network_kpis(station_mart(spark, data_dir))


def top_problem_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stations by empty rate, by full rate and by combined issue rate."""
    return reports.top_problem_stations(station_mart(spark, data_dir))


def rebalancing_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the high-priority stations and whether each needs bikes or docks."""
    return reports.rebalancing_list(station_mart(spark, data_dir))


def closure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often each station was closed, and identify those that never opened."""
    return reports.closure_summary(station_mart(spark, data_dir))


def bike_type_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mechanical and electric bike availability per station."""
    return reports.bike_type_availability(staged_history(spark, data_dir))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile issues by local hour, showing peak hours and the dominant issue type."""
    return reports.hour_of_day_profile(
        hourly_conditions(staged_history(spark, data_dir))
    )


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily trend in network issues and weather."""
    return reports.daily_trend(hourly_conditions(staged_history(spark, data_dir)))


def weather_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the hourly issue rate with temperature and with precipitation."""
    return reports.weather_relationship(
        hourly_conditions(staged_history(spark, data_dir))
    )


def availability_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate availability by priority level, local weekday and local hour, with all subtotals."""
    return reports.availability_rollup(read_history(spark, data_dir))


def issue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated empty and full time is across stations."""
    return reports.issue_concentration(history_readings(spark, data_dir))
