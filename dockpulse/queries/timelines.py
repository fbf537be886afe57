"""Per-station time series queries."""

from pyspark.sql import DataFrame, SparkSession

from dockpulse.operators import coverage, directory, flows, outages, patterns, weather
from dockpulse.operators.readings import full_readings
from dockpulse.queries._inputs import history_readings
from dockpulse.sources.data_folder import read_history


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous period in which a station was empty, full or closed, and how it ended."""
    return outages.outage_episodes(read_history(spark, data_dir))


def outage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typical and worst-case durations of each station's empty and full outages."""
    return outages.outage_durations(read_history(spark, data_dir))


def outage_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that an empty or full outage exceeds each duration."""
    return outages.outage_survival_curve(read_history(spark, data_dir))


def frozen_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations reported as operational whose counts are unchanged for six hours or more."""
    return outages.frozen_counters(read_history(spark, data_dir))


def state_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a station is empty or full in one hour, given its current state."""
    return outages.state_outlook(read_history(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's reporting gaps, and whether the rest of the network kept reporting."""
    return coverage.reporting_gaps(read_history(spark, data_dir))


def bin_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many in-service stations reported in each five-minute bin."""
    return coverage.bin_completeness(read_history(spark, data_dir))


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a five-minute series per station, forward-filling readings for up to 30 minutes."""
    return coverage.fill_short_gaps(read_history(spark, data_dir))


def network_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's last known state as of each hour boundary."""
    return coverage.network_state_as_of(read_history(spark, data_dir))


def station_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change history of each station's name, location and capacity."""
    return directory.station_attribute_history(read_history(spark, data_dir))


def station_hourly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer bikes taken and returned per station and hour from stock changes."""
    return flows.station_hourly_flows(read_history(spark, data_dir))


def rebalancing_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely van visits, and when the station next became empty or full."""
    return flows.rebalancing_visits(read_history(spark, data_dir))


def target_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's target start-of-day bike count for weekdays and weekends."""
    return flows.target_stock_levels(read_history(spark, data_dir))


def rolling_issue_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's trailing 24-hour issue rate at hourly intervals."""
    return patterns.rolling_issue_rate(history_readings(spark, data_dir))


def station_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each station's typical weekly profile for planning van shifts."""
    return patterns.station_week_profile(history_readings(spark, data_dir))


def station_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local hours at which each station is most often empty and most often full."""
    return patterns.station_peak_hours(history_readings(spark, data_dir))


def priority_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find day-over-day changes in station priority level."""
    return patterns.priority_level_changes(read_history(spark, data_dir))


def unusual_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier days on which a station had far more or fewer issues than its baseline."""
    return patterns.unusual_station_days(history_readings(spark, data_dir))


def weather_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return empty and full rates by temperature band and rain intensity."""
    return weather.weather_bands(full_readings(read_history(spark, data_dir)))


def station_rain_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's issue rate in rain with its dry-weather rate at the same hours of day."""
    return weather.station_rain_effect(full_readings(read_history(spark, data_dir)))
