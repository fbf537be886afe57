"""Queries that publish the staging view and the marts, and expose each intermediate step."""

from pyspark.sql import DataFrame, SparkSession

from dockpulse.operators import network, staging, stations
from dockpulse.plans.build import HOURLY_MART, STAGING_VIEW, STATION_MART
from dockpulse.queries._inputs import hourly_mart, staged_history, station_mart
from dockpulse.sources.data_folder import read_history
from dockpulse.storage.catalog import create_job_database, publish_table, publish_view


def stage_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view: every raw row with timestamps, standard column names and flags."""
    return publish_view(staged_history(spark, data_dir), STAGING_VIEW)


def station_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the station mart: issue rates and priority per station."""
    database = create_job_database(spark, "marts")
    return publish_table(station_mart(spark, data_dir), f"{database}.{STATION_MART}")


def network_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate network state, stock and weather per five-minute bin."""
    return network.network_bins(staged_history(spark, data_dir))


def network_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the hourly mart: network availability, stock and weather per hour."""
    database = create_job_database(spark, "marts")
    return publish_table(hourly_mart(spark, data_dir), f"{database}.{HOURLY_MART}")


def decode_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with both time columns converted to timestamps."""
    return staging.decode_timestamps(read_history(spark, data_dir))


def utc_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with timestamps and the UTC date, hour and weekday of their bin."""
    return staging.utc_calendar(decode_timestamps(spark, data_dir))


def standardize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with standardized column names."""
    return staging.standardize_columns(read_history(spark, data_dir))


def derive_docks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the number of free docks to each raw row."""
    return staging.derive_docks(read_history(spark, data_dir))


def state_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add closed, empty and full flags to the raw rows."""
    return staging.state_flags(read_history(spark, data_dir))


def quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add data quality flags for invalid counts to the raw rows."""
    return staging.quality_flags(read_history(spark, data_dir))


def latest_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest known name and coordinates."""
    return stations.latest_attributes(staged_history(spark, data_dir))


def observation_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's first and last observation times."""
    return stations.observation_span(staged_history(spark, data_dir))


def station_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per station, in total and by state."""
    return stations.station_state_counts(staged_history(spark, data_dir))


def station_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean bikes, free docks and capacity per station."""
    return stations.station_averages(staged_history(spark, data_dir))


def station_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with a data quality flag per station."""
    return stations.station_quality_counts(staged_history(spark, data_dir))


def station_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's empty, full, closed, issue and quality rates."""
    return station_mart(spark, data_dir).select("station_id", *stations.STATION_RATES)


def priority_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's rates as percentages, and its rebalancing score."""
    pct_columns = [f"{rate}_pct" for rate in stations.STATION_RATES]
    mart = station_mart(spark, data_dir)
    return mart.select("station_id", *pct_columns, "rebalancing_priority_score")


def priority_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's rebalancing score and priority level."""
    mart = station_mart(spark, data_dir)
    return mart.select(
        "station_id", "rebalancing_priority_score", "rebalancing_priority_level"
    )


def bin_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bin's observed station count and row counts by state."""
    return network.bin_station_counts(staged_history(spark, data_dir))


def bin_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return network-wide bike and free dock counts per bin."""
    return network.bin_inventory(staged_history(spark, data_dir))


def bin_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean weather measurements per bin."""
    return network.bin_weather(staged_history(spark, data_dir))


def local_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each bin to its UTC hour and its local time, date, hour and weekday."""
    return network.local_calendar(
        staged_history(spark, data_dir).select("time_bin").distinct()
    )


def hourly_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean station counts and stock per hour."""
    return network.hourly_averages(network_bins(spark, data_dir))


def hourly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return empty, full and issue rates per hour."""
    return network.hourly_rates(network.bin_totals(staged_history(spark, data_dir)))


def hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean weather measurements per hour."""
    return network.hourly_weather(bin_weather(spark, data_dir))
