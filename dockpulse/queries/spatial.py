"""Spatial queries on stations and their neighbours."""

from pyspark.sql import DataFrame, SparkSession

from dockpulse.operators import areas, dispatch, neighbors, routes
from dockpulse.operators.directory import locate_stations
from dockpulse.operators.readings import latest_readings
from dockpulse.sources.data_folder import read_history


def map_cell_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a map layer of availability issues per grid cell and local hour."""
    raw = read_history(spark, data_dir)
    return areas.map_cell_availability(latest_readings(raw), locate_stations(raw))


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's three nearest neighbours and their priority."""
    return neighbors.nearest_stations(locate_stations(read_history(spark, data_dir)))


def nearest_alternative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest station with a bike or free dock whenever a station was empty or full."""
    raw = read_history(spark, data_dir)
    return neighbors.nearest_alternative(latest_readings(raw), locate_stations(raw))


def neighbor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate nearby stations' occupancy to show whether they move together or offset each other."""
    raw = read_history(spark, data_dir)
    return neighbors.neighbor_correlation(latest_readings(raw), locate_stations(raw))


def walking_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations connected by short walks into zones, and compute each zone's issue rate."""
    return areas.walking_zones(locate_stations(read_history(spark, data_dir)))


def priority_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense clusters of high-priority stations that a single van could serve."""
    return areas.priority_hotspots(locate_stations(read_history(spark, data_dir)))


def outage_spread_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect area-wide bike shortages and the origin of each."""
    raw = read_history(spark, data_dir)
    return areas.outage_spread_events(raw, locate_stations(raw))


def match_surplus_to_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly plan that matches empty stations with nearby overstocked ones."""
    raw = read_history(spark, data_dir)
    return dispatch.match_surplus_to_empty(raw, locate_stations(raw))


def plan_van_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan daily van routes from full to empty high-priority stations, within load and shift limits."""
    raw = read_history(spark, data_dir)
    return routes.plan_van_routes(
        routes.station_needs(latest_readings(raw), locate_stations(raw))
    )
