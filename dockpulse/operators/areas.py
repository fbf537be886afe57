"""Availability by area: map cells, walking zones, hotspots and area-wide shortages.

``stations`` is the result of ``directory.locate_stations`` throughout.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.algorithms.graph import connected_components
from dockpulse.algorithms.proximity import (
    clique_cell,
    cluster_by_distance,
    join_within_radius,
    find_adjacent_groups,
)
from dockpulse.algorithms.skew import with_group_aggregates
from dockpulse.functions import clock
from dockpulse.functions.clock import HOUR, LOCAL_ZONE
from dockpulse.functions.columns import sum_aggregates
from dockpulse.functions.rates import HIGH, STATE_COUNTS, issue_rates_by_kind
from dockpulse.operators.neighbors import NEARBY_M
from dockpulse.operators.outages import state_runs
from dockpulse.operators.patterns import station_hours
from dockpulse.operators.readings import reading_series
from dockpulse.storage.workspace import materialize

SHORT_WALK_M = 300


def map_cell_availability(
    readings: DataFrame,
    stations: DataFrame,
    cells_per_degree: int = 100,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Build a map layer of empty and full rates per grid cell and local hour of day."""
    cells = stations.select(
        "station_id",
        F.floor(F.col("lat") * cells_per_degree).alias("cell_y"),
        F.floor(F.col("lon") * cells_per_degree).alias("cell_x"),
    )
    keys = ("cell_y", "cell_x", "local_hour")
    return (
        station_hours(readings, zone)
        .join(cells, "station_id")
        .groupBy(*keys)
        .agg(F.count("*").alias("stations"), *sum_aggregates(STATE_COUNTS))
        .select(
            *keys,
            "stations",
            F.col("operational").alias("operational_readings"),
            *issue_rates_by_kind(),
        )
    )


def walking_zones(stations: DataFrame, walk_m: float = SHORT_WALK_M) -> DataFrame:
    """Group stations connected by short walks into zones, and add each zone's issue rate.

    A zone is identified by its lowest station id.
    """
    zone_aggs = [
        F.min("station_id").alias("zone_id"),
        F.count("*").alias("zone_stations"),
        F.expr("try_divide(sum(empty + full), sum(operational)) AS zone_issue_rate"),
    ]
    clustered = materialize(cluster_by_distance(stations, walk_m))
    return with_group_aggregates(
        clustered, ["component"], zone_aggs, spread_by="station_id"
    ).select("station_id", "zone_id", "zone_stations", "zone_issue_rate")


def _flag_core_stations(
    stations: DataFrame, radius_m: float, min_neighbors: int
) -> DataFrame:
    """Add ``is_core``. Stations with enough neighbors in their own cell skip the radius join."""
    with_cells = stations.withColumn("clique", clique_cell("spot", radius_m))
    with_counts = with_group_aggregates(
        with_cells, ["clique"], [F.count("*").alias("in_cell")], "station_id"
    )
    sparse_cell_stations = with_counts.filter(F.col("in_cell") <= min_neighbors).select(
        "station_id", "spot"
    )
    non_cores = (
        join_within_radius(
            sparse_cell_stations, stations.groupBy("spot").count(), radius_m
        )
        .groupBy("station_id")
        .agg((F.sum("other.count") - 1).alias("neighbors"))
        .filter(F.col("neighbors") < min_neighbors)
    )
    joined = stations.join(non_cores, "station_id", "left")
    return joined.withColumn("is_core", F.isnull("neighbors")).drop("neighbors")


def priority_hotspots(
    stations: DataFrame, radius_m: float = NEARBY_M, min_neighbors: int = 2
) -> DataFrame:
    """Use DBSCAN to find dense clusters of high-priority stations that one van could serve.

    A 'core' station has at least ``min_neighbors`` others nearby. Nearby cores share a hotspot,
    identified by its lowest core station id. A 'border' station joins its nearest core's hotspot;
    the rest are 'isolated'.
    """
    high_priority = stations.filter(F.col("level") == HIGH).select("station_id", "spot")
    flagged = materialize(_flag_core_stations(high_priority, radius_m, min_neighbors))
    cores = materialize(cluster_by_distance(flagged.filter("is_core"), radius_m))
    non_cores = flagged.filter("NOT is_core")
    nearest_component = F.min_by(
        "other.component", F.struct("distance_m", "other.station_id")
    )
    nearby_cores = join_within_radius(non_cores, cores, radius_m)
    borders = nearby_cores.groupBy("station_id").agg(
        nearest_component.alias("component")
    )
    members = materialize(
        cores.unionByName(non_cores.join(borders, "station_id", "left"))
    )
    hotspot_aggs = [
        F.expr("min(station_id) FILTER (WHERE is_core) AS hotspot_id"),
        F.expr("count(*) AS hotspot_stations"),
    ]
    role = F.when(F.col("is_core"), "core").when(F.isnotnull("component"), "border")
    return with_group_aggregates(
        members, ["component"], hotspot_aggs, spread_by="station_id"
    ).select(
        "station_id",
        role.otherwise("isolated").alias("role"),
        "hotspot_id",
        "hotspot_stations",
    )


def _link_overlapping_outages(outages: DataFrame, radius_m: float) -> DataFrame:
    """Build enough edges to connect all outages that are nearby and overlap in time.

    Outages are split into hourly segments. Segments with the same time range in a clique form a
    group and link to one representative outage. The number of groups per clique and hour is bounded.
    """
    hours = F.sequence(
        *[clock.period_number(bound, HOUR) for bound in ("first_bin", "last_bin")]
    )
    segments = outages.withColumn("hour", F.explode(hours)).select(
        "spell",
        "hour",
        "spot",
        clique_cell("spot", radius_m).alias("clique"),
        F.greatest("first_bin", clock.period_start("hour", HOUR)).alias("since"),
        F.least("last_bin", clock.period_start(F.col("hour") + 1, HOUR)).alias("until"),
    )
    group = F.struct(F.min("spell").alias("spell"), "since", "until").alias("group")
    group_keys = ["hour", "clique", "since", "until"]
    # Force a sort-merge join: outages grow with the history, but compress so well that Spark
    # would otherwise broadcast them.
    members = materialize(
        with_group_aggregates(segments.hint("merge"), group_keys, [group], "spell")
    )
    overlap_condition = "a.since <= b.until AND b.since <= a.until"
    adjacent_groups = find_adjacent_groups(
        members, radius_m, on=["hour"], may_touch=overlap_condition
    )
    return members.select("spell", "group.spell").union(
        adjacent_groups.select("a.spell", "b.spell")
    )


def outage_spread_events(
    raw: DataFrame, stations: DataFrame, radius_m: float = NEARBY_M
) -> DataFrame:
    """Group overlapping empty outages at nearby stations into area-wide shortage events.

    An isolated outage is its own event. Each event is identified by the station and bin where it
    began, with ties broken by the lowest station id.
    """
    empty_runs = state_runs(reading_series(raw), ["empty"])
    located_runs = empty_runs.join(stations.select("station_id", "spot"), "station_id")
    outages = materialize(
        located_runs.withColumn("spell", F.monotonically_increasing_id())
    )
    events = connected_components(_link_overlapping_outages(outages, radius_m)).toDF(
        "spell", "event"
    )
    origin = F.min(F.struct("first_bin", "station_id"))
    return (
        outages.join(events.hint("merge"), "spell", "left")
        .groupBy(F.coalesce("event", "spell").alias("event"))
        .agg(
            origin["station_id"].alias("first_station_id"),
            origin["first_bin"].alias("first_bin"),
            F.max("last_bin").alias("last_bin"),
            F.count_distinct("station_id").alias("stations"),
            F.count("*").alias("spells"),
            F.sum("readings").alias("empty_readings"),
        )
        .drop("event")
    )
