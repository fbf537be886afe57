"""Estimates of the rentals and returns lost because a station was empty or full.

Demand is measured only when it can be met: rentals in time steps that began with a bike, and
returns in those that began with a free dock, excluding van visits. That rate is then applied to the
readings in which the station was empty or full at the same local hour. A rental and a return within
one bin cancel out and are not observed, so the estimates are lower bounds.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.algorithms.ordering import with_global_rank
from dockpulse.functions import clock
from dockpulse.functions.clock import BIN_MINUTES, LOCAL_ZONE
from dockpulse.functions.rates import state_counts
from dockpulse.operators.flows import VAN_JUMP, stock_changes
from dockpulse.storage.workspace import materialize

# Weight of the network-wide prior, as an equivalent number of observed steps.
PRIOR_STEPS = 12

# Trip type -> (condition under which it is possible, trip count per step).
_TRIP_RULES = {
    "rentals": ("previous_stock > 0", "greatest(-change, 0)"),
    "returns": ("previous_stock < capacity", "greatest(change, 0)"),
}


def _trip_counts() -> list[Column]:
    counts = []
    for trip_type, (is_possible, trips) in _TRIP_RULES.items():
        is_eligible = f"{is_possible} AND abs(change) < {VAN_JUMP}"
        counts.append(F.expr(f"count_if({is_eligible}) AS {trip_type}_steps"))
        counts.append(F.expr(f"sum(if({is_eligible}, {trips}, 0)) AS {trip_type}"))
    return counts


def _smoothed_demand_per_step(trip_type: str) -> Column:
    """Return a station's rate by hour, shrunk toward the network rate where data is sparse.

    The network rate for the hour is first scaled by the station's relative activity over the day.
    """
    station_window = Window.partitionBy("station_id")
    trips = F.col(trip_type)
    steps = F.col(f"{trip_type}_steps")
    network_rate = F.col(f"network_{trip_type}")
    activity_ratio = (F.sum(trips).over(station_window) + 1) / (
        F.sum(steps * network_rate).over(station_window) + 1
    )
    return (trips + activity_ratio * network_rate * PRIOR_STEPS) / (steps + PRIOR_STEPS)


def estimate_lost_demand(raw: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Estimate lost rentals and returns per station, ranked by their sum, ``riders_affected``."""
    hourly_stats = materialize(
        stock_changes(raw)
        .groupBy("station_id", clock.hour_of("time_bin", zone).alias("local_hour"))
        .agg(*state_counts(), *_trip_counts())
    )
    network_rates = hourly_stats.groupBy("local_hour").agg(
        *[
            F.zeroifnull(
                F.try_divide(F.sum(trip_type), F.sum(f"{trip_type}_steps"))
            ).alias(f"network_{trip_type}")
            for trip_type in _TRIP_RULES
        ]
    )
    # Safe to broadcast: one row per hour of day.
    lost_demand = (
        hourly_stats.join(F.broadcast(network_rates), "local_hour")
        .withColumns(
            {
                f"{trip_type}_rate": _smoothed_demand_per_step(trip_type)
                for trip_type in _TRIP_RULES
            }
        )
        .groupBy("station_id")
        .agg(
            F.expr(f"sum(empty) * {BIN_MINUTES} AS empty_minutes"),
            F.expr(f"sum(full) * {BIN_MINUTES} AS full_minutes"),
            F.expr("sum(rentals) AS observed_rentals"),
            F.expr("sum(returns) AS observed_returns"),
            F.expr("round(sum(empty * rentals_rate), 3) AS lost_rentals"),
            F.expr("round(sum(full * returns_rate), 3) AS lost_returns"),
        )
        .withColumn("riders_affected", F.expr("round(lost_rentals + lost_returns, 3)"))
    )
    return with_global_rank(
        lost_demand, [F.desc("riders_affected"), "station_id"]
    ).select("rank", *lost_demand.columns)
