"""Greedy matching of empty stations to nearby overstocked stations, nearest pairs first.

The sequential algorithm sorts all pairs by distance, receiver id and donor id, and accepts a pair
if both stations are still unmatched. A pair that ranks first for both of its stations is always
accepted, so all such pairs can be matched in parallel. This repeats until no unmatched receiver
has an unmatched donor within the radius.

Receivers or donors at the same location form a *queue*, ordered by id and identified by its lowest
id (``head``). Distances are computed between queues, so co-located stations add no extra pairs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.algorithms.ordering import with_global_rank
from dockpulse.algorithms.proximity import find_nearest_candidates
from dockpulse.functions import clock
from dockpulse.functions.clock import HOUR
from dockpulse.functions.columns import union_all
from dockpulse.functions.conditions import is_valid
from dockpulse.operators.readings import (
    STATE_PRECEDENCE,
    get_latest_per_bin,
    filter_keyed_rows,
)
from dockpulse.storage.workspace import materialize

MAX_TRIP_M = 1500
DONOR_FILL = 0.75

_QUEUE_KEYS = ["time_bin", "is_donor", "spot"]


def _find_candidates(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Find receivers and donors on each hour, with ``amount`` as their offset from half full."""
    hourly_snapshots = filter_keyed_rows(raw).filter(
        F.col("time_bin") == clock.floor_to("time_bin", HOUR)
    )
    is_donor = F.col("bikes") >= F.col("capacity") * DONOR_FILL
    return (
        get_latest_per_bin(hourly_snapshots, STATE_PRECEDENCE)
        .filter(is_valid() & F.expr("capacity >= 2"))
        .filter(is_donor | F.expr("bikes = 0"))
        .join(stations.select("station_id", "spot"), "station_id")
        .select(
            "time_bin",
            "station_id",
            "spot",
            is_donor.alias("is_donor"),
            F.expr("abs(bikes - capacity div 2) AS amount"),
        )
    )


def _find_nearest_queues(unmatched: DataFrame, radius_m: float) -> DataFrame:
    """Find each queue's nearest opposite queue (``choice``) and any tied runner-up (``rival``).

    Both are identified by their head. Queues with no counterpart within the radius are dropped.
    """
    queues = materialize(
        unmatched.groupBy(*_QUEUE_KEYS).agg(
            F.min("station_id").alias("head"), F.min("rank").alias("head_rank")
        )
    )
    probes = queues.selectExpr("*", "NOT is_donor AS side", "1L AS needs")
    targets = queues.selectExpr(
        "time_bin", "spot", "head", "is_donor AS side", "1L AS helps"
    )
    distance_window = Window.partitionBy("time_bin", "head").orderBy(
        "distance_m", "choice"
    )
    is_tied = F.lead("distance_m").over(distance_window) == F.col("distance_m")
    return materialize(
        find_nearest_candidates(probes, targets, radius_m, on=["time_bin", "side"])
        .selectExpr(*queues.columns, "distance_m", "other.head AS choice")
        .withColumns(
            {
                "preference": F.row_number().over(distance_window),
                "rival": F.when(is_tied, F.lead("choice").over(distance_window)),
            }
        )
        .filter("preference = 1")
    )


def _pair_queues(unmatched: DataFrame, nearest_queues: DataFrame) -> DataFrame:
    """Pair the stations in each queue with those in its nearest queue, by position.

    A ``receiver`` and a ``donor`` are paired when their queues are mutual nearest neighbors. They
    match unless an equidistant ``rival`` queue has a lower head id than the station it competes with.
    """

    def station_struct(is_donor: bool) -> Column:
        row = F.struct(*unmatched.columns, "distance_m", "rival")
        return F.max(F.when(F.col("is_donor") == is_donor, row))

    pair_key = F.least("head", "choice"), F.greatest("head", "choice")
    return materialize(
        unmatched.join(nearest_queues, _QUEUE_KEYS)
        .groupBy("time_bin", *pair_key, F.col("rank") - F.col("head_rank"))
        .agg(
            station_struct(False).alias("receiver"), station_struct(True).alias("donor")
        )
        .selectExpr(
            "receiver",
            "donor",
            "receiver IS NOT NULL AND donor IS NOT NULL"
            " AND (receiver.station_id < donor.rival AND donor.station_id < receiver.rival)"
            " IS NOT FALSE AS is_match",
        )
    )


def match_surplus_to_empty(
    raw: DataFrame, stations: DataFrame, radius_m: float = MAX_TRIP_M
) -> DataFrame:
    """Match donors to empty stations at each hour boundary and compute how many bikes to move.

    A donor is at least 75% full. A transfer takes neither station past half capacity.
    """
    ranked = with_global_rank(
        materialize(_find_candidates(raw, stations)), [*_QUEUE_KEYS, "station_id"]
    )
    unmatched, round_results = materialize(ranked), []
    while not round_results or not unmatched.isEmpty():
        round_results.append(
            _pair_queues(unmatched, _find_nearest_queues(unmatched, radius_m))
        )
        pair_members = F.inline(F.array_compact(F.array("receiver", "donor")))
        unmatched = (
            round_results[-1]
            .filter("NOT is_match")
            .select(pair_members)
            .select(*unmatched.columns)
        )
    return (
        union_all(round_results)
        .filter("is_match")
        .selectExpr(
            "receiver.time_bin",
            "receiver.station_id AS receiver_id",
            "donor.station_id AS donor_id",
            "receiver.distance_m",
            "least(receiver.amount, donor.amount) AS bikes_to_move",
        )
    )
