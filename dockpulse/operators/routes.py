"""Plan daily van routes that rebalance bikes from full to empty high-priority stations.

Surpluses are first matched to deficits within grid cells that grow from street scale to the van's
maximum range. Each grid is offset from the previous one, so nearby stations split by a cell
boundary can match in a later pass. Transfers are then split into van loads and batched in Z-order
to preserve spatial locality. Within each batch, a greedy nearest-neighbor heuristic assigns loads
to a van until its shift is full. Loads share a trip when capacity allows and doing so saves time.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.algorithms.ordering import (
    assign_range_slices,
    total,
    with_preceding_aggregates,
)
from dockpulse.functions import clock
from dockpulse.functions.clock import LOCAL_ZONE
from dockpulse.functions.columns import sum_columns, union_all
from dockpulse.functions.conditions import is_valid
from dockpulse.functions.geo import AXES, squared_chord
from dockpulse.functions.rates import HIGH, state_counts
from dockpulse.storage.workspace import materialize

_FINEST_CELL_M = 300
_CELL_GROWTH = 3
# With 3D grids offset by quarter cells, any two nearby points share a cell in at least one grid.
_GRID_SHIFTS = len(AXES) + 1
_CURVE_BITS = 24
# Shifts are filled sequentially within batches of this many loads.
_LOADS_PER_RUN = 512


@dataclass(frozen=True)
class Fleet:
    """Routing constraints. Speed applies to the straight-line distance between stops."""

    van_bikes: int = 20
    shift_minutes: float = 420
    speed_kmh: float = 12
    stop_minutes: float = 10

    def __post_init__(self):
        if self.van_bikes < 1 or self.longest_transfer_m() <= 0:
            raise ValueError(
                "a van must hold a bike, and a shift must allow for two stops"
            )

    def leg_minutes(self, distance_m: Column | float) -> Column | float:
        """Return the driving time to a stop plus its service time, in minutes."""
        return distance_m * 60 / (self.speed_kmh * 1000) + self.stop_minutes

    def longest_transfer_m(self) -> float:
        """Return the maximum distance, in metres, of a single transfer that fits in a shift."""
        return (self.shift_minutes - 2 * self.stop_minutes) * self.speed_kmh * 1000 / 60


def station_needs(
    readings: DataFrame, stations: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute next-day rebalancing needs for high-priority stations that ran empty or full.

    ``surplus`` is half the station's capacity: positive if it was more often full, negative if more
    often empty. ``urgency`` is the absolute difference between its full and empty reading counts.
    """
    service_date = F.date_add(clock.date_of("time_bin", zone), 1).alias("service_date")
    daily_counts = (
        readings.filter(is_valid())
        .groupBy(service_date, "station_id")
        .agg(*state_counts(), F.max("capacity").alias("capacity"))
        .filter("empty != full AND capacity >= 2")
    )
    high_priority = stations.filter(F.col("level") == HIGH).select(
        "station_id", "lat", "lon", "spot"
    )
    return daily_counts.join(high_priority, "station_id").selectExpr(
        "service_date",
        "station_id",
        "lat AS latitude",
        "lon AS longitude",
        "spot",
        "if(full > empty, 1, -1) * (capacity div 2) AS surplus",
        "abs(full - empty) AS urgency",
    )


def _grid_cells(fleet: Fleet) -> list[Column]:
    """Return a cell key per grid, finest first. A van can cross the largest cell in one shift."""
    sizes = [fleet.longest_transfer_m() / math.sqrt(len(AXES))] * _GRID_SHIFTS
    while sizes[0] > _FINEST_CELL_M:
        sizes.insert(0, sizes[0] / _CELL_GROWTH)
    return [
        F.struct(
            *[
                F.floor(F.col(f"spot.{axis}") / size + level / _GRID_SHIFTS)
                for axis in AXES
            ]
        )
        for level, size in enumerate(sizes)
    ]


def _match_within_cells(needs: DataFrame, cell: Column) -> DataFrame:
    """Count the ``bikes`` to move from each ``donor`` to each ``receiver`` in the same cell.

    A cell's surplus and deficit bikes are numbered separately, most urgent station first, and
    matched on that number. Unmatched bikes have a null ``donor`` or ``receiver``.
    """
    with_offsets = with_preceding_aggregates(
        needs.withColumns({"cell": cell, "is_donor": F.col("surplus") > 0}),
        keys=["service_date", "cell", "is_donor"],
        order=[F.desc("urgency"), "station_id"],
        before=total(F.abs("surplus")),
    )
    station = F.struct(*needs.columns)
    return materialize(
        with_offsets.withColumn(
            "bike", F.expr("explode(sequence(before + 1, before + abs(surplus)))")
        )
        .groupBy("service_date", "cell", "bike")
        .agg(
            F.max(F.when(F.col("is_donor"), station)).alias("donor"),
            F.max(F.when(~F.col("is_donor"), station)).alias("receiver"),
        )
        .groupBy("service_date", "donor", "receiver")
        .agg(F.count("*").alias("bikes"))
    )


def _plan_transfers(needs: DataFrame, fleet: Fleet) -> tuple[DataFrame, DataFrame]:
    """Match needs grid by grid, and return the transfers and the unmatched needs."""
    unmatched = assign_range_slices(
        materialize(needs), ["service_date", F.desc("urgency"), "station_id"]
    )
    is_transfer = F.expr("donor IS NOT NULL AND receiver IS NOT NULL")
    remaining_need = F.coalesce(
        F.col("donor").withField("surplus", F.col("bikes")),
        F.col("receiver").withField("surplus", -F.col("bikes")),
    )
    transfers = []
    for cell in _grid_cells(fleet):
        paired = _match_within_cells(unmatched, cell)
        transfers.append(paired.filter(is_transfer))
        unmatched = (
            paired.filter(~is_transfer)
            .select(remaining_need.alias("need"))
            .select("need.*")
        )
        sign_count = F.count_distinct(F.sign("surplus")).alias("sides")
        daily_sign_counts = unmatched.groupBy("service_date").agg(sign_count)
        if daily_sign_counts.filter("sides > 1").isEmpty():
            break
    return union_all(transfers), unmatched


def _z_order_index(station_col: str) -> Column:
    """Compute a station's Z-order index by interleaving its latitude and longitude bits."""
    scaled = (
        f"bigint(({station_col}.{name} + 180) / 360 * {2**_CURVE_BITS - 1})"
        for name in ("latitude", "longitude")
    )
    lat_bits, lon_bits = (
        f"bigint(conv(bin({coordinate}), 4, 10))" for coordinate in scaled
    )
    return F.expr(f"2 * {lat_bits} + {lon_bits}")


def _split_into_ordered_loads(transfers: DataFrame, fleet: Fleet) -> DataFrame:
    """Split transfers into van loads and add ``turn``, a daily sequence number in donor Z-order."""
    capacity = fleet.van_bikes
    loads = transfers.withColumn(
        "carried", F.expr(f"explode(sequence(0, bikes - 1, {capacity}))")
    )
    loads = loads.withColumn("bikes", F.expr(f"least(bikes - carried, {capacity})"))
    order = [
        _z_order_index("donor"),
        "donor.station_id",
        "receiver.station_id",
        "carried",
    ]
    sliced = assign_range_slices(loads, ["service_date", *order])
    return with_preceding_aggregates(
        sliced, ["service_date"], order, turn=total(F.lit(1))
    )


def _distance_m(origin: Column, dest: Column) -> Column:
    deltas = (origin["spot"][axis] - dest["spot"][axis] for axis in AXES)
    return F.sqrt(sum_columns(delta * delta for delta in deltas))


def _is_same_station(left: Column, right: Column) -> Column:
    return left["station_id"] == right["station_id"]


def _order_by_nearest_neighbor(loads: Column) -> Column:
    """Greedily order a batch of loads, preferring a shared station, then the nearest pickup."""

    def select_next(ordered: Column, position: Column) -> Column:
        previous = F.element_at(ordered, position)

        def with_sort_key(load: Column) -> Column:
            same_station = [
                _is_same_station(load[role], previous[role])
                for role in ("donor", "receiver")
            ]
            return F.struct(
                (~same_station[0] & ~same_station[1]).alias("is_apart"),
                _distance_m(previous["receiver"], load["donor"]).alias("away"),
                load.alias("load"),
            )

        candidates = F.transform(
            F.slice(ordered, position + 1, _LOADS_PER_RUN), with_sort_key
        )
        return F.concat(F.slice(ordered, 1, position), F.sort_array(candidates)["load"])

    return F.aggregate(F.sequence(F.lit(1), F.size(loads)), loads, select_next)


def _assign_loads_to_vans(loads: Column, first_turn: Column, fleet: Fleet) -> Column:
    """Assign a batch of loads to vans and return the van's state after each ``load``.

    On each trip, a van visits all donors and then all receivers. Each ``trip`` and ``shift`` is
    identified by the ``turn`` of its first load.
    """

    def leg_minutes(origin: Column, dest: Column) -> Column:
        return F.when(_is_same_station(origin, dest), 0.0).otherwise(
            fleet.leg_minutes(_distance_m(origin, dest))
        )

    def with_fields(van: Column, **fields: Column) -> Column:
        return reduce(lambda state, field: state.withField(*field), fields.items(), van)

    def start_shift(load: Column, turn: Column) -> Column:
        return F.struct(
            load.alias("load"),
            *[turn.alias(name) for name in ("turn", "trip", "shift")],
            load["receiver"].alias("first_drop"),
            load["bikes"].alias("aboard"),
            (fleet.stop_minutes + leg_minutes(load["donor"], load["receiver"])).alias(
                "worked"
            ),
        )

    def assign_load(van_states: Column, load: Column) -> Column:
        van = F.element_at(van_states, -1)
        donor = load["donor"]
        receiver = load["receiver"]
        previous = van["load"]
        turn = van["turn"] + 1
        bikes_aboard = van["aboard"] + load["bikes"]
        next_trip_minutes = (
            van["worked"]
            + leg_minutes(previous["receiver"], donor)
            + leg_minutes(donor, receiver)
        )
        same_trip_minutes = (
            van["worked"]
            - leg_minutes(previous["donor"], van["first_drop"])
            + leg_minutes(previous["donor"], donor)
            + leg_minutes(donor, van["first_drop"])
            + leg_minutes(previous["receiver"], receiver)
        )
        saves_time = same_trip_minutes <= F.least(
            next_trip_minutes, F.lit(fleet.shift_minutes)
        )
        same_trip = with_fields(
            van, load=load, turn=turn, aboard=bikes_aboard, worked=same_trip_minutes
        )
        next_trip = with_fields(
            start_shift(load, turn), shift=van["shift"], worked=next_trip_minutes
        )
        return F.array_append(
            van_states,
            F.when((bikes_aboard <= fleet.van_bikes) & saves_time, same_trip)
            .when(next_trip_minutes <= fleet.shift_minutes, next_trip)
            .otherwise(start_shift(load, turn)),
        )

    initial_states = F.array(start_shift(loads[0], first_turn))
    return F.aggregate(F.slice(loads, 2, _LOADS_PER_RUN), initial_states, assign_load)


def _with_trips(loads: DataFrame, fleet: Fleet) -> DataFrame:
    """Assign each load its final ``turn``, ``trip`` and ``shift``."""
    load = F.struct("turn", "donor", "receiver", "bikes")
    van_states = _assign_loads_to_vans(F.col("loads"), F.col("first_turn"), fleet)
    return (
        loads.groupBy(
            "service_date", F.expr(f"turn - turn % {_LOADS_PER_RUN} AS first_turn")
        )
        .agg(F.sort_array(F.collect_list(load)).alias("loads"))
        .withColumn("loads", _order_by_nearest_neighbor(F.col("loads")))
        .select("service_date", F.inline(van_states))
        .select("service_date", "shift", "trip", "turn", "load")
    )


def _aggregate_stops(loads: DataFrame, fleet: Fleet) -> DataFrame:
    """Aggregate pickups and drop-offs into one stop per trip and station."""
    unpivot_expr = (
        "stack(2, load.donor, load.bikes, load.receiver, -load.bikes) AS (at, loaded)"
    )
    trip_keys = ["service_date", "shift", "trip"]
    station_cols = ["station_id", "latitude", "longitude"]
    is_drop_off = F.col("loaded") < 0
    route_window = Window.partitionBy("service_date", "shift").orderBy(
        "trip", is_drop_off, "turn"
    )
    leg_m = F.zeroifnull(F.sqrt(squared_chord("last", "spot")))
    return (
        loads.selectExpr(*trip_keys, "turn", unpivot_expr)
        .groupBy(*trip_keys, *[f"at.{name}" for name in (*station_cols, "spot")])
        .agg(F.min("turn").alias("turn"), F.sum("loaded").alias("loaded"))
        .withColumn("last", F.lag("spot").over(route_window))
        .select(
            "service_date",
            F.concat_ws("-", "service_date", "shift").alias("route_id"),
            F.row_number().over(route_window).cast("long").alias("stop_number"),
            *station_cols,
            F.when(is_drop_off, "drop_off").otherwise("pick_up").alias("action"),
            F.abs("loaded").alias("bikes"),
            F.sum("loaded").over(route_window).alias("load_after"),
            F.round(leg_m).cast("long").alias("leg_m"),
            F.sum(fleet.leg_minutes(leg_m)).over(route_window).alias("shift_minutes"),
        )
    )


def plan_van_routes(needs: DataFrame, fleet: Fleet = Fleet()) -> DataFrame:
    """Plan each van's stops from the output of ``station_needs``.

    Each van starts and ends empty, never exceeds its capacity, and finishes within its shift.
    Unmet demand is returned as 'unserved' rows with no route.
    """
    transfers, unmatched = _plan_transfers(needs, fleet)
    unserved = unmatched.filter("surplus < 0").selectExpr(
        "service_date",
        "station_id",
        "latitude",
        "longitude",
        "'unserved' AS action",
        "-surplus AS bikes",
    )
    stops = _aggregate_stops(
        _with_trips(_split_into_ordered_loads(transfers, fleet), fleet), fleet
    )
    return stops.unionByName(unserved, allowMissingColumns=True)
