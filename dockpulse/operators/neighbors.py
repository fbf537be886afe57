"""Nearest neighbors, alternatives to empty or full stations, and stock correlation.

Throughout this module, ``stations`` is the output of ``directory.locate_stations``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.algorithms.presence import (
    block_start,
    seen_slots_bitmap,
    slot_bitmap_where,
    explode_bitmaps,
)
from dockpulse.algorithms.proximity import (
    find_nearest_candidates,
    nearest_neighbors,
    join_within_radius,
)
from dockpulse.algorithms.series import SLICE_KEYS
from dockpulse.algorithms.skew import NUM_SALTS, salted_left_join
from dockpulse.functions.columns import hash_bucket
from dockpulse.functions.conditions import EMPTY, FULL, VALID, is_valid
from dockpulse.functions.statistics import correlation
from dockpulse.storage.workspace import materialize

NEARBY_M = 500

# Issue kind -> (condition for having the issue, condition for serving as an alternative).
_RELIEF_CONDITIONS = {
    "empty": (EMPTY, f"{VALID} AND bikes > 0"),
    "full": (FULL, f"{VALID} AND bikes < capacity"),
}
_LOCATION_KEYS = ("block_start", "kind", "spot")


def nearest_stations(stations: DataFrame, k: int = 3) -> DataFrame:
    """Return each station's ``k`` nearest neighbors, of any status, with their priority levels."""
    levels = stations.selectExpr("station_id AS neighbor_id", "level AS neighbor_level")
    neighbors = materialize(nearest_neighbors(stations, k))
    return salted_left_join(neighbors, levels, ["neighbor_id"], spread_by="station_id")


def _relief_bitmaps(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Build issue (``needs``) and availability (``helps``) bitmaps per station, block and kind."""
    bitmap_structs = [
        F.struct(
            F.lit(kind).alias("kind"),
            slot_bitmap_where(has_issue).alias("needs"),
            slot_bitmap_where(is_available).alias("helps"),
        )
        for kind, (has_issue, is_available) in _RELIEF_CONDITIONS.items()
    ]
    return (
        readings.groupBy(*SLICE_KEYS, block_start())
        .agg(F.array(*bitmap_structs).alias("kinds"))
        .join(stations.select("station_id", "spot"), "station_id")
        .select("station_id", "block_start", "spot", F.inline("kinds"))
    )


def _assign_bins_to_first_alternative(
    candidates: DataFrame, keys: Sequence[str], *order: str
) -> DataFrame:
    """Assign each bin to its first available candidate in ``order``; at most 48 rows per group."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    unassigned_mask = F.bitwise_not(
        F.zeroifnull(F.bit_or("helps").over(preceding_window))
    )
    return candidates.withColumn(
        "helps", F.col("helps").bitwiseAND(unassigned_mask)
    ).filter("helps != 0")


def _select_alternative_stations(bitmaps: DataFrame) -> DataFrame:
    """Select the lowest-id available station per location and bin, salting first to reduce skew."""
    salted = bitmaps.filter("helps != 0").withColumn(
        "salt", hash_bucket("station_id", NUM_SALTS)
    )
    first_per_salt = _assign_bins_to_first_alternative(
        salted, [*_LOCATION_KEYS, "salt"], "station_id"
    )
    return _assign_bins_to_first_alternative(
        first_per_salt, _LOCATION_KEYS, "station_id"
    ).select(*_LOCATION_KEYS, "helps", "station_id")


def nearest_alternative(
    readings: DataFrame, stations: DataFrame, radius_m: float = NEARBY_M
) -> DataFrame:
    """For each empty or full reading, find the nearest station with a bike or free dock in that bin.

    The search uses bitmaps, so the spatial join processes one row per four-hour block instead of
    per bin. Issue and availability conditions are mutually exclusive, so a station is never its
    own alternative.
    """
    bitmaps = materialize(_relief_bitmaps(readings, stations))
    issues = bitmaps.filter("needs != 0")
    probes = issues.groupBy(*_LOCATION_KEYS).agg(F.bit_or("needs").alias("needs"))
    candidates = find_nearest_candidates(
        probes,
        materialize(_select_alternative_stations(bitmaps)),
        radius_m,
        on=["block_start", "kind"],
    ).selectExpr(
        *_LOCATION_KEYS, "other.station_id AS alternative_id", "distance_m", "helps"
    )
    alternatives = (
        _assign_bins_to_first_alternative(
            candidates, _LOCATION_KEYS, "distance_m", "alternative_id"
        )
        .groupBy(*_LOCATION_KEYS)
        .agg(
            F.collect_list(F.struct("helps", "alternative_id", "distance_m")).alias(
                "answers"
            )
        )
    )
    return (
        explode_bitmaps(
            salted_left_join(
                issues, alternatives, _LOCATION_KEYS, spread_by="station_id"
            ),
            "needs",
        )
        .withColumn(
            "nearest",
            F.expr("get(filter(answers, a -> bit_get(a.helps, slot) = 1), 0)"),
        )
        .select(
            "station_id",
            "time_bin",
            "kind",
            "nearest.alternative_id",
            "nearest.distance_m",
        )
    )


def _nearby_pairs(stations: DataFrame, radius_m: float) -> DataFrame:
    """Pair distinct locations within the radius, then expand to station pairs with salted joins."""
    station_locations = stations.select("station_id", "spot")
    locations = station_locations.select("spot").distinct()
    location_pairs = join_within_radius(locations, locations, radius_m).selectExpr(
        "spot", "other.spot AS to", "distance_m"
    )
    nearby_locations = materialize(
        salted_left_join(
            station_locations, location_pairs, ["spot"], spread_by="station_id"
        )
    )
    pairs = salted_left_join(
        nearby_locations,
        station_locations.toDF("neighbor_id", "to"),
        ["to"],
        spread_by="station_id",
    )
    return pairs.filter("station_id < neighbor_id").select(
        "station_id", "neighbor_id", "distance_m"
    )


def neighbor_correlation(
    readings: DataFrame, stations: DataFrame, radius_m: float = NEARBY_M
) -> DataFrame:
    """Compute the correlation of bike counts for each pair of nearby stations.

    Each station's valid counts are packed into one array per four-hour block, with a bitmap of
    their bins. Pairs are joined per block, and shared bins are exploded just before aggregation,
    which avoids shuffling one row per pair and bin.
    """
    pairs = materialize(_nearby_pairs(stations, radius_m))
    ordered_stocks = F.sort_array(F.collect_list(F.struct("time_bin", "bikes")))[
        "bikes"
    ]
    blocks = materialize(
        readings.filter(is_valid())
        .groupBy(*SLICE_KEYS, block_start())
        .agg(seen_slots_bitmap(), ordered_stocks.alias("stocks"))
        .drop("slice")
    )
    neighbor_blocks = blocks.toDF(
        "neighbor_id", "block_start", "their_seen", "their_stocks"
    )
    paired_blocks = pairs.join(blocks, "station_id").join(
        neighbor_blocks, ["neighbor_id", "block_start"]
    )
    # A slot's array index is the number of set bits below it.
    shared_bins = explode_bitmaps(paired_blocks, "seen & their_seen").selectExpr(
        "station_id",
        "neighbor_id",
        "stocks[bit_count(seen & (shiftleft(1L, slot) - 1))] AS ours",
        "their_stocks[bit_count(their_seen & (shiftleft(1L, slot) - 1))] AS theirs",
    )
    pair_metrics = shared_bins.groupBy("station_id", "neighbor_id").agg(
        F.expr("count(*) AS shared_bins"),
        F.expr("count_if(ours = 0 AND theirs = 0) AS both_empty_bins"),
        correlation("ours", "theirs").alias("correlation"),
    )
    return pairs.join(pair_metrics, ["station_id", "neighbor_id"], "left").fillna(
        0, ["shared_bins", "both_empty_bins"]
    )
