"""Exact spatial joins implemented as equi-joins on grid cells.

Placeholder coordinates can put a large share of all stations at one point (the ``spot`` column), so
searches run on distinct points and keep only as many stations per point as can appear in a result.
They can also make a small area very dense, so nearest-neighbor searches use a smaller radius there
and adjacency searches compare representative points.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.algorithms.graph import connected_components, with_component
from dockpulse.algorithms.skew import salted_left_join
from dockpulse.functions.columns import sum_columns, all_of
from dockpulse.functions.geo import (
    AXES,
    EARTH_RADIUS_M,
    grid_cell,
    distance_m,
    squared_chord,
)
from dockpulse.storage.workspace import materialize

# Distances are compared in whole metres, so every search radius is padded by this much.
_TOLERANCE_M = 1
# Cells of 2 ** _TOP_LEVEL metres cover the whole Earth.
_TOP_LEVEL = math.ceil(math.log2(2 * EARTH_RADIUS_M))
# Subdivisions per axis of a clique cell when ``find_adjacent_groups`` picks representative points.
_PATCHES_PER_AXIS = 8
# Number of levels in a nearest-neighbor search, each with a quarter of the previous level's radius.
_SEARCH_LEVELS = 5
# Minimum number of targets for a cell to count as dense and be searched at its own, finer level.
_DENSE_CELL_TARGETS = 8


def _replicate_to_nearby_cells(
    rows: DataFrame, radius_m: Column | float, cell_size_m: Column | float
) -> DataFrame:
    """Replicate each row to every ``cell`` within ``radius_m`` of its point along all axes."""
    for axis in AXES:
        centre = F.col(f"spot.{axis}")
        first = F.floor((centre - radius_m) / cell_size_m)
        last = F.floor((centre + radius_m) / cell_size_m)
        rows = rows.withColumn(axis, F.explode(F.sequence(first, last)))
    return rows.withColumn("cell", F.struct(*AXES)).drop(*AXES)


def _bounding_box() -> list[Column]:
    """Return aggregates for the ``low`` and ``high`` corners of a group's bounding box."""
    return [
        F.struct(*[agg_func(f"spot.{axis}").alias(axis) for axis in AXES]).alias(corner)
        for corner, agg_func in (("low", F.min), ("high", F.max))
    ]


def join_within_radius(
    probes: DataFrame,
    targets: DataFrame,
    radius_m: Column | float,
    on: Sequence[str] = (),
) -> DataFrame:
    """Join each probe to every target within the radius that matches on the ``on`` columns.

    Both sides need a ``spot`` column. The target is returned as the struct ``other``, along with
    ``distance_m``. Only probes are replicated, to at most eight cells, so they should be the
    smaller side. If the radius is a column, it may depend only on the ``on`` columns.
    """
    search_radius = radius_m + _TOLERANCE_M
    indexed_targets = targets.select(
        *on,
        grid_cell("spot", 2 * search_radius).alias("cell"),
        F.struct("*").alias("other"),
    )
    same_cell = all_of(F.expr(f"probe.{key} = target.{key}") for key in (*on, "cell"))
    within_radius = squared_chord("spot", "other.spot") <= F.col("reach") * F.col(
        "reach"
    )
    # Force a sort-merge join: size estimates ignore row replication and could trigger a broadcast.
    return (
        _replicate_to_nearby_cells(
            probes.withColumn("reach", F.lit(search_radius)),
            search_radius,
            2 * search_radius,
        )
        .alias("probe")
        .join(indexed_targets.hint("merge").alias("target"), same_cell & within_radius)
        .select(
            "probe.*", "other", distance_m("spot", "other.spot").alias("distance_m")
        )
        .filter(F.col("distance_m") + _TOLERANCE_M <= F.col("reach"))
        .drop("cell", "reach")
    )


def find_nearest_candidates(
    probes: DataFrame, targets: DataFrame, radius_m: float, on: Sequence[str]
) -> DataFrame:
    """Return ``join_within_radius`` pairs that include each probe's nearest targets and any ties.

    Probes must be unique by point and ``on``. Each probe has a bitmap of requirements, ``needs``,
    and each target has a bitmap of the requirements it satisfies, ``helps``. In the result,
    ``helps`` holds the requirements for which the pair is a candidate.

    The search radius for each requirement adapts to local density: if a small cell around the probe
    is dense and contains a matching target, nothing beyond its diagonal can be nearest. This avoids
    all-pairs comparisons in dense areas. ``targets`` is read twice.
    """
    level_radius = radius_m / F.pow(F.lit(4.0), "level")
    finer_levels = range(1, _SEARCH_LEVELS)

    def assign_cells(rows: DataFrame) -> DataFrame:
        by_level = rows.withColumn("level", F.explode(F.lit(list(finer_levels))))
        return by_level.withColumn("cell", clique_cell("spot", level_radius))

    dense_cells = materialize(
        assign_cells(targets)
        .groupBy(*on, "level", "cell")
        .agg(F.bit_or("helps").alias("covered"), F.count("*").alias("members"))
        .filter(F.col("members") >= _DENSE_CELL_TARGETS)
    )
    # Requirements satisfiable at each level or a finer one. Level 0, the full radius, includes all.
    satisfied_exprs = [
        f"bit_or(if(level >= {level}, needs & zeroifnull(covered), 0L))"
        for level in finer_levels
    ]
    probes_by_level = (
        assign_cells(probes)
        .join(dense_cells, [*on, "level", "cell"], "left")
        .groupBy(*probes.columns)
        .agg(F.expr(f"array(needs, {', '.join(satisfied_exprs)}, 0L) AS met"))
        .withColumn("level", F.explode(F.lit([0, *finer_levels])))
        .withColumn("needs", F.expr("met[level] ^ met[level + 1]"))
        .filter("needs != 0")
    )
    finest_level = dense_cells.agg(F.zeroifnull(F.max("level"))).scalar()
    targets_by_level = targets.withColumn("finest", finest_level).selectExpr(
        *targets.columns, "explode(sequence(0, finest)) AS level"
    )
    search_radius = F.least(level_radius + _TOLERANCE_M, F.lit(radius_m))
    return (
        join_within_radius(
            probes_by_level.drop("met"), targets_by_level, search_radius, [*on, "level"]
        )
        .withColumn("helps", F.expr("needs & other.helps"))
        .filter("helps != 0")
    )


def _top_n_per_point(rows: DataFrame, count: int, *order: str) -> DataFrame:
    """Keep the top ``count`` rows per point. Spark applies this limit per task before the shuffle."""
    point_window = Window.partitionBy(*[f"spot.{axis}" for axis in AXES])
    row_number = F.row_number().over(point_window.orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= count)


def _cell_size() -> Column:
    return F.pow(F.lit(2.0), "level")


def _compute_search_bounds(indexed_stations: DataFrame, k: int) -> DataFrame:
    """Return each point's finest ``level`` with ``k`` neighbors in its cell, and a distance bound."""
    cells = (
        indexed_stations.groupBy("level", "cell")
        .agg(F.count("*").alias("members"), *_bounding_box())
        .filter(f"members > {k} OR level = {_TOP_LEVEL}")
    )
    max_corner_distance = F.sqrt(
        sum_columns(
            F.expr(f"pow(greatest(spot.{a} - low.{a}, high.{a} - spot.{a}), 2)")
            for a in AXES
        )
    )
    return (
        salted_left_join(
            indexed_stations.filter("place = 1"),
            cells,
            ["level", "cell"],
            spread_by="station_id",
        )
        .filter("members IS NOT NULL")
        .groupBy("spot")
        .agg(
            F.min("level").alias("level"),
            (F.min(max_corner_distance) + _TOLERANCE_M).alias("reach"),
        )
    )


def nearest_neighbors(stations: DataFrame, k: int) -> DataFrame:
    """Return each station's ``k`` nearest neighbors as ``rank``, ``neighbor_id``, ``distance_m``.

    There is no distance limit. Stations are counted in grids whose cell size doubles from one metre
    up. Each point uses the finest grid in which its cell contains ``k + 1`` stations, which bound
    its search radius. Dense areas therefore use small cells and isolated stations large ones, and
    at each level a station is compared with a bounded number of points. Ties go to the smaller id.
    """
    stations = stations.select("station_id", "spot")
    indexed_stations = (
        materialize(_top_n_per_point(stations, k + 1, "station_id"))
        .withColumn("level", F.expr(f"explode(sequence(0, {_TOP_LEVEL}))"))
        .withColumn("cell", grid_cell("spot", _cell_size()))
    )
    search_bounds = materialize(_compute_search_bounds(indexed_stations, k))

    # The broadcast side has only one row per grid level.
    stations_to_search = indexed_stations.join(
        F.broadcast(search_bounds.select("level").distinct()), "level"
    )
    targets = stations_to_search.selectExpr(
        "level", "cell", "station_id AS neighbor_id", "spot AS target"
    )
    probes = _replicate_to_nearby_cells(search_bounds, F.col("reach"), _cell_size())
    candidates = (
        salted_left_join(targets, probes, ["level", "cell"], spread_by="neighbor_id")
        .filter(squared_chord("spot", "target") <= F.col("reach") ** 2)
        .select("spot", "neighbor_id", distance_m("spot", "target").alias("distance_m"))
    )
    top_candidates = _top_n_per_point(candidates, k + 1, "distance_m", "neighbor_id")
    rank_window = Window.partitionBy("station_id").orderBy("place")
    return (
        salted_left_join(stations, top_candidates, ["spot"], spread_by="station_id")
        .filter("neighbor_id != station_id")
        .withColumn("rank", F.row_number().over(rank_window).cast("long"))
        .filter(F.col("rank") <= k)
        .select("station_id", "rank", "neighbor_id", "distance_m")
    )


def clique_cell(point_col: str, radius_m: Column | float) -> Column:
    """Return a point's grid cell with diagonal ``radius_m``, so all its points are mutually in range."""
    return grid_cell(point_col, radius_m / math.sqrt(3))


def _summarize_patches(members: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return a representative ``spot`` per ``patch``, with its bounding box diagonal as ``width``."""
    return (
        members.groupBy(*on, "patch")
        .agg(F.min("spot").alias("delegate"), *_bounding_box())
        .withColumn("width", F.sqrt(squared_chord("low", "high")))
        .selectExpr(*on, "patch", "delegate AS spot", "width")
    )


def find_adjacent_groups(
    members: DataFrame, radius_m: float, on: Sequence[str] = (), may_touch: str = "true"
) -> DataFrame:
    """Return pairs of groups, ``a`` and ``b``, that have points within the radius of each other.

    ``members`` needs a ``spot`` and a ``group``, and each group must lie within one clique cell.
    Groups are paired only if their ``on`` columns match and the SQL condition ``may_touch`` holds
    for ``a`` and ``b``.

    One point represents each small patch, which bounds the number of comparisons at any density.
    The remaining points are compared only when two representatives are just outside the radius and
    no other pair of representatives links their groups.
    """
    max_patch_width = radius_m / _PATCHES_PER_AXIS
    members = members.withColumn(
        "patch", F.struct("group", clique_cell("spot", max_patch_width).alias("at"))
    )
    patches = _summarize_patches(members, on)
    candidate_pairs = materialize(
        join_within_radius(
            patches, patches, radius_m + 2 * (max_patch_width + _TOLERANCE_M), on
        )
        .filter(
            F.expr("distance_m - width - other.width") <= radius_m + 2 * _TOLERANCE_M
        )
        .selectExpr(
            "patch.group AS a",
            "other.patch.group AS b",
            "patch",
            "other.patch AS other_patch",
            f"distance_m <= {radius_m} AS is_sure",
        )
        .filter(f"a < b AND ({may_touch})")
    )
    definite_pairs = candidate_pairs.filter("is_sure").select("a", "b")
    # These rows are much larger in memory than on disk, so prevent a broadcast based on file size.
    points = members.select("patch", "spot").distinct().hint("merge")
    unresolved_pairs = candidate_pairs.filter("NOT is_sure").join(
        definite_pairs.hint("merge"), ["a", "b"], "left_anti"
    )
    points_to_verify = unresolved_pairs.join(points, "patch")
    verified_pairs = points_to_verify.join(
        points.toDF("target_patch", "target"),
        F.expr("other_patch = target_patch")
        & (distance_m("spot", "target") <= radius_m),
        "left_semi",
    )
    return definite_pairs.unionByName(verified_pairs.select("a", "b"))


def cluster_by_distance(stations: DataFrame, radius_m: float) -> DataFrame:
    """Add a ``component`` id shared by stations transitively connected within the radius.

    The graph's nodes are clique cells. Stations in the same cell are already connected, so they are
    not compared.
    """
    clique = clique_cell("spot", radius_m)
    indexed_stations = stations.withColumn(
        "group", F.concat_ws(",", *[clique[axis] for axis in AXES])
    )
    components = connected_components(find_adjacent_groups(indexed_stations, radius_m))
    return with_component(
        indexed_stations, components, "group", spread_by="station_id"
    ).drop("group")
