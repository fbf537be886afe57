"""Geospatial functions using a spherical Earth model.

A *point* is a struct of Cartesian ``x``, ``y`` and ``z`` coordinates in metres. A grid over these
axes has uniformly sized cells, so the poles and the antimeridian need no special handling.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockpulse.functions.columns import ColumnOrName

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")


def has_coordinates() -> Column:
    """Check that a raw row's coordinates are in range and are not the (0, 0) placeholder."""
    return F.expr("abs(lat) <= 90 AND abs(lon) <= 180 AND (lat != 0 OR lon != 0)")


def to_cartesian(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Convert degrees to a Cartesian point. Each axis ranges from 0 to the Earth's diameter."""
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    unit_vector = (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )
    return F.struct(
        *[
            ((coord + 1) * EARTH_RADIUS_M).alias(axis)
            for axis, coord in zip(AXES, unit_vector)
        ]
    )


def squared_chord(a: str, b: str) -> Column:
    """Return the squared chord between two points, a cheap lower bound on squared arc length."""
    deltas = [f"({a}.{axis} - {b}.{axis})" for axis in AXES]
    return F.expr(" + ".join(f"{delta} * {delta}" for delta in deltas))


def distance_m(a: str, b: str) -> Column:
    """Return the great-circle distance between two point columns, rounded to the nearest metre."""
    sin_half_angle = F.least(
        F.sqrt(squared_chord(a, b)) / (2 * EARTH_RADIUS_M), F.lit(1.0)
    )
    return F.floor(F.asin(sin_half_angle) * (2 * EARTH_RADIUS_M) + 0.5)


def grid_cell(point_col: str, size_m: Column | float) -> Column:
    """Return the cubic grid cell containing a point."""
    return F.struct(
        *[F.floor(F.col(f"{point_col}.{axis}") / size_m).alias(axis) for axis in AXES]
    )
