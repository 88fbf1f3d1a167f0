"""Geospatial functions based on a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalflow.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_METRES = 6_371_000.0
AXES = ("x", "y", "z")


def to_cartesian(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Convert a position in degrees to an Earth-centred ``x``, ``y``, ``z`` struct in metres.

    Cartesian coordinates need no special handling at the poles or the antimeridian.
    """
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    xy_radius = F.cos(lat_rad) * EARTH_RADIUS_METRES
    return F.struct(
        (xy_radius * F.cos(lon_rad)).alias("x"),
        (xy_radius * F.sin(lon_rad)).alias("y"),
        (F.sin(lat_rad) * EARTH_RADIUS_METRES).alias("z"),
    )


def great_circle_metres(point_a: ColumnOrName, point_b: ColumnOrName) -> Column:
    """Return the great-circle distance between two Cartesian points, or null if either is null."""
    dx, dy, dz = (as_column(point_a)[axis] - as_column(point_b)[axis] for axis in AXES)
    half_chord = F.sqrt(dx * dx + dy * dy + dz * dz) / (2 * EARTH_RADIUS_METRES)
    return F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord)) * (
        2 * EARTH_RADIUS_METRES
    )
