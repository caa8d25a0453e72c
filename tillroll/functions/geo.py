"""Coordinate and distance helpers using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def to_unit_sphere(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Convert latitude and longitude in degrees to Cartesian coordinates on the unit sphere.

    This avoids special cases at the poles and the antimeridian.
    """
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return F.struct(
        (F.cos(lat_rad) * F.cos(lon_rad)).alias("x"),
        (F.cos(lat_rad) * F.sin(lon_rad)).alias("y"),
        F.sin(lat_rad).alias("z"),
    )


def chord_distance(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the Euclidean distance between two points, monotonic in great-circle distance."""
    start, end = as_column(start), as_column(end)
    return F.sqrt(sum(F.pow(start[axis] - end[axis], 2) for axis in AXES))


def chord_to_km(chord_length: ColumnOrName) -> Column:
    """Convert a chord length on the unit sphere to a great-circle distance in kilometers."""
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.least(as_column(chord_length) / 2, F.lit(1.0)))
    )
