"""Distances and positions on a sphere of the Earth's mean radius."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, struct, when

from polypin.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_008.8
EARTH_RADIUS_KM = EARTH_RADIUS_M / 1000
KM2_PER_SQUARE_DEGREE = math.radians(EARTH_RADIUS_KM) ** 2
AXES = ("x", "y", "z")


def great_circle_m(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Compute the haversine distance in metres, which is exactly 0 for equal coordinates."""
    lat_term = sin(radians(as_column(lat2) - as_column(lat1)) / 2)
    lon_term = sin(radians(as_column(lon2) - as_column(lon1)) / 2)
    haversine = F.pow(lat_term, 2) + cos(radians(lat1)) * cos(radians(lat2)) * F.pow(
        lon_term, 2
    )
    return asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine))) * (
        2 * EARTH_RADIUS_M
    )


def unit_vector(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Convert coordinates to a ``struct<x, y, z>`` on the unit sphere.

    In 3D Cartesian coordinates, distance searches need no special handling for the antimeridian
    or the poles.
    """
    lat, lon = radians(lat), radians(lon)
    return struct(
        (cos(lat) * cos(lon)).alias("x"),
        (cos(lat) * sin(lon)).alias("y"),
        sin(lat).alias("z"),
    )


def chord_length(distance_m: float) -> float:
    """Convert a great-circle distance in metres to a chord length on the unit sphere."""
    return 2 * math.sin(min(distance_m / EARTH_RADIUS_M, math.pi) / 2)
