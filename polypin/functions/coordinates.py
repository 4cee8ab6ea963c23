"""Validation and normalization of coordinates, stored as WGS84 degrees in two double columns."""

from pyspark.sql import Column
from pyspark.sql.functions import isnan, isnull, when

from polypin.functions.columns import ColumnOrName, as_column

# Coordinates are exchanged as DECIMAL(24, 20), which allows four digits before the decimal point.
COORDINATE_ABS_LIMIT = 10_000.0

# A plain decimal number: no decimal comma, "NaN", "Infinity" or type suffix.
NUMBER_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"


def usable(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Return true for coordinates within WGS84 bounds (inclusive), and false or null otherwise.

    Spark orders NaN above every number, so these range checks reject it. They can also be pushed
    down to the scan.
    """
    return as_column(lat).between(-90.0, 90.0) & as_column(lon).between(-180.0, 180.0)


def is_representable(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Check whether coordinates can be stored as a point, even if outside WGS84 bounds."""
    lat = as_column(lat)
    lon = as_column(lon)
    limit = COORDINATE_ABS_LIMIT
    return (lat > -limit) & (lat < limit) & (lon > -limit) & (lon < limit)


def missing(value: ColumnOrName) -> Column:
    """Check whether a double is null or NaN."""
    return isnull(value) | isnan(value)


def classify_coordinates(
    lat: ColumnOrName = "lat", lon: ColumnOrName = "lon"
) -> Column:
    """Return the first match of 'missing', 'unrepresentable', 'out_of_range' or 'usable'."""
    return (
        when(missing(lat) | missing(lon), "missing")
        .when(~is_representable(lat, lon), "unrepresentable")
        .when(~usable(lat, lon), "out_of_range")
        .otherwise("usable")
    )


def normalize_zero(value: ColumnOrName) -> Column:
    """Normalize -0.0 to 0.0 so that equal numbers format and hash identically."""
    return as_column(value) + 0.0


def normalize_point_columns() -> list[Column]:
    """Return the ``lat`` and ``lon`` columns with -0.0 normalized to 0.0."""
    return [normalize_zero(name).alias(name) for name in ("lat", "lon")]


def in_bbox(
    lat: ColumnOrName,
    lon: ColumnOrName,
    *,
    west: float,
    east: float,
    south: float,
    north: float,
) -> Column:
    """Check whether a point is in a bounding box; ``west > east`` spans the antimeridian."""
    lon = as_column(lon)
    if west > east:
        lon_in_range = lon.between(west, 180.0) | lon.between(-180.0, east)
    else:
        lon_in_range = lon.between(west, east)
    return as_column(lat).between(south, north) & lon_in_range


def parse_number(text: ColumnOrName) -> Column:
    """Parse ``text`` as a double, returning null unless it is a plain decimal number."""
    text = as_column(text)
    return when(text.rlike(rf"\A\s*{NUMBER_PATTERN}\s*\z"), text.try_cast("double"))
