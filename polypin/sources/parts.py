"""Partitioning schemes for persistent tables, so that small queries read only a few partitions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    flatten,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    transform,
)

from polypin.functions import shapes

# This zone size divides the globe into 72 zones.
ZONE_DEGREES = 32
_ZONES_PER_ROW = 100

IDS_PER_RANGE = 1 << 22
_NUM_ID_PARTITIONS = 4096


def id_range_partition(id_col: str) -> Column:
    """Map an ID to one of 4,096 partitions, assigning ID ranges round-robin."""
    return pmod(floor(F.col(id_col) / IDS_PER_RANGE), lit(_NUM_ID_PARTITIONS))


def zone() -> Column:
    """Return the zone ID for a valid ``lat, lon``."""
    return _zone_id(
        floor(F.col("lat") / ZONE_DEGREES), floor(F.col("lon") / ZONE_DEGREES)
    )


def shape_bbox_zones() -> Column:
    """Return an array of the zones that intersect the bounding box of ``shape``."""

    def get_zone_indices(low: Column, high: Column, limit: int) -> Column:
        bounds = (
            greatest(least(bound, lit(limit)), lit(-limit)) for bound in (low, high)
        )
        return sequence(*(floor(bound / ZONE_DEGREES) for bound in bounds))

    west, east, south, north = shapes.extent()
    rows = get_zone_indices(south, north, 90)
    columns = get_zone_indices(west, east, 180)
    zones = transform(
        rows, lambda row: transform(columns, lambda col: _zone_id(row, col))
    )
    return flatten(zones)


def _zone_id(row: Column, column: Column) -> Column:
    return row * _ZONES_PER_ROW + column
