"""The shape schema and basic geometry expressions.

A *shape* is an array of polygons, a *polygon* an array of rings (outer ring first), and a *ring*
an array of ``struct<x, y>`` vertices, longitude first. Edges are straight in the lon/lat plane.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_zip,
    coalesce,
    concat,
    concat_ws,
    exists,
    flatten,
    forall,
    get,
    greatest,
    lit,
    radians,
    sha2,
    sin,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    unhex,
    when,
)

from polypin.functions.columns import ColumnOrName, as_column
from polypin.functions.coordinates import COORDINATE_ABS_LIMIT, normalize_zero
from polypin.functions.sphere import EARTH_RADIUS_KM, great_circle_m

RING_TYPE = "array<struct<x: double, y: double>>"
SHAPE_TYPE = f"array<array<{RING_TYPE}>>"
EXTENT_COLUMNS = ("min_lon", "max_lon", "min_lat", "max_lat")


def position(x: Column, y: Column) -> Column:
    """Build a ring vertex as ``struct<x, y>``."""
    return struct(x.alias("x"), y.alias("y"))


def rings(shape: ColumnOrName = "shape") -> Column:
    """Return all rings of a shape."""
    return flatten(shape)


def positions(shape: ColumnOrName = "shape") -> Column:
    """Return all vertices of a shape, including closing and duplicate vertices."""
    return flatten(flatten(shape))


def ring_edges(ring: ColumnOrName) -> Column:
    """Return the edges of a ring as ``array<struct<tail, head>>``."""
    num_edges = size(ring) - 1
    return arrays_zip(
        F.slice(ring, 1, num_edges).alias("tail"),
        F.slice(ring, 2, num_edges).alias("head"),
    )


def edges(shape: ColumnOrName = "shape") -> Column:
    """Return the edges of all rings of a shape."""
    return flatten(transform(rings(shape), ring_edges))


def extent(shape: ColumnOrName = "shape") -> list[Column]:
    """Return a shape's bounding box as ``min_lon``, ``max_lon``, ``min_lat`` and ``max_lat``."""
    xs = positions(shape)["x"]
    ys = positions(shape)["y"]
    bounds = (array_min(xs), array_max(xs), array_min(ys), array_max(ys))
    return [bound.alias(name) for bound, name in zip(bounds, EXTENT_COLUMNS)]


def aggregate_extent() -> list[Column]:
    """Return aggregate expressions that merge per-row ``extent`` columns into one bounding box."""
    agg_funcs = (F.min, F.max, F.min, F.max)
    return [
        agg_func(name).alias(name) for agg_func, name in zip(agg_funcs, EXTENT_COLUMNS)
    ]


def signed_area(ring: ColumnOrName) -> Column:
    """Compute the planar area of a closed ring in square degrees, positive if anticlockwise."""
    y0 = get(ring, 0)["y"]

    def add_edge_area(total: Column, edge: Column) -> Column:
        tail, head = edge["tail"], edge["head"]
        return total + (tail["x"] - head["x"]) * ((tail["y"] - y0) + (head["y"] - y0))

    return aggregate(ring_edges(ring), lit(0.0), add_edge_area) / 2


def spherical_area_km2(ring: ColumnOrName) -> Column:
    """Compute the spherical area of a closed ring in square km, positive if anticlockwise."""
    sin_lat0 = sin(radians(get(ring, 0)["y"]))

    def add_edge_area(total: Column, edge: Column) -> Column:
        tail, head = edge["tail"], edge["head"]
        mid_lat = radians(tail["y"] + head["y"]) / 2
        half_dlat = radians(head["y"] - tail["y"]) / 2
        mean_sine = sin(mid_lat) * coalesce(
            try_divide(sin(half_dlat), half_dlat), lit(1.0)
        )
        return total + radians(tail["x"] - head["x"]) * (mean_sine - sin_lat0)

    return aggregate(ring_edges(ring), lit(0.0), add_edge_area) * EARTH_RADIUS_KM**2


def oriented_area(shape: ColumnOrName = "shape") -> Column:
    """Compute a shape's planar area, assuming anticlockwise outer rings and clockwise holes."""
    return aggregate(
        rings(shape), lit(0.0), lambda total, ring: total + signed_area(ring)
    )


def perimeter_m(shape: ColumnOrName = "shape") -> Column:
    """Sum the great-circle distances between consecutive vertices of all rings, in metres."""

    def add_edge_length(total: Column, edge: Column) -> Column:
        tail, head = edge["tail"], edge["head"]
        return total + great_circle_m(tail["y"], tail["x"], head["y"], head["x"])

    return aggregate(edges(shape), lit(0.0), add_edge_length)


def is_open(ring: Column) -> Column:
    """Check whether a ring's last vertex differs from its first."""
    return get(ring, 0) != get(ring, size(ring) - 1)


def close_rings(shape: ColumnOrName = "shape") -> Column:
    """Close each open ring of a shape by appending its first vertex."""

    def close_ring(ring: Column) -> Column:
        return when(is_open(ring), concat(ring, F.slice(ring, 1, 1))).otherwise(ring)

    return transform(shape, lambda polygon: transform(polygon, close_ring))


def in_range(shape: ColumnOrName = "shape") -> Column:
    """Check whether all vertices are within WGS84 bounds."""
    return forall(
        positions(shape), lambda v: (F.abs(v["x"]) <= 180) & (F.abs(v["y"]) <= 90)
    )


def ring_validation_error(shape: ColumnOrName = "shape") -> Column:
    """Return the first matching error ('short_ring', 'open_ring', 'out_of_range'), or null."""
    return (
        when(exists(rings(shape), lambda ring: size(ring) < 4), "short_ring")
        .when(exists(rings(shape), is_open), "open_ring")
        .when(~in_range(shape), "out_of_range")
    )


def readable(shape: ColumnOrName = "shape") -> Column:
    """Check that a shape is non-null and its rings are closed, in range and have 4+ vertices."""
    return as_column(shape).isNotNull() & ring_validation_error(shape).isNull()


def has_interior(shape: ColumnOrName = "shape") -> Column:
    """Check whether a shape has a defined interior: closed rings with representable vertices."""

    def is_representable_vertex(vertex: Column) -> Column:
        return greatest(F.abs(vertex["x"]), F.abs(vertex["y"])) < COORDINATE_ABS_LIMIT

    return ~exists(rings(shape), is_open) & forall(
        positions(shape), is_representable_vertex
    )


def _format_position(place: Column) -> Column:
    return concat_ws(" ", normalize_zero(place["x"]), normalize_zero(place["y"]))


def vertex_digest(shape: ColumnOrName = "shape") -> Column:
    """Compute a SHA-256 digest of a shape's vertices, ignoring order and duplicates."""
    distinct_vertices = array_distinct(transform(positions(shape), _format_position))
    return unhex(sha2(array_join(sort_array(distinct_vertices), ","), 256))
