"""Detect self-intersections and intersections between shapes, including touching boundaries.

Edges are compared only if they touch the same tile, and the comparison runs in generated code.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, struct

from polypin.functions import shapes
from polypin.operators import tiles
from polypin.operators.containment import PolygonIndex
from polypin.operators.edge_pairs import intra_shape_edge_pairs
from polypin.operators.joins import lookup_join
from polypin.operators.rays import filter_covered
from polypin.operators.sieves import TileBitmapFilter
from polypin.operators.sizing import Measured

# In a self-join, evaluate each pair from the shape with the finer tiles, breaking ties by key.
_PAIR_ORDER_FILTER = "_own_level > _level OR _own < _other"


def _orientation_sql(edge: str, other: str, endpoint: int) -> str:
    """Build SQL that is positive if ``other``'s endpoint is left of ``edge``, 0 if collinear."""
    return (
        f"(({edge}.x2 - {edge}.x1) * ({other}.y{endpoint} - {edge}.y1)"
        f" - ({other}.x{endpoint} - {edge}.x1) * ({edge}.y2 - {edge}.y1))"
    )


def _straddle_sql(edge: str, other: str) -> str:
    """Build SQL that is -1 if ``other`` straddles ``edge``, 0 if an endpoint is collinear."""
    return f"signum({_orientation_sql(edge, other, 1)}) * signum({_orientation_sql(edge, other, 2)})"


_BBOXES_INTERSECT = """
    a.y1 <= b.y2 AND b.y1 <= a.y2
    AND least(a.x1, a.x2) <= greatest(b.x1, b.x2) AND least(b.x1, b.x2) <= greatest(a.x1, a.x2)"""
_EDGES_INTERSECT = f"{_BBOXES_INTERSECT} AND {_straddle_sql('a', 'b')} <= 0 AND {_straddle_sql('b', 'a')} <= 0"
_EDGES_CROSS = f"{_BBOXES_INTERSECT} AND {_straddle_sql('a', 'b')} < 0 AND {_straddle_sql('b', 'a')} < 0"


def self_crossing(layer: DataFrame) -> DataFrame:
    """Return the attributes of shapes with two edges that cross at a point interior to both."""
    return (
        intra_shape_edge_pairs(layer)
        .where(_EDGES_CROSS)
        .select(*tiles.attribute_columns(layer))
        .distinct()
    )


def find_self_intersections(layer: DataFrame) -> DataFrame:
    """Return self-intersection points ``x, y`` in the interior of each edge ``x1, y1, x2, y2``."""

    def split_point_sql(edge: str, x: str, y: str, condition: str) -> str:
        endpoints = ", ".join(
            f"{edge}.{name} AS {name}" for name in ("x1", "y1", "x2", "y2")
        )
        return f"if({condition}, struct({endpoints}, {x} AS x, {y} AS y), NULL)"

    def touch_point_sql(edge: str, other: str, endpoint: int) -> str:
        x = f"{other}.x{endpoint}"
        y = f"{other}.y{endpoint}"
        is_between = f"({x} - {edge}.x1) * ({x} - {edge}.x2) + ({y} - {edge}.y1) * ({y} - {edge}.y2) < 0"
        return split_point_sql(
            edge,
            x,
            y,
            f"{_orientation_sql(edge, other, endpoint)} = 0 AND {is_between}",
        )

    def crossing_sql(axis: str) -> str:
        fraction = f"try_divide({_orientation_sql('b', 'a', 1)}, {_orientation_sql('b', 'a', 1)} - {_orientation_sql('b', 'a', 2)})"
        interpolated = f"a.{axis}1 + (a.{axis}2 - a.{axis}1) * {fraction}"
        return f"if(b.{axis}1 = b.{axis}2, b.{axis}1, {interpolated}) AS _{axis}"

    split_points = [split_point_sql(edge, "_x", "_y", "_cross") for edge in "ab"]
    split_points += [
        touch_point_sql(edge, other, endpoint)
        for edge, other in ("ab", "ba")
        for endpoint in (1, 2)
    ]
    keys = tiles.attribute_columns(layer)
    return (
        intra_shape_edge_pairs(layer)
        .where(_EDGES_INTERSECT)
        .selectExpr(
            "*", f"{_EDGES_CROSS} AS _cross", crossing_sql("x"), crossing_sql("y")
        )
        .selectExpr(*keys, f"inline(array_compact(array({', '.join(split_points)})))")
    )


def meeting_pairs(left: PolygonIndex, right: PolygonIndex | None = None) -> DataFrame:
    """Return the distinct pairs of shapes that share at least one point.

    The ``left`` and ``right`` structs hold their attributes. Without a second layer, this is a
    self-join that returns each pair once. Two shapes intersect if and only if their boundaries
    intersect or one covers the first vertex of one of the other's rings.
    """

    def join_tiles(
        probes: DataFrame, lookup: Measured, counts: Measured | None
    ) -> DataFrame:
        return lookup_join(probes, lookup, ["_tile"], counts=counts)

    def find_pairs(
        own: PolygonIndex, other: PolygonIndex, pair_filter: str
    ) -> DataFrame:
        keys = struct(*own.attributes), struct(*other.attributes)
        return _find_intersecting_pairs(own, other, keys, pair_filter, join_tiles)

    if right is None:
        return (
            find_pairs(left, left, _PAIR_ORDER_FILTER)
            .where("_own != _other")
            .selectExpr(
                "least(_own, _other) AS left", "greatest(_own, _other) AS right"
            )
            .distinct()
        )
    reverse_pairs = find_pairs(right, left, "_own_level > _level").select(
        "_other", "_own"
    )
    return (
        find_pairs(left, right, "true")
        .union(reverse_pairs)
        .toDF("left", "right")
        .distinct()
    )


def find_intersecting_groups(index: PolygonIndex, group_col: str) -> DataFrame:
    """Return pairs of different ``group_col`` values whose shapes intersect, as two columns.

    Each shape is joined first to the other groups in its tile and only then to their shapes.
    Shapes in the same group are never paired, no matter how many of them overlap.
    """

    def join_other_groups(
        probes: DataFrame, lookup: Measured, counts: Measured | None
    ) -> DataFrame:
        tile_groups = lookup.frame.select("_tile", "_other").distinct()
        candidates = lookup_join(probes, tile_groups, ["_tile"], counts=counts).where(
            "_own != _other"
        )
        return lookup_join(candidates, lookup, ["_tile", "_other"])

    keys = col(group_col), col(group_col)
    return _find_intersecting_pairs(
        index, index, keys, _PAIR_ORDER_FILTER, join_other_groups
    ).distinct()


def _find_intersecting_pairs(
    own: PolygonIndex,
    other: PolygonIndex,
    keys: tuple[Column, Column],
    pair_filter: str,
    join_tiles: Callable[[DataFrame, Measured, Measured | None], DataFrame],
) -> DataFrame:
    """Return the ``keys`` of intersecting shapes as ``_own`` and ``_other``, with duplicates.

    A pair matches if the ``other`` shape covers the first vertex of a ring of the ``own`` shape,
    or if it has equal or coarser tiles, satisfies ``pair_filter`` and has an intersecting edge.
    """
    own_key = keys[0].alias("_own")
    lookup = other.tiles.frame.withColumn("_other", keys[1])
    ring_starts = own.layer.select(
        own_key, explode(shapes.rings()).alias("ring")
    ).selectExpr("_own", "ring[0].y AS lat", "ring[0].x AS lon")
    ring_starts = other.probes(ring_starts)
    covering_tiles = lookup.select("_tile", "_other", "_backdrop", "_edges")
    covered = filter_covered(
        join_tiles(ring_starts, *other.probed(ring_starts, covering_tiles))
    )

    probes = _edge_probes(own, other, own_key)
    boundary_tiles = lookup.where("_edges IS NOT NULL").select(
        "_tile", "_other", "_level", "_edges"
    )
    edge_matches = (
        join_tiles(probes, *other.probed(probes, boundary_tiles))
        .where(pair_filter)
        .selectExpr("_own", "_other", "_edges", "explode(_own_edges) AS a")
        .selectExpr("_own", "_other", "a", "explode(_edges) AS b")
        .where(_EDGES_INTERSECT)
    )
    return edge_matches.select("_own", "_other").union(covered.select("_own", "_other"))


def _edge_probes(own: PolygonIndex, other: PolygonIndex, own_key: Column) -> DataFrame:
    """Key each tile's edges by every enclosing ``_tile`` where they may intersect other edges."""

    def build_probes(level_filter: str) -> DataFrame:
        return (
            own.tiles.frame.where("_edges IS NOT NULL")
            .withColumn("_coarser", explode(lit(other.levels)))
            .where(level_filter)
            .select(tiles.ancestor_key("_coarser"), own_key, "_level", "_edges")
            .toDF("_tile", "_own", "_own_level", "_own_edges")
        )

    if own is not other or not other.is_sifted:
        return other.held(build_probes("_coarser <= _level"))
    # In a self-join every tile matches itself, so at the same level only probe multi-shape tiles.
    same_level_probes = TileBitmapFilter(other.shared_tiles.frame).sift(
        build_probes("_coarser = _level")
    )
    return other.held(build_probes("_coarser < _level")).union(same_level_probes)
