"""Split shapes into square tiles so that spatial joins can run as equi-joins.

Each shape's tile size is derived from its perimeter and edge count, so the number of tiles is
proportional to the number of edges regardless of the shape's extent. Sizes are powers of two, which
keeps tile arithmetic exact.

A tile stores only the edges that touch it, but still supports exact point-in-polygon tests. A ray
cast east from a point crosses the tile's local edges and edges farther east. Whether it crosses one
of the latter depends only on the y coordinates of that edge's endpoints, and along a chain of such
edges the interior endpoints cancel out. This leaves one parity bit per tile, the *backdrop*, for
chains that cross the bottom of the tile's row, and one y coordinate, ``exit_y``, for each local
edge that connects to a chain.
(Nehab and Hoppe, "Random-access rendering of general vector graphics", 2008.)

All functions take a *layer*: a ``shape`` column with closed rings, plus key columns that identify
the shape and are passed through. Only the parts of a single split shape may share a key.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from polypin.functions import shapes

# Level n has 2 ** n tiles per degree, so tile widths range from 64 degrees down to about 100 m.
COARSEST_LEVEL = -6
FINEST_LEVEL = 10
# A block is a tile a quarter of a degree wide. There are only about a million worldwide, so a
# table with one row per block stays small regardless of data volume.
BLOCK_LEVEL = 2
TILE_COLUMNS = ("_level", "_row", "_col")
# Number of low-order bits of a tile key that hold the column index.
COLUMN_BITS = 28

# Detailed boundaries can put many edges in one tile. Tiles with more edges than this are
# recursively subdivided into 4x4 subtiles, down to a width of about half a metre.
MOST_EDGES = 512
_SUBDIVISION_LEVELS = 2
_FINEST_PART_LEVEL = 18

# Target about one boundary tile per edge, so that each tile holds few edges. Cap the target so the
# interior tile count, which grows quadratically, also stays proportional to the edge count.
_TILES_ALONG_OUTLINE = "least(16 + size(_edges), 16 * sqrt(size(_edges)))"
_OUTLINE_LENGTH = """aggregate(
    _edges, 1e-9, (length, e) -> length + abs(e.head.x - e.tail.x) + abs(e.head.y - e.tail.y))"""

# Use even levels only, because each point is looked up once per level in use.
OWN_LEVEL = f"2 * floor(log(4, {_TILES_ALONG_OUTLINE} / {_OUTLINE_LENGTH}))"

# Orient edges upwards so that shapes sharing an edge get identical floating-point results.
_IS_UPWARD = "tail.y < head.y OR tail.y = head.y AND tail.x < head.x"
_UPWARD_ENDPOINTS = (
    f"if({_IS_UPWARD}, tail.x, head.x) AS x1",
    f"if({_IS_UPWARD}, tail.y, head.y) AS y1",
    f"if({_IS_UPWARD}, head.x, tail.x) AS x2",
    f"if({_IS_UPWARD}, head.y, tail.y) AS y2",
)

_EXIT_Y = """
    CASE WHEN y1 >= _floor AND floor(x1 * _scale) > _col THEN y1
         WHEN y2 < _ceiling AND floor(x2 * _scale) > _col THEN y2
         ELSE double('inf') END"""
_EDGE = f"struct(x1, y1, x2, y2, {_EXIT_Y} AS exit_y)"
_TILE_WIDTH = "pow(2, -_level)"

# Rounding errors must never exclude an edge from a tile it touches; an extra tile is harmless.
_EPSILON = 1e-9


def attribute_columns(layer: DataFrame) -> list[str]:
    """Return the layer's column names, excluding ``shape``."""
    return [name for name in layer.columns if name != "shape"]


def level_for(tile_degrees: float) -> int:
    """Return the level whose tile width is closest to ``tile_degrees``."""
    return round(-math.log2(tile_degrees))


def x_at(y: str) -> str:
    """Return SQL interpolating x at ``y`` on edge ``x1, y1, x2, y2``, clamped to its endpoints."""
    return (
        f"CASE WHEN {y} <= y1 THEN x1 WHEN {y} >= y2 THEN x2 "
        f"ELSE x1 + (x2 - x1) * (({y} - y1) / (y2 - y1)) END"
    )


def edge_rows(layer: DataFrame, level: str = OWN_LEVEL) -> DataFrame:
    """Return one ``x1, y1, x2, y2`` row per edge, with ``y1 <= y2`` and the shape's ``_level``.

    ``level`` is a SQL expression; by default the tile level is chosen per shape.
    """
    keys = attribute_columns(layer)
    clamped_level = f"int(least(greatest({level}, {COARSEST_LEVEL}), {FINEST_LEVEL}))"
    return (
        layer.select(*keys, shapes.edges().alias("_edges"))
        .selectExpr(*keys, "_edges", f"{clamped_level} AS _level")
        .selectExpr(*keys, "_level", "inline_outer(_edges)")
        .where("tail IS NOT NULL")
        .selectExpr(*keys, "_level", *_UPWARD_ENDPOINTS)
    )


def edges_by_row(layer: DataFrame, level: str = OWN_LEVEL) -> DataFrame:
    """Explode ``edge_rows`` by each tile ``_row`` an edge touches, adding that row's y bounds."""
    return _explode_tile_rows(edge_rows(layer, level))


def edges_by_tile(layer: DataFrame, level: str = OWN_LEVEL) -> DataFrame:
    """Explode ``edges_by_row`` by each tile ``_col`` an edge touches, starting at ``_first``."""
    return _explode_tile_columns(edges_by_row(layer, level))


def subdivide_tiled_edges(tiled_edges: DataFrame, depth: str) -> DataFrame:
    """Assign ``edges_by_tile`` rows to subtiles ``depth`` levels finer (a SQL expression)."""
    parents = tiled_edges.withColumnsRenamed(
        {"_row": "_outer_row", "_col": "_outer_col"}
    )
    child_edges = parents.withColumn("_level", expr(f"_level + {depth}"))

    def child_bounds_sql(parent_index: str) -> tuple[str, str]:
        return (
            f"shiftleft({parent_index}, {depth})",
            f"shiftleft({parent_index} + 1, {depth}) - 1",
        )

    return _explode_tile_columns(
        _explode_tile_rows(child_edges, child_bounds_sql("_outer_row")),
        child_bounds_sql("_outer_col"),
    )


def _explode_range_sql(first: str, last: str, bounds: tuple[str, str] | None) -> str:
    """Return SQL exploding the range ``first`` to ``last``, with both clamped to any ``bounds``."""
    if bounds:
        first, last = (
            f"least(greatest({end}, {bounds[0]}), {bounds[1]})" for end in (first, last)
        )
    return f"explode(sequence({first}, {last}))"


def _explode_tile_rows(
    edges: DataFrame, bounds: tuple[str, str] | None = None
) -> DataFrame:
    return _with_tile_row(
        edges, _explode_range_sql("floor(y1 * _scale)", "floor(y2 * _scale)", bounds)
    )


def _with_tile_row(edges: DataFrame, rows: str) -> DataFrame:
    return (
        edges.selectExpr("*", "pow(2, _level) AS _scale")
        .selectExpr("*", f"{rows} AS _row")
        .selectExpr("*", "_row / _scale AS _floor", "(_row + 1) / _scale AS _ceiling")
    )


def _explode_tile_columns(
    edges: DataFrame, bounds: tuple[str, str] | None = None
) -> DataFrame:
    return _with_tile_column(edges, _explode_range_sql("_first", "_last", bounds))


def _with_tile_column(edges: DataFrame, columns: str) -> DataFrame:
    clipped_xs = f"{x_at('_floor')}, {x_at('_ceiling')}"
    west = f"greatest(least({clipped_xs}) - {_EPSILON}, least(x1, x2))"
    east = f"least(greatest({clipped_xs}) + {_EPSILON}, greatest(x1, x2))"
    column_bounds = (
        f"floor({west} * _scale) AS _first",
        f"floor({east} * _scale) AS _last",
    )
    return edges.selectExpr("*", *column_bounds).selectExpr("*", f"{columns} AS _col")


def boundary_tiles(layer: DataFrame, level: str = OWN_LEVEL) -> DataFrame:
    """Return one row per shape and tile that its boundary touches, with the tile's ``_edges``.

    ``_risers`` counts the edges that cross the bottom of the tile row and whose first column in
    that row is this tile's. The result is partitioned by ``_band``, a hash of the shape key and
    tile row, so a detailed shape is distributed across many tasks.
    """
    keys = attribute_columns(layer)
    return (
        edges_by_tile(layer, level)
        .selectExpr(
            *keys,
            *TILE_COLUMNS,
            f"xxhash64({', '.join([*keys, '_row'])}) AS _band",
            f"{_EDGE} AS _edge",
            "y1 < _floor AND _col = _first AS _riser",
        )
        .repartition("_band")
        .groupBy("_band", *TILE_COLUMNS, *keys)
        .agg(expr("collect_list(_edge) AS _edges"), expr("count_if(_riser) AS _risers"))
    )


def covering_tiles(layer: DataFrame, level: str = OWN_LEVEL) -> DataFrame:
    """Return boundary tiles with their ``_backdrop``, plus interior tiles, which have no edges."""
    keys = attribute_columns(layer)
    partition_keys = ", ".join(["_band", "_level", "_row", *keys])
    row_window = f"OVER (PARTITION BY {partition_keys} ORDER BY _col)"
    return (
        boundary_tiles(layer, level)
        .selectExpr(
            *keys,
            "_level",
            "_row",
            "_edges",
            "_col AS _start",
            f"sum(_risers) {row_window} % 2 AS _backdrop",
            f"lead(_col) {row_window} AS _next",
        )
        .selectExpr(
            "*",
            "explode(sequence(_start, if(_backdrop = 1, _next - 1, _start))) AS _col",
        )
        .selectExpr(
            *keys,
            *TILE_COLUMNS,
            "_backdrop",
            "if(_col = _start, _edges, NULL) AS _edges",
        )
    )


def needs_subdivision() -> Column:
    """Check if a covering tile has too many edges and they are short enough for a split to help."""
    total_length = "aggregate(_edges, 0D, (sum, e) -> sum + least(hypot(e.x2 - e.x1, e.y2 - e.y1), {0}))"
    return expr(
        f"""CASE WHEN size(_edges) > {MOST_EDGES} AND _level + {_SUBDIVISION_LEVELS} <= {_FINEST_PART_LEVEL}
                 THEN {total_length.format(_TILE_WIDTH)} < size(_edges) * {_TILE_WIDTH} / {1 << _SUBDIVISION_LEVELS}
                 ELSE false END"""
    )


def subdivide_boundary_tiles(parent_tiles: DataFrame, keys: list[str]) -> DataFrame:
    """Split boundary tiles into 4x4 subtiles and return the resulting covering tiles.

    A subtile's backdrop is the crossing parity of a ray cast from its south-west corner, excluding
    the subtile's local edges.
    """

    def explode_children_sql(parent_index: str) -> str:
        return _explode_range_sql(
            f"{parent_index} << {_SUBDIVISION_LEVELS}",
            f"(({parent_index} + 1) << {_SUBDIVISION_LEVELS}) - 1",
            None,
        )

    parent_exprs = (
        "_row AS _outer_row",
        "_col AS _outer_col",
        "_backdrop",
        "inline(_edges)",
    )
    edges = parent_tiles.selectExpr(
        *keys, f"_level + {_SUBDIVISION_LEVELS} AS _level", *parent_exprs
    )
    is_local = "y1 < _ceiling AND y2 >= _floor AND _col BETWEEN _first AND _last"
    is_crossed = f"if({is_local}, {_EXIT_Y} <= _floor, y1 <= _floor AND _floor < y2 AND _first > _col)"
    return (
        _with_tile_column(
            _with_tile_row(edges, explode_children_sql("_outer_row")),
            explode_children_sql("_outer_col"),
        )
        .groupBy(*keys, *TILE_COLUMNS)
        .agg(
            expr(
                f"(max(_backdrop) + count_if((exit_y <= _floor) != {is_crossed})) % 2 _backdrop"
            ),
            expr(f"collect_list(if({is_local}, {_EDGE}, NULL)) AS _edges"),
        )
        .where("size(_edges) > 0 OR _backdrop = 1")
        .withColumn("_edges", expr("if(size(_edges) > 0, _edges, NULL)"))
    )


def tile_key(level: str, row: str, col: str) -> str:
    """Return SQL that packs a tile's level, row and column into a single bigint join key."""
    return f"shiftleft(bigint({level}), 56) + shiftleft({row}, {COLUMN_BITS}) + {col}"


def point_tile_key(level: int) -> str:
    """Return SQL for the key of the tile at ``level`` that contains ``lat, lon``."""
    scale = f"{2.0**level}D"
    return tile_key(str(level), f"floor(lat * {scale})", f"floor(lon * {scale})")


def ancestor_key(level: str) -> Column:
    """Return the key of each tile's ancestor at a coarser (or equal) ``level``."""
    shift = f"_level - {level}"
    return expr(
        tile_key(level, f"shiftright(_row, {shift})", f"shiftright(_col, {shift})")
    )
