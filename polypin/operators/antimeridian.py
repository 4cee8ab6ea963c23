"""Assemble rings from vertex rows and split them at the antimeridian.

An edge whose endpoints differ by more than 180 degrees of longitude takes the shorter path, across
the antimeridian. A ring with an odd number of such edges encloses a pole.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, inline

_CROSSING_EDGES_SQL = """
    if(array_max(ring.x) - array_min(ring.x) <= 180, array(),
       filter(sequence(0, size(ring) - 2), i -> abs(ring[i].x - ring[i + 1].x) > 180))"""

# Interpolate from the eastern endpoint so that rings sharing an edge get the same crossing point.
_CROSSING_LAT_SQL = """
    transform(
        array(struct(greatest(ring[i], ring[i + 1]) AS e, least(ring[i], ring[i + 1]) AS w)),
        ends -> CASE WHEN ends.w.x = -180 THEN ends.w.y
                     ELSE ends.e.y
                          + (ends.w.y - ends.e.y) * (180 - ends.e.x) / (ends.w.x + 360 - ends.e.x)
                END)[0]"""


def _piece_sql(piece_name: str, meridian: int) -> str:
    """Build SQL for the name and unclosed ring of the piece adjacent to ``meridian``."""
    starts_in_piece = f"ring[_crossings[0]].x * {meridian} > 0"
    is_in_piece = (
        f"({starts_in_piece}) = (size(filter(_crossings, edge -> edge < i)) % 2 = 0)"
    )
    crossing = f"struct({meridian}D AS x, {_CROSSING_LAT_SQL} AS y)"
    vertices = f"array(if({is_in_piece}, ring[i], NULL), if(array_contains(_crossings, i), {crossing}, NULL))"
    ring = f"array_compact(flatten(transform(sequence(0, size(ring) - 2), i -> {vertices})))"
    return f"struct('{piece_name}' AS piece, {ring} AS ring)"


# Drop zero-width pieces, which occur when a ring only touches the antimeridian.
_PIECES_SQL = f"""
    CASE WHEN size(_crossings) = 0 THEN array(struct('whole' AS piece, array(array(ring)) AS shape))
         WHEN size(_crossings) % 2 = 0 THEN transform(
             filter(array({_piece_sql("east", 180)}, {_piece_sql("west", -180)}),
                    side -> array_min(side.ring.x) < array_max(side.ring.x)),
             side -> struct(side.piece AS piece,
                            array(array(concat(side.ring, slice(side.ring, 1, 1)))) AS shape))
    END"""


def assemble_rings(
    vertices: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Build one closed ``ring`` per key from ``lon``/``lat`` rows sorted by ``order_col``."""
    vertex = f"struct({order_col}, struct(lon AS x, lat AS y) AS position)"
    sorted_vertices = expr(f"sort_array(collect_list({vertex})).position")
    closed_ring = "if(ring[0] = ring[size(ring) - 1], ring, concat(ring, slice(ring, 1, 1))) AS ring"
    return (
        vertices.groupBy(*keys)
        .agg(sorted_vertices.alias("ring"))
        .selectExpr(*keys, closed_ring)
    )


def surrounds_pole() -> Column:
    """Return whether the closed ``ring`` encloses a pole."""
    return expr(f"size({_CROSSING_EDGES_SQL}) % 2 = 1")


def cut_at_antimeridian(rings: DataFrame) -> DataFrame:
    """Split each closed ``ring`` into rows with a ``piece`` name and a single-polygon ``shape``.

    Pieces are named 'east' (adjacent to 180) and 'west' (adjacent to -180), or 'whole' if the ring
    doesn't cross the antimeridian. Rings that enclose a pole can't be split and are dropped.
    """
    keys = [name for name in rings.columns if name != "ring"]
    crossings = rings.selectExpr("*", f"{_CROSSING_EDGES_SQL} AS _crossings")
    return crossings.select(*keys, inline(expr(_PIECES_SQL)))


def convex_ring_as_shape() -> Column:
    """Convert a closed convex ``ring``, whose longitudes may extend past 180 to 360, to a shape.

    Edges may be of any length. The part past the antimeridian is split off and shifted by -360.
    """
    start, end = "ring[i]", "ring[i + 1]"
    crossing_lat = (
        f"{start}.y + ({end}.y - {start}.y) * (180 - {start}.x) / ({end}.x - {start}.x)"
    )

    def clip_polygon(comparison: str, shift: int) -> str:
        vertex = f"if({start}.x {comparison}= 180, struct({start}.x - {shift} AS x, {start}.y AS y), NULL)"
        crossing = f"struct({180 - shift}D AS x, {crossing_lat} AS y)"
        vertices = f"array({vertex}, if(({start}.x - 180) * ({end}.x - 180) < 0, {crossing}, NULL))"
        open_ring = f"array_compact(flatten(transform(sequence(0, size(ring) - 2), i -> {vertices})))"
        polygon = (
            f"transform(array({open_ring}), part -> concat(part, slice(part, 1, 1)))"
        )
        return f"if(exists(ring, at -> at.x {comparison} 180), {polygon}, NULL)"

    return expr(
        f"array_compact(array({clip_polygon('<', 0)}, {clip_polygon('>', 360)}))"
    )
