"""Ray-casting point-in-polygon test for ``lat, lon`` within one of a shape's tiles.

The test counts the edges crossed by an eastward ray, starting from the tile's backdrop count. The
count is null when it isn't needed: the point is on an edge, or the tile is fully inside the shape.
"""

from pyspark.sql import DataFrame

# Spark interprets array loops but generates code for plain expressions, which is about three times
# faster. Unrolling more edges than this makes the method too large for the JVM to JIT-compile.
_UNROLLED_EDGES = 3

_EDGE_FIELDS = ("x1", "y1", "x2", "y2", "exit_y")

# Missing edges are replaced by a sentinel edge so far north that no ray crosses it.
_SENTINEL_COORDINATE = "1e300D"


def covers(tile: str) -> str:
    """Build the point-in-polygon SQL for a struct with the fields ``_backdrop`` and ``_edges``."""
    return _is_covered(_count_crossings(f"{tile}._edges", f"{tile}._backdrop"))


def filter_covered(candidates_df: DataFrame) -> DataFrame:
    """Keep the rows that pass the point-in-polygon test against ``_backdrop`` and ``_edges``.

    Most tiles have few edges, so the first few are unrolled and a loop handles the rest.
    Temporary columns, prefixed with an underscore, are left for the caller to drop.
    """
    remaining_edges = f"slice(_edges, {_UNROLLED_EDGES + 1}, size(_edges))"
    edge_exprs = [
        f"if(size(_edges) > {_UNROLLED_EDGES}, {remaining_edges}, NULL) AS _others"
    ]
    crossing_terms = ["nvl2(_edges, _backdrop, NULL)"]
    for i in range(_UNROLLED_EDGES):
        for field in _EDGE_FIELDS:
            edge_exprs.append(
                f"coalesce(get(_edges, {i}).{field}, {_SENTINEL_COORDINATE}) AS _{i}_{field}"
            )
        crossing_terms.append(_crossings(f"_{i}_"))
    # Drop non-matching rows with a generator, since Spark would merge a filter with the loop below.
    pending_count = (
        f"if(_others IS NOT NULL OR {_is_covered('_so_far')}, array(_so_far), NULL)"
    )
    return (
        candidates_df.selectExpr("*", *edge_exprs)
        .selectExpr("*", f"{' + '.join(crossing_terms)} AS _so_far")
        .selectExpr("*", f"explode({pending_count}) AS _count")
        .where(
            _is_covered(
                f"nvl2(_others, {_count_crossings('_others', '_count')}, _count)"
            )
        )
    )


def _crossings(prefix: str) -> str:
    """Build SQL for one edge's contribution to the crossing count, given its field name prefix."""
    x1, y1, x2, y2, exit_y = (prefix + field for field in _EDGE_FIELDS)
    cross_product = f"({x2} - {x1}) * (lat - {y1}) - (lon - {x1}) * ({y2} - {y1})"
    exit_crossing = f"int({exit_y} <= lat)"
    return f"""
        CASE WHEN lat < {y1} THEN 0
             WHEN lat > {y2} OR lon > greatest({x1}, {x2}) THEN {exit_crossing}
             WHEN lon < least({x1}, {x2}) OR {cross_product} > 0 THEN {exit_crossing} + int(lat < {y2})
             WHEN {cross_product} < 0 THEN {exit_crossing} END"""


def _count_crossings(edges: str, initial_count: str) -> str:
    return f"aggregate({edges}, {initial_count}, (crossed, edge) -> crossed + {_crossings('edge.')})"


def _is_covered(crossing_count: str) -> str:
    return f"coalesce({crossing_count} % 2, 1) = 1"
