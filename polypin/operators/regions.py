"""Areas, centroids and intersection areas of shapes, computed by trapezoidal decomposition.

A shape is split into horizontal slabs at the latitude of each vertex. Within a slab the edges keep
their west-to-east order, and the even-odd rule determines which intervals are inside. This holds
for any ring nesting or orientation, provided that no two edges of a shape cross.
"""

from itertools import product, starmap

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from polypin.functions.sphere import KM2_PER_SQUARE_DEGREE
from polypin.operators.joins import lookup_join
from polypin.operators.tiles import attribute_columns, edges_by_row, x_at

_CORNERS = ("bottom", "top", "west0", "west1", "east0", "east1")


def decompose_into_trapezoids(layer: DataFrame) -> DataFrame:
    """Decompose each shape into trapezoids.

    Each spans ``west0`` to ``east0`` at its ``bottom``, and ``west1`` to ``east1`` at its ``top``.
    Tile rows are decomposed independently, so a complex shape is distributed across many tasks.
    """
    keys = attribute_columns(layer)
    partition_cols = ", ".join([*keys, "_row"])
    window_sql = f"OVER (PARTITION BY {partition_cols}, bottom ORDER BY west0 + west1)"
    return (
        edges_by_row(layer)
        .selectExpr(
            "*", "array(greatest(y1, _floor) + 0D, least(y2, _ceiling) + 0D) AS _span"
        )
        .where("_span[0] < _span[1]")
        .groupBy(*keys, "_row")
        .agg(expr("collect_list(struct(x1, y1, x2, y2, _span)) AS _edges"))
        .selectExpr(
            "*", "sort_array(array_distinct(flatten(_edges._span))) AS _heights"
        )
        .selectExpr(*keys, "_row", "_heights", "inline(_edges)")
        .selectExpr(
            "*",
            """explode(sequence(array_position(_heights, _span[0]),
                                array_position(_heights, _span[1]) - 1)) AS _slab""",
        )
        .selectExpr("*", "_heights[_slab - 1] AS bottom", "_heights[_slab] AS top")
        .selectExpr(
            *keys,
            "_row",
            "bottom",
            "top",
            f"{x_at('bottom')} AS west0",
            f"{x_at('top')} AS west1",
        )
        .selectExpr(
            "*",
            f"lead(west0) {window_sql} AS east0",
            f"lead(west1) {window_sql} AS east1",
            f"row_number() {window_sql} % 2 = 1 AS _covered",
        )
        .where("_covered")
        .select(*keys, *_CORNERS)
    )


def region_measures(layer: DataFrame) -> DataFrame:
    """Compute ``area_deg2``, ``area_km2``, ``centroid_lon`` and ``centroid_lat`` for each shape.

    ``area_km2`` is measured on the sphere. The centroid is planar, and null if the area is zero.
    Shapes whose vertices all have the same latitude are omitted.
    """
    trapezoids = decompose_into_trapezoids(layer).selectExpr(
        *attribute_columns(layer),
        "top - bottom AS height",
        "radians(top - bottom) / 2 AS half",
        "(top + bottom) / 2 AS y",
        "(west0 + west1 + east0 + east1) / 4 AS x",
        "((west1 - west0) + (east1 - east0)) / 2 AS drift",
        "((east0 - west0) + (east1 - west1)) / 2 AS width",
        "(east1 - west1) - (east0 - west0) AS widening",
    )
    # Integrate width, width * cos(latitude), width * x and width * y over the height.
    planar_area = "sum(width * height)"
    spherical_area = """sum(degrees(2 * width * cos(radians(y)) * sin(half)
        - widening * sin(radians(y)) * (coalesce(try_divide(sin(half), half), 1) - cos(half))))"""
    x_moment = "sum((width * x + widening * drift / 12) * height)"
    y_moment = "sum((width * y + widening * height / 12) * height)"
    return trapezoids.groupBy(*attribute_columns(layer)).agg(
        expr(f"{planar_area} AS area_deg2"),
        expr(f"{spherical_area} * {KM2_PER_SQUARE_DEGREE}D AS area_km2"),
        expr(f"try_divide({x_moment}, {planar_area}) AS centroid_lon"),
        expr(f"try_divide({y_moment}, {planar_area}) AS centroid_lat"),
    )


def intersection_areas(
    left: DataFrame, right: DataFrame, block_degrees: float
) -> DataFrame:
    """Compute the planar intersection area, ``area_deg2``, between the shapes of two tables.

    Both inputs come from ``decompose_into_trapezoids``. They are joined on grid blocks, which
    should be about as wide as the smaller shapes. Shapes that are close but don't overlap may
    appear with an area of zero, up to rounding error.
    """
    block_width = f"{block_degrees}D"
    block_height = f"{block_degrees / 4}D"

    def explode_to_blocks(trapezoids: DataFrame, alias: str) -> DataFrame:
        x_bounds = "least(west0, west1) AS west, greatest(east0, east1) AS east"
        y_blocks = f"sequence(floor({alias}.bottom / {block_height}), floor({alias}.top / {block_height}))"
        x_blocks = f"sequence(floor({alias}.west / {block_width}), floor({alias}.east / {block_width}))"
        return (
            trapezoids.selectExpr(
                "*", f"struct({', '.join(_CORNERS)}, {x_bounds}) AS {alias}"
            )
            .drop(*_CORNERS)
            .selectExpr("*", f"explode({y_blocks}) AS _y")
            .selectExpr("*", f"explode({x_blocks}) AS _x")
        )

    def interpolate_side(alias: str, side: str, level: str) -> str:
        fraction = f"(_{level} - {alias}.bottom) / ({alias}.top - {alias}.bottom)"
        start = f"{alias}.{side}0"
        stop = f"{alias}.{side}1"
        return f"{start} + ({stop} - {start}) * ({fraction}) AS {alias}_{side}_{level}"

    def build_mean_distance(a_side: str, b_side: str) -> str:
        bottom_dx, top_dx = (
            f"(a_{a_side}_{level} - b_{b_side}_{level})" for level in ("bottom", "top")
        )
        crossing_case = f"({bottom_dx} * {bottom_dx} + {top_dx} * {top_dx}) / abs({bottom_dx} - {top_dx})"
        return f"if({bottom_dx} * {top_dx} >= 0, abs({bottom_dx} + {top_dx}), {crossing_case}) / 2"

    # Twice the overlap of two intervals equals the opposite-end distances minus the same-end ones.
    overlap = f"""({build_mean_distance("east", "west")} + {build_mean_distance("west", "east")}
        - {build_mean_distance("east", "east")} - {build_mean_distance("west", "west")}) / 2"""
    side_exprs = starmap(
        interpolate_side, product("ab", ("west", "east"), ("bottom", "top"))
    )
    keys = [name for name in (*left.columns, *right.columns) if name not in _CORNERS]
    return (
        lookup_join(
            explode_to_blocks(left, "a"), explode_to_blocks(right, "b"), ["_y", "_x"]
        )
        .selectExpr(
            "*",
            "greatest(a.bottom, b.bottom) AS _bottom",
            "least(a.top, b.top) AS _top",
        )
        .where("_bottom < _top AND a.west < b.east AND b.west < a.east")
        .where(
            f"_y = floor(_bottom / {block_height}) AND _x = floor(greatest(a.west, b.west) / {block_width})"
        )
        .selectExpr(*keys, "_top - _bottom AS _height", *side_exprs)
        .groupBy(*keys)
        .agg(expr(f"sum(_height * {overlap}) AS area_deg2"))
    )


def planar_areas(trapezoids: DataFrame, output_col: str) -> DataFrame:
    """Sum the areas of each shape's trapezoids into ``output_col``, in square degrees."""
    keys = [column for column in trapezoids.columns if column not in _CORNERS]
    area = "sum(((east0 - west0) + (east1 - west1)) / 2 * (top - bottom))"
    return trapezoids.groupBy(*keys).agg(expr(area).alias(output_col))
