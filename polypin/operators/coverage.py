"""Scanline estimation of the union area of overlapping shapes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from polypin.functions.sphere import KM2_PER_SQUARE_DEGREE
from polypin.operators.joins import lookup_join
from polypin.operators.sizing import Measured, checkpoint_with_stats
from polypin.operators.tiles import edge_rows, x_at
from polypin.workspace import stage

_INITIAL_CROSSINGS_PER_EDGE = 2
_MAX_REFINEMENT = 32


def compute_covered_area(
    layer: DataFrame, relative_tolerance: float, absolute_tolerance_km2: float
) -> DataFrame:
    """Estimate ``covered_km2``, the area of the union of a layer's shapes, for each ``zone``.

    ``layer`` has the columns ``zone`` (never null), ``id`` and ``shape``. The covered length is
    computed exactly on scanlines at evenly spaced latitudes. Between scanlines it can change by at
    most the east-west extent of the edges, which bounds the error. A zone's spacing is refined
    until that bound is within ``relative_tolerance`` of the area or ``absolute_tolerance_km2``.
    """
    edges = stage(edge_rows(layer).drop("_level"))
    max_cos_lat = "if(y1 < 0 AND y2 > 0, 1, cos(radians(least(abs(y1), abs(y2)))))"
    pending_zones = checkpoint_with_stats(
        edges.groupBy("zone").agg(
            expr(
                f"sum(abs(x2 - x1) * {max_cos_lat}) * {KM2_PER_SQUARE_DEGREE}D AS travel"
            ),
            expr(
                f"greatest(avg(y2 - y1) / {_INITIAL_CROSSINGS_PER_EDGE}, 1e-12) AS spacing"
            ),
        )
    )
    error_bound = "spacing / 2 * travel"
    tolerance = f"greatest(covered_km2 * {relative_tolerance / (1 + relative_tolerance)}D, {absolute_tolerance_km2}D)"
    refined_spacing = (
        f"greatest(1.6 * {tolerance} / travel, spacing / {_MAX_REFINEMENT}) AS spacing"
    )
    result = None
    while True:
        areas = pending_zones.frame.join(
            _scanline_area(edges, pending_zones), "zone", "left"
        ).fillna(0.0)
        estimates = checkpoint_with_stats(
            areas, coarse=expr(f"count_if({error_bound} > {tolerance})")
        )
        converged = estimates.frame.where(f"{error_bound} <= {tolerance}").select(
            "zone", "covered_km2"
        )
        result = converged if result is None else result.union(converged)
        if not estimates.figures["coarse"]:
            return result
        unconverged = estimates.frame.where(f"{error_bound} > {tolerance}")
        pending_zones = estimates.narrowed(
            unconverged.selectExpr("zone", "travel", refined_spacing)
        )


def _scanline_area(edges: DataFrame, zones: Measured) -> DataFrame:
    """Estimate each zone's area, treating each scanline as a strip of height ``spacing``."""
    scanline_indexes = "sequence(floor(y1 / spacing), floor(y2 / spacing))"
    is_entering = "row_number() OVER (PARTITION BY zone, y, id ORDER BY x) % 2 = 1"
    scanline_window = "PARTITION BY zone, y ORDER BY x"
    strip_weight = """degrees(sin(radians(least(y + spacing / 2, 90)))
        - sin(radians(greatest(y - spacing / 2, -90))))"""
    return (
        lookup_join(edges.where("y1 < y2"), zones, ["zone"])
        .selectExpr("*", f"explode({scanline_indexes}) AS line")
        .selectExpr("*", "(line + 0.5D) * spacing AS y")
        .where("y1 <= y AND y < y2")
        .selectExpr("zone", "id", "spacing", "y", f"{x_at('y')} AS x")
        .repartition("zone", "y")
        .selectExpr("*", f"if({is_entering}, 1, -1) AS step")
        .selectExpr(
            "*",
            f"sum(step) OVER ({scanline_window} ROWS UNBOUNDED PRECEDING) AS depth",
            f"lead(x) OVER ({scanline_window}) - x AS length",
        )
        .where("depth > 0")
        .groupBy("zone")
        .agg(
            expr(
                f"sum(length * {strip_weight}) * {KM2_PER_SQUARE_DEGREE}D AS covered_km2"
            )
        )
    )
