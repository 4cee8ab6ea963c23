"""Geodesic buffer polygons around points."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit

from polypin.functions.columns import with_column_no_pushdown
from polypin.functions.shapes import RING_TYPE
from polypin.kernels.arrays import nest, to_positions
from polypin.kernels.geodesic import (
    WGS84_INVERSE_FLATTENING,
    WGS84_SEMI_MAJOR_M,
    travel,
)
from polypin.sources.tables import repartition_if_small

CORNERS = 20

# Up to this radius, the closed-form solution is accurate to 0.01 mm.
SHORT_RADIUS_M = 10_000.0

_MIN_SITE_BYTES_PER_TASK = 4096
_SEMI_MINOR_M = WGS84_SEMI_MAJOR_M * (1 - 1 / WGS84_INVERSE_FLATTENING)
_SECOND_ECCENTRICITY_SQUARED = (WGS84_SEMI_MAJOR_M / _SEMI_MINOR_M) ** 2 - 1


def with_buffer_ring(sites: DataFrame, radius_m: Column | float) -> DataFrame:
    """Add a closed buffer ``ring`` of radius ``radius_m`` around each row's ``lat`` and ``lon``.

    Vertex k lies on the WGS84 geodesic with initial azimuth k * 18 degrees, clockwise from north.
    Longitudes are wrapped to [-180, 180], as expected by ``cut_at_antimeridian``.
    """
    if isinstance(radius_m, Column) or radius_m > SHORT_RADIUS_M:
        return _with_iterated_ring(sites, lit(radius_m).cast("double"))
    return _with_bowring_ring(sites, radius_m)


def _with_bowring_ring(sites: DataFrame, radius_m: float) -> DataFrame:
    """Compute buffer rings with column expressions, using the notation of the source paper.

    Bowring, "The direct and inverse problems for short geodesic lines on the ellipsoid", 1981.
    """
    e2 = f"{_SECOND_ECCENTRICITY_SQUARED}D"
    azimuth = f"radians(corner % {CORNERS} * {360 / CORNERS}D)"
    w = f"""atan2(_a * tan(_sigma) * sin({azimuth}),
                  _b * cos(_phi) - tan(_sigma) * sin(_phi) * cos({azimuth})) / 2"""
    d = f"asin(sin(_sigma) * (cos({azimuth}) - sin(_phi) * sin({azimuth}) * tan(w) / _a)) / 2"
    w_values = f"transform(sequence(0, {CORNERS}), corner -> {w})"
    vertex_terms = f"transform({w_values}, (w, corner) -> struct(lon + degrees(2 * w / _a) x, {d} d))"
    delta_lat = (
        f"2 * step.d * (_b - 1.5 * {e2} * step.d * sin(2 * _phi + 4 / 3 * _b * step.d))"
    )
    wrapped_lon = "if(abs(step.x) > 180, step.x - 360 * signum(step.x), step.x)"
    ring = f"transform({vertex_terms}, step -> struct({wrapped_lon} AS x, lat + degrees({delta_lat}) AS y))"
    site_terms = (
        # Spark packs narrow rows into few partitions regardless of their per-row compute cost.
        repartition_if_small(sites, _MIN_SITE_BYTES_PER_TASK)
        .selectExpr(
            "*",
            "radians(lat) AS _phi",
            f"sqrt(1 + {e2} * pow(cos(radians(lat)), 4)) AS _a",
            f"sqrt(1 + {e2} * pow(cos(radians(lat)), 2)) AS _b",
        )
        .selectExpr(
            "*", f"{radius_m / _SEMI_MINOR_M}D * _b * _b / (1 + {e2}) AS _sigma"
        )
    )
    return with_column_no_pushdown(site_terms, "ring", expr(ring)).select(
        *sites.columns, "ring"
    )


def _with_iterated_ring(sites: DataFrame, radius_m: Column) -> DataFrame:
    """Compute rings of any radius in an Arrow UDF, as long geodesics need an iterative solver."""
    # The ring is symmetric, so solve only the eastern half and mirror it.
    vertex_idx = np.arange(CORNERS + 1)
    mirror_idx = np.minimum(vertex_idx, CORNERS - vertex_idx)
    lon_sign = np.where(2 * vertex_idx > CORNERS, -1, 1)
    azimuths = np.arange(CORNERS // 2 + 1) * (360 / CORNERS)

    @arrow_udf(RING_TYPE)
    def buffer_ring(lat: pa.Array, lon: pa.Array, radius: pa.Array) -> pa.Array:
        lat, lon, radius = (
            a.to_numpy(zero_copy_only=False)[:, None] for a in (lat, lon, radius)
        )
        ys, delta_lon = travel(lat, azimuths, radius)
        xs = lon + delta_lon[:, mirror_idx] * lon_sign
        xs = np.where(np.abs(xs) > 180, xs - np.copysign(360, xs), xs)
        offsets = np.arange(len(lat) + 1) * (CORNERS + 1)
        return nest(to_positions(xs.ravel(), ys[:, mirror_idx].ravel()), offsets)

    return sites.withColumn("ring", buffer_ring("lat", "lon", radius_m))


def ring_corners(rings: DataFrame) -> DataFrame:
    """Explode each closed ``ring`` into vertex rows: zero-based ``corner``, ``lon`` and ``lat``."""
    keys = [name for name in rings.columns if name != "ring"]
    vertices = rings.selectExpr(
        *keys, "posexplode(slice(ring, 1, size(ring) - 1)) AS (corner, _at)"
    )
    return vertices.selectExpr(*keys, "corner", "_at.x AS lon", "_at.y AS lat")
