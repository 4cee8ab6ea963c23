"""Reproject shapes from other coordinate reference systems (CRS) to WGS84 degrees.

Vertices are exploded into rows and converted with column expressions, so a very large shape is
distributed across tasks. The formulas are from Snyder, "Map projections: a working manual" (1987),
and Karney, "Transverse Mercator with an accuracy of a few nanometers" (2011), the latter truncated
to third order. As in both, an ellipsoid has semi-major axis a, flattening f and eccentricity e.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from polypin.kernels.geodesic import WGS84_INVERSE_FLATTENING, WGS84_SEMI_MAJOR_M
from polypin.operators.antimeridian import assemble_rings, cut_at_antimeridian

# Series coefficients in the third flattening n, for the first three even multiples of an angle.
_TO_RECTIFYING = [
    "-3 * n / 2 + 9 * n * n * n / 16",
    "15 * n * n / 16",
    "-35 * n * n * n / 48",
]
_FROM_GRID = [
    "n / 2 - 2 * n * n / 3 + 37 * n * n * n / 96",
    "n * n / 48 + n * n * n / 15",
    "17 * n * n * n / 480",
]
_FROM_CONFORMAL = [
    "2 * n - 2 * n * n / 3 - 2 * n * n * n",
    "7 * n * n / 3 - 8 * n * n * n / 5",
    "56 * n * n * n / 15",
]


def to_wgs84(layer: DataFrame) -> DataFrame:
    """Reproject each ``shape`` from the CRS in the ``crs`` column to WGS84, and drop that column.

    The remaining columns identify the shape. Polygons that cross the antimeridian after
    reprojection are split there. Shapes with an unsupported CRS are dropped.
    """
    keys = [name for name in layer.columns if name not in ("shape", "crs")]
    crs_fields = layer.schema["crs"].dataType.names
    vertices = (
        layer.where("crs.conversion != 'unsupported'")
        .select(*keys, "crs.*", "shape")
        .selectExpr(*keys, *crs_fields, "posexplode(shape) AS (_polygon, _rings)")
        .selectExpr(
            *keys, *crs_fields, "_polygon", "posexplode(_rings) AS (_ring, _positions)"
        )
        .selectExpr(
            *keys,
            *crs_fields,
            "_polygon",
            "_ring",
            "posexplode(_positions) AS (_nth, _at)",
        )
    )
    wgs84_vertices = _shift_datum(_unproject(vertices)).selectExpr(
        *keys,
        *("_polygon", "_ring", "_nth", "degrees(_lat) AS lat"),
        "degrees(_lon) - 360 * rint(degrees(_lon) / 360) AS lon",
    )
    rings = cut_at_antimeridian(
        assemble_rings(wgs84_vertices, [*keys, "_polygon", "_ring"], "_nth")
    )
    is_split = f"any(piece != 'whole') OVER (PARTITION BY {', '.join(keys)}, _polygon)"
    return (
        rings.selectExpr(
            "*", "shape[0][0] AS ring", f"{is_split} AND shape[0][0][0].x < 0 AS _west"
        )
        .groupBy(*keys, "_polygon", "_west")
        .agg(expr("sort_array(collect_list(struct(_ring, ring))).ring AS rings"))
        .groupBy(*keys)
        .agg(
            expr(
                "sort_array(collect_list(struct(_polygon, _west, rings))).rings AS shape"
            )
        )
    )


def _parallel_radius_sql(lat: str) -> str:
    """Return SQL for the radius of a parallel, in units of the semi-major axis."""
    return f"(cos({lat}) / sqrt(1 - pow(e * sin({lat}), 2)))"


def _isometric_lat_sql(lat: str) -> str:
    """Return SQL for the isometric latitude, i.e. the unscaled Mercator northing."""
    return f"(asinh(tan({lat})) - e * atanh(e * sin({lat})))"


def _series_sql(coefficients: list[str], term: str) -> str:
    """Return SQL summing each coefficient times ``term``, with ``{0}`` set to 2, 4, 6 and so on."""
    return " + ".join(
        f"({c}) * {term.format(2 * k)}" for k, c in enumerate(coefficients, start=1)
    )


def _unproject(vertices: DataFrame) -> DataFrame:
    """Invert the projection, adding ``_lat`` and ``_lon`` in radians on the source ellipsoid.

    ``xi`` and ``eta`` are the transverse Mercator northing and easting as angles. For conic
    projections, ``apex`` is the distance of the cone's apex north of the origin, and ``cone`` is
    the cone constant (the fraction of a full circle that the unrolled cone covers).
    """
    rectifying_radius = "scale * a / (1 + n) * (1 + n * n / 4 + pow(n, 4) / 64)"
    secant_cone_constant = f"""try_divide(
        ln({_parallel_radius_sql("lat1")} / {_parallel_radius_sql("lat2")}), {_isometric_lat_sql("lat2")} - {_isometric_lat_sql("lat1")})"""
    origin_arc = f"lat0 + {_series_sql(_TO_RECTIFYING, 'sin({0} * lat0)')}"
    apex = f"try_divide(span, cone) * exp(cone * ({_isometric_lat_sql('lat1')} - {_isometric_lat_sql('lat0')}))"
    conformal_lat = f"""CASE projection
        WHEN 'mercator' THEN atan(sinh(try_divide(north, span)))
        WHEN 'transverse_mercator' THEN asin(sin(xi1) / cosh(eta1))
        WHEN 'conformal_conic' THEN atan(sinh({_isometric_lat_sql("lat1")}
            - try_divide(ln(try_divide(hypot(east, apex - north) * abs(cone), span)), cone))) END"""
    lat = f"""CASE projection
        WHEN 'none' THEN _at.y * angle
        WHEN 'equirectangular' THEN lat0 + north / a
        WHEN 'web_mercator' THEN atan(sinh(north / a))
        ELSE conformal + {_series_sql(_FROM_CONFORMAL, "sin({0} * conformal)")} END"""
    lon = """radians(prime_meridian) + lon0 + CASE projection
        WHEN 'none' THEN _at.x * angle
        WHEN 'equirectangular' THEN east / (a * cos(lat1))
        WHEN 'web_mercator' THEN east / a
        WHEN 'mercator' THEN try_divide(east, span)
        WHEN 'transverse_mercator' THEN atan2(sinh(eta1), cos(xi1))
        ELSE try_divide(atan2(cone * east, cone * (apex - north)), cone) END"""
    return (
        vertices.selectExpr(
            "*",
            "(_at.x - east0) * length AS east",
            "(_at.y - north0) * length AS north",
            "sqrt(f * (2 - f)) AS e",
            "f / (2 - f) AS n",
        )
        .selectExpr(
            "*",
            f"scale * a * {_parallel_radius_sql('lat1')} AS span",
            f"coalesce({secant_cone_constant}, sin(lat1)) AS cone",
            f"try_divide(north, {rectifying_radius}) + {origin_arc} AS xi",
            f"try_divide(east, {rectifying_radius}) AS eta",
        )
        .selectExpr(
            "*",
            f"{apex} AS apex",
            f"xi - ({_series_sql(_FROM_GRID, 'sin({0} * xi) * cosh({0} * eta)')}) AS xi1",
            f"eta - ({_series_sql(_FROM_GRID, 'cos({0} * xi) * sinh({0} * eta)')}) AS eta1",
        )
        .selectExpr("*", f"{conformal_lat} AS conformal")
        .selectExpr("*", f"{lat} AS _lat", f"{lon} AS _lon")
    )


def _shift_datum(vertices: DataFrame) -> DataFrame:
    """Apply the Helmert transformation in ``shift``, if present.

    Translations are in metres, rotations in arcseconds and the scale correction in ppm.
    """
    dx, dy, dz, rx, ry, rz, ppm = (f"coalesce(get(shift, {i}), 0)" for i in range(7))
    rx, ry, rz = (f"radians({arcseconds} / 3600)" for arcseconds in (rx, ry, rz))
    axis_ratio = 1 - 1 / WGS84_INVERSE_FLATTENING
    e2_times_a = (1 - axis_ratio**2) * WGS84_SEMI_MAJOR_M
    lat = f"""atan2(z1 + {e2_times_a / axis_ratio}D * pow(sin(reduced), 3),
                    hypot(x1, y1) - {e2_times_a}D * pow(cos(reduced), 3))"""
    return (
        vertices.selectExpr("*", "a / sqrt(1 - pow(e * sin(_lat), 2)) AS normal")
        .selectExpr(
            "*",
            "normal * cos(_lat) * cos(_lon) AS x0",
            "normal * cos(_lat) * sin(_lon) AS y0",
            "normal * (1 - e * e) * sin(_lat) AS z0",
        )
        .selectExpr(
            "*",
            f"{dx} + (1 + {ppm} / 1e6) * (x0 - {rz} * y0 + {ry} * z0) AS x1",
            f"{dy} + (1 + {ppm} / 1e6) * ({rz} * x0 + y0 - {rx} * z0) AS y1",
            f"{dz} + (1 + {ppm} / 1e6) * ({rx} * y0 - {ry} * x0 + z0) AS z1",
        )
        .selectExpr("*", f"atan2(z1, {axis_ratio}D * hypot(x1, y1)) AS reduced")
        .withColumns(
            {
                "_lat": expr(f"if(shift IS NULL, _lat, {lat})"),
                "_lon": expr("if(shift IS NULL, _lon, atan2(y1, x1))"),
            }
        )
    )
