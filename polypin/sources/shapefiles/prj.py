"""Parse the coordinate reference system (CRS) from .prj WKT using only column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    try_divide,
    when,
)

# Supported projections, each mapped to a regex matching its names in .prj files.
PROJECTION_NAMES = {
    "equirectangular": "Equirectangular|Equidistant_Cylindrical|Plate_Carree",
    "web_mercator": "Mercator_Auxiliary_Sphere|Popular_Visualisation_Pseudo_Mercator",
    "mercator": "Mercator|Mercator_1SP|Mercator_2SP",
    "transverse_mercator": "Transverse_Mercator|Gauss_Kruger",
    "conformal_conic": "Lambert_Conformal_Conic(?:_[12]SP)?",
}

# Matches the opening bracket and quoted name that follow a WKT keyword.
_NODE_NAME_PATTERN = r'\s*\[\s*"[^"]*"'


def coordinate_system() -> Column:
    """Parse the ``prj`` column into the CRS struct expected by ``reprojection.to_wgs84``.

    The ``conversion`` field is 'exact', 'approximate' or 'unsupported'. 'approximate' means a
    non-WGS84 datum without TOWGS84 parameters, so coordinates may be off by a few hundred metres.
    """
    projection = _detect_projection()
    semi_major = _extract_number(f"SPHEROID{_NODE_NAME_PATTERN}")
    inverse_flattening = _extract_number(rf"SPHEROID{_NODE_NAME_PATTERN}\s*,[^,]*")
    # The first UNIT is the angular unit (in radians); the last is the linear unit (in metres).
    angular_unit = _extract_number(f"UNIT{_NODE_NAME_PATTERN}")
    linear_unit = _extract_number(f".*UNIT{_NODE_NAME_PATTERN}")
    is_wgs84 = col("prj").rlike(r'(?i)DATUM\s*\[\s*"(D_)?WGS.?(19)?84"')
    datum_shift = regexp_extract("prj", r"(?i)TOWGS84\s*\[([^\]]*)", 1)

    has_datum_transform = is_wgs84 | (datum_shift != "")
    has_valid_axis_and_units = (semi_major > 0) & (angular_unit > 0) & (linear_unit > 0)
    is_supported = _is_well_formed() & projection.isNotNull() & has_valid_axis_and_units
    accuracy = when(has_datum_transform, "exact").otherwise("approximate")

    origin_lat = _extract_parameter("latitude_of_origin|latitude_of_center")
    default_parallel = when(projection == "conformal_conic", origin_lat).otherwise(0.0)
    first_parallel = _extract_parameter("standard_parallel_1", default_parallel)
    crs_fields = {
        "conversion": when(is_supported, accuracy).otherwise("unsupported"),
        "projection": projection,
        "a": semi_major,
        "f": coalesce(try_divide(lit(1.0), inverse_flattening), lit(0.0)),
        "angle": angular_unit,
        "length": linear_unit,
        "east0": _extract_parameter("false_easting"),
        "north0": _extract_parameter("false_northing"),
        "scale": _extract_parameter("scale_factor", 1.0),
        "lon0": _extract_parameter("central_meridian|longitude_of_center")
        * angular_unit,
        "prime_meridian": coalesce(
            _extract_number(f"PRIMEM{_NODE_NAME_PATTERN}"), lit(0.0)
        ),
        "lat0": origin_lat * angular_unit,
        "lat1": first_parallel * angular_unit,
        "lat2": _extract_parameter("standard_parallel_2", first_parallel)
        * angular_unit,
        "shift": when(
            has_datum_transform & ~is_wgs84,
            split(datum_shift, ",").try_cast("array<double>"),
        ),
    }
    return struct(*(value.alias(name) for name, value in crs_fields.items()))


def _is_well_formed() -> Column:
    """Check that brackets are balanced and that a projected CRS declares its own linear unit."""
    wkt_without_names = regexp_replace("prj", '"[^"]*"', "")

    def count_matches(pattern: str) -> Column:
        return regexp_count(wkt_without_names, lit(pattern))

    return (count_matches(r"\[") == count_matches(r"\]")) & (
        count_matches("(?i)UNIT") == count_matches("(?i)(PROJ|GEOG)CS")
    )


def _detect_projection() -> Column:
    """Return a ``PROJECTION_NAMES`` key, 'none' for a geographic CRS, or null if unrecognised."""
    wkt = col("prj")
    projection = when(wkt.rlike(r"(?i)\A\s*GEOGCS"), "none")
    # Some tools distinguish Web Mercator from standard Mercator only by the CRS name.
    projection = projection.when(
        wkt.rlike('(?is)Pseudo.Mercator.*"Mercator_1SP"'), "web_mercator"
    )
    for name, pattern in PROJECTION_NAMES.items():
        projection = projection.when(
            wkt.rlike(rf'(?i)PROJECTION\s*\[\s*"(?:{pattern})"'), name
        )
    return projection


def _extract_number(prefix_pattern: str) -> Column:
    """Extract the number that follows ``prefix_pattern`` and a comma."""
    return regexp_extract(
        "prj", rf"(?is){prefix_pattern}\s*,\s*([^,\]\s]+)", 1
    ).try_cast("double")


def _extract_parameter(name_pattern: str, default: Column | float = 0.0) -> Column:
    return coalesce(
        _extract_number(rf'PARAMETER\s*\[\s*"(?:{name_pattern})"'), lit(default)
    )
