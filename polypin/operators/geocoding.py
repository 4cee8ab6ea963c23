"""Geocoding in two steps: match the distinct coordinates, then join back to the records.

Many records share a coordinate, so the expensive spatial test runs once per distinct coordinate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from polypin.functions import shapes
from polypin.functions.coordinates import missing, normalize_point_columns, usable
from polypin.functions.wkt import point_wkt, to_wkt
from polypin.operators.containment import PolygonIndex
from polypin.operators.join_back import split_by_proximity
from polypin.operators.joins import lookup_join
from polypin.operators.sizing import Measured, checkpoint_with_stats
from polypin.operators.tiles import attribute_columns
from polypin.workspace import stage

_RESULT_COLUMNS = ("polygon_wkt", "point_wkt", "lat", "lon")


def distinct_points(records: DataFrame) -> DataFrame:
    """Return the records' distinct valid ``lat, lon`` pairs, normalizing -0.0 to 0.0."""
    return records.where(usable()).select(*normalize_point_columns()).distinct()


def geocode(
    records: DataFrame,
    layer: DataFrame,
    tile_degrees: float | None = None,
    *,
    already_distinct: bool = False,
) -> DataFrame:
    """Return one row per shape and distinct coordinate it covers. The layer may have duplicates.

    The columns are ``polygon_wkt``, the layer's attributes, ``point_wkt``, ``lat`` and ``lon``. An
    attribute with one of those names gets the prefix ``layer_``. ``tile_degrees`` is passed on to
    the ``PolygonIndex``. Set ``already_distinct`` only if no two records share a coordinate.
    """
    polygons = checkpoint_polygons(layer)
    return match_polygons(
        records, polygons, tile_degrees, already_distinct=already_distinct
    )


def checkpoint_polygons(layer: DataFrame) -> Measured:
    """Checkpoint the shapes that have an interior, with an ID, WKT and an ``attributes`` struct."""
    attributes = struct(*(f"`{name}`" for name in attribute_columns(layer)))
    return checkpoint_with_stats(
        layer.where(shapes.has_interior()).select(
            monotonically_increasing_id().alias("_polygon"),
            to_wkt().alias("polygon_wkt"),
            attributes.alias("attributes"),
            "shape",
        )
    )


def match_polygons(
    records: DataFrame,
    polygons: Measured,
    tile_degrees: float | None = None,
    *,
    already_distinct: bool = False,
) -> DataFrame:
    """Geocode records against the output of ``checkpoint_polygons``. See ``geocode``."""
    index = PolygonIndex(polygons.frame.select("_polygon", "shape"), tile_degrees)
    pairs = index.point_pairs(records, already_distinct=already_distinct)
    if not polygons.is_small:
        pairs = stage(pairs)
    matched = lookup_join(
        pairs, polygons.narrowed(polygons.frame.drop("shape")), ["_polygon"]
    )
    names = matched.schema["attributes"].dataType.names
    attributes = [
        col("attributes")[name].alias(_unique_column_name(name, names))
        for name in names
    ]
    return matched.select(
        "polygon_wkt", *attributes, point_wkt().alias("point_wkt"), "lat", "lon"
    )


def _unique_column_name(name: str, existing_names: list[str]) -> str:
    if name.lower() in _RESULT_COLUMNS:
        while (name := f"layer_{name}").lower() in map(str.lower, existing_names):
            pass
    return name


def join_to_records(geocoded: DataFrame, records: DataFrame) -> DataFrame:
    """Left join the geocoded rows to the records on exact ``lat, lon``.

    This is implemented as an inner join plus the unmatched rows, because a plain left join could
    neither broadcast the small geocoded side nor split the records of a skewed join key. The
    records are scanned once, and only within the extent of the geocoded rows.
    """
    join_keys = ["lat", "lon"]
    extent = {
        f"{agg_func.__name__}_{axis}": agg_func(axis)
        for agg_func in (F.min, F.max)
        for axis in join_keys
    }
    matches = checkpoint_with_stats(geocoded, **extent)
    for axis in join_keys:
        in_extent = col(axis).between(
            matches.figures[f"min_{axis}"], matches.figures[f"max_{axis}"]
        )
        records = records.where(in_extent & ~missing(axis))
    if matches.is_small:
        records = stage(
            records.join(matches.hinted.select(*join_keys), join_keys, "left_semi")
        )
    else:
        records = stage(split_by_proximity(records, matches.frame)[0])
    unmatched = matches.frame.join(
        records.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    joined = lookup_join(records, matches, join_keys).unionByName(
        unmatched, allowMissingColumns=True
    )
    return joined.select(*geocoded.columns, *records.drop(*join_keys).columns)
