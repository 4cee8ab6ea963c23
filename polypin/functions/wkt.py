"""Parse and format well-known text (WKT) for points and polygons with built-in string functions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    isnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    substring_index,
    transform,
    trim,
    when,
)

from polypin.functions.columns import ColumnOrName, as_column
from polypin.functions.coordinates import NUMBER_PATTERN
from polypin.functions.shapes import position


def _list_pattern(item: str) -> str:
    # Possessive quantifiers keep the regex engine from recursing once per vertex.
    return rf"\s*+\({item}(?:,{item})*+\)\s*+"


_POLYGON_BODY = _list_pattern(
    _list_pattern(rf"\s*+{NUMBER_PATTERN}\s++{NUMBER_PATTERN}\s*+")
)
_VALID_WKT_PATTERN = rf"(?i)\A\s*+(?:POLYGON{_POLYGON_BODY}|MULTIPOLYGON{_list_pattern(_POLYGON_BODY)})\z"
_BLANK_OR_EMPTY = r"(?i)\A\s*(?:(?:MULTI)?POLYGON\s+(?:(?:Z|M|ZM)\s+)?EMPTY\s*)?\z"
_POLYGON_SEPARATOR = r"\) *\) *,"
_RING_BODY = r"[-+.\d][^()]*+"


def is_blank_wkt(text: ColumnOrName) -> Column:
    """Check whether ``text`` is null, blank or an EMPTY polygon or multipolygon."""
    return isnull(text) | as_column(text).rlike(_BLANK_OR_EMPTY)


def parse_wkt(text: ColumnOrName) -> Column:
    """Parse a well-formed 2D POLYGON or MULTIPOLYGON into a shape; return null for other input.

    Rings are not validated: they may be open, too short or out of range.
    """

    def parse_position(pair: Column) -> Column:
        x, y = (
            substring_index(trim(pair), " ", index).cast("double") for index in (1, -1)
        )
        return position(x, y)

    def parse_ring(body: Column) -> Column:
        return transform(split(body, ","), parse_position)

    def parse_polygon(body: Column) -> Column:
        return transform(regexp_extract_all(body, lit(_RING_BODY), 0), parse_ring)

    polygons = split(regexp_replace(text, r"[\t-\r]", " "), _POLYGON_SEPARATOR)
    return when(
        as_column(text).rlike(_VALID_WKT_PATTERN), transform(polygons, parse_polygon)
    )


def _format_list(items: Column) -> Column:
    return concat(lit("("), array_join(items, ", "), lit(")"))


def _format_ring(ring: Column) -> Column:
    return _format_list(transform(ring, lambda v: concat_ws(" ", v["x"], v["y"])))


def to_wkt(shape: ColumnOrName = "shape") -> Column:
    """Format a shape as a WKT POLYGON, or MULTIPOLYGON if multipart, at full precision."""
    bodies = transform(
        shape, lambda polygon: _format_list(transform(polygon, _format_ring))
    )
    is_multipolygon = size(shape) > 1
    return concat(
        when(is_multipolygon, "MULTIPOLYGON (").otherwise("POLYGON "),
        array_join(bodies, ", "),
        when(is_multipolygon, ")").otherwise(""),
    )


def point_wkt(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Format a coordinate pair as a WKT POINT, longitude first."""
    return concat(lit("POINT ("), concat_ws(" ", lon, lat), lit(")"))
