"""Polygon layers: tables with a ``shape`` column and arbitrary attribute columns."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, raise_error, when

from polypin.functions import shapes
from polypin.functions.columns import with_column_no_pushdown
from polypin.functions.wkt import parse_wkt
from polypin.workspace import save_table

log = logging.getLogger(__name__)

WGS84_SRID = 4326


def parse_outlines(df: DataFrame) -> DataFrame:
    """Parse ``wkt`` into a new ``shape`` column, which is null for malformed WKT."""
    return with_column_no_pushdown(df, "shape", parse_wkt("wkt"))


def layer_from_wkt(df: DataFrame) -> DataFrame:
    """Replace ``wkt`` with its parsed ``shape``, dropping rows with unreadable geometry."""
    return parse_outlines(df).where(shapes.readable()).drop("wkt")


def save_layer(layer: DataFrame, path: str, folder_by: Sequence[str] = ()) -> DataFrame:
    """Save a layer with the WGS84 SRID, overwriting any existing one, and read it back."""
    return _require_wgs84(
        save_table(layer.withColumn("srid", lit(WGS84_SRID)), path, folder_by), path
    )


def load_layer(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved layer. Evaluating a shape whose SRID is not WGS84 fails the job."""
    return _require_wgs84(spark.read.parquet(path), path)


def _require_wgs84(df: DataFrame, path: str) -> DataFrame:
    srid_error = raise_error(
        f"The layer {path} is not marked as WGS84 (SRID {WGS84_SRID})."
    )
    shape = when(col("srid") == WGS84_SRID, col("shape")).otherwise(srid_error)
    return df.withColumn("shape", shape).drop("srid")


def validate_layer(layer: DataFrame, name: str) -> None:
    """Raise ``ValueError`` if any shape in the layer is unreadable."""
    total, invalid = layer.agg(count("*"), count_if(~shapes.readable())).first()
    if invalid:
        raise ValueError(
            f"{invalid} of the {total} shapes of the layer {name} are unreadable."
        )
    log.info("The layer %s holds %d readable shapes.", name, total)


def split_polygons(layer: DataFrame) -> DataFrame:
    """Explode each shape into one row per polygon, preserving holes.

    ``piece`` is the polygon's 1-based index and ``pieces`` is the shape's polygon count.
    """
    keys = [name for name in layer.columns if name != "shape"]
    exploded_df = layer.selectExpr(
        *keys, "size(shape) AS pieces", "posexplode(shape) AS (nth, polygon)"
    )
    return exploded_df.selectExpr(
        *keys, "nth + 1 AS piece", "pieces", "array(polygon) AS shape"
    )
