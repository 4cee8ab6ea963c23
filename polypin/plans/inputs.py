"""Views of the input tables shared across jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from polypin.functions.columns import ColumnOrName
from polypin.functions.names import to_unique_snake_case
from polypin.operators.antimeridian import (
    assemble_rings,
    cut_at_antimeridian,
    surrounds_pole,
)
from polypin.operators.containment import PolygonIndex
from polypin.operators.geocoding import distinct_points
from polypin.operators.hexgrid import cell_spacing_degrees, neighbours
from polypin.operators.labelling import Labeller
from polypin.operators.sizing import Measured, checkpoint_with_stats
from polypin.sources.layers import layer_from_wkt
from polypin.sources.tables import estimated_bytes, read_table, repartition_if_small

# Above this occurrence table size, finer tiles save more time than they take to build.
_LARGE_TABLE_BYTES = 64 * 1024 * 1024


def located(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select the given columns and the decimal coordinates, aliased as ``lat`` and ``lon``."""
    return df.select(
        *columns, expr("decimallatitude AS lat"), expr("decimallongitude AS lon")
    )


def as_sites(df: DataFrame) -> DataFrame:
    """Prefix ``lat`` and ``lon`` with ``site_`` to avoid collisions with occurrence columns."""
    return df.withColumnsRenamed({"lat": "site_lat", "lon": "site_lon"})


def records(spark: SparkSession, database: str, *columns: ColumnOrName) -> DataFrame:
    """Read the given columns of all occurrences, with unvalidated ``lat`` and ``lon``."""
    return located(read_table(spark, database, "occurrences"), *columns)


def read_identified_records(
    spark: SparkSession, database: str, *columns: ColumnOrName
) -> DataFrame:
    """Read the ``records`` with a non-null ``specieskey``, including that column."""
    return records(spark, database, "specieskey", *columns).where(
        "specieskey IS NOT NULL"
    )


def read_full_records(spark: SparkSession, database: str) -> DataFrame:
    """Read all columns of the occurrence table."""
    return read_table(spark, database, "occurrences", all_columns=True)


def points(spark: SparkSession, database: str) -> DataFrame:
    """Return the distinct valid coordinates of the occurrences."""
    return distinct_points(records(spark, database))


def stated_country() -> Column:
    """Return the publisher's normalized country code as ``stated_iso2``, or null if blank."""
    return expr("nullif(upper(trim(countrycode)), '') AS stated_iso2")


def institutions(
    spark: SparkSession, database: str, *columns: ColumnOrName
) -> DataFrame:
    """Read the given columns of the institutions, with ``lat`` and ``lon``.

    Column naming varies between source registries, so names are normalized to snake_case first.
    """
    raw_df = read_table(spark, database, "institutions", all_columns=True)
    rename_map = {
        "decimal_latitude": "decimallatitude",
        "decimal_longitude": "decimallongitude",
    }
    renamed_df = raw_df.toDF(*to_unique_snake_case(raw_df.columns)).withColumnsRenamed(
        rename_map
    )
    return located(renamed_df, *columns)


def admin_layer(
    spark: SparkSession, database: str, level: str | None, *columns: str
) -> DataFrame:
    """Read the given columns and ``shape`` of admin areas at ``level``, or all levels if None."""
    areas = repartition_if_small(read_table(spark, database, "admin_areas"))
    if level is not None:
        areas = areas.where(col("admin_level") == level)
    return layer_from_wkt(areas.select(*columns, "wkt"))


def _extra_tile_levels(spark: SparkSession, database: str) -> int:
    """Return how many times to halve the tiles of a layer that doesn't grow with record count."""
    return int(
        estimated_bytes(read_table(spark, database, "occurrences")) > _LARGE_TABLE_BYTES
    )


def admin_index(
    spark: SparkSession, database: str, level: str, *columns: str
) -> PolygonIndex:
    """Index the 'country' or 'county' admin areas, with ``admin_id`` and the given columns."""
    layer = admin_layer(spark, database, level, "admin_id", *columns)
    return PolygonIndex(layer, finer=_extra_tile_levels(spark, database))


def country_labeller(spark: SparkSession, database: str, code_col: str) -> Labeller:
    """Build a labeller that adds the 'iso2' or 'iso3' codes of the countries covering each row."""
    return Labeller(admin_index(spark, database, "country", code_col), code_col)


def protected_areas(spark: SparkSession, database: str) -> DataFrame:
    """Read all protected area listings, with their outlines as WKT."""
    return repartition_if_small(read_table(spark, database, "protected_areas"))


def protected_layer(spark: SparkSession, database: str, *columns: str) -> DataFrame:
    """Read ``area_id``, the given columns and ``shape`` of protected areas with parseable WKT."""
    return layer_from_wkt(
        protected_areas(spark, database).select("area_id", *columns, "wkt")
    )


def grid_rings(spark: SparkSession, database: str, *resolutions: int) -> DataFrame:
    """Return ``res``, ``cell_id`` and the ``ring`` of each cell, before antimeridian splitting.

    Includes all resolutions if none are given.
    """
    vertices = read_table(spark, database, "hex_vertices").where("centroid = 0")
    if resolutions:
        vertices = vertices.where(col("res").isin(*resolutions))
    return assemble_rings(vertices, ["res", "cell_id"], "ord")


def grid_cells(spark: SparkSession, database: str, *resolutions: int) -> DataFrame:
    """Return ``grid_rings`` without the polar cells, which are excluded from every layer."""
    return grid_rings(spark, database, *resolutions).where(~surrounds_pole())


def grid_neighbours(spark: SparkSession, database: str, resolution: int) -> Measured:
    """Return ``cell_id`` and ``neighbour`` for the cells at one resolution that share an edge."""
    return checkpoint_with_stats(neighbours(grid_cells(spark, database, resolution)))


def grid_layer(spark: SparkSession, database: str, *resolutions: int) -> DataFrame:
    """Return ``res``, ``cell_id`` and ``shape``, one row per part after antimeridian splitting."""
    return cut_at_antimeridian(grid_rings(spark, database, *resolutions)).drop("piece")


def grid_tile_degrees(spark: SparkSession, database: str, resolution: int) -> float:
    """Return the index tile width, in degrees, for the cells at one resolution."""
    return cell_spacing_degrees(resolution) / (
        6 if _extra_tile_levels(spark, database) else 1.5
    )


def grid_index(spark: SparkSession, database: str, resolution: int) -> PolygonIndex:
    """Index the cells at one resolution, with ``cell_id``."""
    layer = grid_layer(spark, database, resolution).drop("res")
    return PolygonIndex(layer, grid_tile_degrees(spark, database, resolution))


def grid_labeller(spark: SparkSession, database: str, resolution: int) -> Labeller:
    """Build a labeller that adds the ids of the cells covering each row at one resolution."""
    return Labeller(grid_index(spark, database, resolution), "cell_id")
