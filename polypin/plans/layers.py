"""Builders for the standard polygon layers: buffers around suspect sites, and grid cells."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, collect_set, expr, size

from polypin.concurrency import run_concurrently
from polypin.functions import shapes
from polypin.functions.coordinates import normalize_point_columns
from polypin.functions.wkt import to_wkt
from polypin.operators.antimeridian import cut_at_antimeridian, surrounds_pole
from polypin.operators.buffers import ring_corners, with_buffer_ring
from polypin.operators.contacts import meeting_pairs
from polypin.operators.containment import PolygonIndex
from polypin.operators.labelling import Zone
from polypin.operators.numbering import number_rows
from polypin.plans import inputs
from polypin.plans.centroids import MIN_COUNTRY_KM2, centroid_table
from polypin.registry import job
from polypin.sources.layers import (
    validate_layer,
    layer_from_wkt,
    save_layer,
    split_polygons,
)
from polypin.sources.quarantine import save_rejected_rows
from polypin.sources.tables import read_table
from polypin.workspace import checkpoint, output_folder

SITE_RADIUS_M = 2000.0
MAX_SITE_RADIUS_M = 100_000.0
SAMPLE_COUNTY = "Orvessa"
SAMPLE_COPIES = 3


def _can_be_buffered() -> Column:
    """Check that a site is in range and over a degree from the poles, so no buffer encloses one."""
    return expr("lat > -89 AND lat < 89 AND lon BETWEEN -180 AND 180")


def centroid_sites(spark: SparkSession, database: str) -> DataFrame:
    """Return the centroids of large countries: ``iso2, iso3, source, lon, lat``."""
    large_countries = centroid_table(spark, database).where(
        col("area_km2") >= MIN_COUNTRY_KM2
    )
    return large_countries.where(_can_be_buffered()).select(
        "iso2", "iso3", "source", "lon", "lat"
    )


def institution_sites(spark: SparkSession, database: str) -> DataFrame:
    """Return institutions that can be buffered: ``institution_id, type, iso3, source, lat, lon``."""
    columns = (
        "institution_id",
        "institution_type AS type",
        "country AS iso3",
        "source_name AS source",
    )
    return inputs.institutions(spark, database, *map(expr, columns)).where(
        _can_be_buffered()
    )


def centroid_rings(
    spark: SparkSession, database: str, radius_m: float = SITE_RADIUS_M
) -> DataFrame:
    """Return ``centroid_sites`` with an ``id`` and an unsplit buffer ``ring`` per site."""
    sort_keys = ["iso2", "iso3", "source", "lon", "lat"]
    return _numbered_rings(centroid_sites(spark, database), sort_keys, radius_m)


def institution_rings(
    spark: SparkSession, database: str, radius_m: float = SITE_RADIUS_M
) -> DataFrame:
    """Return ``institution_sites`` with an ``id`` and an unsplit buffer ``ring`` per site."""
    return _numbered_rings(
        institution_sites(spark, database), ["institution_id"], radius_m
    )


def _numbered_rings(
    sites: DataFrame, sort_keys: list[str], radius_m: float
) -> DataFrame:
    if not 0 < radius_m <= MAX_SITE_RADIUS_M:
        raise ValueError(
            f"The radius must be above 0 and at most {MAX_SITE_RADIUS_M} m."
        )
    return with_buffer_ring(number_rows(sites, sort_keys, "id"), radius_m).drop(
        "lat", "lon"
    )


def buffer_layer(rings: DataFrame) -> DataFrame:
    """Convert numbered site rings to a layer, with two rows per ring crossing the antimeridian."""
    return cut_at_antimeridian(rings).drop("piece", "institution_id")


def centroid_layer(spark: SparkSession, database: str) -> DataFrame:
    """Build buffers around the centroids of large countries: ``id, iso2, iso3, source, shape``."""
    return buffer_layer(centroid_rings(spark, database))


def institution_layer(spark: SparkSession, database: str) -> DataFrame:
    """Build buffers around institutions: ``id, type, iso3, source, shape``."""
    return buffer_layer(institution_rings(spark, database))


def site_index(sites: DataFrame) -> PolygonIndex:
    """Index the buffers around the sites, with ``site_lat`` and ``site_lon``.

    Sites are deduplicated by coordinates, so each location is buffered and tested only once.
    """
    rings = with_buffer_ring(sites.select("lat", "lon").distinct(), SITE_RADIUS_M)
    return PolygonIndex(buffer_layer(inputs.as_sites(rings)))


def centroid_zone(spark: SparkSession, database: str) -> Zone:
    """Return the zone covered by the buffers around the centroids of large countries."""
    return Zone(site_index(centroid_sites(spark, database)))


def institution_zone(spark: SparkSession, database: str) -> Zone:
    """Return the zone covered by the buffers around institutions."""
    return Zone(site_index(institution_sites(spark, database)))


def land_cells(
    spark: SparkSession, database: str, resolution: int
) -> tuple[DataFrame, PolygonIndex]:
    """Return the cells that intersect a country, and an index of all cells.

    The DataFrame has the columns ``cell_id, countries, first_iso3``.
    """
    cell_index, country_index = run_concurrently(
        spark,
        lambda: inputs.grid_index(spark, database, resolution),
        lambda: PolygonIndex(
            inputs.admin_layer(spark, database, "country", "admin_id", "iso3")
        ),
    )
    cell_countries = (
        meeting_pairs(cell_index, country_index)
        .groupBy(col("left.cell_id"))
        .agg(collect_set("right.iso3").alias("codes"))
        .selectExpr(
            "cell_id",
            "bigint(size(codes)) AS countries",
            "array_min(codes) AS first_iso3",
        )
    )
    return cell_countries, cell_index


def county_sample(spark: SparkSession, database: str, county: str) -> DataFrame:
    """Return three copies of each polygon of the counties named ``county``.

    The columns are ``admin_id, piece, copy_no, shape``.
    """
    areas = read_table(spark, database, "admin_areas")
    counties = areas.where(
        (col("admin_level") == "county") & (col("admin_name") == county)
    )
    return split_polygons(
        layer_from_wkt(counties.select("admin_id", "wkt"))
    ).selectExpr(
        "admin_id",
        "piece",
        f"explode(sequence(1, {SAMPLE_COPIES})) AS copy_no",
        "shape",
    )


def _save_buffers(rings: DataFrame, path: str) -> DataFrame:
    validate_layer(save_layer(buffer_layer(rings), path), path)
    return ring_corners(rings).select(
        "id", "corner", *rings.columns[1:-1], "lon", "lat"
    )


@job
def build_country_centroid_layer(
    spark: SparkSession,
    database: str,
    output: str | None = None,
    radius_m: float = SITE_RADIUS_M,
) -> DataFrame:
    """Save a layer of 2 km buffers around the centroids of countries of at least 10,000 sq km.

    The saved layer is read back and validated. Returns the twenty vertices of each buffer.
    """
    path = output_folder(spark, output, "centroid-layer")
    return _save_buffers(centroid_rings(spark, database, radius_m), path)


@job
def build_institution_layer(
    spark: SparkSession,
    database: str,
    output: str | None = None,
    radius_m: float = SITE_RADIUS_M,
) -> DataFrame:
    """Save a layer of 2 km buffers around institutions such as zoos and herbaria.

    The saved layer is read back and validated. Returns the twenty vertices of each buffer.
    """
    path = output_folder(spark, output, "institution-layer")
    return _save_buffers(institution_rings(spark, database, radius_m), path)


@job
def build_hex_layer(
    spark: SparkSession, database: str, output: str | None = None
) -> DataFrame:
    """Assemble the grid cells and split them at the antimeridian into single-part polygons.

    Saves one layer per resolution as ``layers/res=N``. Cells that enclose a pole can't be
    represented as planar polygons and are listed in ``polar_cells``.
    """
    output_dir = output_folder(spark, output, "hex-layer")
    rings = checkpoint(inputs.grid_rings(spark, database))
    save_rejected_rows(
        rings.where(surrounds_pole()),
        f"{output_dir}/polar_cells",
        "cells that surround a pole",
    )
    return save_layer(
        cut_at_antimeridian(rings), f"{output_dir}/layers", folder_by=["res"]
    ).select(
        "res",
        "cell_id",
        "piece",
        size(array_distinct(shapes.positions())).alias("corners"),
        *shapes.extent(),
        F.abs(shapes.signed_area(expr("shape[0][0]"))).alias("area_deg2"),
        to_wkt().alias("wkt"),
    )


@job
def build_land_grid_layer(
    spark: SparkSession, database: str, output: str | None = None, resolution: int = 5
) -> DataFrame:
    """Save a layer of the unclipped grid cells that intersect land, with their country counts."""
    cell_countries, cell_index = land_cells(spark, database, resolution)
    merged_shape = expr("flatten(sort_array(collect_list(shape))) AS shape")
    layer = cell_countries.join(
        cell_index.layer.groupBy("cell_id").agg(merged_shape), "cell_id"
    )
    saved_layer = save_layer(layer, output_folder(spark, output, "land-grid-layer"))
    return saved_layer.withColumn("wkt", to_wkt()).drop("shape")


@job
def build_county_sample_layer(
    spark: SparkSession,
    database: str,
    output: str | None = None,
    county: str = SAMPLE_COUNTY,
) -> DataFrame:
    """Save a small test layer with three copies of each single-part polygon of one county."""
    path = output_folder(spark, output, "county-sample-layer")
    return save_layer(county_sample(spark, database, county), path).select(
        "admin_id",
        "piece",
        "copy_no",
        size(shapes.positions()).alias("vertices"),
        *shapes.extent(),
        to_wkt().alias("wkt"),
    )


@job
def build_uncertainty_layer(
    spark: SparkSession, database: str, output: str | None = None
) -> DataFrame:
    """Buffer each location by its coordinate uncertainty, save the layer and return the extents.

    Only radii from 1 m to 500 km and latitudes up to 85 degrees north or south are included, so
    that no buffer encloses a pole.
    """
    circles = (
        inputs.records(
            spark, database, expr("coordinateuncertaintyinmeters AS radius_m")
        )
        .where("lat BETWEEN -85 AND 85 AND lon BETWEEN -180 AND 180")
        .where("radius_m BETWEEN 1 AND 500000")
        .select(*normalize_point_columns(), "radius_m")
        .distinct()
    )
    layer = cut_at_antimeridian(with_buffer_ring(circles, col("radius_m")))
    path = output_folder(spark, output, "uncertainty-layer")
    return save_layer(layer.select("*", *shapes.extent()), path).drop("shape")
