"""Geocoding jobs: point-in-polygon joins of coordinates and occurrences against polygon layers.

A coordinate produces one row per covering polygon. Unmatched coordinates are dropped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from polypin.concurrency import run_concurrently
from polypin.functions.columns import cast_columns_or_null
from polypin.operators.containment import PolygonIndex
from polypin.operators.geocoding import (
    geocode,
    match_polygons,
    join_to_records,
    checkpoint_polygons,
)
from polypin.operators.joins import lookup_join
from polypin.operators.sizing import Measured, checkpoint_with_stats
from polypin.plans import inputs, layers
from polypin.plans.protection import DistinctOutlines, join_listings
from polypin.registry import job
from polypin.sources import shapefiles
from polypin.sources.layers import load_layer
from polypin.sources.quarantine import save_rejected_rows
from polypin.sources.results import read_result, result_schema, save_result
from polypin.sources.tables import read_table
from polypin.sources.tsv import ESCAPED, QUOTED, Dialect, parse_lines, save_tsv
from polypin.workspace import checkpoint, output_folder, save_table

GRID_RESOLUTIONS = (5, 6)

# Attribute schema of the country centroid layer, shared by the survey plot layer.
CENTROID_ATTRIBUTES = "id bigint, iso2 string, iso3 string, source string"
INSTITUTION_ATTRIBUTES = "id bigint, type string, iso3 string, source string"


def geocode_shapefiles(
    spark: SparkSession,
    layer: str,
    output: str,
    database: str,
    dialect: Dialect = ESCAPED,
) -> DataFrame:
    """Match a database's distinct coordinates to the polygons in a directory of shapefiles.

    Overwrites ``output`` with the matches as TSV: polygon WKT, the layer's fields, point WKT, lat
    and lon. Invalid shapefiles are skipped and listed in ``output/_unsound``.
    """
    reader = shapefiles.open_folder(spark, layer)
    polygons = checkpoint_polygons(
        shapefiles.polygons(reader.records()).select("fields", "shape")
    )
    typed_df = shapefiles.as_layer(
        polygons.frame.withColumn("fields", col("attributes.fields"))
    )
    pairs = match_polygons(inputs.records(spark, database), polygons.narrowed(typed_df))
    saved_pairs = save_result(pairs, output, dialect=dialect)
    invalid_files = reader.files.where("status != 'sound'").select(
        "file_stem", "status"
    )
    save_rejected_rows(invalid_files, f"{output}/_unsound", "unsound shapefiles")
    return saved_pairs


def geocode_saved_layer(
    spark: SparkSession,
    layer: str,
    output: str,
    database: str,
    dialect: Dialect = ESCAPED,
) -> DataFrame:
    """Geocode like ``geocode_shapefiles``, but against a layer saved as a Parquet table."""
    pairs = geocode(inputs.records(spark, database), load_layer(spark, layer))
    return save_result(pairs, output, dialect=dialect)


@job
def geocode_shapefile_layer(
    spark: SparkSession,
    database: str,
    output: str | None = None,
    layer: str = "survey_plots",
) -> DataFrame:
    """Geocode against one layer of the delivered shapefiles, and save the matches as TSV.

    The deliveries are unpacked into a staging directory for ``geocode_shapefiles``. All of the
    layer's fields are saved, but only ``id``, ``iso2``, ``iso3`` and ``source`` are returned with
    the WKT and coordinates.
    """
    staging_dir = output_folder(spark, None, "shapefiles")
    deliveries = read_table(spark, database, "shapefiles").where(col("layer") == layer)
    shapefiles.unpack_deliveries(deliveries, staging_dir)
    pairs = geocode_shapefiles(
        spark, staging_dir, output_folder(spark, output, "geocoded"), database
    )
    fields = cast_columns_or_null(pairs, CENTROID_ATTRIBUTES)
    return pairs.select("polygon_wkt", *fields, "point_wkt", "lat", "lon")


@job
def geocode_country_centroids(
    spark: SparkSession, database: str, output: str | None = None
) -> DataFrame:
    """Find the coordinates within about 2 km of a country centroid, and save the matches as TSV.

    The centroid is often used as a placeholder when a record has no precise location.
    """
    return _geocode_and_save(database, layers.centroid_layer(spark, database), output)


@job
def geocode_institutions(
    spark: SparkSession, database: str, output: str | None = None
) -> DataFrame:
    """Find the coordinates within about 2 km of an institution, and save the matches as TSV.

    These coordinates often indicate where a specimen is stored rather than where it lived.
    """
    return _geocode_and_save(
        database, layers.institution_layer(spark, database), output
    )


@job
def geocode_hex_grid(
    spark: SparkSession, database: str, output: str | None = None
) -> DataFrame:
    """Assign each coordinate to its grid cells, and save TSV partitioned by ``res``."""
    layer = inputs.grid_layer(spark, database, *GRID_RESOLUTIONS)
    tile_degrees = inputs.grid_tile_degrees(spark, database, max(GRID_RESOLUTIONS))
    return _geocode_and_save(database, layer, output, ["res"], tile_degrees)


@job
def geocode_county_sample(
    spark: SparkSession,
    database: str,
    output: str | None = None,
    county: str = layers.SAMPLE_COUNTY,
) -> DataFrame:
    """Smoke-test a database against one county's sample layer, and save the matches as TSV.

    The layer contains three copies of each polygon, so every match must appear three times.
    """
    return _geocode_and_save(
        database, layers.county_sample(spark, database, county), output
    )


def _geocode_and_save(
    database: str,
    layer: DataFrame,
    output: str | None,
    partition_cols: Sequence[str] = (),
    tile_degrees: float | None = None,
) -> DataFrame:
    spark = layer.sparkSession
    pairs = geocode(inputs.records(spark, database), layer, tile_degrees)
    saved_pairs = save_result(
        pairs, output_folder(spark, output, "geocoded"), partition_cols
    )
    return saved_pairs.drop("polygon_wkt", "point_wkt")


@job
def recover_occurrence_ids(
    spark: SparkSession, database: str, output: str | None = None
) -> DataFrame:
    """Save the centroid matches, read them back, and join them to occurrences on coordinates."""
    path = output_folder(spark, output, "geocoded")
    geocode_country_centroids(spark, database, path)
    saved_pairs = read_result(spark, path, CENTROID_ATTRIBUTES)
    matches = saved_pairs.select("iso2", "iso3", "source", "lat", "lon")
    return join_to_records(matches, inputs.records(spark, database, "occurrence_id"))


@job
def count_by_centroid_source(
    spark: SparkSession, database: str, output: str | None = None
) -> DataFrame:
    """Count the matches between occurrences and centroid buffers, grouped by centroid source."""
    matched_records = recover_occurrence_ids(spark, database, output)
    return matched_records.groupBy("source").agg(count("*").alias("matches"))


@job
def geocode_protected_areas(
    spark: SparkSession, database: str, output: str | None = None
) -> DataFrame:
    """Spatially join occurrences to protected areas, and save the result as the ``pairs`` table.

    The layer may be as large as the occurrence table. Outlines are deduplicated, so each is tested
    only once. Areas whose outline can't be parsed are listed in ``unreadable``.
    """
    output_dir = output_folder(spark, output, "protected-records")
    outlines = DistinctOutlines(spark, database)

    def validate_listings() -> Measured:
        save_rejected_rows(
            outlines.unreadable(),
            f"{output_dir}/unreadable",
            "areas with unreadable outlines",
        )
        return checkpoint_with_stats(
            outlines.listings("designation", "iso3").where("outline IS NOT NULL")
        )

    index, listings = run_concurrently(
        spark, lambda: PolygonIndex(outlines.layer), validate_listings
    )
    matched_records = index.pairs(inputs.records(spark, database, "occurrence_id"))
    pairs = join_listings(matched_records.select("occurrence_id", "outline"), listings)
    columns = ("area_id", "occurrence_id", "designation", "iso3")
    return save_table(pairs.select(*columns), f"{output_dir}/pairs")


@job
def geocode_tsv_round_trip(
    spark: SparkSession, database: str, output: str | None = None
) -> DataFrame:
    """Save protected areas and their matched coordinates as TSV, and read them back losslessly.

    Area names contain tabs, quotes and line breaks, which would split fields in unescaped TSV.
    """
    index = PolygonIndex(
        inputs.protected_layer(spark, database, "area_name", "listed_on")
    )
    pairs = index.point_pairs(inputs.records(spark, database))
    path = output_folder(spark, output, "geocoded")
    return save_tsv(pairs.select(*index.attributes, "lat", "lon"), path)


@job
def exchange_plain_tsv(
    spark: SparkSession, database: str, output: str | None = None
) -> DataFrame:
    """Export the institution matches as quoted TSV that Spark's CSV reader can parse directly.

    Returns each raw ``line`` read back from the export, with its parsed fields and the number of
    ``occurrences`` at its coordinates.
    """
    path = output_folder(spark, output, "geocoded")
    records = inputs.records(spark, database, "occurrence_id")
    save_result(
        geocode(records, layers.institution_layer(spark, database)),
        path,
        dialect=QUOTED,
    )
    lines = spark.read.text(path).withColumn("line", col("value"))
    matches = parse_lines(lines, result_schema(INSTITUTION_ATTRIBUTES), QUOTED)
    matches = checkpoint(matches.drop("polygon_wkt", "point_wkt"))
    occurrences = join_to_records(matches.select("lat", "lon").distinct(), records)
    counts = occurrences.groupBy("lat", "lon").agg(
        count("occurrence_id").alias("occurrences")
    )
    with_counts = lookup_join(matches, counts, ["lat", "lon"])
    return with_counts.select(
        "id", "type", "iso3", "source", "lat", "lon", "occurrences", "line"
    )
