"""Build country centroids from a gazetteer and a published reference list.

Publishers who know only a record's country often georeference it to that country's centroid, so
records at those coordinates are suspect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by

from polypin.registry import job
from polypin.sources.gazetteer import flatten_features
from polypin.sources.tables import read_table, repartition_if_small
from polypin.workspace import output_folder, save_table

# Country name columns in the code list, one per naming convention.
NAME_COLUMNS = (
    "genc_name",
    "iso_name_en",
    "cldr_short_en",
    "cldr_variant_en",
    "country_name_en",
)
# Uncertainty radius that the gazetteer uses to mark a centroid.
CENTROID_RADIUS = "301"
# Indicator code for land area in square kilometres, and the years to read.
LAND_AREA_INDICATOR = "AG.LND.TOTL.K2"
LAND_AREA_YEARS = (2018, 2019)
# In countries smaller than this, a record near the centroid may well be correctly georeferenced.
MIN_COUNTRY_KM2 = 10_000


def name_variants(codelist: DataFrame) -> DataFrame:
    """Return the distinct ``iso2c, iso3c, variant`` rows.

    Names containing '&' are excluded because they can't be sent to the gazetteer.
    """
    names = codelist.unpivot(
        ["iso2c", "iso3c"], list(NAME_COLUMNS), "convention", "variant"
    )
    return (
        names.drop("convention")
        .dropna()
        .where(~col("variant").contains("&"))
        .distinct()
    )


def gazetteer_centroids(spark: SparkSession, database: str) -> DataFrame:
    """Return the distinct gazetteer centroids for each country name, with its ISO codes."""
    places = (
        flatten_gazetteer_features(spark, database)
        .where(col("radius") == CENTROID_RADIUS)
        .selectExpr("parse_pattern AS variant", "lon", "lat")
        .distinct()
        .dropna()
    )
    names = name_variants(read_table(spark, database, "codelist"))
    return places.join(names, "variant").selectExpr(
        "variant",
        "lon",
        "lat",
        "iso2c AS iso2",
        "iso3c AS iso3",
        "'gazetteer' AS source",
    )


def land_areas(indicators: DataFrame) -> DataFrame:
    """Return ``iso2, obs_year, area_km2`` for ``LAND_AREA_YEARS``, replacing NaN with null."""
    return (
        indicators.where(col("indicator_code") == LAND_AREA_INDICATOR)
        .where(col("obs_year").isin(*LAND_AREA_YEARS))
        .selectExpr("iso2c AS iso2", "obs_year", "nanvl(obs_value, NULL) AS area_km2")
    )


def centroid_table(
    spark: SparkSession, database: str, gazetteer_df: DataFrame | None = None
) -> DataFrame:
    """Return centroids of known countries from both sources, with name and latest land area."""
    if gazetteer_df is None:
        gazetteer_df = gazetteer_centroids(spark, database)
    reference_centroids = (
        read_table(spark, database, "countryref")
        .where("place_type = 'country'")
        .selectExpr(
            "iso2",
            "iso3",
            "centroid_lon AS lon",
            "centroid_lat AS lat",
            "'countryref' AS source",
        )
    )
    countries = read_table(spark, database, "country_list").selectExpr(
        "iso2", "iso3", "title AS country_name"
    )
    latest_area = (
        land_areas(read_table(spark, database, "land_area"))
        .dropna()
        .groupBy("iso2")
        .agg(max_by("area_km2", "obs_year").alias("area_km2"))
    )
    return (
        reference_centroids.unionByName(gazetteer_df.drop("variant"))
        .join(countries, ["iso2", "iso3"])
        .dropna()
        .join(latest_area, "iso2", "left")
        .select("iso2", "iso3", "lon", "lat", "source", "country_name", "area_km2")
    )


@job
def flatten_gazetteer_features(spark: SparkSession, database: str) -> DataFrame:
    """Flatten gazetteer responses to one row per candidate place or empty or failed response."""
    return flatten_features(
        repartition_if_small(read_table(spark, database, "gazetteer_responses"))
    )


@job
def country_name_variants(spark: SparkSession, database: str) -> DataFrame:
    """List every country name variant with its gazetteer request count."""
    request_counts = (
        read_table(spark, database, "gazetteer_responses").groupBy("asked_name").count()
    )
    return (
        name_variants(read_table(spark, database, "codelist"))
        .join(request_counts, col("variant") == col("asked_name"), "left")
        .selectExpr("iso2c", "iso3c", "variant", "coalesce(count, 0) AS times_asked")
    )


@job
def build_gazetteer_centroids(
    spark: SparkSession, database: str, output: str | None = None
) -> DataFrame:
    """Extract country centroids from the gazetteer responses and save them as a table."""
    path = output_folder(spark, output, "gazetteer-centroids")
    return save_table(gazetteer_centroids(spark, database), path)


@job
def build_centroid_table(
    spark: SparkSession, database: str, output: str | None = None
) -> DataFrame:
    """Union the centroids from both sources and add each country's name and land area.

    Writes the ``gazetteer`` table, then reads it back to build and write the ``centroids`` table.
    """
    output_dir = output_folder(spark, output, "centroid-table")
    gazetteer_df = build_gazetteer_centroids(spark, database, f"{output_dir}/gazetteer")
    return save_table(
        centroid_table(spark, database, gazetteer_df), f"{output_dir}/centroids"
    )


@job
def land_area_of_centroid_countries(spark: SparkSession, database: str) -> DataFrame:
    """Return yearly land areas of countries with a centroid, flagging those at or above the minimum."""
    return (
        land_areas(read_table(spark, database, "land_area"))
        .join(
            centroid_table(spark, database).select("iso2").distinct(),
            "iso2",
            "left_semi",
        )
        .selectExpr("*", f"(area_km2 >= {MIN_COUNTRY_KM2}) IS TRUE AS large_enough")
    )
