"""Jobs that analyse records against country and county boundaries.

A record on a border belongs to the areas on both sides. The country stated by the publisher is
ignored unless a job documents otherwise.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, min_by, struct

from polypin.concurrency import run_concurrently
from polypin.functions.coordinates import usable
from polypin.operators.containment import PolygonIndex
from polypin.operators.join_back import join_back
from polypin.operators.labelling import Labeller
from polypin.operators.nearest import nearest_distance
from polypin.operators.proximity import outlines_within_radius, shapes_within_radius
from polypin.operators.sizing import checkpoint_with_stats
from polypin.plans import inputs
from polypin.plans.centroids import centroid_table
from polypin.registry import job
from polypin.sources.tables import read_table
from polypin.workspace import checkpoint, output_folder, save_table, stage

# Fixes for common coordinate entry errors, in priority order: (name, latitude, longitude).
COORDINATE_FIXES = (
    ("negate_lat", "-lat", "lon"),
    ("negate_lon", "lat", "-lon"),
    ("negate_both", "-lat", "-lon"),
    ("swap", "lon", "lat"),
    ("wrap_lon", "lat", "lon - 360"),
)

# The distinct rollup groups that a record belongs to, derived from its ``counties`` array.
_ROLLUP_SCOPES = """array_distinct(concat(
    transform(counties, county -> struct('county' AS scope, county.iso3, county.admin_id)),
    transform(counties, county -> struct('country' AS scope, county.iso3, NULL AS admin_id)),
    transform(counties, county -> struct('world' AS scope, NULL AS iso3, NULL AS admin_id))))"""


def _area_labeller(spark: SparkSession, database: str, admin_level: str) -> Labeller:
    return Labeller(
        inputs.admin_index(spark, database, admin_level, "iso3"),
        "struct(iso3, admin_id)",
    )


def _materialized_country_index(spark: SparkSession, database: str) -> PolygonIndex:
    """Index the countries, checkpointing the parsed layer for reuse in border distance queries."""
    layer = inputs.admin_layer(spark, database, "country", "admin_id", "iso3")
    return PolygonIndex(checkpoint(layer))


@job
def geocode_admin_areas(spark: SparkSession, database: str) -> DataFrame:
    """Reverse geocode each distinct coordinate to a country and county, with match counts for both.

    On a border, the smallest ``iso3`` and ``county_id`` are returned; at sea, both are null.
    """
    country_labeller, county_labeller = run_concurrently(
        spark,
        lambda: _area_labeller(spark, database, "country"),
        lambda: _area_labeller(spark, database, "county"),
    )
    points = country_labeller.label(inputs.points(spark, database), "countries")
    return county_labeller.label(points, "counties").selectExpr(
        "lat",
        "lon",
        "array_min(countries.iso3) AS iso3",
        "array_min(counties.admin_id) AS county_id",
        "bigint(size(countries)) AS countries",
        "bigint(size(counties)) AS counties",
    )


@job
def approx_country_lookup(spark: SparkSession, database: str) -> DataFrame:
    """Look up a country for every record with valid coordinates, in one pass without a shuffle.

    Records away from a border are resolved by tile lookup alone. The few others get a
    point-in-polygon test, which is cheap and makes the result exact for them too.
    """
    records = inputs.records(spark, database, "occurrence_id").where(usable())
    labelled = inputs.country_labeller(spark, database, "iso3").label(
        records, "countries"
    )
    return labelled.selectExpr("occurrence_id", "get(countries, 0) AS iso3")


@job
def export_occurrences_by_country(
    spark: SparkSession, database: str, output: str | None = None
) -> DataFrame:
    """Write full records to a ``folder=<iso3>`` partition per covering country; return a manifest.

    Records outside every country go to ``folder=unmatched``. The manifest lists the partitions. It
    is computed from the written files and saved alongside them as ``_manifest``.
    """
    records = inputs.located(
        inputs.read_full_records(spark, database), struct("*").alias("record")
    )
    partitioned_records = (
        inputs.country_labeller(spark, database, "iso3")
        .label(records, "countries")
        .selectExpr("record", "explode_outer(countries) AS iso3")
        .selectExpr("record.*", "coalesce(iso3, 'unmatched') AS folder")
        # Rebalance to coalesce small countries into few files and split skewed ones across tasks.
        .hint("rebalance", "folder")
    )
    path = output_folder(spark, output, "records-by-country")
    manifest = checkpoint(
        save_table(partitioned_records, path, folder_by=["folder"])
        .groupBy("folder")
        .agg(
            count("*").alias("records"),
            count_distinct("datasetkey").alias("datasets"),
            F.min("occurrence_id").alias("first_id"),
            F.max("occurrence_id").alias("last_id"),
        )
    )
    manifest.write.parquet(f"{path}/_manifest")
    return manifest


@job
def country_mismatch_counts(spark: SparkSession, database: str) -> DataFrame:
    """Count records and datasets for each pair of stated and reverse-geocoded country.

    A record on a border is assigned its stated country if that country covers it.
    """
    records = inputs.records(
        spark, database, "datasetkey", inputs.stated_country()
    ).where(usable())
    matched_country_sql = "if(array_contains(covering, stated_iso2), stated_iso2, get(covering, 0)) AS found_iso2"
    return (
        inputs.country_labeller(spark, database, "iso2")
        .label(records, "covering")
        .selectExpr("stated_iso2", matched_country_sql, "datasetkey")
        .groupBy("stated_iso2", "found_iso2")
        .agg(
            count("*").alias("records"), count_distinct("datasetkey").alias("datasets")
        )
    )


@job
def suggest_coordinate_fixes(spark: SparkSession, database: str) -> DataFrame:
    """Suggest a coordinate correction for records that fall outside their stated country.

    Returns the first ``fix`` that moves the record into that country, with the new coordinates.
    """
    country_labeller = inputs.country_labeller(spark, database, "iso2")
    records = inputs.records(
        spark, database, "occurrence_id", inputs.stated_country()
    ).dropna()
    fixes = ", ".join(
        f"struct({priority} AS nth, '{name}' AS fix, {lat} + 0D AS lat, {lon} + 0D AS lon)"
        for priority, (name, lat, lon) in enumerate(COORDINATE_FIXES)
    )
    candidates = (
        country_labeller.label(records, "covering")
        .where("NOT array_contains(covering, stated_iso2)")
        .selectExpr("occurrence_id", "stated_iso2", f"inline(array({fixes}))")
    )
    return (
        country_labeller.index.pairs(candidates)
        .where("iso2 = stated_iso2")
        .groupBy("occurrence_id")
        .agg(expr("min_by(struct(fix, lat, lon), nth) AS best"))
        .select("occurrence_id", "best.*")
    )


@job
def nearest_country_offshore(
    spark: SparkSession, database: str, reach_m: float = 50_000.0, tie_m: float = 0.001
) -> DataFrame:
    """Find the nearest country within ``reach_m`` for otherwise unmatched offshore coordinates.

    Countries within ``tie_m`` of the minimum distance tie; the smallest ``admin_id`` is chosen.
    """
    country_index, points = run_concurrently(
        spark,
        lambda: _materialized_country_index(spark, database),
        lambda: stage(inputs.points(spark, database)),
    )
    offshore_points = (
        Labeller(country_index, "admin_id")
        .label(points, "covering")
        .where("size(covering) = 0")
        .select("lat", "lon", lit(reach_m).alias("reach_m"))
    )
    return (
        outlines_within_radius(offshore_points, country_index.layer)
        .selectExpr("*", "min(distance_m) OVER (PARTITION BY lat, lon) AS least_m")
        .where(col("distance_m") <= col("least_m") + tie_m)
        .groupBy("lat", "lon")
        .agg(
            F.min("admin_id").alias("admin_id"),
            min_by("iso3", "admin_id").alias("iso3"),
            F.min("least_m").alias("distance_m"),
        )
    )


@job
def border_ambiguous_occurrences(spark: SparkSession, database: str) -> DataFrame:
    """Return records whose uncertainty circle intersects several countries, with their codes."""
    circle_keys = ["lat", "lon", "reach_m"]
    radius = col("coordinateuncertaintyinmeters").alias("reach_m")
    records = (
        inputs.records(spark, database, "occurrence_id", radius)
        .where(usable())
        .where("reach_m > 0 AND reach_m < double('inf')")
    )
    country_index, circles = run_concurrently(
        spark,
        lambda: _materialized_country_index(spark, database),
        lambda: stage(records.select(*circle_keys).distinct()),
    )
    ambiguous_circles = checkpoint_with_stats(
        shapes_within_radius(circles, country_index.layer)
        .unionByName(country_index.pairs(circles))
        .groupBy(*circle_keys)
        .agg(expr("sort_array(collect_set(iso3)) AS codes"))
        .where("size(codes) > 1")
    )
    return join_back(records, ambiguous_circles, "inner", on=circle_keys).selectExpr(
        "occurrence_id",
        "bigint(size(codes)) AS countries",
        "array_join(codes, ',') AS iso3_list",
    )


@job
def admin_count_rollup(spark: SparkSession, database: str) -> DataFrame:
    """Count records and distinct species per county, per country and across all land.

    A record on a border is counted in each county it touches, but only once per higher-level total.
    """
    occurrence_counts = (
        _area_labeller(spark, database, "county")
        .label(inputs.records(spark, database, "specieskey"), "counties")
        .groupBy("counties", "specieskey")
        .count()
    )
    # Add zero-count rows so that every county and the world total appear even with no records.
    counties = read_table(spark, database, "admin_areas").where(
        "admin_level = 'county'"
    )
    county_defaults = counties.selectExpr(
        "array(struct(iso3, admin_id)) AS counties", "0 AS count"
    )
    world_default = spark.range(1, numPartitions=1).selectExpr(
        "'world' AS scope", "0 AS count"
    )
    return (
        occurrence_counts.unionByName(county_defaults, allowMissingColumns=True)
        .selectExpr(f"inline({_ROLLUP_SCOPES})", "specieskey", "count")
        .unionByName(world_default, allowMissingColumns=True)
        .groupBy("scope", "iso3", "admin_id")
        .agg(
            F.sum("count").alias("occurrences"),
            count_distinct("specieskey").alias("species"),
        )
    )


@job
def country_species_checklist(spark: SparkSession, database: str) -> DataFrame:
    """List the species per reverse-geocoded country, flagging those found in no other country."""
    records = inputs.read_identified_records(spark, database, "eventdate")
    return (
        inputs.country_labeller(spark, database, "iso3")
        .label(records, "countries")
        .selectExpr("explode(countries) AS iso3", "specieskey", "eventdate")
        .groupBy("iso3", "specieskey")
        .agg(
            count("*").alias("records"),
            F.min("eventdate").alias("first_date"),
            F.max("eventdate").alias("last_date"),
        )
        # No skew in this window: after aggregation, each species has at most one row per country.
        .selectExpr("*", "count(*) OVER (PARTITION BY specieskey) = 1 AS only_here")
    )


@job
def check_centroids_against_borders(spark: SparkSession, database: str) -> DataFrame:
    """Check whether each centroid lies within its own country.

    Also returns the distance to the country's nearest centroid from the other source. ``inside`` is
    null for a country with no boundary data, and ``found_iso3`` is null for a centroid at sea.
    """
    keys = ["iso3", "source", "lon", "lat"]
    country_labeller, centroids = run_concurrently(
        spark,
        lambda: inputs.country_labeller(spark, database, "iso3"),
        lambda: checkpoint(
            centroid_table(spark, database).where(usable()).select(*keys).distinct()
        ),
    )
    other_source = expr("if(source = 'gazetteer', 'countryref', 'gazetteer')")
    other_source_sites = inputs.as_sites(centroids).withColumn("source", other_source)
    country_boundaries = read_table(spark, database, "admin_areas").where(
        "admin_level = 'country'"
    )
    return (
        country_labeller.label(centroids, "covering")
        .join(
            nearest_distance(centroids, other_source_sites, within=["iso3", "source"]),
            keys,
            "left",
        )
        .join(
            country_boundaries.selectExpr("iso3", "true AS mapped").distinct(),
            "iso3",
            "left",
        )
        .selectExpr(
            *keys,
            "if(mapped, array_contains(covering, iso3), NULL) AS inside",
            "get(covering, 0) AS found_iso3",
            "distance_m AS other_source_m",
        )
    )
