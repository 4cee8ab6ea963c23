"""Analyses of how records cluster around institutions and centroids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, percentile_approx

from polypin.functions.coordinates import usable
from polypin.operators.density import density_clusters
from polypin.operators.geocoding import distinct_points
from polypin.operators.joins import lookup_join
from polypin.operators.nearest import nearest_distance, nearest_sites
from polypin.operators.proximity import join_within_distance
from polypin.operators.tallies import sum_by_key
from polypin.plans import inputs
from polypin.plans.centroids import centroid_table
from polypin.plans.layers import SITE_RADIUS_M, institution_sites, site_index
from polypin.registry import job
from polypin.sources.tables import read_table
from polypin.workspace import checkpoint

SWEEP_RADII_M = (100, 500, 1000, 2000, 5000, 10000)

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


@job
def occurrences_within_distance(
    spark: SparkSession, database: str, radius_m: float = SITE_RADIUS_M
) -> DataFrame:
    """Return all record-institution pairs within ``radius_m``, with their exact distance."""
    sites = inputs.as_sites(inputs.institutions(spark, database, "institution_id"))
    pairs = join_within_distance(
        inputs.records(spark, database, "occurrence_id"), sites, radius_m
    )
    return pairs.select("occurrence_id", "institution_id", "distance_m")


@job
def nearest_institutions(
    spark: SparkSession, database: str, count: int = 3
) -> DataFrame:
    """Find the nearest institutions to each distinct coordinate, with no distance limit.

    Institutions are ranked by great-circle distance, with ties going to the smaller ID.
    """
    institutions = inputs.institutions(
        spark, database, expr("institution_id AS site_id")
    )
    nearest = nearest_sites(
        inputs.points(spark, database), inputs.as_sites(institutions), count
    )
    return nearest.withColumnRenamed("site_id", "institution_id")


@job
def institution_clusters(
    spark: SparkSession, database: str, link_m: float = 2 * SITE_RADIUS_M
) -> DataFrame:
    """Cluster nearby institutions by single linkage, so that a city counts as one zone.

    Institutions at most ``link_m`` apart are linked. ``cluster_id`` is the smallest member ID.
    """
    members = inputs.institutions(spark, database, "institution_id").where(usable())
    point_labels = density_clusters(distinct_points(members), link_m, min_points=1)
    members = lookup_join(members, point_labels, ["lat", "lon"]).select(
        "institution_id", "cluster"
    )
    clusters = members.groupBy("cluster").agg(
        F.min("institution_id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return lookup_join(members, clusters, ["cluster"]).drop("cluster")


@job
def institution_hits_by_type(spark: SparkSession, database: str) -> DataFrame:
    """Count records near institutions by institution type and basis of record.

    ``matches`` counts record-buffer pairs; ``at_address`` counts records at an institution's exact
    coordinates. Records and institutions are pre-aggregated by location and their counts are
    multiplied, which avoids materializing every pair at dense locations.
    """
    site_keys = ["site_lat", "site_lon"]
    group_keys = ["type", "basisofrecord"]
    sites = institution_sites(spark, database)
    site_counts = (
        inputs.as_sites(sites)
        .groupBy(*site_keys, "type")
        .agg(F.count("*").alias("housed"))
    )
    nearby_counts = (
        site_index(sites)
        .pairs(inputs.records(spark, database, "basisofrecord"))
        .groupBy("basisofrecord", "lat", "lon", *site_keys)
        .agg(F.count("*").alias("records"))
    )
    hits = checkpoint(lookup_join(nearby_counts, site_counts, site_keys))
    per_point = hits.groupBy(*group_keys, "lat", "lon").agg(
        expr("sum(records * housed) AS matches"),
        expr("max(records) AS occurrences"),
        expr("max(if(lat = site_lat AND lon = site_lon, records, 0)) AS at_address"),
    )
    per_site = hits.groupBy(*group_keys, *site_keys).agg(
        F.max("housed").alias("institutions")
    )
    totals = sum_by_key(
        group_keys, per_point.drop("lat", "lon"), per_site.drop(*site_keys)
    )
    return totals.select(
        *group_keys, "matches", "occurrences", "institutions", "at_address"
    )


@job
def centroid_radius_sweep(spark: SparkSession, database: str) -> DataFrame:
    """Count records near country and province centroids at several radii, to choose a buffer size.

    Returns counts of ``occurrences``, distinct ``points`` and ``datasets`` per centroid and radius.
    """
    centroid_keys = ["place_type", "site_lon", "site_lat"]
    centroids = (
        read_table(spark, database, "countryref")
        .where("place_type IN ('country', 'province')")
        .selectExpr(
            "place_type",
            "centroid_lon + 0D AS site_lon",
            "centroid_lat + 0D AS site_lat",
        )
        .where(usable("site_lat", "site_lon"))
        .distinct()
    )
    records = inputs.records(spark, database, "datasetkey")
    counts = checkpoint(
        join_within_distance(records, centroids, max(SWEEP_RADII_M))
        .groupBy(*centroid_keys, "lat", "lon", "distance_m", "datasetkey")
        .count()
    )

    def explode_by_radius(df: DataFrame, *metric_exprs: str) -> DataFrame:
        return (
            df.withColumn("radius_m", explode(lit(list(SWEEP_RADII_M))))
            .where("distance_m <= radius_m")
            .selectExpr(*centroid_keys, "radius_m", *metric_exprs)
        )

    min_distance = F.min("distance_m").alias("distance_m")
    points = counts.groupBy(*centroid_keys, "lat", "lon").agg(
        min_distance, F.sum("count").alias("records")
    )
    datasets = counts.groupBy(*centroid_keys, "datasetkey").agg(min_distance)
    totals = sum_by_key(
        [*centroid_keys, "radius_m"],
        explode_by_radius(centroids.withColumn("distance_m", lit(0.0))),
        explode_by_radius(points, "records AS occurrences", "1 AS points"),
        explode_by_radius(datasets, "1 AS datasets"),
    )
    return totals.withColumnsRenamed(
        {"site_lon": "centroid_lon", "site_lat": "centroid_lat"}
    )


@job
def approx_centroid_distance_quantiles(spark: SparkSession, database: str) -> DataFrame:
    """Summarize the distances from each stated country's records to its nearest centroid.

    Returns the approximate 10th, 50th and 90th percentiles, in metres.
    """
    records = inputs.records(spark, database, inputs.stated_country().alias("iso2"))
    centroids = inputs.as_sites(centroid_table(spark, database))
    quantiles = percentile_approx("distance_m", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        nearest_distance(records, centroids, within=["iso2"])
        .groupBy("iso2")
        .agg(F.count("*").alias("records"), quantiles.alias("q"))
        .selectExpr(
            "iso2", "records", "q[0] AS p10_m", "q[1] AS p50_m", "q[2] AS p90_m"
        )
    )
