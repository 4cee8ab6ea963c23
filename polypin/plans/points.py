"""Jobs that operate on point coordinates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from polypin.concurrency import run_concurrently
from polypin.functions.coordinates import (
    classify_coordinates,
    in_bbox,
    normalize_point_columns,
    is_representable,
    usable,
)
from polypin.operators.density import density_clusters
from polypin.operators.frequent import frequent_values
from polypin.operators.numbering import number_rows
from polypin.plans import inputs
from polypin.plans.layers import centroid_zone
from polypin.registry import job
from polypin.sources.quarantine import save_with_quarantine
from polypin.workspace import output_folder, save_table


@job
def number_distinct_points(
    spark: SparkSession, database: str, output: str | None = None
) -> DataFrame:
    """Save the distinct coordinates, each with a sequential id and its record count.

    Out-of-range coordinates are included so that every representable pair has an id.
    """
    point_counts = (
        inputs.records(spark, database, "occurrence_id")
        .where(is_representable())
        .groupBy(*normalize_point_columns())
        .agg(count("*").alias("occurrences"), F.min("occurrence_id").alias("first_id"))
    )
    numbered = number_rows(point_counts, ["lat", "lon"], "point_id")
    return save_table(numbered, output_folder(spark, output, "points"))


@job
def validate_coordinates(
    spark: SparkSession, database: str, output: str | None = None
) -> DataFrame:
    """Save the records that are usable for geocoding, and quarantine the rest with a reason.

    Returns the ``records`` count per dataset and verdict, and its ``share`` of the dataset.
    """
    verdict = classify_coordinates("decimallatitude", "decimallongitude")
    checked = inputs.read_full_records(spark, database).withColumn("verdict", verdict)
    path = output_folder(spark, output, "validated-records")
    return (
        save_with_quarantine(checked, col("verdict") == "usable", path)
        .groupBy("datasetkey", "verdict")
        .agg(count("*").alias("records"))
        .selectExpr(
            "*", "records / sum(records) OVER (PARTITION BY datasetkey) AS share"
        )
    )


@job
def occurrences_in_window(
    spark: SparkSession,
    database: str,
    west: float = 170.0,
    east: float = -170.0,
    south: float = -30.0,
    north: float = 0.0,
) -> DataFrame:
    """Return the records in a bounding box, which spans the antimeridian if ``west > east``."""
    columns = ("occurrence_id", "datasetkey", "specieskey")
    return (
        inputs.records(spark, database, *columns)
        .where(in_bbox("lat", "lon", west=west, east=east, south=south, north=north))
        .select(*columns, *normalize_point_columns())
    )


@job
def approx_heavy_points(
    spark: SparkSession, database: str, one_in: int = 1000
) -> DataFrame:
    """Find points with at least ``1 / one_in`` of usable records, flagging those near centroids."""
    usable_records = inputs.records(spark, database).where(usable())
    points = usable_records.select(*normalize_point_columns())
    heavy_hitters, centroids = run_concurrently(
        spark,
        lambda: frequent_values(points, one_in, "records"),
        lambda: centroid_zone(spark, database),
    )
    return centroids.flag(heavy_hitters, "near_centroid")


@job
def point_density_clusters(
    spark: SparkSession, database: str, radius_m: float = 500.0, min_points: int = 5
) -> DataFrame:
    """Cluster distinct points by density to find candidate suspect sites missing from the layers.

    Returns each point with its ``role`` and, unless it is noise, its cluster's first core point.
    """
    return density_clusters(
        inputs.points(spark, database), radius_m, min_points
    ).selectExpr(
        "lat", "lon", "role", "cluster.lat AS cluster_lat", "cluster.lon AS cluster_lon"
    )
