"""Detect datasets whose coordinates are snapped to a regular grid."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, struct, when

from polypin.functions.coordinates import normalize_point_columns, usable
from polypin.operators.gaps import nearest_gaps
from polypin.plans import inputs
from polypin.registry import job
from polypin.sources.tables import read_table
from polypin.workspace import stage

# Snapping to a finer grid moves a record by no more than about a kilometre.
MIN_SPACING_DEG = 0.02
MIN_REGULAR_POINTS = 20
MIN_REGULAR_TENTHS = 3


@job
def detect_gridded_datasets(spark: SparkSession, database: str) -> DataFrame:
    """Detect gridded datasets by how many of their points share a nearest-neighbour distance.

    Occurrences and atlas records are combined. ``spacing_deg`` is the mode of the nearest-neighbour
    distances between a dataset's distinct points, rounded to three decimals and ignoring values
    below 0.02. A dataset is ``gridded`` if at least 20 points, and at least 30% of its points, have
    that distance.
    """
    tables = (
        read_table(spark, database, name) for name in ("occurrences", "atlas_records")
    )
    records = DataFrame.union(
        *(inputs.located(table, "datasetkey") for table in tables)
    )
    # Null out unusable coordinates so that datasets with no usable points stay in the output.
    point = when(usable(), struct(*normalize_point_columns())).alias("point")
    points = stage(
        records.select("datasetkey", point).select("datasetkey", "point.*").distinct()
    )

    distances = nearest_gaps(
        points.where("lat IS NOT NULL"), "datasetkey", MIN_SPACING_DEG - 0.001
    )
    modal_spacing = (
        distances.selectExpr("datasetkey", "round(gap + 1e-9, 3) AS spacing")
        .where(col("spacing") >= MIN_SPACING_DEG)
        .groupBy("datasetkey", "spacing")
        .count()
        .groupBy("datasetkey")
        .agg(
            expr("max_by(spacing, struct(count, -spacing)) AS spacing_deg"),
            expr("max(count) AS regular_points"),
        )
    )
    totals = points.groupBy("datasetkey").agg(count("lat").alias("points"))
    return (
        totals.join(modal_spacing, "datasetkey", "left")
        .fillna({"regular_points": 0})
        .selectExpr(
            "*",
            "try_divide(regular_points, points) AS share",
            f"""regular_points >= {MIN_REGULAR_POINTS}
                AND 10 * regular_points >= {MIN_REGULAR_TENTHS} * points AS gridded""",
        )
    )
