"""Species ranges as a polygon layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from polypin.functions import shapes
from polypin.functions.coordinates import normalize_point_columns
from polypin.functions.wkt import to_wkt
from polypin.operators.antimeridian import convex_ring_as_shape
from polypin.operators.hulls import convex_hulls
from polypin.operators.joins import lookup_join
from polypin.operators.sizing import checkpoint_with_stats
from polypin.plans import inputs
from polypin.plans.quality import records_with_verdict
from polypin.registry import job
from polypin.sources.layers import save_layer
from polypin.workspace import checkpoint, output_folder, stage

MIN_RANGE_DEG2 = 1e-6

_SHIFTED_LON = "if(lon < 0, lon + 360, lon)"
_WRAPS_ANTIMERIDIAN = f"(max(lon) - min(lon)) - (max({_SHIFTED_LON}) - min({_SHIFTED_LON})) > 1e-7 AS wrapped"


@job
def build_species_range_layer(
    spark: SparkSession, database: str, output: str | None = None
) -> DataFrame:
    """Compute each species' range as the convex hull of its clean records, and save the layer.

    A range that is narrower across the antimeridian is marked ``wrapped`` and split there. Species
    whose points enclose no area are excluded.
    """
    clean_records = records_with_verdict(spark, database).where(
        "verdict = 'kept' AND specieskey IS NOT NULL"
    )
    points = stage(
        inputs.located(clean_records, "specieskey")
        .groupBy("specieskey", *normalize_point_columns())
        .count()
    )
    species_stats = checkpoint_with_stats(
        points.groupBy("specieskey")
        .agg(
            F.sum("count").alias("records"),
            count("*").alias("points"),
            expr(_WRAPS_ANTIMERIDIAN),
        )
        .where("points > 2")
    )
    planar_points = lookup_join(points, species_stats, ["specieskey"]).selectExpr(
        "specieskey", f"if(wrapped, {_SHIFTED_LON}, lon) AS x", "lat AS y"
    )
    hulls = checkpoint(convex_hulls(planar_points, "specieskey"))
    ranges = lookup_join(hulls, species_stats, ["specieskey"]).select(
        *species_stats.frame.columns,
        shapes.signed_area("ring").alias("area_deg2"),
        shapes.spherical_area_km2("ring").alias("area_km2"),
        convex_ring_as_shape().alias("shape"),
    )
    layer = ranges.where(col("area_deg2") > MIN_RANGE_DEG2)
    saved = save_layer(layer, output_folder(spark, output, "species-ranges"))
    return saved.withColumn("wkt", to_wkt()).drop("shape")
