"""Jobs that prepare a layer's polygons for geocoding."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, size, when

from polypin.functions import shapes
from polypin.functions.wkt import is_blank_wkt, to_wkt
from polypin.operators.contacts import self_crossing
from polypin.operators.joins import lookup_join
from polypin.operators.regions import region_measures
from polypin.operators.repair import repair_shapes
from polypin.operators.simplify import simplify_shape
from polypin.plans import inputs
from polypin.registry import job
from polypin.sources.layers import parse_outlines, save_layer, split_polygons
from polypin.sources.quarantine import save_with_quarantine, save_rejected_rows
from polypin.workspace import checkpoint, output_folder


def _wkt_error_reason() -> Column:
    """Return 'missing' or 'not_polygon' if ``wkt`` didn't parse to a ``shape``, otherwise null."""
    return when(is_blank_wkt("wkt"), "missing").when(isnull("shape"), "not_polygon")


@job
def split_multipolygons(spark: SparkSession, database: str) -> DataFrame:
    """Explode protected areas into one row per polygon, keeping each area's attributes."""
    return split_polygons(
        inputs.protected_layer(spark, database, "designation", "iso3")
    ).select(
        "area_id",
        "piece",
        "pieces",
        "designation",
        "iso3",
        (size(shapes.rings()) - 1).alias("holes"),
        size(shapes.positions()).alias("vertices"),
        *shapes.extent(),
        to_wkt().alias("wkt"),
    )


@job
def validate_polygons(
    spark: SparkSession, database: str, output: str | None = None
) -> DataFrame:
    """Assign each protected area a validation status, and quarantine those that aren't 'ok'.

    The status is the first error that applies, in this order: 'missing', 'not_polygon',
    'short_ring', 'open_ring', 'out_of_range' and 'self_crossing'.
    """
    self_intersecting = self_crossing(inputs.protected_layer(spark, database))
    areas = lookup_join(
        inputs.protected_areas(spark, database),
        self_intersecting.withColumn("status", lit("self_crossing")),
        ["area_id"],
        "left",
    )
    status = coalesce(
        _wkt_error_reason(), shapes.ring_validation_error(), "status", lit("ok")
    )
    checked = parse_outlines(areas).withColumn("status", status).drop("shape")
    path = output_folder(spark, output, "validated-areas")
    return save_with_quarantine(checked, col("status") == "ok", path).select(
        "area_id", "status"
    )


@job
def repair_polygons(
    spark: SparkSession, database: str, output: str | None = None
) -> DataFrame:
    """Close open rings and fix self-intersections so that more areas are usable for geocoding.

    Saves repaired areas to ``layer``, and the rest to ``unrepaired`` with a rejection reason.
    """
    output_dir = output_folder(spark, output, "repaired-areas")
    parsed = checkpoint(
        parse_outlines(inputs.protected_areas(spark, database)).select(
            "area_id",
            coalesce(
                _wkt_error_reason(), when(~shapes.in_range(), "out_of_range")
            ).alias("reason"),
            size(F.filter(shapes.rings(), shapes.is_open)).alias("rings_closed"),
            shapes.close_rings().alias("shape"),
        )
    )
    repaired = checkpoint(repair_shapes(parsed.where("reason IS NULL").drop("reason")))
    degenerate = repaired.where("shape IS NULL").selectExpr(
        "area_id", "'no_area' AS reason"
    )
    rejected = (
        parsed.where("reason IS NOT NULL").select("area_id", "reason").union(degenerate)
    )
    save_rejected_rows(
        rejected, f"{output_dir}/unrepaired", "areas that couldn't be repaired"
    )
    return save_layer(
        repaired.where("shape IS NOT NULL"), f"{output_dir}/layer"
    ).select(
        "area_id",
        "rings_closed",
        shapes.oriented_area().alias("area_deg2"),
        to_wkt().alias("wkt"),
    )


@job
def measure_polygons(spark: SparkSession, database: str) -> DataFrame:
    """Compute the area, perimeter and centroid of all admin areas and of valid protected areas.

    Area and perimeter are spherical. The centroid is planar, in longitude and latitude, and is
    null for a zero-area outline.
    """
    keys = ["origin", "id"]
    admin = inputs.admin_layer(spark, database, None, "admin_id")
    protected = inputs.protected_layer(spark, database)
    layer = checkpoint(
        admin.selectExpr("'admin_areas' AS origin", "admin_id AS id", "shape").union(
            protected.selectExpr(
                "'protected_areas' AS origin", "area_id AS id", "shape"
            )
        )
    )
    self_intersecting = self_crossing(layer.where("origin = 'protected_areas'"))
    valid_areas = lookup_join(layer, self_intersecting, keys, "left_anti")
    perimeters = valid_areas.select(
        *keys, (shapes.perimeter_m() / 1000).alias("perimeter_km")
    )
    return perimeters.join(region_measures(valid_areas), keys, "left").selectExpr(
        *keys,
        "coalesce(area_km2, 0) AS area_km2",
        "perimeter_km",
        "centroid_lon",
        "centroid_lat",
    )


@job
def simplify_polygons(
    spark: SparkSession, database: str, tolerance: float = 0.001
) -> DataFrame:
    """Simplify protected areas. Dropped vertices are within ``tolerance`` degrees of the result."""
    layer = inputs.protected_layer(spark, database)
    return layer.withColumn("thinned", simplify_shape("shape", tolerance)).select(
        "area_id",
        size(shapes.rings()).alias("rings"),
        size(shapes.positions()).alias("vertices_before"),
        size(shapes.positions("thinned")).alias("vertices_after"),
        to_wkt("thinned").alias("wkt"),
    )
