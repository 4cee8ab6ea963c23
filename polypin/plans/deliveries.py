"""Jobs that validate, read, reproject and export shapefiles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    size,
    substring_index,
    url_decode,
)

from polypin.functions import shapes
from polypin.functions.columns import cast_columns_or_null
from polypin.functions.coordinates import normalize_point_columns, is_representable
from polypin.functions.wkt import to_wkt
from polypin.operators.containment import PolygonIndex
from polypin.operators.joins import lookup_join
from polypin.operators.reprojection import to_wgs84
from polypin.plans import inputs
from polypin.registry import job
from polypin.sources import shapefiles
from polypin.sources.layers import save_layer
from polypin.sources.quarantine import save_with_quarantine, save_rejected_rows
from polypin.sources.tables import read_table, repartition_if_small
from polypin.workspace import checkpoint, output_folder, save_table


def _read_deliveries(spark: SparkSession, database: str) -> DataFrame:
    return read_table(spark, database, "shapefiles")


def _read_delivery_records(spark: SparkSession, database: str) -> DataFrame:
    deliveries = repartition_if_small(
        _read_deliveries(spark, database), shapefiles.BYTES_PER_SMALL_TASK
    )
    return shapefiles.ShapefileTable(deliveries).records()


@job
def audit_shapefiles(
    spark: SparkSession, database: str, output: str | None = None
) -> DataFrame:
    """Check each delivered shapefile for missing files, corruption and a wrong CRS or shape type.

    Invalid shapefiles are listed in the ``outcome=quarantine`` partition.
    """
    files = shapefiles.ShapefileTable(
        _read_deliveries(spark, database)
    ).files.selectExpr(
        "file_stem", "layer", "status", "if(status = 'sound', records, NULL) AS records"
    )
    path = output_folder(spark, output, "shapefile-audit")
    return save_with_quarantine(files, col("status") == "sound", path)


@job
def read_shapefile_shapes(
    spark: SparkSession, database: str, output: str | None = None
) -> DataFrame:
    """Unpack the delivered shapefiles and save their geometries as a single polygon table."""
    staging_dir = output_folder(spark, None, "shapefiles")
    shapefiles.unpack_deliveries(_read_deliveries(spark, database), staging_dir)
    layer = shapefiles.polygons(
        shapefiles.open_folder(spark, staging_dir).records()
    ).select(
        url_decode(substring_index("file_stem", "/", -1)).alias("file_stem"),
        "record_no",
        url_decode("layer").alias("layer"),
        "shape",
    )
    holes = F.filter(shapes.rings(), lambda ring: shapes.signed_area(ring) > 0)
    return save_layer(layer, output_folder(spark, output, "shapes")).select(
        "file_stem",
        "record_no",
        "layer",
        size(shapes.rings()).alias("rings"),
        size(holes).alias("holes"),
        size(shapes.positions()).alias("vertices"),
        *shapes.extent(),
        to_wkt().alias("wkt"),
    )


@job
def read_shapefile_attributes(spark: SparkSession, database: str) -> DataFrame:
    """Return one row per record and field of the valid shapefiles, with snake_case field names."""
    return (
        _read_delivery_records(spark, database)
        .where("NOT deleted")
        .selectExpr("file_stem", "record_no", "posexplode(fields) AS (nth, field)")
        .selectExpr(
            "file_stem",
            "record_no",
            "nth + 1 AS field_no",
            "field.raw_name",
            "field.name AS clean_name",
            "field.type AS field_type",
            "field.value AS field_value",
        )
    )


@job
def export_layer_shapefiles(
    spark: SparkSession, database: str, output: str | None = None
) -> DataFrame:
    """Write the protected areas as shapefiles partitioned by country, and read them back."""
    path = output_folder(spark, output, "exported-shapefiles")
    layer = inputs.protected_layer(spark, database, "iso3", "area_name")
    shapefiles.write_shapefiles(layer, path, folder_by="iso3")
    return shapefiles.polygons(shapefiles.open_folder(spark, path).records()).select(
        shapefiles.field_value("area_id").cast("bigint").alias("area_id"),
        shapefiles.field_value("iso3").alias("iso3"),
        shapefiles.field_value("area_name").alias("area_name"),
        size(shapes.rings()).alias("rings"),
        size(shapes.positions()).alias("vertices"),
        *shapes.extent(),
    )


def convert_shapefiles(
    source: shapefiles.ShapefileFolder | shapefiles.ShapefileTable,
    output_dir: str,
    file_filter: str = "true",
    unrelated_datums: str = "refuse",
) -> DataFrame:
    """Reproject the polygons of files matching ``file_filter`` to WGS84 and save them as ``layer``.

    The layer has ``file_stem``, ``record_no``, ``layer``, ``projection``, ``conversion`` and the
    typed attribute fields. Fields that collide with a reserved name are prefixed with ``field_``.

    Files that are corrupt or use an unknown CRS are listed in ``unconverted`` with a ``reason``.
    Files whose datum has no known transformation to WGS84 are also rejected, since they may be off
    by a few hundred metres. If ``unrelated_datums`` is 'accept', they are converted without a datum
    shift and their ``conversion`` is 'approximate'.
    """
    if unrelated_datums not in ("refuse", "accept"):
        raise ValueError("Unrelated datums are to 'refuse' or to 'accept'.")
    reason_sql = f"""CASE WHEN records IS NULL THEN 'unreadable'
        WHEN crs.conversion = 'unsupported' THEN 'unknown_system'
        WHEN crs.conversion = 'approximate' AND {unrelated_datums == "refuse"}
        THEN 'unrelated_datum' END"""
    files = source.files.where(file_filter).withColumn(
        "crs", shapefiles.coordinate_system()
    )
    files = checkpoint(files).withColumn("reason", expr(reason_sql))
    rejected = files.where("reason IS NOT NULL").drop("crs")
    save_rejected_rows(
        rejected, f"{output_dir}/unconverted", "shapefiles that can't be converted"
    )

    join_keys = ["file_stem", "record_no"]
    accepted = files.where("reason IS NULL")
    records = shapefiles.polygons(source.records(file_filter))
    records = checkpoint(
        lookup_join(records, accepted.select("file_stem", "crs"), ["file_stem"])
    )
    typed_layer = shapefiles.as_layer(records)
    reserved_names = [*join_keys, "layer", "projection", "conversion", "shape", "srid"]
    fields = [
        col("attributes")[name].alias(
            f"field_{name}" if name in reserved_names else name
        )
        for name in typed_layer.schema["attributes"].dataType.names
    ]
    metadata = typed_layer.select(
        *join_keys, "layer", "crs.projection", "crs.conversion", *fields
    )
    reprojected = to_wgs84(records.select(*join_keys, "crs", "shape"))
    return save_layer(metadata.join(reprojected, join_keys), f"{output_dir}/layer")


@job
def reproject_shapefile_layer(
    spark: SparkSession,
    database: str,
    output: str | None = None,
    table: str = "shapefiles",
    unrelated_datums: str = "refuse",
) -> DataFrame:
    """Reproject shapefiles delivered in another CRS to WGS84 degrees.

    Saves their records as ``layer``, ready for geocoding, and lists the files that can't be
    converted in ``unconverted``. These include files whose datum has no known transformation to
    WGS84, unless ``unrelated_datums`` is 'accept'.
    """
    output_dir = output_folder(spark, output, "reprojected")
    reader = shapefiles.ShapefileTable(read_table(spark, database, table))
    return convert_shapefiles(
        reader, output_dir, "status = 'wrong_crs'", unrelated_datums
    ).select(
        *("file_stem", "record_no", "layer", "projection", "conversion"),
        size(shapes.positions()).alias("vertices"),
        *shapes.extent(),
        to_wkt().alias("wkt"),
    )


@job
def geocode_regional_deliveries(
    spark: SparkSession,
    database: str,
    output: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Spatially join occurrences to the polygons of shapefiles in mixed coordinate systems.

    Reads the ``source`` directory, which can be on any file system available to the session, or the
    ``regional_shapefiles`` table by default. Saves the reprojected ``layer``, the list of
    ``unconverted`` files and the matched ``pairs``.
    """
    output_dir = output_folder(spark, output, "regional-records")
    if source:
        reader = shapefiles.open_folder(spark, source)
    else:
        table = read_table(spark, database, "regional_shapefiles")
        reader = shapefiles.ShapefileTable(
            repartition_if_small(table, shapefiles.BYTES_PER_SMALL_TASK)
        )
    layer = convert_shapefiles(reader, output_dir).where(shapes.has_interior())
    fields = cast_columns_or_null(layer, "id bigint, source string")
    index = PolygonIndex(layer.select("file_stem", "record_no", *fields, "shape"))
    pairs = index.pairs(inputs.records(spark, database, "occurrence_id"))
    columns = ("file_stem", "record_no", "occurrence_id", "id", "source")
    return save_table(pairs.select(*columns), f"{output_dir}/pairs")


@job
def layer_extents(spark: SparkSession, database: str) -> DataFrame:
    """Return the feature count and bounding box of the distinct points and each polygon layer.

    Out-of-range points are included so that they show up in the bounding box.
    """

    def select_extents(origin: str, name: Column, layer: DataFrame) -> DataFrame:
        return layer.select(
            lit(origin).alias("origin"), name.alias("layer"), *shapes.extent()
        )

    representable_records = inputs.records(spark, database).where(is_representable())
    points = representable_records.select(*normalize_point_columns()).distinct()
    admin_areas = inputs.admin_layer(spark, database, None, "admin_level")
    shapefile_records = _read_delivery_records(spark, database)
    return (
        select_extents(
            "protected_areas", lit("all"), inputs.protected_layer(spark, database)
        )
        .union(select_extents("admin_areas", col("admin_level"), admin_areas))
        .union(
            select_extents(
                "shapefiles", col("layer"), shapefiles.polygons(shapefile_records)
            )
        )
        .union(
            points.selectExpr("'occurrences'", "'points'", "lon", "lon", "lat", "lat")
        )
        .groupBy("origin", "layer")
        .agg(count("*").alias("items"), *shapes.aggregate_extent())
    )
