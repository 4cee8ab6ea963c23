"""Read input tables from a catalog database or a folder of Parquet tables."""

import re

from pyspark.sql import DataFrame, SparkSession

from polypin import settings, workspace

_OCCURRENCE_COLUMNS = """
    datasetkey string, specieskey bigint, genuskey bigint, basisofrecord string,
    countrycode string, locality string, decimallatitude double, decimallongitude double,
    coordinateuncertaintyinmeters double, eventdate date, georeference_ok boolean,
    lastinterpreted timestamp"""
_SHAPEFILE_SCHEMA = (
    "file_stem string, layer string, shp binary, shx binary, dbf binary, prj string"
)

# Columns required by the jobs. Tables may have additional columns.
SCHEMAS = {
    "occurrences": f"occurrence_id bigint, {_OCCURRENCE_COLUMNS}",
    "occurrence_updates": f"""
        update_id bigint, occurrence_id bigint, is_deleted boolean, {_OCCURRENCE_COLUMNS},
        published_at timestamp""",
    "protected_areas": """
        area_id bigint, area_name string, designation string, iso3 string, listed_on date,
        delisted_on date, wkt string""",
    "admin_areas": """
        admin_id bigint, admin_level string, admin_name string, iso2 string, iso3 string,
        wkt string""",
    "atlas_records": """
        record_id bigint, datasetkey string, decimallatitude double, decimallongitude double""",
    "shapefiles": _SHAPEFILE_SCHEMA,
    "regional_shapefiles": _SHAPEFILE_SCHEMA,
    "institutions": """
        institution_id bigint, institution_name string, institution_type string, country string,
        source_name string, decimallongitude double, decimallatitude double""",
    "gazetteer_responses": "response_id bigint, asked_name string, body string",
    "hex_vertices": "cell_id bigint, res int, ord int, lon double, lat double, centroid int",
    "codelist": """
        iso2c string, iso3c string, genc_name string, iso_name_en string, cldr_short_en string,
        cldr_variant_en string, country_name_en string""",
    "countryref": """
        iso3 string, iso2 string, place_name string, place_type string, centroid_lon double,
        centroid_lat double""",
    "country_list": "iso2 string, iso3 string, title string",
    "land_area": "iso2c string, indicator_code string, obs_year int, obs_value double",
}

_REPARTITION_BYTES_PER_CORE = 16 * 1024 * 1024


def read_table(
    spark: SparkSession, database: str, name: str, *, all_columns: bool = False
) -> DataFrame:
    """Read the table ``name`` from a catalog database, or ``name.parquet`` from a folder.

    Parquet is read with the declared schema to avoid scanning file footers. Set ``all_columns`` to
    infer the schema and read every column in the files.
    """
    resolved_name = settings.resolve_table_name(spark, name)
    path = f"{database}/{resolved_name}.parquet"
    if re.fullmatch(r"\w+(\.\w+)?", database) and not workspace.exists(spark, path):
        return spark.table(f"{database}.{resolved_name}")
    reader = spark.read if all_columns else spark.read.schema(SCHEMAS[name])
    return reader.parquet(path)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, without scanning the data."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_if_small(df: DataFrame, bytes_per_task: int = 32 * 1024) -> DataFrame:
    """Repartition a small DataFrame whose rows are expensive to process, such as polygons.

    Larger DataFrames are returned unchanged, because their scan already uses all cores.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    num_partitions = min(num_cores, size_bytes // bytes_per_task)
    if num_partitions <= 1 or size_bytes >= num_cores * _REPARTITION_BYTES_PER_CORE:
        return df
    return df.repartition(num_partitions)
