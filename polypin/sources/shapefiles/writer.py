"""Write shapefiles in parallel.

File names and contents are deterministic and each file is written atomically, so task retries,
speculative execution and reruns of an export are safe. Files are never deleted.
"""

import re
from collections.abc import Callable, Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    date_format,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    NumericType,
    StructField,
)

from polypin import workspace
from polypin.functions import shapes
from polypin.kernels.arrays import read_shapes
from polypin.kernels.files import SETTING_PREFIXES, FileSystemClient
from polypin.kernels.shapefile_format import (
    MAX_TEXT_BYTES,
    Field,
    write_geometry,
    write_table,
)
from polypin.operators.joins import lookup_join
from polypin.operators.sizing import checkpoint_with_stats
from polypin.sources.shapefiles.audit import PARTS

FILE_BYTES = 64 * 1024 * 1024
MAX_FIELD_NAME_LENGTH = 10
EXPORT_MARKER = "_SHAPEFILES"

# The standard .prj definition of the WGS84 geographic CRS.
WGS84_PRJ = (
    'GEOGCS["GCS_WGS_1984",DATUM["D_WGS_1984",SPHEROID["WGS_1984",6378137.0,298.257223563]],'
    'PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433]]'
)


def encode_path_segment(name: str | None) -> str:
    """Percent-encode ``name`` as a single safe path segment. Distinct inputs never collide."""
    if not name:
        return "(null)" if name is None else "(empty)"
    # A leading dot or underscore would hide the file from Spark or allow path traversal.
    return re.sub(r"\A[._]", lambda match: f"%{ord(match[0]):X}", quote(name, safe=""))


def write_shapefiles(
    layer: DataFrame,
    path: str,
    folder_by: str | None = None,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write a layer as WGS84 shapefiles, optionally partitioned into folders by ``folder_by``.

    Every column except ``shape`` becomes a field, and strings are truncated to the format's
    254-byte limit. Each partition is split into shapefiles of about ``file_bytes``, so large
    partitions are written in parallel. Returns the ``file_stem`` and number of ``records`` of each
    shapefile.

    ``path`` must be a new folder or that of a previous export, complete or not, whose shapefiles
    are overwritten. If stale shapefiles would remain among the new ones, raises
    ``FileExistsError`` without writing any data.
    """
    attributes = [field for field in layer.schema if field.name != "shape"]
    if not attributes:
        raise ValueError("A shapefile needs at least one attribute.")
    dbf_fields, string_columns = zip(*map(_to_dbf_field, attributes))
    root = _claim_export_folder(layer.sparkSession, path)
    fs = get_file_access(layer.sparkSession, root)

    folder_key = array(col(folder_by).cast("string")) if folder_by else array(lit(""))
    staged_df = workspace.stage(
        layer.select(folder_key.alias("_folder"), *string_columns, "shape")
    )
    row_bytes = 16 * size(shapes.positions()) + MAX_TEXT_BYTES
    file_count = ceil(F.sum(row_bytes) / file_bytes).alias("_files")
    counts = checkpoint_with_stats(staged_df.groupBy("_folder").agg(file_count))
    build_stem = partial(_build_file_stem, in_folder=bool(folder_by))
    _check_no_stale_files(root, counts.frame, build_stem)
    field_names = [field.name for field in dbf_fields]
    hashed_df = staged_df.withColumn("_hash", xxhash64(*field_names, "shape"))
    with_counts_df = lookup_join(hashed_df, counts, ["_folder"])

    def write_group(key: tuple[pa.Scalar, ...], records: pa.Table) -> pa.Table:
        records = records.sort_by("_hash")
        stem = build_stem(*(value.as_py() for value in key))
        shp, shx = write_geometry(read_shapes(records["shape"].combine_chunks()))
        dbf = write_table(
            dbf_fields, [records[name].to_pylist() for name in field_names]
        )
        for part, content in zip(PARTS, (shp, shx, dbf, WGS84_PRJ.encode())):
            fs.write(f"{root}/{stem}.{part}", content)
        return pa.table({"file_stem": [stem], "records": [len(records)]})

    grouped_by_file = with_counts_df.withColumn(
        "_file", pmod("_hash", "_files")
    ).groupBy("_folder", "_file")
    return workspace.checkpoint(
        grouped_by_file.applyInArrow(write_group, "file_stem string, records bigint")
    )


def unpack_deliveries(shapefiles_df: DataFrame, path: str) -> None:
    """Write a table of shapefile contents to files named ``<layer>/<file_stem>.<part>``.

    The layer and file stem are encoded with ``encode_path_segment``; ``url_decode`` reverses this.
    """
    root = _claim_export_folder(shapefiles_df.sparkSession, path)
    fs = get_file_access(shapefiles_df.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                stem = f"{root}/{encode_path_segment(row['layer'])}/{encode_path_segment(row['file_stem'])}"
                for part in PARTS:
                    if row[part] is not None:
                        fs.write(f"{stem}.{part}", row[part])
            yield batch.select(["file_stem"])

    contents_df = shapefiles_df.select(
        "file_stem", "layer", *(col(part).cast("binary") for part in PARTS)
    )
    contents_df.mapInArrow(write_partition, "file_stem string").write.format(
        "noop"
    ).mode("append").save()


def get_file_access(spark: SparkSession, root: str) -> FileSystemClient:
    """Create a client for executors, with only the Hadoop settings for ``root``'s file system."""
    prefix = SETTING_PREFIXES.get(root.partition(":")[0])
    return FileSystemClient(
        workspace.hadoop_settings(spark, prefix) if prefix else None
    )


def _build_file_stem(folder: list[str | None], number: int, in_folder: bool) -> str:
    return f"{encode_path_segment(folder[0])}/" * in_folder + f"part-{number:05d}"


def _claim_export_folder(spark: SparkSession, path: str) -> str:
    """Mark a folder as an export destination and return its resolved path for executors."""
    marker_path = f"{path}/{EXPORT_MARKER}"
    if workspace.exists(spark, path) and not workspace.exists(spark, marker_path):
        raise FileExistsError(f"{path} exists already, and no export has written it.")
    workspace.touch(spark, marker_path)
    return workspace.resolve_path(spark, path)


def _check_no_stale_files(
    root: str, counts: DataFrame, build_stem: Callable[[list, int], str]
) -> None:
    """Raise if ``root`` contains a shapefile that this export would not overwrite.

    ``counts`` holds the number of ``_files`` to write in each ``_folder``.
    """
    spark = counts.sparkSession
    if workspace.children(spark, root, "*") == [EXPORT_MARKER]:
        return

    @arrow_udf("string")
    def build_shp_paths_udf(folders: pa.Array, file_numbers: pa.Array) -> pa.Array:
        stems = map(build_stem, folders.to_pylist(), file_numbers.to_pylist())
        return pa.array([f"{root}/{stem}.shp" for stem in stems])

    output_files_df = counts.selectExpr(
        "_folder", "explode(sequence(0L, _files - 1)) AS _file"
    )
    existing_df = spark.read.load(
        root, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.shp"
    )
    planned_df = output_files_df.select(build_shp_paths_udf("_folder", "_file"))
    if stale_file := existing_df.select("path").subtract(planned_df).first():
        raise FileExistsError(
            f"{stale_file.path} would be left over; export to a new folder."
        )


def _to_dbf_field(column: StructField) -> tuple[Field, Column]:
    """Return a column's dBASE field definition and an expression that formats it as a string."""
    name = column.name
    data_type = column.dataType
    value = col(column.name)
    if len(name.encode()) > MAX_FIELD_NAME_LENGTH:
        raise ValueError(
            f"The field name {name!r} is longer than {MAX_FIELD_NAME_LENGTH} bytes."
        )
    if isinstance(data_type, DateType):
        return Field(name, "D", 8, 0), date_format(value, "yyyyMMdd").alias(name)
    if isinstance(data_type, BooleanType):
        return Field(name, "L", 1, 0), when(value, "T").when(~value, "F").alias(name)
    if isinstance(data_type, IntegralType):
        return Field(name, "N", 18, 0), value.cast("string")
    if isinstance(data_type, NumericType):
        return Field(name, "N", 24, 15), value.cast("string")
    return Field(name, "C", 1, 0), value.cast("string")
