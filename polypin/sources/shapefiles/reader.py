"""Read shapefiles in parallel.

Both sources expose ``files`` and ``records()``. ``files`` has one row per shapefile with
``file_stem``, ``layer``, ``prj``, ``status`` and ``records``. ``records()`` returns one row per
record with ``file_stem``, ``layer``, ``record_no``, ``deleted``, ``shape`` (null for a null shape)
and ``fields``.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    coalesce,
    col,
    concat,
    every,
    expr,
    get,
    lit,
    make_valid_utf8,
    regexp_replace,
    struct,
    when,
)

from polypin import settings, workspace
from polypin.functions.shapes import SHAPE_TYPE
from polypin.kernels.arrays import write_shapes
from polypin.kernels.files import FileSystemClient
from polypin.kernels.shapefile_format import HEADER_BYTES, ReadRange, read_records
from polypin.operators.sizing import checkpoint_with_stats
from polypin.sources.shapefiles.audit import BINARY_PARTS, PARTS, with_status

SPLIT_BYTES = 16 * 1024 * 1024
# Below this size, decoding the data is faster than starting another Python worker.
BYTES_PER_SMALL_TASK = 512 * 1024
MAX_FIELDS = 2048
VALID_FILE_FILTER = "status = 'sound'"

_FILE_COLUMNS = ("file_stem", "layer", "prj", "status", "records")
_RECORDS_PER_BATCH = 1024
_FIELDS_TYPE = "array<struct<name string, raw_name string, type string, decimals int, value string>>"
_DECLARED_TYPES = {
    "bigint": "type = 'N' AND decimals = 0",
    "double": "type IN ('N', 'F')",
    "date": "type = 'D'",
    "boolean": "type = 'L'",
}
_RECORD_SCHEMA = f"""
    file_stem string, layer string, record_no int, deleted boolean, shape {SHAPE_TYPE},
    fields {_FIELDS_TYPE}"""


class ShapefileTable:
    """Reads shapefiles stored one per row in ``shp``, ``shx``, ``dbf`` and ``prj`` columns."""

    def __init__(self, shapefiles_df: DataFrame):
        header_exprs = [
            f"substring({part}, 1, {HEADER_BYTES}) AS {part}_head"
            for part in BINARY_PARTS
        ]
        size_exprs = [f"bigint(length({part})) AS {part}_size" for part in BINARY_PARTS]
        self._checked = with_status(
            shapefiles_df.selectExpr(
                "file_stem", "layer", *PARTS, *header_exprs, *size_exprs
            )
        )
        self.files = self._checked.select(*_FILE_COLUMNS)

    def records(
        self,
        file_filter: Column | str = VALID_FILE_FILTER,
        slice_bytes: int = SPLIT_BYTES,
    ) -> DataFrame:
        """Return the records of the readable ``files`` that match ``file_filter``."""

        def make_range_reader(row: dict, _: FileSystemClient) -> ReadRange:
            return lambda part, offset, length: row[part][offset : offset + length]

        selected_df = self._checked.where(file_filter).where("records > 0")
        selected_df = selected_df.selectExpr(
            "*", "0L AS first", "records AS stop", _step(slice_bytes)
        )
        return _decode_records(selected_df, BINARY_PARTS, make_range_reader)


class ShapefileFolder:
    """Reads shapefiles recursively from a folder mounted on all executors.

    Validation reads only the headers. Large shapefiles are then split across tasks, and each task
    reads only its own byte ranges.
    """

    def __init__(self, spark: SparkSession, path: str):
        validated_df = with_status(_with_headers(_list_shapefiles(spark, path)))
        self._checked = checkpoint_with_stats(
            validated_df, size=expr("sum(shp_size + dbf_size)")
        )
        self.files = self._checked.frame.select(*_FILE_COLUMNS)

    def records(
        self,
        file_filter: Column | str = VALID_FILE_FILTER,
        slice_bytes: int = SPLIT_BYTES,
    ) -> DataFrame:
        """Return the records of the readable ``files`` that match ``file_filter``."""

        def make_range_reader(row: dict, fs: FileSystemClient) -> ReadRange:
            return lambda part, offset, length: fs.read(
                row[f"{part}_path"], offset, length
            )

        total_bytes = self._checked.figures["size"] or 0
        shuffle_partitions = settings.shuffle_partitions(self.files.sparkSession)
        num_partitions = max(
            total_bytes // slice_bytes,
            min(total_bytes // BYTES_PER_SMALL_TASK, shuffle_partitions),
            1,
        )
        splits_df = (
            self._checked.frame.where(file_filter)
            .where("records > 0")
            .selectExpr("*", _step(slice_bytes))
            .selectExpr("*", "explode(sequence(0L, records - 1, step)) AS first")
            .selectExpr("*", "least(first + step, records) AS stop")
            .repartition(num_partitions, "shp_path", "first")
        )
        return _decode_records(
            splits_df, [f"{part}_path" for part in BINARY_PARTS], make_range_reader
        )


def open_folder(spark: SparkSession, path: str) -> ShapefileFolder | ShapefileTable:
    """Open all shapefiles under ``path``, using each file's parent folder name as its layer.

    Folders that aren't mounted are loaded with Spark's ``binaryFile`` reader, which supports all
    of the session's file systems and credentials but reads each file in full in a single task.
    """
    if workspace.qualify_path(spark, path).startswith("file:"):
        return ShapefileFolder(spark, path)
    contents_df = _pivot_by_stem(_list_component_files(spark, path), content="{}")
    prj_text = make_valid_utf8(col("prj").cast("string"))
    return ShapefileTable(workspace.checkpoint(contents_df.withColumn("prj", prj_text)))


def _step(slice_bytes: int) -> str:
    """Build the SQL expression for the number of records per split of a shapefile."""
    return f"ceil(records * {slice_bytes} / (shp_size + dbf_size)) AS step"


def _list_shapefiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shapefile with the path and size of each component file."""
    # Listing opens no files, so it needs far fewer tasks than Spark would create by default.
    files_df = _list_component_files(spark, folder).coalesce(
        settings.shuffle_partitions(spark)
    )
    return _pivot_by_stem(files_df, path="{}_path", length="{}_size")


def _list_component_files(spark: SparkSession, folder: str) -> DataFrame:
    files_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    return files_df.where(_has_extension(*PARTS))


def _pivot_by_stem(files_df: DataFrame, **alias_templates: str) -> DataFrame:
    """Pivot component files into one row per ``stem`` (the path without its extension).

    ``alias_templates`` maps each source column to its output name, with ``{}`` for the extension.
    """
    pivot_columns = [
        F.max(when(_has_extension(part), col(column))).alias(template.format(part))
        for part in PARTS
        for column, template in alias_templates.items()
    ]
    return (
        files_df.groupBy(regexp_replace("path", r"\.[^.]*\z", "").alias("stem"))
        .agg(*pivot_columns)
        .selectExpr(
            "*",
            "substring_index(stem, '/', -2) AS file_stem",
            "split_part(stem, '/', -2) AS layer",
        )
    )


def _has_extension(*extensions: str) -> Column:
    return col("path").rlike(rf"(?i)\.(?:{'|'.join(extensions)})\z")


def _with_headers(shapefiles_df: DataFrame) -> DataFrame:
    """Add the ``prj`` text and the header of each binary component file."""

    @arrow_udf("binary")
    def read_headers_udf(paths: pa.Array, lengths: pa.Array) -> pa.Array:
        return pa.array(
            map(FileSystemClient().head, paths.to_pylist(), lengths.to_pylist()),
            pa.binary(),
        )

    def read_header(part: str, length: int) -> Column:
        # Spark omits empty files from listings, so try the expected path of a missing component.
        path = coalesce(f"{part}_path", concat("stem", lit(f".{part}")))
        return read_headers_udf(path, lit(length))

    header_columns = {
        f"{part}_head": read_header(part, HEADER_BYTES) for part in BINARY_PARTS
    }
    size_columns = {
        f"{part}_size": coalesce(f"{part}_size", F.length(f"{part}_head"))
        for part in BINARY_PARTS
    }
    prj_text = make_valid_utf8(read_header("prj", sys.maxsize).cast("string"))
    return shapefiles_df.withColumns({**header_columns, "prj": prj_text}).withColumns(
        size_columns
    )


def _decode_records(
    splits_df: DataFrame,
    source_columns: Sequence[str],
    make_range_reader: Callable[[dict, FileSystemClient], ReadRange],
) -> DataFrame:
    """Decode the records in ``[first, stop)`` of each row's file, in chunks of ``step``."""

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        fs = FileSystemClient()
        for row in (row for batch in batches for row in batch.to_pylist()):
            for start in range(row["first"], row["stop"], row["step"]):
                stop = min(start + row["step"], row["stop"])
                for record in read_records(make_range_reader(row, fs), start, stop):
                    yield row["file_stem"], row["layer"], *record

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_to_record_batch, batched(iter_records(batches), _RECORDS_PER_BATCH))

    input_df = splits_df.select(
        "file_stem", "layer", "first", "stop", "step", *source_columns
    )
    return input_df.mapInArrow(decode_partition, _RECORD_SCHEMA)


def _to_record_batch(records: Sequence[tuple]) -> pa.RecordBatch:
    stems, layers, record_numbers, deleted_flags, shapes, fields = zip(*records)
    string_type = pa.string()
    field_schema = {
        "name": string_type,
        "raw_name": string_type,
        "type": string_type,
        "decimals": pa.int32(),
        "value": string_type,
    }
    return pa.record_batch(
        {
            "file_stem": pa.array(stems, string_type),
            "layer": pa.array(layers, string_type),
            "record_no": pa.array(record_numbers, pa.int32()),
            "deleted": pa.array(deleted_flags),
            "shape": write_shapes(shapes),
            "fields": pa.array(fields, pa.list_(pa.struct(field_schema))),
        }
    )


def polygons(records: DataFrame) -> DataFrame:
    """Return the records that have a shape and aren't flagged as deleted."""
    return records.where("NOT deleted AND shape IS NOT NULL").drop("deleted")


def field_value(name: str) -> Column:
    """Return a field's string value by its snake_case name, or null if it is blank or missing."""
    return get("fields", array_position("fields.name", name).cast("int") - 1)["value"]


def as_layer(records: DataFrame) -> DataFrame:
    """Convert the ``fields`` array of stored records into a typed ``attributes`` struct.

    The struct holds the union of all shapefiles' fields, in file order and with snake_case names.
    Fields missing from a file are null. A field falls back to string unless all its values can be
    cast to the type declared in the files.
    """
    inferred_fields = (
        records.selectExpr("posexplode(fields) AS (nth, field)")
        .select("nth", "field.*")
        .groupBy("name")
        .agg(F.min("nth").alias("nth"), _infer_common_type())
        .orderBy("nth", "name")
        .take(MAX_FIELDS + 1)
    )
    if len(inferred_fields) > MAX_FIELDS:
        raise ValueError(
            f"The shapefiles have over {MAX_FIELDS} fields; they aren't one layer."
        )
    attributes = [
        _cast_field(field_value(name), data_type).alias(name or "field")
        for name, _, data_type in inferred_fields
    ]
    return records.withColumn("attributes", struct(*attributes)).drop("fields")


def _cast_field(value: Column, data_type: str) -> Column:
    if data_type == "date":
        value = regexp_replace(value, r"\A(\d{4})(\d\d)(\d\d)\z", "$1-$2-$3")
    return value.try_cast(data_type)


def _infer_common_type() -> Column:
    """Build an aggregate expression that infers the Spark type name for all values of a field."""
    # dBASE stores numeric overflow as asterisks and an unknown boolean as '?'.
    is_missing = expr("value IS NULL OR value RLIKE '^[*?]+$'")
    candidate_types = [
        when(
            every(
                expr(type_predicate)
                & (is_missing | _cast_field(col("value"), data_type).isNotNull())
            ),
            data_type,
        )
        for data_type, type_predicate in _DECLARED_TYPES.items()
    ]
    return coalesce(*candidate_types, lit("string"))
