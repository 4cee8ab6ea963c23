"""Shapefile validation based on file headers and sizes, using only column expressions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from polypin.functions.columns import with_column_no_pushdown
from polypin.kernels.shapefile_format import (
    DBF_BLOCK_BYTES,
    HEADER_BYTES,
    INDEX_ENTRY_BYTES,
    POLYGON_TYPE,
)

BINARY_PARTS = ("shp", "shx", "dbf")
PARTS = (*BINARY_PARTS, "prj")


def _header_uint_sql(
    part: str, offset: int, width: int, *, big_endian: bool = False
) -> str:
    """Build SQL that decodes the unsigned integer at ``offset`` in a file's header."""
    byte_positions = range(offset + 1, offset + width + 1)[:: 1 if big_endian else -1]
    hex_digits = " || ".join(
        f"hex(substring({part}_head, {pos}, 1))" for pos in byte_positions
    )
    return f"bigint(conv({hex_digits}, 16, 10))"


def _size_mismatch_sql(part: str) -> str:
    declared_size = f"2 * {_header_uint_sql(part, 24, 4, big_endian=True)}"
    return f"{part}_size < {HEADER_BYTES} OR {part}_size != {declared_size}"


_RECORD_COUNT_SQL = _header_uint_sql("dbf", 4, 4)
_FILE_ERROR_SQL = f"""
    CASE WHEN shp_size IS NULL OR shx_size IS NULL OR dbf_size IS NULL OR prj IS NULL
         THEN 'incomplete'
         WHEN {_size_mismatch_sql("shp")} OR {_size_mismatch_sql("shx")} OR dbf_size < {DBF_BLOCK_BYTES}
           OR dbf_size < {_header_uint_sql("dbf", 8, 2)} + {_RECORD_COUNT_SQL} * {_header_uint_sql("dbf", 10, 2)}
           OR shx_size != {HEADER_BYTES} + {_RECORD_COUNT_SQL} * {INDEX_ENTRY_BYTES}
         THEN 'damaged'
         WHEN {_header_uint_sql("shp", 32, 4)} != {POLYGON_TYPE} THEN 'not_polygons' END"""
_STATUS_SQL = """
    CASE WHEN fault = 'incomplete' THEN fault
         WHEN NOT (startswith(prj, 'GEOGCS') AND contains(prj, 'WGS_1984')) THEN 'wrong_crs'
         ELSE coalesce(fault, 'sound') END"""


def with_status(headers: DataFrame) -> DataFrame:
    """Add ``status`` and ``records`` to rows with ``prj`` and each binary file's header and size.

    The status is the first that applies of 'incomplete', 'wrong_crs', 'damaged', 'not_polygons' and
    'sound'. ``records`` is set for every readable file, regardless of its coordinate system.
    """
    return with_column_no_pushdown(headers, "fault", expr(_FILE_ERROR_SQL)).selectExpr(
        *(name for name in headers.columns if not name.endswith("_head")),
        f"{_STATUS_SQL} AS status",
        f"if(fault IS NULL, {_RECORD_COUNT_SQL}, NULL) AS records",
    )
