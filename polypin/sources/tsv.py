r"""Read and write headerless TSV in two dialects.

Both dialects write exactly one line per row, so files are splittable. Doubles round-trip exactly,
and nested values are serialised as JSON.

``ESCAPED`` is lossless and can be split on tabs by any tool. Backslashes, tabs, line breaks and
quotes in strings are escaped as ``\\``, ``\t``, ``\n``, ``\r`` and ``\"``, and null is ``\N``.

``QUOTED`` matches Spark's CSV reader and writer with only the separator set. Null is an empty cell.
Cells containing a tab or quote are quoted, with inner quotes and backslashes escaped by a
backslash. It is lossy: line breaks become spaces, strings are trimmed, and empty ones become null.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    substring_index,
    to_json,
    translate,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from polypin.workspace import replacing

NULL = r"\N"
ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r", '"': r"\""}

# Replaces escaped backslashes while the other sequences are unescaped; never occurs in a file.
_BACKSLASH_PLACEHOLDER = r"\/"

_QUOTED_OR_PLAIN_CELL = r'(?s)("(?:[^"\\]++|\\.)*+"|[^\t]*+)\t'
_NESTED_TYPES = ArrayType | MapType | StructType


@dataclass(frozen=True)
class Dialect:
    """Rules for encoding and decoding TSV cells.

    ``cut`` takes a line and its cell count, and returns the first cell and an array of the rest.
    ``csv_options`` are passed to Spark's CSV reader for schema inference.
    """

    to_cell: Callable[[Column], Column]
    from_cell: Callable[[Column], Column]
    null: str
    cut: Callable[[Column, int], tuple[Column, Column]]
    csv_options: dict[str, str]


def _replace_each(text: Column, replacements: list[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text


def _escape(text: Column) -> Column:
    return _replace_each(text, [("\\", r"\\"), *ESCAPES.items()])


def _unescape(cell: Column) -> Column:
    reverse_escapes = [(escaped, char) for char, escaped in ESCAPES.items()]
    return _replace_each(
        cell,
        [
            (r"\\", _BACKSLASH_PLACEHOLDER),
            *reverse_escapes,
            (_BACKSLASH_PLACEHOLDER, "\\"),
        ],
    )


def _split_on_tabs(line: Column, cells: int) -> tuple[Column, Column]:
    return substring_index(line, "\t", 1), split(
        substring_index(line, "\t", 1 - cells), "\t"
    )


def _quote(text: Column) -> Column:
    cleaned = btrim(translate(text, "\r\n", "  "), lit(" \t"))
    quoted = concat(lit('"'), regexp_replace(cleaned, r'["\\]', r"\\$0"), lit('"'))
    return when(cleaned.rlike(r'["\t]'), quoted).otherwise(cleaned)


def _unquote(cell: Column) -> Column:
    unquoted = regexp_replace(substring(cell, 2, length(cell) - 2), r'\\(["\\])', "$1")
    return when(cell.rlike(r'(?s)\A".*"\z'), nullif(unquoted, lit(""))).otherwise(cell)


def _split_outside_quotes(line: Column, cells: int) -> tuple[Column, Column]:
    matches = regexp_extract_all(concat(line, lit("\t")), lit(_QUOTED_OR_PLAIN_CELL))
    return matches[0], F.slice(matches, 2, cells)


ESCAPED = Dialect(
    _escape, _unescape, NULL, _split_on_tabs, {"quote": "", "nullValue": NULL}
)
QUOTED = Dialect(_quote, _unquote, "", _split_outside_quotes, {})
DIALECTS = {"escaped": ESCAPED, "quoted": QUOTED}


def _encode(field: StructField, dialect: Dialect) -> Column:
    value = col(f"`{field.name}`")
    text = (
        to_json(value)
        if isinstance(field.dataType, _NESTED_TYPES)
        else value.cast("string")
    )
    if isinstance(field.dataType, StringType | _NESTED_TYPES):
        text = dialect.to_cell(text)
    return coalesce(text, lit(dialect.null))


def _decode(cell: Column, field: StructField, dialect: Dialect) -> Column:
    text = when(cell != dialect.null, cell)
    if isinstance(field.dataType, StringType | _NESTED_TYPES):
        text = dialect.from_cell(text)
    if isinstance(field.dataType, _NESTED_TYPES):
        return from_json(text, field.dataType).alias(field.name)
    return text.cast(field.dataType).alias(field.name)


def write_tsv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    verbatim_columns: Sequence[str] = (),
    dialect: Dialect = ESCAPED,
) -> None:
    """Write ``df`` as TSV in column order, overwriting any previous output at ``path``.

    ``partition_by`` columns become partition folders such as ``res=5`` and are omitted from the
    files. ``verbatim_columns`` are written as is; use them for long strings that are never null
    and need no escaping, such as WKT.
    """
    cells = [
        col(field.name) if field.name in verbatim_columns else _encode(field, dialect)
        for field in df.schema
        if field.name not in partition_by
    ]
    lines_df = df.select(concat_ws("\t", *cells).alias("value"), *partition_by)
    with replacing(lines_df, path, partition_by) as writer:
        writer.text(path)


def read_tsv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    dialect: Dialect = ESCAPED,
) -> DataFrame:
    """Read a TSV folder, applying ``schema`` to all its columns by position.

    Without a schema, the columns are named ``_c0``, ``_c1`` and so on, and their types are inferred
    in an extra pass over the files.
    """
    if schema is None:
        schema = spark.read.csv(
            path, sep="\t", inferSchema=True, **dialect.csv_options
        ).schema
    return parse_lines(spark.read.text(path), schema, dialect)


def save_tsv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    verbatim_columns: Sequence[str] = (),
    dialect: Dialect = ESCAPED,
) -> DataFrame:
    """Write ``df`` as TSV and return a DataFrame that reads the written files."""
    write_tsv(df, path, partition_by, verbatim_columns, dialect)
    lines_df = df.sparkSession.read.text(path)
    return parse_lines(lines_df, df.drop(*partition_by).schema, dialect).to(
        df.schema.toNullable()
    )


def parse_lines(
    lines_df: DataFrame, schema: StructType | str, dialect: Dialect
) -> DataFrame:
    """Replace the ``value`` column with typed columns parsed according to ``schema``.

    The first cell is often a very large polygon, so it is extracted only if the query uses it.
    """
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    passthrough_columns = [name for name in lines_df.columns if name != "value"]
    first_cell, remaining_cells = dialect.cut(col("value"), len(fields))
    split_df = lines_df.select(
        *passthrough_columns, first_cell.alias("_first"), remaining_cells.alias("_rest")
    )
    cells = [col("_first"), *(col("_rest")[i] for i in range(len(fields) - 1))]
    return split_df.select(
        *passthrough_columns, *(_decode(*pair, dialect) for pair in zip(cells, fields))
    )
