"""Helpers for adding result columns to documents with arbitrary columns, duplicates or nulls."""

import string
from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    coalesce,
    col,
    lit,
    split,
    translate,
    xxhash64,
)

from polypin.llm.kernels.texts import CHUNK_BYTES, chunks
from polypin.operators.joins import sparse_join

_WHITE_SPACE = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return array_remove(split(coalesce(text, lit("")), _WHITE_SPACE), "")


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key() -> dict[str, Column]:
    """Return the non-null key columns ``doc`` and ``version``, derived from a row's id and text."""
    version = xxhash64("text", col("doc_id").isNull())
    return {"doc": coalesce(col("doc_id").cast("bigint"), version), "version": version}


def select_with_document_key(documents: DataFrame, **columns: Column) -> DataFrame:
    """Select the document key and the given columns."""
    projection = {**document_key(), **columns}
    return documents.select(
        *(column.alias(name) for name, column in projection.items())
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with one or more underscores to avoid colliding with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while (name := f"_{name}").lower() in existing_names:
        pass
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, overwriting any with the same names."""
    temp_col = unique_column_name(df, "result")
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def with_lookup(
    df: DataFrame,
    join_keys: Mapping[str, Column],
    lookup_df: DataFrame,
    build_fields: Callable[[Column], Column] = lambda match: match,
) -> DataFrame:
    """Left join ``lookup_df`` and expand the struct ``build_fields(match)`` into columns.

    ``match`` is a struct of the matching lookup row's non-key columns, or null if there is no
    match. ``lookup_df`` must be unique on ``join_keys``.
    """
    key_aliases = {key: unique_column_name(df, key) for key in join_keys}
    match_col = unique_column_name(df, "found")
    values = F.struct(
        *(column for column in lookup_df.columns if column not in join_keys)
    )
    joined_df = sparse_join(
        df.withColumns({key_aliases[key]: column for key, column in join_keys.items()}),
        lookup_df.select(
            *(col(key).alias(key_aliases[key]) for key in join_keys),
            values.alias(match_col),
        ),
        list(key_aliases.values()),
        "left",
    )
    return with_struct_fields(joined_df, build_fields(col(match_col))).drop(
        match_col, *key_aliases.values()
    )


def make_text_udf(
    func: Callable[..., Mapping[str, object]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that maps text and any extra arguments to a struct with ``schema``.

    ``func`` receives Arrow arrays with about ``chunk_bytes`` of text and returns one array per
    field. Columns not passed to the UDF stay in the JVM.
    """

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        parts = [
            func(*(column[rows] for column in columns))
            for rows in chunks(columns[0], chunk_bytes)
        ]
        return pa.concat_arrays(
            [pa.record_batch(part).to_struct_array() for part in parts]
        )

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for a filter on its result.
    return arrow_udf(apply_in_chunks, f"struct<{schema}>").asNondeterministic()
