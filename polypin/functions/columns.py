"""General helpers for building column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def cast_columns_or_null(df: DataFrame, schema_ddl: str) -> list[Column]:
    """Cast columns to a schema like ``"id bigint, name string"``; null if missing or uncastable."""
    return [
        (col(name) if name in df.columns else lit(None)).try_cast(data_type).alias(name)
        for name, data_type in map(str.split, schema_ddl.split(","))
    ]


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add ``value`` as a column, blocking predicate pushdown so that filters don't recompute it.

    Spark pushes a filter below a projection by inlining the projected expression, which repeats
    expensive work. A filter on a generator's output can't be pushed below the generator.
    """
    computed = df.select("*", value.alias("_computed"))
    return computed.selectExpr(
        "* EXCEPT (_computed)", f"explode_outer(array(_computed)) AS {name}"
    )
