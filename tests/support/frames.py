"""Helpers for building small test DataFrames and inspecting query plans."""

import contextlib
import io
import re

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from polypin.functions.shapes import SHAPE_TYPE


def frame(spark, schema_ddl, rows):
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_layer_df(spark, shapes):
    """Create a layer DataFrame with each shape's list index as its ``id``."""
    return frame(spark, f"id bigint, shape {SHAPE_TYPE}", enumerate(shapes))


def make_points_df(spark, points):
    """Create a DataFrame from (lat, lon) pairs."""
    return frame(spark, "lat double, lon double", points)


def shape_to_tuples(shape):
    """Convert the vertices of a collected shape to (x, y) tuples."""
    return [
        [[(vertex["x"], vertex["y"]) for vertex in ring] for ring in polygon]
        for polygon in shape
    ]


def get_physical_plan(result):
    """Return the formatted physical plan."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        result.explain("formatted")
    return stdout.getvalue()


def shuffled_columns(result):
    """Return a mapping of column name to type for each shuffle in the physical plan."""

    def iter_shuffle_schemas(node):
        if node.nodeName() == "Exchange":
            yield {
                field.name(): field.dataType().typeName()
                for field in node.schema().fields()
            }
        for index in range(node.children().size()):
            yield from iter_shuffle_schemas(node.children().apply(index))

    return list(
        iter_shuffle_schemas(result._jdf.queryExecution().executedPlan().initialPlan())
    )


def shuffled_rows(result):
    """Return the total number of rows shuffled by an already executed DataFrame."""
    counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", get_physical_plan(result)
    )
    return sum(map(float, counts))


def fail_first_attempt(df):
    """Return the same rows, failing each task's first attempt after it yields all its batches."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    return df.mapInArrow(yield_then_fail_once, df.schema)
