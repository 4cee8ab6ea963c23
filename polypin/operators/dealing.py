"""Partition a layer by shape so that its edges can be grouped without a shuffle.

Exploding a shape into one row per edge and tile multiplies its size several times. If the layer is
already partitioned by its attributes, any grouping within a shape runs in the task that produced
those rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col

from polypin import settings
from polypin.functions import shapes
from polypin.operators.joins import lookup_join
from polypin.operators.sizing import checkpoint_with_stats
from polypin.operators.tiles import attribute_columns

# Each vertex expands into a few rows, which a task buffers in several sorts at once.
_ROWS_PER_VERTEX = 20

# Shapes are hash partitioned, so partitions are balanced only if each contains many shapes.
_MIN_SHAPES_PER_TASK = 10


def split_by_complexity(layer: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a layer into simple and complex shapes by vertex count.

    Simple shapes fit in one task and are partitioned by their attributes. A larger layer gets more
    partitions rather than larger ones. The edges of complex shapes are left to be shuffled, which
    distributes each shape across many tasks. Rows with the same attributes are parts of one shape
    and always go to the same output.
    """
    keys = attribute_columns(layer)
    vertices_per_task = max(
        settings.task_rows(layer.sparkSession) // _ROWS_PER_VERTEX, 1
    )
    vertex_count = F.sum(array_size(shapes.positions()))
    checkpointed = checkpoint_with_stats(layer, positions=vertex_count)
    shape_sizes = checkpointed.frame.groupBy(*keys).agg(
        vertex_count.alias("_positions")
    )
    complex_shapes = checkpoint_with_stats(
        shape_sizes.where(col("_positions") > vertices_per_task // _MIN_SHAPES_PER_TASK)
    )
    num_partitions = (checkpointed.figures["positions"] or 0) // vertices_per_task + 1
    return (
        lookup_join(checkpointed.frame, complex_shapes, keys, "left_anti").repartition(
            num_partitions, *keys
        ),
        lookup_join(checkpointed.frame, complex_shapes, keys, "left_semi"),
    )
