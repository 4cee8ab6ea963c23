"""Repair self-intersecting shapes by rebuilding them from simple rings."""

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from polypin.functions.shapes import SHAPE_TYPE
from polypin.kernels.arrays import Shape, read_shapes, write_shapes
from polypin.kernels.rings import (
    Segment,
    group_rings,
    orient_polygon,
    signed_area,
    trace_rings,
)
from polypin.operators.contacts import find_self_intersections
from polypin.operators.tiles import attribute_columns


def repair_shapes(layer: DataFrame) -> DataFrame:
    """Replace each closed ``shape`` with one that covers the same region using simple rings.

    Outer rings are oriented anticlockwise and holes clockwise; zero-area shapes become null.
    Self-intersections are found with the tile join. Tracing rings between them is sequential, so
    each shape is rebuilt within a single task.
    """
    keys = attribute_columns(layer)
    intersections_df = (
        find_self_intersections(layer)
        .groupBy(*keys)
        .agg(expr("collect_set(array(x1, y1, x2, y2, x, y))"))
    )

    @arrow_udf(SHAPE_TYPE)
    def rebuild_shapes(shapes: pa.Array, intersections: pa.Array) -> pa.Array:
        pairs = zip(read_shapes(shapes), intersections.to_pylist())
        return write_shapes(
            [
                _rebuild_shape(shape, shape_intersections or [])
                for shape, shape_intersections in pairs
            ]
        )

    joined_df = layer.join(intersections_df.toDF(*keys, "_cuts"), keys, "left")
    return joined_df.select(*keys, rebuild_shapes("shape", "_cuts").alias("shape"))


def _rebuild_shape(shape: Shape, intersections: list[list[float]]) -> Shape:
    rings = [
        ring
        for ring in trace_rings(_split_edges(shape, intersections))
        if signed_area(ring) != 0
    ]
    return [
        orient_polygon(polygon, outer_anticlockwise=True)
        for polygon in group_rings(rings)
    ]


def _split_edges(shape: Shape, intersections: list[list[float]]) -> Iterator[Segment]:
    """Yield the shape's edges, split at their intersection points."""
    points_by_edge = defaultdict(list)
    for x1, y1, x2, y2, x, y in intersections:
        points_by_edge[(x1, y1), (x2, y2)].append((x, y))
        points_by_edge[(x2, y2), (x1, y1)].append((x, y))
    for ring in (ring for polygon in shape for ring in polygon):
        for start, end in pairwise(map(tuple, ring.tolist())):
            split_points = sorted(
                points_by_edge.get((start, end), ()),
                key=lambda point: math.dist(start, point),
            )
            yield from pairwise([start, *split_points, end])
