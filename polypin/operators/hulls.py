"""Convex hulls of arbitrarily large groups of points."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    collect_list,
    count,
    flatten,
    pmod,
    struct,
    xxhash64,
)

from polypin import settings
from polypin.functions.shapes import RING_TYPE
from polypin.kernels.arrays import nest, to_matrix, unnest
from polypin.kernels.hulls import convex_hull_indices
from polypin.operators.joins import lookup_join

# Approximate cost of one input point, in narrow rows of a task's row budget.
_TASK_ROWS_PER_POINT = 10


def convex_hulls(points: DataFrame, key: str) -> DataFrame:
    """Compute the convex hull of the distinct points ``x, y`` for each ``key``.

    Each hull is a closed, anticlockwise ``ring``. Large groups are hashed into shards, and only the
    vertices of each shard's hull are collected for the final aggregation.
    """

    @arrow_udf(RING_TYPE)
    def compute_hull_vertices(groups: pa.Array) -> pa.Array:
        positions, offsets = unnest(groups)
        x, y = to_matrix(positions).T
        hull_indices = [
            start + np.array(convex_hull_indices(x[start:stop], y[start:stop]))
            for start, stop in pairwise(offsets)
        ]
        return nest(
            positions.take(np.concatenate(hull_indices)),
            np.cumsum([0, *map(len, hull_indices)]),
        )

    points_per_shard = max(
        settings.task_rows(points.sparkSession) // _TASK_ROWS_PER_POINT, 1
    )
    shard_counts = points.groupBy(key).agg(
        ceil(count("*") / points_per_shard).alias("_shards")
    )
    return (
        lookup_join(points, shard_counts, [key])
        .groupBy(key, pmod(xxhash64("x", "y"), "_shards"))
        .agg(compute_hull_vertices(collect_list(struct("x", "y"))).alias("ring"))
        .groupBy(key)
        .agg(compute_hull_vertices(flatten(collect_list("ring"))).alias("ring"))
        .selectExpr(key, "concat(ring, slice(ring, 1, 1)) AS ring")
    )
