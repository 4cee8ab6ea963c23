"""Douglas-Peucker simplification of shapes within a given tolerance."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from polypin.functions.columns import ColumnOrName
from polypin.functions.shapes import SHAPE_TYPE
from polypin.kernels.arrays import nest, to_matrix, unnest
from polypin.kernels.thinning import douglas_peucker_mask


def simplify_shape(shape: ColumnOrName, tolerance: float) -> Column:
    """Simplify a well-formed shape, preserving every ring and at least four vertices per ring.

    Every removed vertex lies within ``tolerance`` degrees of the edge that replaces it.
    """

    @arrow_udf(SHAPE_TYPE)
    def simplify_batch(batch: pa.Array) -> pa.Array:
        polygons, shape_offsets = unnest(batch)
        rings, polygon_offsets = unnest(polygons)
        vertices, ring_offsets = unnest(rings)
        keep_mask = douglas_peucker_mask(to_matrix(vertices), ring_offsets, tolerance)
        prefix_counts = np.concatenate([[0], np.cumsum(keep_mask)])
        simplified_rings = nest(vertices.filter(keep_mask), prefix_counts[ring_offsets])
        return nest(nest(simplified_rings, polygon_offsets), shape_offsets)

    return simplify_batch(shape)
