"""Convert shapes between Arrow and numpy: a ring is an (n, 2) array, a polygon a list of rings."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

Shape = list[list[np.ndarray]]


def unnest(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list array into its items and list offsets, including the final end offset."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten(), np.concatenate([[0], np.cumsum(lengths)])


def nest(
    items: pa.Array, offsets: np.ndarray, is_null: Sequence[bool] | None = None
) -> pa.Array:
    """Build a list array (the inverse of ``unnest``); ``is_null`` marks null lists."""
    mask = None if is_null is None else pa.array(is_null, pa.bool_())
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items, mask=mask)


def to_matrix(positions: pa.StructArray) -> np.ndarray:
    """Convert a struct array of positions to an (n, 2) numpy array."""
    return np.column_stack(
        [axis.to_numpy(zero_copy_only=False) for axis in positions.flatten()]
    )


def to_positions(x: np.ndarray, y: np.ndarray) -> pa.StructArray:
    """Combine two coordinate arrays into a struct array of positions."""
    return pa.StructArray.from_arrays([pa.array(x), pa.array(y)], ["x", "y"])


def read_shapes(column: pa.Array) -> list[Shape]:
    """Convert an Arrow column to a list of shapes."""
    polygons, shape_offsets = unnest(column)
    rings, polygon_offsets = unnest(polygons)
    positions, ring_offsets = unnest(rings)
    items = to_matrix(positions)
    for offsets in (ring_offsets, polygon_offsets, shape_offsets):
        items = [items[start:stop] for start, stop in pairwise(offsets)]
    return items


def write_shapes(shapes: Sequence[Shape]) -> pa.Array:
    """Convert shapes to an Arrow column; shapes with no polygons become null."""
    polygons = [polygon for shape in shapes for polygon in shape]
    rings = [ring for polygon in polygons for ring in polygon]
    column = to_positions(*np.concatenate([np.empty((0, 2)), *rings]).T)
    for lists in (rings, polygons):
        column = nest(column, np.cumsum([0, *map(len, lists)]))
    return nest(
        column, np.cumsum([0, *map(len, shapes)]), [not shape for shape in shapes]
    )
