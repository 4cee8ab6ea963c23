"""Nearest-neighbour distances between points of the same group, within one block of points.

The search radius grows iteratively. Unresolved points are at least the previous radius apart, so
only a bounded number can be near any one point, which avoids all-pairs comparisons in dense areas.

Points are rows of (group id, latitude, longitude).
"""

import math

import numpy as np

_CELL_GROWTH_FACTOR = 3
_MAX_DISTANCE_DEGREES = math.hypot(360, 180)
_PAIR_BATCH_SIZE = 1 << 18


def nearest_neighbour_distances(points: np.ndarray, min_distance: float) -> np.ndarray:
    """Return the distance from each distinct point to its nearest neighbour.

    The result is infinite for a point with no neighbour, and may be 0 if below ``min_distance``.
    """
    # Any two points in a cell of this size are closer than min_distance.
    cells, _ = _cells(points, min_distance / 1.5)
    _, cell_idx, counts = np.unique(cells, return_inverse=True, return_counts=True)
    return update_nearest_distances(
        points, np.where(counts[cell_idx] > 1, 0, np.inf), points, min_distance
    )


def update_nearest_distances(
    points: np.ndarray, distances: np.ndarray, candidates: np.ndarray, radius: float
) -> np.ndarray:
    """Return a copy of ``distances``, lowered wherever one of the ``candidates`` is closer."""
    distances, unresolved = distances.copy(), np.flatnonzero(distances > 0)
    while len(unresolved) and radius < _MAX_DISTANCE_DEGREES:
        radius *= _CELL_GROWTH_FACTOR
        nearest = _nearest_in_adjacent_cells(points[unresolved], candidates, radius)
        distances[unresolved] = np.minimum(distances[unresolved], nearest)
        unresolved = unresolved[distances[unresolved] > radius]
    return distances


def _cells(points: np.ndarray, cell_size: float) -> tuple[np.ndarray, int]:
    """Return each point's cell id and the grid width in cells. Each group's grid is padded."""
    group, lat, lon = points.T
    grid_idx = np.array(
        [group, (lat + 90) / cell_size + 1, (lon + 180) / cell_size + 1]
    ).astype(np.int64)
    dims = (
        int(group.max(initial=0)) + 1,
        int(180 / cell_size) + 4,
        int(360 / cell_size) + 4,
    )
    return np.ravel_multi_index(grid_idx, dims), dims[2]


def _nearest_in_adjacent_cells(
    points: np.ndarray, candidates: np.ndarray, cell_size: float
) -> np.ndarray:
    """Return each point's nearest-neighbour distance in its 3x3 cell window; infinite if none."""
    (point_cells, width), (candidate_cells, _) = _cells(points, cell_size), _cells(
        candidates, cell_size
    )
    point_order = np.argsort(point_cells)
    candidate_order = np.argsort(candidate_cells)
    point_cells = point_cells[point_order]
    candidate_cells = candidate_cells[candidate_order]
    (_, lat, lon), (_, candidate_lat, candidate_lon) = (
        points[point_order].T,
        candidates[candidate_order].T,
    )
    nearest = np.full(len(points), np.inf)
    for row in (point_cells - width, point_cells, point_cells + width):
        first = np.searchsorted(candidate_cells, row - 1)
        counts = np.searchsorted(candidate_cells, row + 1, "right") - first
        matched = np.flatnonzero(counts)
        batch_ids = np.cumsum(counts[matched]) // _PAIR_BATCH_SIZE
        for batch in np.split(matched, np.flatnonzero(np.diff(batch_ids)) + 1):
            offsets = np.cumsum(counts[batch]) - counts[batch]
            point_idx = np.repeat(batch, counts[batch])
            candidate_idx = np.arange(len(point_idx)) + np.repeat(
                first[batch] - offsets, counts[batch]
            )
            distance = np.hypot(
                lat[point_idx] - candidate_lat[candidate_idx],
                lon[point_idx] - candidate_lon[candidate_idx],
            )
            distance[distance == 0] = np.inf
            np.minimum.at(
                nearest, point_order[batch], np.minimum.reduceat(distance, offsets)
            )
    return nearest
