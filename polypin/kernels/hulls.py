"""The convex hull of a bounded set of points in the plane."""

import numpy as np


def convex_hull_indices(x: np.ndarray, y: np.ndarray) -> list[int]:
    """Return the hull vertex indices, anticlockwise from the leftmost point, using quickhull.

    Collinear points yield the two endpoints, and identical points yield a single index.
    """
    first, last = np.lexsort((y, x))[[0, -1]].tolist()
    if (x[first], y[first]) == (x[last], y[last]):
        return [first]
    all_indices = np.arange(len(x))
    hull = []
    stack = [(last, first, all_indices), (first, last, all_indices)]
    while stack:
        tail, head, candidates = stack.pop()
        dx = x[candidates] - x[tail]
        dy = y[candidates] - y[tail]
        cross = dx * (y[head] - y[tail]) - dy * (x[head] - x[tail])
        if cross.max() > 0:
            farthest = candidates[cross.argmax()]
            outside = candidates[cross > 0]
            stack += [(farthest, head, outside), (tail, farthest, outside)]
        else:
            hull.append(tail)
    return hull
