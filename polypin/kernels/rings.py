"""Group a shape's rings into polygons, and trace simple rings from noded line segments."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from polypin.kernels.arrays import Shape

Point = tuple[float, float]
Segment = tuple[Point, Point]


def signed_area(ring: np.ndarray) -> float:
    """Compute the area of a closed ring, positive if anticlockwise."""
    x, y = (ring - ring[0]).T
    return float(x[:-1] @ y[1:] - x[1:] @ y[:-1]) / 2


def orient_polygon(
    polygon: list[np.ndarray], *, outer_anticlockwise: bool
) -> list[np.ndarray]:
    """Orient the outer ring in the requested winding order and the holes in the opposite order."""
    orientations = [
        outer_anticlockwise,
        *[not outer_anticlockwise] * (len(polygon) - 1),
    ]
    return [
        ring if (signed_area(ring) > 0) == anticlockwise else ring[::-1]
        for ring, anticlockwise in zip(polygon, orientations)
    ]


def _ray_cast(
    point: np.ndarray, tails: np.ndarray, heads: np.ndarray
) -> tuple[bool, bool]:
    """Return whether the point is on an edge, and whether its eastward crossing count is odd."""
    (x1, y1), (x2, y2) = (tails - point).T, (heads - point).T
    cross = x1 * y2 - x2 * y1
    crossings = ((y1 <= 0) & (y2 > 0) & (cross > 0)) | (
        (y2 <= 0) & (y1 > 0) & (cross < 0)
    )
    return bool(((cross == 0) & (x1 * x2 + y1 * y2 <= 0)).any()), bool(
        crossings.sum() % 2
    )


def _contains_ring(outer: np.ndarray, inner: np.ndarray) -> bool:
    for midpoint in (inner[:-1] + inner[1:]) / 2:
        on_boundary, inside = _ray_cast(midpoint, outer[:-1], outer[1:])
        if not on_boundary:
            return inside
    return True


def group_rings(
    rings: Sequence[np.ndarray], is_hole: Sequence[bool] | None = None
) -> Shape:
    """Group non-crossing rings into polygons.

    Each hole is assigned to the smallest outer ring that contains it, or becomes its own polygon if
    there is none. If ``is_hole`` is omitted, a ring inside an odd number of other rings is a hole.
    """
    if len(rings) < 2:
        return [[ring] for ring in rings]
    mins = np.array([r.min(axis=0) for r in rings])
    maxs = np.array([r.max(axis=0) for r in rings])

    def find_enclosing_rings(inner: int) -> list[int]:
        candidates = np.flatnonzero(
            ((mins <= mins[inner]) & (maxs >= maxs[inner])).all(axis=1)
        )
        return [
            outer
            for outer in candidates
            if outer != inner and _contains_ring(rings[outer], rings[inner])
        ]

    if is_hole is None:
        is_hole = [
            len(find_enclosing_rings(index)) % 2 == 1 for index in range(len(rings))
        ]
    polygons = {index: [ring] for index, ring in enumerate(rings) if not is_hole[index]}
    for hole in np.flatnonzero(is_hole):
        outers = [outer for outer in find_enclosing_rings(hole) if not is_hole[outer]]
        parent = min(
            outers, key=lambda outer: abs(signed_area(rings[outer])), default=hole
        )
        polygons.setdefault(parent, []).append(rings[hole])
    return list(polygons.values())


def trace_rings(segments: Iterable[Segment]) -> list[np.ndarray]:
    """Trace simple boundary rings using the even-odd rule. Segments must meet only at endpoints."""
    counts = Counter(
        tuple(sorted(segment)) for segment in segments if segment[0] != segment[1]
    )
    boundary = [segment for segment, count in counts.items() if count % 2]
    successors = _build_successor_map(boundary)
    rings = []
    while successors:
        edge = next(iter(successors))
        walk = [edge[0]]
        while edge in successors:
            next_vertex = successors.pop(edge)
            del successors[next_vertex, edge[1]]
            walk.append(edge[1])
            edge = edge[1], next_vertex
        rings.extend(np.array(loop) for loop in _split_into_loops(walk))
    return rings


def _build_successor_map(boundary: list[Segment]) -> dict[Segment, Point]:
    """Map each directed edge to the next vertex on the boundary.

    At a junction, the two edges that bound the same interior sector are paired.
    """
    adjacency = defaultdict(list)
    for start, end in boundary:
        adjacency[start].append(end)
        adjacency[end].append(start)
    endpoints = np.array(boundary)
    successors = {}
    for (x, y), neighbours in adjacency.items():
        if len(neighbours) > 2:
            neighbours.sort(
                key=lambda v: math.atan2(v[1] - y, v[0] - x) % math.tau or math.tau
            )
            _, east_is_interior = _ray_cast(
                np.array([x, y]), endpoints[:, 0], endpoints[:, 1]
            )
            if east_is_interior:
                neighbours.append(neighbours.pop(0))
        for start, end in zip(neighbours[::2], neighbours[1::2]):
            successors[start, (x, y)], successors[end, (x, y)] = end, start
    return successors


def _split_into_loops(walk: list[Point]) -> Iterator[list[Point]]:
    """Split a closed walk into simple loops at each repeated vertex."""
    path: dict[Point, None] = {}
    for point in walk:
        if point in path:
            loop = [point]
            while len(loop) == 1 or loop[-1] != point:
                loop.append(path.popitem()[0])
            yield loop
        path[point] = None
