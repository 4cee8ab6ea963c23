"""Douglas-Peucker line simplification, vectorized across all rings in a batch."""

import numpy as np

MIN_RING_VERTICES = 4


def douglas_peucker_mask(
    points: np.ndarray, offsets: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the vertices to keep. Ring i is ``points[offsets[i]:offsets[i + 1]]``.

    Each pass splits every segment that exceeds the tolerance at its farthest vertex. If a ring
    would end up with fewer than four vertices, its highest-deviation segment is split regardless.
    """
    keep = np.zeros(len(points), dtype=bool)
    ring_ids = np.arange(len(offsets) - 1)
    first = offsets[:-1]
    last = offsets[1:] - 1
    vertex_counts = np.full(len(ring_ids), 2)
    keep[first] = keep[last] = True
    while (has_interior := last - first > 1).any():
        ring_ids = ring_ids[has_interior]
        first = first[has_interior]
        last = last[has_interior]
        farthest, deviation = _find_farthest_vertices(points, first, last)
        split = deviation > tolerance
        order = np.argsort(-deviation, kind="stable")
        worst_segments = order[np.unique(ring_ids[order], return_index=True)[1]]
        split[
            worst_segments[vertex_counts[ring_ids[worst_segments]] < MIN_RING_VERTICES]
        ] = True
        keep[farthest[split]] = True
        np.add.at(vertex_counts, ring_ids[split], 1)
        pending = ~split & (vertex_counts[ring_ids] < MIN_RING_VERTICES)
        ring_ids = np.concatenate([ring_ids[split], ring_ids[split], ring_ids[pending]])
        first = np.concatenate([first[split], farthest[split], first[pending]])
        last = np.concatenate([farthest[split], last[split], last[pending]])
    return keep


def _find_farthest_vertices(
    points: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the index and distance of the interior vertex farthest from each segment's chord."""
    counts = last - first - 1
    starts = np.cumsum(counts) - counts
    segment_ids = np.repeat(np.arange(len(counts)), counts)
    interior = np.arange(counts.sum()) + (first + 1 - starts)[segment_ids]
    chord = (points[last] - points[first])[segment_ids]
    offset = points[interior] - points[first][segment_ids]
    length_sq = np.maximum((chord * chord).sum(axis=1), np.finfo(float).tiny)
    projection = np.clip((offset * chord).sum(axis=1) / length_sq, 0, 1)
    distance = np.hypot(*(offset - projection[:, None] * chord).T)
    max_distance = np.maximum.reduceat(distance, starts)
    candidates = np.where(distance == max_distance[segment_ids], interior, len(points))
    return np.minimum.reduceat(candidates, starts), max_distance
