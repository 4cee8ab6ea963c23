"""Assertion helpers for repaired and simplified geometries."""

from itertools import pairwise

import numpy as np
import pytest

from tests.support import geometry


def assert_repaired(repaired, original):
    """Assert that the repaired shape is valid and covers the same region as the original.

    Rings must be closed, simple and non-crossing, and each hole must lie within its outer ring.
    """
    for ring in geometry.rings(repaired):
        assert ring[0] == ring[-1] and len(set(ring)) == len(ring) - 1 >= 3
    assert not geometry.self_intersects(repaired)
    area = geometry.measure([geometry.edges(original)])[0]
    symmetric_difference_area = geometry.measure([geometry.edges(original + repaired)])[
        0
    ]
    assert symmetric_difference_area <= 1e-8 * area
    assert sum(map(geometry.shoelace, geometry.rings(repaired))) == pytest.approx(area)
    for outer, *holes in repaired:
        assert geometry.shoelace(outer) > 0
        assert all(geometry.covers([[outer]], *zip(*hole)).all() for hole in holes)


def assert_simplified(simplified, original, tolerance):
    """Assert that all rings remain and each dropped vertex is within tolerance of its new edge."""
    assert list(map(len, simplified)) == list(map(len, original))
    for new_ring, ring in zip(geometry.rings(simplified), geometry.rings(original)):
        assert len(new_ring) >= 4 and (new_ring[0], new_ring[-1]) == (ring[0], ring[-1])
        retained_indices = [0]
        for vertex in new_ring[1:-1]:
            retained_indices.append(ring.index(vertex, retained_indices[-1] + 1, -1))
        for start, stop in pairwise([*retained_indices, len(ring) - 1]):
            edge = np.array([[*ring[start], *ring[stop]]])
            assert all(
                geometry.distance_to_edges(edge, *p) <= tolerance
                for p in ring[start:stop]
            )


def douglas_peucker_count(line, tolerance):
    """Return the number of vertices retained by standard Douglas-Peucker simplification."""
    edge = np.array([[*line[0], *line[-1]]])
    distances = [geometry.distance_to_edges(edge, *vertex) for vertex in line]
    if max(distances) <= tolerance:
        return 2
    split = distances.index(max(distances))
    return (
        sum(
            douglas_peucker_count(part, tolerance)
            for part in (line[: split + 1], line[split:])
        )
        - 1
    )
