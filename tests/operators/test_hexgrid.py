"""Tests that the hex grid tessellates the sphere with equal-area cells."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from polypin.operators import hexgrid
from tests.support.compare import grouped, rows


def unit_vector(lon, lat):
    lon, lat = math.radians(lon), math.radians(lat)
    return np.array(
        [math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)]
    )


def spherical_area(centre, ring):
    """Return the ring's signed spherical area, using a triangle fan around the centre."""
    a = unit_vector(*centre)
    return sum(
        2 * math.atan2(a @ np.cross(b, c), 1 + a @ b + b @ c + c @ a)
        for b, c in pairwise(unit_vector(*vertex) for vertex in ring)
    )


@pytest.mark.parametrize("resolution", [3, 4])
def test_cells_tessellate_sphere_with_equal_areas(spark, resolution):
    vertices = sorted(rows(hexgrid.hex_grid(spark, resolution)))
    cells = [
        [row[3:5] for row in cell]
        for cell in grouped(vertices, lambda row: row[0]).values()
    ]
    assert Counter(len(cell) - 2 for cell in cells) == {
        5: 12,
        6: 10 * 3**resolution - 10,
    }

    edges = [edge for _, *ring in cells for edge in pairwise(ring)]
    assert len(set(edges)) == len(edges)
    assert set(edges) == {(end, start) for start, end in edges}

    areas = [spherical_area(centre, ring) for centre, *ring in cells]
    assert sum(areas) == pytest.approx(4 * math.pi)
    # The true edges are curved, so vertex-based areas are approximate, especially for pentagons.
    for area, cell in zip(areas, cells):
        num_sides = len(cell) - 2
        tolerance = 0.1 if num_sides == 6 else 1 / 6
        assert area == pytest.approx(
            4 * math.pi * num_sides / len(edges), rel=tolerance
        )


def test_selects_coarsest_resolution_that_satisfies_spacing():
    assert hexgrid.resolution_for(hexgrid.cell_spacing_km(7)) == 7
    assert hexgrid.resolution_for(hexgrid.cell_spacing_km(7) - 1) == 8
    with pytest.raises(ValueError, match="positive"):
        hexgrid.resolution_for(0)
