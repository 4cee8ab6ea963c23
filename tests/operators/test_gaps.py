"""Tests for per-group nearest-neighbour distances against a brute-force reference."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np

from polypin.operators.gaps import nearest_gaps
from polypin.workspace import shared_folder
from tests.support.compare import assert_same, grouped, rows

COLUMNS = "name string, lat double, lon double"
MIN_GAP = 0.019


def generate_scattered_points(name, count, spread):
    coords = np.random.default_rng(count).uniform(-spread, spread, (count, 2))
    return [(name, lat, lon) for lat, lon in coords.tolist()]


def expected_gaps(points):
    for name, members in grouped(points, lambda point: point[0]).items():
        coords = np.array([point[1:] for point in members])
        for point, coord in zip(members, coords):
            distances = np.sort(np.hypot(*(coords - coord).T))[1:2]
            if name is not None:
                yield from (
                    (*point, gap) for gap in distances.tolist() if gap >= MIN_GAP
                )


def test_gaps_match_brute_force_across_blocks(spark, either_size):
    points = [
        *generate_scattered_points("crowd", 700, 0.05),
        *generate_scattered_points("crowd", 300, 2),
        *generate_scattered_points("crowd", 60, 90),
        *(("parallel", 10.0, step * step / 2500) for step in range(600)),
        *(("raster", row / 4, col / 2) for row in range(25) for col in range(25)),
        *[("corners", -90.0, -180.0), ("corners", 90.0, 180.0), ("lone", 0.0, 0.0)],
        *generate_scattered_points(None, 5, 1),
    ]
    result = nearest_gaps(spark.createDataFrame(points, COLUMNS), "name", MIN_GAP)
    assert_same(rows(result), expected_gaps(points), 1e-12)


def test_empty_input_returns_no_gaps(spark):
    assert nearest_gaps(spark.createDataFrame([], COLUMNS), "name", MIN_GAP).isEmpty()


def test_disk_usage_is_bounded_with_distant_neighbours(spark):
    points = [
        *generate_scattered_points("wide", 3000, 90),
        *generate_scattered_points("narrow", 2000, 5),
    ]
    folder = Path(urlparse(shared_folder(spark)).path)
    existing_paths = set(folder.iterdir())
    result = nearest_gaps(spark.createDataFrame(points, COLUMNS), "name", MIN_GAP)
    files = [
        file
        for new_path in set(folder.iterdir()) - existing_paths
        for file in new_path.glob("part-*")
    ]
    assert sum(file.stat().st_size for file in files) < 40 * len(points)
    assert_same(rows(result), expected_gaps(points), 1e-12)
