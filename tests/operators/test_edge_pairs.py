"""Tests for polygons with many edges concentrated in a single tile."""

import random

import pytest

from polypin.operators import edge_pairs, tiles
from polypin.operators.contacts import self_crossing
from polypin.operators.containment import PolygonIndex
from polypin.plans import outlines, protection
from tests.support import geometry
from tests.support.compare import assert_same, rows
from tests.support.frames import make_layer_df, make_points_df
from tests.support.model import covering
from tests.support.world import make_star_ring, make_random_ring, write_tables


def make_zigzag_square(num_vertices, looped=False):
    """Build a 10-degree square with a dense zigzag along its first 0.01 degrees."""
    step = 0.01 / num_vertices
    zigzag = [(step * n, step * (n % 2)) for n in range(num_vertices + 1)]
    if looped:
        zigzag[500], zigzag[502] = zigzag[502], zigzag[500]
    return [[[*zigzag, (10.0, 0.0), (10.0, 10.0), (0.0, 10.0), zigzag[0]]]]


def test_edge_pair_count_scales_linearly_with_dense_vertices(spark):
    for num_vertices in (5_000, 40_000):
        assert edge_pairs.intra_shape_edge_pairs(
            make_layer_df(spark, [make_zigzag_square(num_vertices)])
        ).count() < (edge_pairs.MOST_EDGES * num_vertices / 2)


def test_tile_subdivision_and_bucketing_preserve_self_intersections(spark, monkeypatch):
    monkeypatch.setattr(edge_pairs, "MOST_EDGES", 2)
    rng = random.Random(1)
    shapes = [[[make_random_ring(rng, rng.randint(4, 6))]] for _ in range(40)]
    shapes += [
        [[make_star_ring(rng, -3, 2, 5, 300)]],
        make_zigzag_square(600),
        make_zigzag_square(600, looped=True),
    ]
    expected = [
        (n,) for n, shape in enumerate(shapes) if geometry.self_intersects(shape)
    ]
    assert_same(rows(self_crossing(make_layer_df(spark, shapes))), expected)


def test_outline_jobs_handle_100k_densely_packed_vertices(spark, tmp_path):
    areas = [
        {
            "area_id": n,
            "wkt": geometry.wkt(*make_zigzag_square(100_000, looped=bool(n))),
        }
        for n in (0, 1)
    ]
    record = {"occurrence_id": 1, "decimallatitude": 5.0, "decimallongitude": 5.0}
    database = write_tables(tmp_path, protected_areas=areas, occurrences=[record])

    statuses = outlines.validate_polygons(spark, database).select("area_id", "status")
    assert_same(rows(statuses), [(0, "ok"), (1, "self_crossing")])
    centroid_columns = ("centroid_lon", "centroid_lat")
    centroids = outlines.measure_polygons(spark, database).select(
        "id", *centroid_columns
    )
    assert_same(rows(centroids), [(0, 5.0, 5.0)], tolerance=1e-6)
    assert rows(
        protection.smallest_covering_area(spark, database).select("area_id")
    ) == [(0,)]
    repaired_wkt = (
        outlines.repair_polygons(spark, database).where("area_id = 1").first().wkt
    )
    rings = geometry.rings(geometry.parse_wkt(repaired_wkt))
    assert sum(map(geometry.shoelace, rings)) == pytest.approx(100)


def test_tile_subdivision_preserves_coverage_and_limits_edges_per_tile(
    spark, monkeypatch
):
    monkeypatch.setattr(tiles, "MOST_EDGES", 5)
    rng = random.Random(2)
    shapes = [[[make_random_ring(rng, 9)]] for _ in range(20)] + [
        [[make_star_ring(rng, 8, 8, 3, 400)]]
    ]
    shapes = [[[[(x + 8, y + 8) for x, y in shape[0][0]]]] for shape in shapes]
    shapes.append(make_zigzag_square(2048))
    points = [(y / 4, x / 4) for y in range(12, 80, 2) for x in range(12, 80)]
    points += [(rng.uniform(0, 6e-6), rng.uniform(0, 0.011)) for _ in range(500)]
    index = PolygonIndex(make_layer_df(spark, shapes), tile_degrees=16)
    expected = covering(enumerate(shapes), points)
    result = index.pairs(make_points_df(spark, points))
    assert_same(
        rows(result),
        [(*point, key) for point, keys in expected.items() for key in keys],
    )
    assert index.tiles.frame.where("id = 21 AND size(_edges) > 8").isEmpty()
