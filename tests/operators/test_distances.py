"""Tests for distance searches in dense clusters, at the antimeridian and at a pole."""

import math
import random

import pytest

from polypin.operators import density, nearest, proximity
from polypin.operators.proximity import join_within_distance
from polypin.settings import TASK_ROWS_KEY
from tests.support import geometry
from tests.support.compare import assert_same, rows
from tests.support.frames import frame, make_layer_df, make_points_df
from tests.support.world import make_star_ring

SITE_COLUMNS = "site_id bigint, site_lat double, site_lon double"


def generate_clustered_points(seed, cluster_size, std_degrees):
    """Generate clusters at a town, the antimeridian and the North Pole, plus uniform noise."""
    rng = random.Random(seed)
    points = [
        (rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(cluster_size // 4)
    ]
    for _ in range(cluster_size):
        points.append((rng.gauss(48, std_degrees), rng.gauss(2, std_degrees)))
        points.append(
            (rng.gauss(-17, std_degrees), rng.gauss(0, std_degrees) % 360 - 180)
        )
        points.append((90 - abs(rng.gauss(0, std_degrees)), rng.uniform(-180, 180)))
    return points


POINTS = generate_clustered_points(1, 60, 0.05)
SITES = generate_clustered_points(2, 40, 0.05) + POINTS[:1] * 5


@pytest.fixture
def sites(spark):
    return frame(spark, SITE_COLUMNS, [(n, *site) for n, site in enumerate(SITES)])


def rank_sites_by_distance(point):
    return sorted(
        zip(geometry.great_circle_distances(point, SITES).tolist(), range(len(SITES)))
    )


def test_within_distance_matches_brute_force(spark, sites):
    pairs = join_within_distance(make_points_df(spark, POINTS), sites, 3000)
    assert_same(
        rows(pairs.select("lat", "lon", "site_id", "distance_m")),
        [
            (*p, site, metres)
            for p in POINTS
            for metres, site in rank_sites_by_distance(p)
            if metres <= 3000
        ],
        tolerance=1e-6,
    )


def test_nearest_sites_are_exact_with_spatial_partitioning(spark, sites, monkeypatch):
    monkeypatch.setattr(nearest, "COMPARISONS_PER_ROW", 12)
    assert_same(
        rows(nearest.nearest_sites(make_points_df(spark, POINTS), sites, 3)),
        [
            (*point, rank, site, metres)
            for point in POINTS
            for rank, (metres, site) in enumerate(
                rank_sites_by_distance(point)[:3], start=1
            )
        ],
        tolerance=1e-6,
    )


@pytest.mark.parametrize("few_sites", [1000, 1])
def test_nearest_distance_only_considers_sites_in_same_group(
    spark, sites, monkeypatch, few_sites
):
    monkeypatch.setattr(nearest, "FEW_SITES", few_sites)
    points = [(*point, n % 3) for n, point in enumerate(POINTS)]
    result = nearest.nearest_distance(
        frame(spark, "lat double, lon double, kind bigint", points),
        sites.selectExpr("*", "site_id % 2 AS kind"),
        within=["kind"],
    )
    expected = [
        (
            *point,
            kind,
            min(
                metres
                for metres, site in rank_sites_by_distance(point)
                if site % 2 == kind
            ),
        )
        for *point, kind in points
        if kind < 2
    ]
    assert_same(rows(result), expected, tolerance=1e-6)


def test_density_clusters_are_exact_when_dense_boxes_are_subdivided(spark, monkeypatch):
    monkeypatch.setattr(density, "FEW_POINTS", 1)
    points = generate_clustered_points(3, 250, 0.012)
    result = density.density_clusters(make_points_df(spark, points), 400, 5)
    assert_same(
        rows(
            result.selectExpr(
                "lat", "lon", "role", "cluster.lat AS y", "cluster.lon AS x"
            )
        ),
        [
            (*point, role, *(label or (None, None)))
            for point, (role, label) in geometry.dbscan(points, 400, 5).items()
        ],
    )


def test_search_block_size_is_bounded_with_skewed_coordinates(
    spark, sites, configure, monkeypatch
):
    rank_block = nearest._rank_block

    def rank_block_with_size_check(points, *args):
        assert len(points) <= 200
        return rank_block(points, *args)

    configure(TASK_ROWS_KEY, 2000)
    monkeypatch.setattr(nearest, "_rank_block", rank_block_with_size_check)
    points = make_points_df(spark, POINTS + POINTS[7:8] * 5000).selectExpr(
        "*", "1 AS kind"
    )
    result = nearest.nearest_distance(
        points, sites.selectExpr("*", "1 AS kind"), ["kind"]
    )
    expected = [(*point, 1, rank_sites_by_distance(point)[0][0]) for point in POINTS]
    assert_same(rows(result), expected + expected[7:8] * 5000, tolerance=1e-6)


def test_large_radius_search_is_exact_with_few_candidate_edges(spark, monkeypatch):
    rng, pair_counts = random.Random(4), []
    centres = [(x, y) for x in range(-170, 171, 34) for y in (-75, -25, 30, 78)]
    shapes = [[[make_star_ring(rng, x, y, 9, 500)]] for x, y in centres]
    circles = [
        (*point, radius)
        for point in generate_clustered_points(5, 8, 20)
        for radius in (1e5, 9e5, 5e6, 2e7)
    ]
    circles = [
        circle for circle in circles if geometry.is_valid_coordinate(*circle[:2])
    ]
    within_reach = proximity._within_reach
    monkeypatch.setattr(
        proximity,
        "_within_reach",
        lambda pairs: pair_counts.append(pairs.count()) or within_reach(pairs),
    )
    result = proximity.shapes_within_radius(
        frame(spark, "lat double, lon double, reach_m double", circles),
        make_layer_df(spark, shapes),
    )

    def compute_distance_m(lat, lon, edges):
        scale = math.cos(math.radians(lat))
        distances = (
            geometry.distance_to_edges(edges, lon + offset, lat, scale)
            for offset in (0, -360, 360)
        )
        return min(distances) * proximity.METRES_PER_DEGREE

    shape_edges = list(enumerate(map(geometry.edges, shapes)))
    expected = [
        (*c, n)
        for c in circles
        for n, edges in shape_edges
        if compute_distance_m(*c[:2], edges) <= c[2]
    ]
    assert_same(set(rows(result)), expected)
    assert sum(pair_counts) <= 50 * len(circles)
