"""Tests for polygon intersection, antimeridian splitting, buffering and repair."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from polypin.functions.shapes import RING_TYPE
from polypin.operators import complexes
from polypin.operators.antimeridian import cut_at_antimeridian
from polypin.operators.buffers import SHORT_RADIUS_M, ring_corners, with_buffer_ring
from polypin.operators.contacts import meeting_pairs, self_crossing
from polypin.operators.containment import PolygonIndex
from polypin.operators.repair import repair_shapes
from tests.support import geometry
from tests.support.compare import assert_same, rows
from tests.support.frames import frame, make_layer_df, shape_to_tuples
from tests.support.geometry import box
from tests.support.outlines import assert_repaired
from tests.support.world import make_star_ring, make_random_ring

_rng = random.Random(5)
RANDOM_RING_SHAPES = [[[make_random_ring(_rng, 3 + n % 6)]] for n in range(60)]
SCATTERED_SHAPES = [
    *([[make_star_ring(_rng, _rng.gauss(20, 0.1), 3, 0.5, 7)]] for _ in range(40)),
    *(
        [[make_star_ring(_rng, _rng.uniform(0, 22), n % 5, 2 / (1 + n % 9), 8)]]
        for n in range(60)
    ),
    [[box(30, 0, 36, 6), box(31, 1, 35, 5)]],
    [[box(32, 2, 33, 3)]],
    [[box(36, 6, 37, 7)]],
    [[box(30.5, 0.5, 30.5001, 0.5001)]],
]
INTERSECTING_PAIRS = [
    (a, b)
    for a, b in combinations(range(len(SCATTERED_SHAPES)), 2)
    if geometry.intersects(SCATTERED_SHAPES[a], SCATTERED_SHAPES[b])
]


def test_intersecting_pairs_match_brute_force_for_mixed_shape_sizes(spark):
    pairs = meeting_pairs(PolygonIndex(make_layer_df(spark, SCATTERED_SHAPES)))
    assert_same(
        rows(pairs.selectExpr("left.id AS a", "right.id AS b")), INTERSECTING_PAIRS
    )


def test_finds_components_of_dense_overlaps_without_pairwise_join(spark, monkeypatch):
    monkeypatch.setattr(complexes, "MOST_SHAPES_PAIRED", 8)
    monkeypatch.delattr(complexes, "meeting_pairs")
    result = complexes.find_shape_components(
        PolygonIndex(make_layer_df(spark, SCATTERED_SHAPES))
    )
    connected_nodes = {node for pair in INTERSECTING_PAIRS for node in pair}
    assert_same(
        rows(result), geometry.components(connected_nodes, INTERSECTING_PAIRS).items()
    )


def test_self_crossing_matches_brute_force(spark):
    expected = [
        (n,)
        for n, shape in enumerate(RANDOM_RING_SHAPES)
        if geometry.self_intersects(shape)
    ]
    assert_same(rows(self_crossing(make_layer_df(spark, RANDOM_RING_SHAPES))), expected)


def test_repair_preserves_region_of_self_intersecting_rings(spark):
    for key, shape in rows(repair_shapes(make_layer_df(spark, RANDOM_RING_SHAPES))):
        if shape is None:
            assert geometry.measure([geometry.edges(RANDOM_RING_SHAPES[key])])[
                0
            ] == pytest.approx(0)
        else:
            assert_repaired(shape_to_tuples(shape), RANDOM_RING_SHAPES[key])


def test_rings_are_cut_at_the_antimeridian(spark):
    rings = [
        ("across", [(178, 0), (-176, 3), (178, 6), (178, 0)]),
        ("touching", [(178, 0), (-180, 3), (178, 6), (178, 0)]),
        ("plain", box(-80, 0, 80, 1)),
        ("polar", [(0, 80), (120, 80), (-120, 80), (0, 80)]),
    ]
    pieces = rows(
        cut_at_antimeridian(frame(spark, f"name string, ring {RING_TYPE}", rings))
    )
    assert_same(
        [
            (name, piece, geometry.shoelace(shape_to_tuples(s)[0][0]))
            for name, piece, s in pieces
        ],
        [
            ("across", "east", 10),
            ("across", "west", 8),
            ("touching", "east", 6),
            ("plain", "whole", 160),
        ],
    )


def test_buffer_vertices_match_geodesic_reference(spark):
    circles = [
        (0, 0, 1),
        (88.9, 179.9, 2000),
        (-85, -170, 500_000),
        (45, 180 - 1e-6, 30_000),
    ]
    sites = frame(spark, "lat double, lon double, radius double", circles)
    vertices = ring_corners(
        with_buffer_ring(sites, col("radius")).select("radius", "ring")
    )
    expected = [
        (radius, index, *position)
        for (*_, radius), ring in zip(circles, geometry.buffer_rings(circles))
        for index, position in enumerate(ring[:-1])
    ]
    assert_same(rows(vertices), expected, tolerance=1e-9)


def test_closed_form_buffer_is_accurate_at_max_radius(spark):
    centres = [(lat, 179.99) for lat in (-88.99, -45.0, 0.0, 20.0, 60.0, 88.99)]
    sites = frame(spark, "lat double, lon double", centres).withColumn(
        "site", col("lat")
    )
    vertices = ring_corners(
        with_buffer_ring(sites, SHORT_RADIUS_M).select("site", "ring")
    )
    rings = geometry.buffer_rings([(*centre, SHORT_RADIUS_M) for centre in centres])
    expected = [
        (lat, index, *position)
        for (lat, _), ring in zip(centres, rings)
        for index, position in enumerate(ring[:-1])
    ]
    assert_same(rows(vertices), expected, tolerance=1e-10)
