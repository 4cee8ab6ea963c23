"""Tests for point-in-polygon joins and labelling on a grid that hits edges, vertices and tile boundaries."""

import math
import random

import pytest

from polypin.operators import labelling
from polypin.operators.containment import PolygonIndex
from polypin.operators.geocoding import geocode, join_to_records
from polypin.operators.join_back import join_back, split_by_proximity
from polypin.operators.labelling import Labeller, Zone
from polypin.operators.sizing import checkpoint_with_stats
from tests.support.compare import assert_same, rows
from tests.support.frames import frame, make_layer_df, make_points_df
from tests.support.geometry import box
from tests.support.model import covering
from tests.support.world import make_star_ring, make_random_ring

_rng = random.Random(3)
SHAPES = [
    [[box(-4, -4, 4, 4), box(-2, -2, 2, 2)], [box(-1, -1, 1, 1)]],
    [[box(0.25, 0.25, 0.25001, 0.25001)]],
    [[box(-180, -90, 180, -3)]],
    [[make_star_ring(_rng, 0, 0, 4, 400)]],
    *([[make_random_ring(_rng, 3 + n % 7)]] for n in range(30)),
]
GRID_POINTS = [(y / 4, x / 4) for y in range(-18, 19) for x in range(-18, 19)] + [
    (-90.0, 180.0)
]
INVALID_POINTS = [
    (None, 1.0),
    (math.nan, 0.0),
    (-math.inf, 0.0),
    (-91.0, 0.0),
    (-5.0, 181.0),
]
SHAPE_IDS_BY_POINT = covering(enumerate(SHAPES), GRID_POINTS)
EXPECTED_PAIRS = [
    (*point, shape_id)
    for point in GRID_POINTS
    for shape_id in SHAPE_IDS_BY_POINT[point]
]


def test_pairs_match_brute_force(spark, either_size):
    index = PolygonIndex(make_layer_df(spark, SHAPES))
    assert_same(
        rows(index.pairs(make_points_df(spark, GRID_POINTS + INVALID_POINTS))),
        EXPECTED_PAIRS,
    )
    assert_same(
        rows(
            index.point_pairs(make_points_df(spark, GRID_POINTS * 2 + INVALID_POINTS))
        ),
        EXPECTED_PAIRS,
    )


@pytest.mark.parametrize("tile_degrees", [1, 64])
def test_pairs_are_independent_of_tile_size_and_ring_orientation(spark, tile_degrees):
    reversed_shapes = [
        [[ring[::-1] for ring in polygon] for polygon in shape] for shape in SHAPES
    ]
    index = PolygonIndex(make_layer_df(spark, reversed_shapes), tile_degrees)
    assert_same(rows(index.pairs(make_points_df(spark, GRID_POINTS))), EXPECTED_PAIRS)


def test_every_row_is_labelled_exactly_once(spark, either_size):
    points = GRID_POINTS + INVALID_POINTS + [(-0.0, 0.0)] * 700
    labeller = Labeller(PolygonIndex(make_layer_df(spark, SHAPES)), "id % 20")
    assert_same(
        rows(labeller.label(make_points_df(spark, points), "labels")),
        [
            (*point, sorted({shape_id % 20 for shape_id in SHAPE_IDS_BY_POINT[point]}))
            for point in points
        ],
    )


@pytest.mark.parametrize("most_shapes", [64, 1])
def test_zone_flags_covered_points_regardless_of_tile_shape_limit(
    spark, monkeypatch, most_shapes
):
    monkeypatch.setattr(labelling, "MOST_SHAPES_IN_A_TILE", most_shapes)
    zone = Zone(PolygonIndex(make_layer_df(spark, SHAPES[3:])))
    assert_same(
        rows(zone.flag(make_points_df(spark, GRID_POINTS + INVALID_POINTS), "inside")),
        [
            (*point, any(shape_id >= 3 for shape_id in SHAPE_IDS_BY_POINT[point]))
            for point in GRID_POINTS + INVALID_POINTS
        ],
    )


@pytest.mark.parametrize("copies", [0, 1, 2])
def test_geocode_requires_no_minimum_polygon_count(spark, copies):
    layer_df = make_layer_df(spark, [[[box(0, 0, 2, 1)]]] * copies).drop("id")
    polygon_wkt = "POLYGON ((0.0 0.0, 2.0 0.0, 2.0 1.0, 0.0 1.0, 0.0 0.0))"
    result_df = geocode(
        make_points_df(spark, [(-0.0, 2.0), (0.0, 2.0), (2.0, 0.0)]), layer_df
    )
    assert rows(result_df) == [(polygon_wkt, "POINT (2.0 0.0)", 0.0, 2.0)] * copies


def test_join_to_records_keeps_unmatched_geocoded_rows(spark, either_size):
    geocoded_df = frame(
        spark, "id int, lat double, lon double", [(1, 0, 2), (1, 0, 2), (2, 5, 5)]
    )
    records = [(7, -0.0, 2), (8, 0, 2), (9, None, 5), (10, 2, 0)]
    records_df = frame(spark, "record int, lat double, lon double", records)
    expected = [(1, 0, 2, 7), (1, 0, 2, 8)] * 2 + [(2, 5, 5, None)]
    assert_same(rows(join_to_records(geocoded_df, records_df)), expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_back_matches_plain_join(spark, either_size, how):
    points_df = make_points_df(spark, GRID_POINTS * 2 + INVALID_POINTS)
    lookup_rows = [
        (-0.0, 0.25, 1),
        (0.0, 0.25, 2),
        (1.1, 1.1, 3),
        (-91.0, 0.0, 4),
        (None, 1.0, 5),
    ]
    lookup = checkpoint_with_stats(
        frame(spark, "lat double, lon double, finding int", lookup_rows)
    )
    expected_df = points_df.join(lookup.frame, ["lat", "lon"], how)
    assert_same(rows(join_back(points_df, lookup, how)), rows(expected_df))


def test_proximity_split_treats_only_same_block_rows_as_near(spark):
    near_df, far_df = split_by_proximity(
        make_points_df(spark, GRID_POINTS + INVALID_POINTS),
        make_points_df(spark, [(1.1, -0.1)]),
    )
    assert rows(near_df) == [(1.0, -0.25)]
    assert far_df.count() == len(GRID_POINTS + INVALID_POINTS) - 1
