"""Tests for coordinate, column name and well-known text (WKT) functions."""

import math

import pytest

from polypin.functions import shapes
from polypin.functions.coordinates import classify_coordinates, in_bbox, parse_number
from polypin.functions.names import to_unique_snake_case
from polypin.functions.sphere import EARTH_RADIUS_M, great_circle_m
from polypin.functions.wkt import parse_wkt, to_wkt
from tests.support.compare import assert_same, rows
from tests.support.frames import frame, make_layer_df, shape_to_tuples, make_points_df
from tests.support.geometry import box


def test_classify_coordinates_returns_first_matching_status(spark):
    cases = [
        (None, 1e9, "missing"),
        (1.0, math.nan, "missing"),
        (-math.inf, 0.0, "unrepresentable"),
        (0.0, 10_000.0, "unrepresentable"),
        (0.0, 9_999.9, "out_of_range"),
        (90.000001, 0.0, "out_of_range"),
        (-90.0, 180.0, "usable"),
        (-0.0, 0.0, "usable"),
    ]
    statuses = make_points_df(spark, cases).select(classify_coordinates())
    assert rows(statuses) == [case[2:] for case in cases]


@pytest.mark.parametrize(
    ("west", "east", "inside"),
    [(170, -170, [170, 180, -180, -170]), (-170, 170, [170, -170, 0])],
)
def test_bbox_crosses_antimeridian_when_west_exceeds_east(spark, west, east, inside):
    points = make_points_df(
        spark, [(0, lon) for lon in (170, 180, -180, -170, 0, 185, math.nan)]
    )
    matched = points.where(
        in_bbox("lat", "lon", west=west, east=east, south=0, north=0)
    )
    assert_same(rows(matched), [(0, lon) for lon in inside])


def test_parse_number_accepts_only_decimal_numbers(spark):
    raw_values = [" -1.5 ", ".5e1", "1,5", "NaN", "Infinity", "1d", "0x10", "", None]
    parsed = frame(spark, "text string", zip(raw_values)).select(parse_number("text"))
    assert [value for (value,) in rows(parsed)] == [-1.5, 5.0, *[None] * 7]


def test_snake_case_collisions_get_numeric_suffix():
    names = ["siteCode", "AREA KM2", "area_km2", "_Area--km2_", "ID"]
    assert to_unique_snake_case(names) == [
        "site_code",
        "area_km2",
        "area_km2_2",
        "area_km2_3",
        "id",
    ]


def test_great_circle_distance_handles_antimeridian_and_antipodes(spark):
    endpoints = [(12.3, 45.6, 12.3, 45.6), (0, 179.5, 0, -179.5), (10, 20, -10, -160)]
    pairs = frame(spark, "a double, b double, c double, d double", endpoints)
    distances_m = [
        value for (value,) in rows(pairs.select(great_circle_m("a", "b", "c", "d")))
    ]
    assert distances_m == pytest.approx(
        [EARTH_RADIUS_M * math.radians(arc) for arc in (0, 1, 180)]
    )


def test_wkt_round_trip_preserves_exact_coordinates(spark):
    dense_ring = [(math.cos(n) * 180, math.sin(n) / 3e7) for n in range(20_000)]
    originals = [
        [[box(0, 0, 3, 3), box(1, 1, 2, 2)], [box(0.1, 0.2, 0.1 + 0.2, 1)]],
        [[dense_ring]],
    ]
    wkt_df = make_layer_df(spark, originals).select(to_wkt().alias("wkt"))
    assert [
        shape_to_tuples(shape) for (shape,) in rows(wkt_df.select(parse_wkt("wkt")))
    ] == originals


def test_parse_wkt_returns_null_for_malformed_input(spark):
    # Synthetic inputs, each malformed in a different way.
    malformed_wkt = [
        "POLYGON ((0 0, 1 0, 1 1, 0 0)",
        "POLYGON ((0 0, 1 0, 1 1, 0 0)) x",
        "POLYGON ((0 0, 1 0, 1 1, 0 0,))",
        "POLYGON (((0 0, 1 0, 1 1, 0 0)))",
        "MULTIPOLYGON ((0 0, 1 0, 1 1, 0 0))",
        "POLYGON Z ((0 0 0, 1 0 0, 1 1 0, 0 0 0))",
        "POLYGON ((0 0, NaN 0, 1 1, 0 0))",
        "POLYGON (())",
    ]
    parsed = frame(spark, "wkt string", zip(malformed_wkt)).select(parse_wkt("wkt"))
    assert rows(parsed) == [(None,)] * len(malformed_wkt)


def test_vertex_digest_ignores_order_duplicates_and_signed_zero(spark):
    rings = [box(0, 0, 1, 1), box(-0.0, 0, 1, 1)[::-1] * 2, box(0, 0, 1, 1.0000001)]
    first, second, third = rows(
        make_layer_df(spark, [[[ring]] for ring in rings]).select(
            shapes.vertex_digest()
        )
    )
    assert first == second != third
