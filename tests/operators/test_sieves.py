"""Tests that joins with a layer too large to broadcast shuffle only candidate matches."""

import pytest

from polypin.operators import complexes, contacts, containment
from polypin.operators.containment import PolygonIndex
from polypin.operators.joins import lookup_join
from polypin.settings import BROADCAST_BYTES_KEY
from tests.support.compare import assert_same, rows
from tests.support.frames import make_layer_df
from tests.support.geometry import box

CONNECTED_RINGS = [
    box(-1, -1, 1, 1),
    box(0, 0, 2, 2),
    box(2, 2, 4, 4),
    box(3.99, 3, 4.01, 3.02),
]
CONTAINED_RINGS = [box(-0.5, -0.5, -0.49, -0.49)]
DISJOINT_RINGS = [
    box(x, y, x + 2, y + 2) for x in range(-50, 50, 10) for y in (-40, -20, 20, 40)
]
SHAPES = [[[ring]] for ring in CONNECTED_RINGS + CONTAINED_RINGS + DISJOINT_RINGS]
EXPECTED_COMPONENT = [(node, 0) for node in range(5)]
POINTS = [(0.5, 0.5), (2.0, 2.0), (-39.0, -49.0), (3.1, 4.2), (-30.0, 5.0)]
EXPECTED_PAIRS = [
    (0.5, 0.5, 0),
    (0.5, 0.5, 1),
    (2.0, 2.0, 1),
    (2.0, 2.0, 2),
    (-39.0, -49.0, 5),
]


def assert_join_pairs(spark, index):
    assert not index.tiles.is_small
    assert_same(rows(complexes.find_shape_components(index)), EXPECTED_COMPONENT)
    assert_same(
        rows(index.pairs(spark.createDataFrame(POINTS, "lat double, lon double"))),
        EXPECTED_PAIRS,
    )


def test_unmatched_tiles_are_not_shuffled(spark, configure, monkeypatch):
    configure(BROADCAST_BYTES_KEY, 20_000)
    input_row_counts = []

    def spy_lookup_join(probe_df, lookup, *args, **kwargs):
        input_row_counts.append(probe_df.count() + lookup.frame.count())
        return lookup_join(probe_df, lookup, *args, **kwargs)

    for module in (contacts, containment):
        monkeypatch.setattr(module, "lookup_join", spy_lookup_join)
    index = PolygonIndex(make_layer_df(spark, SHAPES))
    assert_join_pairs(spark, index)
    assert 0 < sum(input_row_counts) < index.tiles.rows / 2


def test_prefilters_with_shared_bitmasks_keep_all_matches_in_dense_overlaps(
    spark, configure, monkeypatch
):
    configure(BROADCAST_BYTES_KEY, 100)
    monkeypatch.setattr(complexes, "MOST_SHAPES_PAIRED", 1)
    assert_join_pairs(spark, PolygonIndex(make_layer_df(spark, SHAPES)))
