"""Tests for the physical plan properties that jobs rely on at scale."""

import re

import pytest

from polypin.operators.containment import PolygonIndex
from polypin.operators.labelling import Labeller
from polypin.operators.numbering import first_per_group
from polypin.plans import inputs
from polypin.settings import BROADCAST_BYTES_KEY
from tests.support.frames import make_layer_df, get_physical_plan
from tests.support.geometry import box


@pytest.fixture(scope="module")
def index(spark):
    return PolygonIndex(
        make_layer_df(spark, [[[box(4.5, 14.5, 5.5, 15.5)]]]), tile_degrees=1
    )


@pytest.fixture
def records(spark, handmade):
    return inputs.records(spark, handmade, "occurrence_id")


def get_plan_operators(df):
    """Return the operator names in the physical plan, from the scans upwards."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.M)


def test_small_layer_is_broadcast_without_shuffling_records(index, records):
    for result_df in (
        index.pairs(records),
        Labeller(index, "id").label(records, "ids"),
    ):
        assert "BroadcastHashJoin" in get_plan_operators(result_df)
        assert "Exchange" not in get_plan_operators(result_df)


def test_large_layer_uses_sort_merge_join_on_salted_tile_key(index, records, configure):
    configure(BROADCAST_BYTES_KEY, 0)
    plan = get_physical_plan(index.pairs(records))
    assert re.search(r"SortMergeJoin\s+Left keys \[2\]: \[_tile#\w+, _salt#", plan)
    assert not re.search("NestedLoop|Cartesian", plan)


def test_scan_prunes_columns_and_pushes_down_layer_extent(index, records):
    plan = get_physical_plan(index.point_pairs(records))
    assert "ReadSchema: struct<decimallatitude:double,decimallongitude:double>" in plan
    assert "GreaterThanOrEqual(decimallatitude,14.0)" in plan
    assert "LessThanOrEqual(decimallongitude,6.0)" in plan


def test_broadcast_join_filters_records_before_single_shuffle(index, records):
    operators = get_plan_operators(index.point_pairs(records))
    assert operators.count("Exchange") == 1
    assert operators.index("BroadcastHashJoin") < operators.index("Exchange")


def test_first_per_group_applies_group_limit_before_shuffle(records):
    operators = get_plan_operators(
        first_per_group(records, ["lat", "lon"], ["occurrence_id"], 5)
    )
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")
