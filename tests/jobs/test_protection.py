"""Tests for the protected area analysis jobs."""

import random
import re
from collections import Counter

import pytest

from polypin.operators.sizing import checkpoint_with_stats
from polypin.plans import protection
from polypin.settings import TASK_ROWS_KEY
from tests.support import geometry
from tests.support.compare import assert_result, assert_same, distinct, grouped, rows
from tests.support.frames import frame, get_physical_plan, shuffled_rows
from tests.support.model import in_force
from tests.support.world import make_star_ring, write_tables


def test_join_listings_returns_each_match_once_for_skewed_keys(spark, either_size):
    listings = [(area, max(area, 89)) for area in range(100)]
    matches = [(record, 85 + record % 10) for record in range(30)]
    listings_df = checkpoint_with_stats(
        frame(spark, "area_id bigint, outline bigint", listings)
    )
    result = protection.join_listings(
        frame(spark, "id int, outline bigint", matches), listings_df, 7
    )
    assert_same(
        rows(result.select("id", "area_id")),
        [
            (record, area)
            for record, key in matches
            for area, listing_key in listings
            if listing_key == key
        ],
    )


def test_overlapping_area_pairs(run, model):
    vertices = {
        key: set(geometry.positions(area.shape)) for key, area in model.areas.items()
    }
    assert_result(
        run(protection.overlapping_area_pairs),
        "area_a bigint, area_b bigint, same_vertices boolean",
        [(a, b, vertices[a] == vertices[b]) for a, b in model.area_pairs],
    )


def test_protected_area_counts(run, model):
    records_by_area = model.records_by(model.areas_at)

    def get_expected_counts(area):
        records = records_by_area[area.area_id]
        unshared = sum(len(model.areas_at[record.point]) == 1 for record in records)
        return (
            (len(records), distinct(records, "specieskey"), unshared)
            if area.shape
            else [None] * 3
        )

    assert_result(
        run(protection.protected_area_counts),
        "area_id bigint, occurrences bigint, species bigint, unshared bigint",
        [
            (area.area_id, *get_expected_counts(area))
            for area in model.table("protected_areas")
        ],
    )


def test_species_protected_share(run, model):
    eligible = (
        record
        for record in model.located
        if record.specieskey is not None and record.eventdate
    )
    expected = []
    for species, records in grouped(eligible, lambda record: record.specieskey).items():
        active_flags = [
            [in_force(model.areas[key], r.eventdate) for key in model.areas_at[r.point]]
            for r in records
        ]
        inside_count = sum(map(bool, active_flags))
        active_count = sum(map(any, active_flags))
        expected.append(
            (
                species,
                len(records),
                inside_count,
                active_count,
                active_count / len(records),
            )
        )
    assert_result(
        run(protection.species_protected_share),
        """specieskey bigint, records bigint, inside_ever bigint, inside_then bigint,
           share_then double""",
        expected,
    )


def test_smallest_covering_area(run, model):
    sizes = {
        k: geometry.measure([geometry.edges(a.shape)])[0]
        for k, a in model.sound_areas.items()
    }
    expected = []
    for point in model.points:
        if keys := [key for key in model.areas_at[point] if key in sizes]:
            min_size = min(sizes[key] for key in keys)
            expected.append(
                (
                    *point,
                    min(key for key in keys if sizes[key] <= 1.0001 * min_size),
                    len(keys),
                )
            )
    assert_result(
        run(protection.smallest_covering_area),
        "lat double, lon double, area_id bigint, candidates bigint",
        expected,
    )


def test_areas_are_validated_and_measured_without_shuffling_edges(
    spark, tmp_path, configure, monkeypatch
):
    rng, vertex_count = random.Random(1), 200
    areas = [
        {
            "area_id": n,
            "wkt": geometry.wkt([make_star_ring(rng, 3 * n, 0, 1, vertex_count)]),
        }
        for n in range(20)
    ]
    record = {"occurrence_id": 1, "decimallatitude": 0.0, "decimallongitude": 3.0}
    database = write_tables(tmp_path, protected_areas=areas, occurrences=[record])
    dataframe_cls = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = dataframe_cls.checkpoint

    def record_checkpoint(df):
        checkpointed_dfs.append(df)
        return original_checkpoint(df)

    configure(TASK_ROWS_KEY, 1_000_000)
    monkeypatch.setattr(dataframe_cls, "checkpoint", record_checkpoint)
    assert rows(protection.smallest_covering_area(spark, database)) == [
        (0.0, 3.0, 1, 1)
    ]
    outline_dfs = [df for df in checkpointed_dfs if "outline" in df.columns]
    non_index_dfs = [df for df in outline_dfs if "_tile" not in df.columns]
    assert 0 < sum(map(shuffled_rows, non_index_dfs)) < vertex_count * len(areas) / 10


def test_smallest_covering_area_does_not_broadcast_tiles(spark, handmade):
    plan = get_physical_plan(protection.smallest_covering_area(spark, handmade))
    assert re.search(r"SortMergeJoin\s+Left keys \[\d\]: \[_tile#", plan)
    assert not re.search(r"BroadcastExchange\s+Input .*_edges#", plan)


@pytest.mark.parametrize(
    "task_rows", [500, 1000, 1_000_000], ids=["none", "some", "all"]
)
def test_smallest_covering_area_edge_cases_across_task_sizes(
    spark, tmp_path, configure, task_rows
):
    configure(TASK_ROWS_KEY, task_rows)
    square = geometry.wkt([geometry.box(0, 0, 4, 4)])
    listings = [
        (1, square),
        (1, square),
        (2, square),
        (3, geometry.wkt([geometry.box(0, 0, 4, 4), geometry.box(1, 1, 3, 3)])),
        (4, "POLYGON ((0 0, 1 1, 1 0, 0 1, 0 0))"),
        (5, "POLYGON ((0 4, 2 4, 4 4, 0 4))"),
        (6, None),
        (7, "POLYGON EMPTY"),
        (None, geometry.wkt([geometry.box(0, 0, 2, 2)])),
        # These polygons share an ID, so they are treated as one self-intersecting geometry.
        (8, geometry.wkt([geometry.box(10, 10, 12, 12)])),
        (8, "POLYGON ((11 11, 12.5 11, 13 11, 13 13, 11 13, 11 11))"),
    ]
    points = [
        (0.0, 0.0),
        (-0.0, 0.0),
        (2.0, 2.0),
        (4.0, 1.0),
        (10.5, 10.5),
        (None, 1.0),
    ]
    database = write_tables(
        tmp_path,
        protected_areas=[{"area_id": area_id, "wkt": wkt} for area_id, wkt in listings],
        occurrences=[
            {"decimallatitude": lat, "decimallongitude": lon} for lat, lon in points
        ],
    )
    assert_same(
        rows(protection.smallest_covering_area(spark, database)),
        [(0.0, 0.0, 3, 4), (2.0, 2.0, 1, 3), (4.0, 1.0, 5, 5)],
    )


def test_smallest_covering_area_handles_empty_input(spark, tmp_path):
    assert rows(protection.smallest_covering_area(spark, write_tables(tmp_path))) == []


def test_protected_area_complexes(spark, run, model, tmp_path):
    complex_by_area = geometry.components(model.areas, model.area_pairs)
    records_by_complex = model.records_by(
        {p: {complex_by_area[key] for key in model.areas_at[p]} for p in model.points}
    )
    assert_result(
        run(protection.protected_area_complexes, str(tmp_path)),
        "complex_id bigint, areas bigint, occurrences bigint, species bigint",
        [
            (
                key,
                area_count,
                len(records_by_complex[key]),
                distinct(records_by_complex[key], "specieskey"),
            )
            for key, area_count in Counter(complex_by_area.values()).items()
        ],
    )
    assert_same(rows(spark.read.parquet(str(tmp_path))), complex_by_area.items())


def test_approx_protected_coverage(run, model):
    active_areas = (area for area in model.areas.values() if area.delisted_on is None)
    assert_result(
        run(protection.approx_protected_coverage),
        "iso3 string, areas bigint, covered_km2 double",
        [
            (
                iso3,
                len(areas),
                geometry.measure([geometry.edges(area.shape) for area in areas])[1],
            )
            for iso3, areas in grouped(active_areas, lambda area: area.iso3).items()
        ],
        tolerance=0.01,
        relative=0.0196,
    )
