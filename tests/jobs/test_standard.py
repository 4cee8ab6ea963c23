"""Tests for the jobs that geocode and publish all standard layers."""

import math
import re

import pytest

from polypin.plans import standard
from polypin.settings import BROADCAST_BYTES_KEY
from polypin.sources.results import save_result
from tests.support import geometry
from tests.support.compare import (
    EXTENT_COLUMNS,
    assert_result,
    assert_same,
    rows,
    read_tsv_rows,
)
from tests.support.frames import get_physical_plan
from tests.support.model import split_at_antimeridian
from tests.support.world import write_tables


def test_all_layers_resume_after_a_failure(run, model, tmp_path, monkeypatch):
    def fail(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setitem(standard.STANDARD_LAYERS, "institutions", fail)
        run(standard.geocode_all_layers_resumable, str(tmp_path))
    # Simulate the partial output of an interrupted write.
    (tmp_path / "institutions/pairs").mkdir(parents=True)
    (tmp_path / "institutions/pairs/part-half.txt").write_text("POLYGON ((1 1")

    # The completed layer must not be rebuilt.
    monkeypatch.setitem(standard.STANDARD_LAYERS, "country_centroids", fail)
    layers = {
        "country_centroids": (model.centroid_buffers, model.centroids_at),
        "institutions": (model.institution_buffers, model.institutions_at),
        **{f"hex_res{res}": (model.cells(res), model.cells_at(res)) for res in (5, 6)},
    }
    expected = []
    for name, (polygons, ids_by_point) in layers.items():
        matched = [point for point in model.points if ids_by_point[point]]
        pairs, records = (
            sum(len(lookup[p]) for p in matched)
            for lookup in (ids_by_point, model.records_at)
        )
        expected.append((name, len(polygons), pairs, len(matched), records))
    assert_result(
        run(standard.geocode_all_layers_resumable, str(tmp_path)),
        "layer string, polygons bigint, pair_rows bigint, points bigint, occurrences bigint",
        expected,
    )


def test_shared_points_are_shuffled_once_for_all_layers(
    spark, handmade, configure, monkeypatch
):
    saved_dfs = []

    def capture_and_save(pairs_df, path):
        saved_dfs.append(pairs_df)
        return save_result(pairs_df, path)

    configure(BROADCAST_BYTES_KEY, 128 * 1024 * 1024)
    monkeypatch.setattr(standard, "save_result", capture_and_save)
    summary_plan = get_physical_plan(
        standard.geocode_all_layers_resumable(spark, handmade)
    )

    assert len(saved_dfs) == len(standard.STANDARD_LAYERS)
    assert not any(
        "hashpartitioning" in get_physical_plan(pairs_df) for pairs_df in saved_dfs
    )
    assert (
        summary_plan.count("ReadSchema: struct<lat:double,lon:double,count:bigint>")
        == 1
    )
    assert len(re.findall(r"^\(\d+\) \w+Join", summary_plan, re.M)) == 1


def test_all_layers_count_edge_case_records_and_empty_layers(
    spark, tmp_path, either_size
):
    def make_row(lat, lon, **columns):
        return {"decimallatitude": lat, "decimallongitude": lon, **columns}

    matched = [(0.0, 0.0), (0.0, 0.0), (-0.0, 0.0), (0.001, -0.0)]
    unmatched = [(40.0, 40.0), (None, 0.0), (None, None), (math.nan, 0.0), (91.0, 0.0)]
    (tmp_path / "tables").mkdir()
    database = write_tables(
        tmp_path / "tables",
        occurrences=[
            make_row(*point, occurrence_id=1) for point in matched + unmatched
        ],
        institutions=[make_row(0.0, 0.0, institution_id=1)] * 2
        + [make_row(None, None, institution_id=2)],
    )
    result = standard.geocode_all_layers_resumable(
        spark, database, str(tmp_path / "out")
    )

    empty_layers = [
        (name, 0, 0, 0, 0) for name in ("country_centroids", "hex_res5", "hex_res6")
    ]
    assert_same(rows(result), [("institutions", 2, 4, 2, 4), *empty_layers])
    saved_points = [
        fields[-2:] for fields in read_tsv_rows(tmp_path / "out/institutions/pairs")
    ]
    assert_same(saved_points, [("0.0", "0.0"), ("0.001", "0.0")] * 2)


def test_published_layers_round_trip(run, model):
    layers = {
        "country_centroids": [
            split_at_antimeridian(ring) for _, ring in model.centroid_buffers.values()
        ],
        "institutions": [
            split_at_antimeridian(ring)
            for _, ring in model.institution_buffers.values()
        ],
        **{f"hex_res{res}": model.cells(res).values() for res in (5, 6)},
    }
    expected = []
    for name, shapes in layers.items():
        if parts := [part for shape in shapes for part in shape]:
            vertex_count = len(geometry.positions(parts))
            expected.append((name, len(parts), vertex_count, *geometry.extent(parts)))
    assert_result(
        run(standard.publish_standard_layers),
        f"layer string, shapes bigint, vertices bigint, {EXTENT_COLUMNS}",
        expected,
        tolerance=1e-8,
    )
