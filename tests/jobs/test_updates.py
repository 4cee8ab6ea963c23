"""Tests for merging incremental updates into stored records and results."""

from collections import Counter
from datetime import date

import pytest

from polypin import workspace
from polypin.plans import updates
from polypin.sources.stored import DerivedTable
from tests.support.compare import assert_result, assert_same, rows
from tests.support.model import in_force

ALSO_ON = ["handmade-as-if-huge"]


def test_merge_recovers_from_failure_and_is_idempotent(
    spark, run, model, tmp_path, monkeypatch
):
    schema = """occurrence_id bigint, datasetkey string, specieskey bigint, countrycode string,
        decimallatitude double, decimallongitude double, lastinterpreted timestamp,
        update_id bigint"""
    names = [column.split()[0] for column in schema.split(",")]
    expected = [
        [getattr(record, name, None) for name in names] for record in model.merged
    ]
    mark_finished = workspace.mark_finished

    def fail_before_commit(session, folder):
        if folder.endswith("changes"):
            raise RuntimeError("stopped")
        mark_finished(session, folder)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(workspace, "mark_finished", fail_before_commit)
        run(updates.merge_occurrence_updates, str(tmp_path))
    assert workspace.list_finished_subfolders(spark, str(tmp_path)) == [
        "0000000000-whole"
    ]
    for _ in range(2):
        assert_result(
            run(updates.merge_occurrence_updates, str(tmp_path)), schema, expected
        )


def test_refresh_geocode_new_points(spark, database, run, model, tmp_path):
    old_points = set(model.points)
    new_points = {record.point for record in model.merged}
    changes = {
        **dict.fromkeys(old_points, "removed"),
        **dict.fromkeys(new_points, "added"),
        **dict.fromkeys(old_points & new_points, "kept"),
    }
    schema = "area_id bigint, lat double, lon double, change string"
    assert_result(
        run(updates.refresh_geocode_new_points, str(tmp_path)),
        schema,
        [
            (key, *point, changes[point])
            for point in changes
            for key in model.areas_at[point]
        ],
    )
    files = set(tmp_path.rglob("*"))
    assert_result(
        updates.refresh_geocode_new_points(spark, database, str(tmp_path)),
        schema,
        [
            (key, *point, "kept")
            for point in new_points
            for key in model.areas_at[point]
        ],
    )
    assert set(tmp_path.rglob("*")) == files


def test_refresh_geocode_layer_edition(spark, run, model, tmp_path):
    def get_areas(record, year):
        return {
            k
            for k in model.areas_at[record.point]
            if in_force(model.areas[k], date(year, 1, 1))
        }

    editions = [
        (r.occurrence_id, get_areas(r, 2015), get_areas(r, 2024)) for r in model.located
    ]
    assert_result(
        run(updates.refresh_geocode_layer_edition, str(tmp_path)),
        "occurrence_id bigint, areas_before bigint, areas_after bigint, gained bigint, lost bigint",
        [
            (k, len(old), len(new), len(new - old), len(old - new))
            for k, old, new in editions
            if old != new
        ],
    )
    table = DerivedTable(spark, str(tmp_path), "area_id bigint", "occurrence_id bigint")
    assert_same(
        rows(table.read()), [(area, key) for key, _, new in editions for area in new]
    )


def test_compare_geocode_runs(run, model):
    before, after = (
        {r.occurrence_id: r.point for r in records}
        for records in (model.records, model.merged)
    )
    counts = Counter()
    for key in before.keys() | after.keys():
        old, new = (
            set(model.cells_at(5)[snapshot.get(key)]) for snapshot in (before, after)
        )
        moved = old & new if before.get(key) != after.get(key) else ()
        for column, cells in enumerate((old, new, new - old, old - new, moved)):
            counts.update((cell, column) for cell in cells)
    assert_result(
        run(updates.compare_geocode_runs),
        """cell_id bigint, records_before bigint, records_after bigint, entered bigint,
           departed bigint, moved_within bigint""",
        [
            (cell, *(counts[cell, n] for n in range(5)))
            for cell in {cell for cell, _ in counts}
        ],
    )


def test_comparing_database_to_itself_reports_no_changes(spark, handmade):
    result = updates.compare_geocode_runs(spark, handmade, other=handmade)
    assert {(row[1] == row[2], *row[3:]) for row in rows(result)} == {(True, 0, 0, 0)}
