"""Tests for the hexagonal grid jobs."""

import math
from collections import Counter
from datetime import date

import pytest

from polypin.operators import hexgrid
from polypin.plans import grid
from tests.support import geometry
from tests.support.compare import (
    assert_columns,
    assert_result,
    assert_same,
    date_range,
    distinct,
    grouped,
    rows,
    read_tsv_rows,
)
from tests.support.frames import shuffled_columns
from tests.support.model import Model, split_at_antimeridian
from tests.support.world import COLLIDING_KEYS, write_tables


def test_construct_hex_grid_builds_next_resolution(run):
    result = run(grid.construct_hex_grid)
    assert_columns(
        result, "cell_id bigint, res int, ord int, lon double, lat double, centroid int"
    )
    counts_df = result.groupBy("res", "cell_id").count().toDF("res", "cell_id", "rows")
    assert_same(
        rows(counts_df.groupBy("res", "rows").count()),
        [(7, 7, 12), (7, 8, 10 * 3**7 - 10)],
    )


def test_country_hex_overlap(run, model):
    cells = model.cells(6)
    shapes = {key: country.shape for key, country in model.countries.items()}
    boundaries = {key: geometry.edges(shape) for key, shape in shapes.items()}
    country_areas = {
        key: geometry.measure([edges])[0] for key, edges in boundaries.items()
    }
    expected = []
    for key, cell in geometry.intersecting_bbox_pairs(shapes, cells):
        pieces = [geometry.edges([polygon]) for polygon in cells[cell]]
        overlap = sum(
            geometry.measure([boundaries[key], piece], geometry.ALL)[0]
            for piece in pieces
        )
        if overlap > 1e-6:
            shares = overlap / country_areas[key], overlap / geometry.measure(pieces)[0]
            expected.append((key, cell, model.countries[key].iso3, overlap, *shares))
    assert_result(
        run(grid.country_hex_overlap),
        """admin_id bigint, cell_id bigint, iso3 string, area_deg2 double, country_share double,
           cell_share double""",
        expected,
        tolerance=1e-10,
    )


def test_hex_cell_summary(run, model):
    expected = []
    for res in {res for res, _ in model.grid_rings}:
        records_by_cell = model.records_by(model.cells_at(res))
        for cell in model.cells(res):
            counts = (
                len(records_by_cell[cell]),
                distinct(records_by_cell[cell], "point"),
                distinct(records_by_cell[cell], "datasetkey"),
            )
            expected.append((res, cell, *counts, *date_range(records_by_cell[cell])))
    assert_result(
        run(grid.hex_cell_summary),
        """res int, cell_id bigint, occurrences bigint, points bigint, datasets bigint,
           first_date date, last_date date""",
        expected,
    )


def test_hex_cell_summary_shuffles_dataset_keys_as_integers(spark, handmade):
    shuffles = shuffled_columns(grid.hex_cell_summary(spark, handmade))
    key_types = [
        columns["datasetkey"] for columns in shuffles if "datasetkey" in columns
    ]
    assert key_types == ["integer"] * 3


@pytest.mark.parametrize("one, other", [("a", ""), COLLIDING_KEYS])
def test_hex_cell_summary_handles_edge_cases(spark, tmp_path, either_size, one, other):
    early, late = date(1990, 1, 1), date(2020, 1, 1)
    records = [
        (0.0, 0.5, one, late),
        (0.0, 0.5, one, late),
        (-0.0, 0.5, other, None),
        (0.5, 1.0, None, early),
        (None, 0.5, "unlocated", date(1900, 1, 1)),
        (math.nan, 0.5, "unlocated", None),
    ]
    columns = ("decimallatitude", "decimallongitude", "datasetkey", "eventdate")
    database = write_tables(
        tmp_path,
        occurrences=[dict(zip(columns, record), occurrence_id=1) for record in records],
        hex_vertices=[
            (west, 5, order, x, y, 0)
            for west in range(3)
            for order, (x, y) in enumerate(geometry.box(west, -1, west + 1, 1))
        ],
    )
    assert_same(
        rows(grid.hex_cell_summary(spark, database)),
        [
            (5, 0, 4, 2, 2, early, late),
            (5, 1, 1, 1, 0, early, early),
            (5, 2, 0, 0, 0, None, None),
        ],
    )


def test_hops_to_sampled_cell(run, model):
    adjacency = model.neighbours(6)
    counts = Counter(
        cell for record in model.located for cell in model.cells_at(6)[record.point]
    )
    frontier = {
        cell: (0, cell)
        for cell, n in counts.items()
        if n * len(adjacency) >= 10 * counts.total()
    }
    visited = {}
    while frontier:
        visited |= frontier
        candidates = [
            ((hops + 1, seed), dst)
            for src, (hops, seed) in frontier.items()
            for dst in adjacency[src]
        ]
        frontier = {
            dst: best
            for best, dst in sorted(candidates, reverse=True)
            if dst not in visited
        }
    assert_result(
        run(grid.hops_to_sampled_cell),
        "cell_id bigint, hops int, nearest_cell_id bigint",
        [(cell, *visited.get(cell, (None, None))) for cell in adjacency],
    )


def test_thin_occurrences_by_cell(run, model):
    cells_by_point = model.cells_at(6)
    eligible = (
        record
        for record in model.located
        if record.specieskey is not None and cells_by_point[record.point]
    )
    groups = grouped(
        eligible, lambda record: (record.specieskey, cells_by_point[record.point][0])
    )
    ids = {
        key: sorted(record.occurrence_id for record in records)
        for key, records in groups.items()
    }

    result = run(grid.thin_occurrences_by_cell)
    assert_columns(
        result,
        "specieskey bigint, cell_id bigint, draw_no int, available bigint, occurrence_id bigint",
    )
    actual = rows(result)
    assert_same(
        [row[:4] for row in actual],
        [
            (*key, n + 1, len(group))
            for key, group in ids.items()
            for n in range(min(5, len(group)))
        ],
    )
    assert len({row[4] for row in actual}) == len(actual)
    # Check for sampling bias: the mean percentile rank of sampled IDs in their group should be ~0.5.
    centred_ranks = [
        (ids[row[:2]].index(row[4]) + 0.5) / row[3] - 0.5 for row in actual
    ]
    assert (
        abs(sum(centred_ranks))
        <= 4 * (sum(row[3] > 5 for row in actual) / 12) ** 0.5 + 1e-6
    )


def test_construct_hex_grid_rejects_missing_pentagons(spark, tmp_path):
    vertices = rows(hexgrid.hex_grid(spark, 0).where("cell_id > 1"))
    with pytest.raises(ValueError, match="12 pentagons"):
        grid.construct_hex_grid(spark, write_tables(tmp_path, hex_vertices=vertices))


def test_geocode_constructed_grid(spark, handmade, tmp_path):
    model, expected = Model(handmade), []
    countries = {key: country.shape for key, country in model.countries.items()}
    for res in (3, 5):
        vertices = sorted(rows(hexgrid.hex_grid(spark, res).where("centroid = 0")))
        rings = grouped(vertices, lambda row: row[0]).items()
        shapes = {
            cell: split_at_antimeridian([vertex[3:5] for vertex in ring])
            for cell, ring in rings
        }
        cells = {cell: shape for cell, shape in shapes.items() if shape}
        pairs = geometry.intersecting_bbox_pairs(cells, countries)
        land_cells = {
            c: cells[c]
            for c, key in pairs
            if geometry.intersects(cells[c], countries[key])
        }
        records_by_cell = model.records_by(model.covering(land_cells.items()))
        expected += [
            (
                res,
                cell,
                len(records),
                distinct(records, "point"),
                distinct(records, "specieskey"),
            )
            for cell in land_cells
            for records in [records_by_cell[cell]]
        ]
    assert_result(
        grid.geocode_constructed_grid(spark, handmade, str(tmp_path), "900,300"),
        "res int, cell_id bigint, occurrences bigint, points bigint, species bigint",
        expected,
    )
    assert {len(fields) for fields in read_tsv_rows(tmp_path / "geocoded/res=5")} == {5}
