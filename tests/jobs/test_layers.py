"""Tests for the jobs that build the standard layers."""

import pytest

from polypin.functions.wkt import to_wkt
from polypin.plans import layers
from polypin.sources.layers import load_layer
from tests.support import geometry
from tests.support.compare import (
    EXTENT_COLUMNS,
    assert_columns,
    assert_result,
    assert_same,
    rows,
)


def assert_saved_pieces(spark, path, buffers):
    saved_rows = rows(load_layer(spark, str(path)).select("id", to_wkt()))
    assert_same(
        [(key, *geometry.extent(geometry.parse_wkt(wkt))) for key, wkt in saved_rows],
        [
            (key, *geometry.extent([[piece]]))
            for key, (_, ring) in buffers.items()
            for piece in geometry.cut(ring).values()
        ],
        tolerance=1e-9,
    )


def test_build_country_centroid_layer(spark, run, model, tmp_path):
    assert_result(
        run(layers.build_country_centroid_layer, str(tmp_path)),
        "id bigint, corner int, iso2 string, iso3 string, source string, lon double, lat double",
        [
            (key, vertex_index, *site, *ring[vertex_index])
            for key, (site, ring) in model.centroid_buffers.items()
            for vertex_index in range(20)
        ],
        tolerance=1e-9,
    )
    assert_saved_pieces(spark, tmp_path, model.centroid_buffers)


def test_build_institution_layer(spark, run, model, tmp_path):
    assert_result(
        run(layers.build_institution_layer, str(tmp_path)),
        """id bigint, corner int, institution_id bigint, type string, iso3 string, source string,
           lon double, lat double""",
        [
            (
                key,
                k,
                site.institution_id,
                site.institution_type,
                site.country,
                site.source_name,
                *ring[k],
            )
            for key, (site, ring) in model.institution_buffers.items()
            for k in range(20)
        ],
        tolerance=1e-9,
    )
    assert_saved_pieces(spark, tmp_path, model.institution_buffers)


def test_build_hex_layer(spark, run, model, tmp_path):
    result = run(layers.build_hex_layer, str(tmp_path))
    assert_columns(
        result,
        f"""res int, cell_id bigint, piece string, corners int, {EXTENT_COLUMNS}, area_deg2 double,
            wkt string""",
    )

    def measure_ring(ring):
        return len(set(ring)), *geometry.extent([[ring]]), abs(geometry.shoelace(ring))

    expected = [
        (*cell, name, *measure_ring(piece))
        for cell, ring in model.grid_rings.items()
        for name, piece in geometry.cut(ring).items()
    ]
    actual = rows(result)
    assert_same([row[:-1] for row in actual], expected, tolerance=1e-9)
    assert_same(
        [(*r[:3], *measure_ring(geometry.parse_wkt(r[-1])[0][0])) for r in actual],
        expected,
        1e-9,
    )
    assert_same(
        rows(spark.read.parquet(f"{tmp_path}/polar_cells").select("res", "cell_id")),
        [cell for cell, ring in model.grid_rings.items() if not geometry.cut(ring)],
    )
    assert load_layer(spark, f"{tmp_path}/layers/res=5").count() == sum(
        r[0] == 5 for r in actual
    )


def test_build_land_grid_layer(run, model):
    result = run(layers.build_land_grid_layer)
    assert_columns(
        result, "cell_id bigint, countries bigint, first_iso3 string, wkt string"
    )

    def compute_area(shape):
        return sum(abs(geometry.shoelace(ring)) for ring in geometry.rings(shape))

    assert_same(
        [(*row[:3], compute_area(geometry.parse_wkt(row[3]))) for row in rows(result)],
        [
            (
                cell,
                len(country_codes),
                min(country_codes),
                compute_area(model.cells(5)[cell]),
            )
            for cell, country_codes in model.land_cells.items()
        ],
        tolerance=1e-9,
    )


def test_build_county_sample_layer(run, model):
    assert_result(
        run(layers.build_county_sample_layer),
        f"admin_id bigint, piece int, copy_no int, vertices int, {EXTENT_COLUMNS}, wkt string",
        [
            (
                key,
                piece,
                copy,
                sum(map(len, polygon)),
                *geometry.extent([polygon]),
                [polygon],
            )
            for key, county in model.admin("county").items()
            if county.admin_name == "Orvessa"
            for piece, polygon in enumerate(county.shape, start=1)
            for copy in (1, 2, 3)
        ],
    )


def test_build_uncertainty_layer(run, model):
    circles = {
        (*record.point, record.coordinateuncertaintyinmeters or 0)
        for record in model.located
    }
    circles = [
        circle
        for circle in circles
        if abs(circle[0]) <= 85 and 1 <= circle[2] <= 500000
    ]
    assert_result(
        run(layers.build_uncertainty_layer),
        f"lat double, lon double, radius_m double, piece string, {EXTENT_COLUMNS}",
        [
            (*circle, name, *geometry.extent([[piece]]))
            for circle, ring in zip(circles, geometry.buffer_rings(circles, steps=60))
            for name, piece in geometry.cut(ring).items()
        ],
        tolerance=2e-9,
    )


def test_buffers_accept_custom_radius_unless_it_could_enclose_a_pole(
    spark, database, model
):
    result = layers.build_institution_layer(spark, database, radius_m=25_000.0)
    sites = [site for site, _ in model.institution_buffers.values()]
    rings = geometry.buffer_rings([(*site.point, 25_000) for site in sites], steps=40)
    assert_same(
        rows(result.select("id", "corner", "lon", "lat")),
        [
            (key, k, *ring[k])
            for key, ring in enumerate(rings, start=1)
            for k in range(20)
        ],
        tolerance=1e-8,
    )
    with pytest.raises(ValueError, match="radius"):
        layers.build_country_centroid_layer(spark, database, radius_m=200_000.0)
