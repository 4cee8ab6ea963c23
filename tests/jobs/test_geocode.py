"""Tests for the geocoding jobs and their output files."""

import logging
import re
from collections import Counter

from polypin.plans import geocode
from tests.support import geometry, shapefile_bytes
from tests.support.compare import (
    assert_columns,
    assert_result,
    assert_same,
    rows,
    read_tsv_rows,
)

ALSO_ON = ["sf0.001", "handmade-as-if-huge"]


def centroid_pairs(model):
    return [
        (key, *model.centroid_buffers[key][0], *point)
        for point in model.points
        for key in model.centroids_at[point]
    ]


def recovered_ids(model):
    pairs = centroid_pairs(model)
    return [
        (*pair[1:], r.occurrence_id)
        for pair in pairs
        for r in model.records_at[pair[-2:]]
    ]


def test_geocode_shapefile_layer(spark, run, model, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "polypin"):
        result = run(geocode.geocode_shapefile_layer, str(tmp_path))
    assert_columns(
        result,
        """polygon_wkt string, id bigint, iso2 string, iso3 string, source string,
           point_wkt string, lat double, lon double""",
    )
    expected = []
    for lat, lon in model.points:
        for plot in (
            model.shapefile_shapes[i] for i in model.shapefile_shapes_at[lat, lon]
        ):
            attrs = {name: value for name, _, value in plot.fields}
            if plot.file.layer == "survey_plots":
                text_attrs = [attrs.get(name) for name in ("iso2", "iso3", "source")]
                expected.append(
                    (
                        plot.shape,
                        attrs["ID"] and int(attrs["ID"]),
                        *text_attrs,
                        lon,
                        lat,
                        lat,
                        lon,
                    )
                )
    actual = [
        (
            geometry.parse_wkt(polygon),
            *fields,
            *map(float, point[7:-1].split()),
            lat,
            lon,
        )
        for polygon, *fields, point, lat, lon in rows(result)
    ]
    assert_same(actual, expected)
    assert [len(fields) for fields in read_tsv_rows(tmp_path)] == [8] * len(expected)
    assert f"Saved {len(expected)} rows" in caplog.text
    plot_files = (
        file for file in model.table("shapefiles") if file.layer == "survey_plots"
    )
    assert_same(
        rows(spark.read.parquet(f"{tmp_path}/_unsound").select("status")),
        [
            (status,)
            for status in map(shapefile_bytes.status, plot_files)
            if status != "sound"
        ],
    )


def test_geocode_country_centroids(run, model):
    assert_result(
        run(geocode.geocode_country_centroids),
        "id bigint, iso2 string, iso3 string, source string, lat double, lon double",
        centroid_pairs(model),
    )


def test_geocode_institutions_overwrites_existing_output(run, model, tmp_path):
    (tmp_path / "part-earlier.txt").write_text("left\tover\n")
    expected = [
        (key, site.institution_type, site.country, site.source_name, *point)
        for point in model.points
        for key in model.institutions_at[point]
        for site, _ in [model.institution_buffers[key]]
    ]
    assert_result(
        run(geocode.geocode_institutions, str(tmp_path)),
        "id bigint, type string, iso3 string, source string, lat double, lon double",
        expected,
    )
    assert [len(fields) for fields in read_tsv_rows(tmp_path)] == [8] * len(expected)


def test_geocode_hex_grid(run, model, tmp_path):
    expected = [
        (res, cell, *point)
        for res in (5, 6)
        for point in model.points
        for cell in model.cells_at(res)[point]
    ]
    result = run(geocode.geocode_hex_grid, str(tmp_path))
    assert_result(result, "res int, cell_id bigint, lat double, lon double", expected)
    written = [
        (res, *fields)
        for res in (5, 6)
        for fields in read_tsv_rows(tmp_path / f"res={res}")
    ]
    assert_same(
        [(res, int(cell), float(y), float(x)) for res, _, cell, _, y, x in written],
        expected,
    )


def test_recover_occurrence_ids(run, model):
    assert_result(
        run(geocode.recover_occurrence_ids),
        "iso2 string, iso3 string, source string, lat double, lon double, occurrence_id bigint",
        recovered_ids(model),
    )


def test_count_by_centroid_source(run, model):
    assert_result(
        run(geocode.count_by_centroid_source),
        "source string, matches bigint",
        Counter(row[2] for row in recovered_ids(model)).items(),
    )


def test_geocode_protected_areas(spark, run, model, tmp_path):
    assert_result(
        run(geocode.geocode_protected_areas, str(tmp_path)),
        "area_id bigint, occurrence_id bigint, designation string, iso3 string",
        [
            (
                key,
                record.occurrence_id,
                model.areas[key].designation,
                model.areas[key].iso3,
            )
            for record in model.located
            for key in model.areas_at[record.point]
        ],
    )
    assert_same(
        rows(spark.read.parquet(f"{tmp_path}/unreadable").select("area_id")),
        [(area.area_id,) for area in model.table("protected_areas") if not area.shape],
    )


def test_geocode_tsv_round_trip(run, model):
    assert_result(
        run(geocode.geocode_tsv_round_trip),
        "area_id bigint, area_name string, listed_on date, lat double, lon double",
        [
            (key, model.areas[key].area_name, model.areas[key].listed_on, *point)
            for point in model.points
            for key in model.areas_at[point]
        ],
    )


def test_geocode_county_sample_returns_rows_for_each_copy(run, model):
    counties = [
        area for area in model.admin("county").values() if area.admin_name == "Orvessa"
    ]
    pieces_by_point = model.covering(
        ((county.admin_id, piece), [polygon])
        for county in counties
        for piece, polygon in enumerate(county.shape, start=1)
    )
    assert_result(
        run(geocode.geocode_county_sample),
        "admin_id bigint, piece int, copy_no int, lat double, lon double",
        [
            (*key, copy, *p)
            for p in model.points
            for key in pieces_by_point[p]
            for copy in (1, 2, 3)
        ],
    )


def test_exchange_plain_tsv(spark, run, model, tmp_path):
    def normalize_text(text):
        return re.sub("[\r\n]", " ", text or "").strip(" \t") or None

    expected = [
        (
            key,
            *map(
                normalize_text, (site.institution_type, site.country, site.source_name)
            ),
            *point,
        )
        for point in model.points
        for key in model.institutions_at[point]
        for site, _ in [model.institution_buffers[key]]
    ]
    result = run(geocode.exchange_plain_tsv, str(tmp_path))
    assert_result(
        result.drop("line"),
        f"{geocode.INSTITUTION_ATTRIBUTES}, lat double, lon double, occurrences bigint",
        [(*row, len(model.records_at[row[-2:]])) for row in expected],
    )
    lines = [("\t".join(fields),) for fields in read_tsv_rows(tmp_path)]
    assert_same(rows(result.select("line")), lines)
    inferred_df = spark.read.csv(
        str(tmp_path), sep="\t", header=False, inferSchema=True
    )
    assert_same(rows(inferred_df.drop("_c0", "_c5")), expected)
