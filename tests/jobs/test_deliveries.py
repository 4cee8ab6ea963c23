"""Tests for the shapefile jobs, checked against an independent shapefile reader."""

import math
import re
from collections import Counter
from types import SimpleNamespace

import pytest

from polypin.plans import deliveries, inputs
from polypin.sources import shapefiles
from polypin.sources.tables import read_table
from tests.support import geometry, shapefile_bytes
from tests.support.compare import (
    EXTENT_COLUMNS,
    assert_result,
    assert_same,
    grouped,
    rows,
)
from tests.support.world import REGIONAL_BOXES


def test_audit_shapefiles(spark, run, model, tmp_path):
    expected = [
        (
            file.file_stem,
            file.layer,
            status,
            (len(file.shx) - 100) // 8 if status == "sound" else None,
        )
        for file in model.table("shapefiles")
        for status in [shapefile_bytes.status(file)]
    ]
    result = run(deliveries.audit_shapefiles, str(tmp_path))
    assert_result(
        result,
        "file_stem string, layer string, status string, records bigint",
        expected,
    )
    quarantine_df = (
        spark.read.parquet(str(tmp_path))
        .where("outcome = 'quarantine'")
        .drop("outcome")
    )
    assert_same(rows(quarantine_df), [row for row in expected if row[2] != "sound"])


def test_read_shapefile_shapes(run, model):
    assert_result(
        run(deliveries.read_shapefile_shapes),
        f"""file_stem string, record_no int, layer string, rings int, holes int, vertices int,
            {EXTENT_COLUMNS}, wkt string""",
        [
            (
                *(
                    record.file.file_stem,
                    record.number,
                    record.file.layer,
                    len(record.rings),
                ),
                sum(geometry.shoelace(ring) > 0 for ring in record.rings),
                sum(map(len, record.rings)),
                *geometry.extent(record.shape),
                record.shape,
            )
            for record in model.shapefile_shapes
        ],
    )


def test_read_shapefile_attributes(run, model):
    expected = []
    for record in model.shapefile_records:
        name_counts = Counter()
        for field_no, (raw, dtype, value) in enumerate(record.fields, start=1):
            name = "_".join(
                re.findall("[a-z0-9]+", re.sub("([a-z])([A-Z])", r"\1 \2", raw).lower())
            )
            name_counts[name] += 1
            clean = name if name_counts[name] == 1 else f"{name}_{name_counts[name]}"
            expected.append(
                (
                    record.file.file_stem,
                    record.number,
                    field_no,
                    raw,
                    clean,
                    dtype,
                    value,
                )
            )
    assert_result(
        run(deliveries.read_shapefile_attributes),
        """file_stem string, record_no int, field_no int, raw_name string, clean_name string,
           field_type string, field_value string""",
        expected,
    )


def test_export_layer_shapefiles(run, model, tmp_path):
    def to_dbf_text(text):
        return (text or "").encode()[:254].decode(errors="ignore").strip(" ") or None

    assert_result(
        run(deliveries.export_layer_shapefiles, str(tmp_path / "export")),
        f"area_id bigint, iso3 string, area_name string, rings int, vertices int, {EXTENT_COLUMNS}",
        [
            (
                *(
                    key,
                    to_dbf_text(area.iso3),
                    to_dbf_text(area.area_name),
                    len(geometry.rings(area.shape)),
                ),
                len(geometry.positions(area.shape)),
                *geometry.extent(area.shape),
            )
            for key, area in model.areas.items()
        ],
    )
    folders = [path for path in (tmp_path / "export").iterdir() if path.is_dir()]
    assert len(folders) == len({area.iso3 for area in model.areas.values()})
    for path in (path for folder in folders for path in folder.glob("*.shp")):
        components = {
            ext: path.with_suffix(f".{ext}").read_bytes()
            for ext in ("shp", "shx", "dbf")
        }
        file = SimpleNamespace(**components, prj=path.with_suffix(".prj").read_text())
        assert shapefile_bytes.status(file) == "sound"
        for record in shapefile_bytes.unpack_shapefile(file):
            shape = model.areas[int(record.fields[0][2])].shape
            signs = [
                -1 if i == 0 else 1 for polygon in shape for i in range(len(polygon))
            ]
            assert all(
                geometry.shoelace(r) * s >= -1e-15 for r, s in zip(record.rings, signs)
            )


@pytest.mark.parametrize("unrelated_datums", ["refuse", "accept"])
def test_reproject_shapefile_layer(run, model, unrelated_datums):
    expected = []
    for file in model.table("shapefiles"):
        if shapefile_bytes.status(file) != "wrong_crs" or "Fancy" in file.prj:
            continue
        is_projected = "Equirectangular" in file.prj
        if not is_projected and unrelated_datums == "refuse":
            continue
        scale, conversion = (
            (math.degrees(1 / 6378137), "exact") if is_projected else (1, "approximate")
        )
        expected += [
            (
                file.file_stem,
                r.number,
                conversion,
                *(v * scale for v in geometry.extent([r.rings])),
            )
            for r in shapefile_bytes.unpack_shapefile(file)
            if r.rings and not r.deleted
        ]
    result = run(
        deliveries.reproject_shapefile_layer, None, "shapefiles", unrelated_datums
    )
    actual = rows(result.select("file_stem", "record_no", "conversion", "wkt"))
    assert_same(
        [(*r[:3], *geometry.extent(geometry.parse_wkt(r[3]))) for r in actual],
        expected,
        1e-9,
    )


def test_layer_extents(run, model):
    coordinates = {
        (record.decimallongitude, record.decimallatitude) for record in model.records
    }
    items = [
        *(
            ("occurrences", "points", [[[p]]])
            for p in coordinates
            if all(v is not None and abs(v) < 1e4 for v in p)
        ),
        *(("protected_areas", "all", area.shape) for area in model.areas.values()),
        *(
            ("admin_areas", area.admin_level, area.shape)
            for area in model.table("admin_areas")
        ),
        *(
            ("shapefiles", record.file.layer, record.shape)
            for record in model.shapefile_shapes
        ),
    ]
    assert_result(
        run(deliveries.layer_extents),
        f"origin string, layer string, items bigint, {EXTENT_COLUMNS}",
        [
            (
                *key,
                len(group),
                *geometry.extent([polygon for item in group for polygon in item[2]]),
            )
            for key, group in grouped(items, lambda item: item[:2]).items()
        ],
    )


@pytest.mark.parametrize("from_store", [False, True])
def test_geocode_regional_deliveries(spark, handmade, tmp_path, from_store):
    source = None
    if from_store:
        # This file system is only accessible to readers that use the session's Hadoop configuration.
        mount_key = "fs.viewfs.mounttable.deliveries.link./in"
        spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
        source = "viewfs://deliveries/in/shapefiles"
        shapefiles.unpack_deliveries(
            read_table(spark, handmade, "regional_shapefiles"), source
        )
    result = deliveries.geocode_regional_deliveries(
        spark, handmade, f"{tmp_path}/output", source
    )
    records = rows(inputs.records(spark, handmade, "occurrence_id"))
    assert_result(
        result.drop("file_stem"),
        "record_no int, occurrence_id bigint, id bigint, source string",
        [
            (record_no, occurrence_id, key, "pad")
            for record_no, (key, (west, south, east, north)) in enumerate(
                REGIONAL_BOXES.items(), 1
            )
            for occurrence_id, lat, lon in records
            if geometry.is_valid_coordinate(lat, lon)
            and south < lat < north
            and west < lon % 360 < east
        ],
    )
    reason_counts = Counter(
        rows(spark.read.parquet(f"{tmp_path}/output/unconverted").select("reason"))
    )
    assert reason_counts == {
        ("unreadable",): 2,
        ("unknown_system",): 2,
        ("unrelated_datum",): 1,
    }
