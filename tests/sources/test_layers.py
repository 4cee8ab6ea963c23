"""Tests for reading and writing layers as Parquet and shapefiles."""

from datetime import date

import pytest
from pyspark.errors import PythonException, SparkRuntimeException

from polypin.functions.shapes import SHAPE_TYPE
from polypin.sources import shapefiles
from polypin.sources.layers import validate_layer, load_layer
from polypin.sources.shapefiles import writer
from polypin.sources.shapefiles.writer import encode_path_segment
from polypin.workspace import checkpoint
from tests.support.compare import assert_columns, assert_same, rows
from tests.support.frames import frame, make_layer_df, shape_to_tuples
from tests.support.geometry import box

SQUARE = [[box(0, 0, 1, 1)]]


def test_layer_round_trips_across_multiple_files_and_slices(spark, tmp_path):
    schema = f"id bigint, name string, size double, day date, sure boolean, shape {SHAPE_TYPE}"
    values = [("Łąka\t森", 0.1, date(2020, 2, 29), True), (None, None, None, None)]
    input_rows = [
        (n, *values[n % 2], [[box(n, 0, n + 4, 4)[::-1], box(n + 1, 1, n + 2, 2)]])
        for n in range(150)
    ]
    path = str(tmp_path / "layer")
    files = shapefiles.write_shapefiles(
        frame(spark, schema, input_rows), path, file_bytes=25_000
    )
    assert files.count() == 3

    records = checkpoint(
        shapefiles.ShapefileFolder(spark, path).records(slice_bytes=5_000)
    )
    result = shapefiles.as_layer(records).select("attributes.*", "shape")
    assert_columns(result, schema)
    assert_same(
        [(*row[:-1], shape_to_tuples(row[-1])) for row in rows(result)], input_rows
    )


def test_write_shapefiles_does_not_overwrite_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        shapefiles.write_shapefiles(make_layer_df(spark, [SQUARE]), str(tmp_path))


def test_encode_path_segment_prevents_path_traversal():
    names = ["..", "../x", "/x", "_x", ".x", "%2E.", "", None, "(null)", "a b"]
    segments = [encode_path_segment(name) for name in names]
    assert len(set(segments)) == len(names)
    assert not any("/" in segment or segment[0] in "._" for segment in segments)


def test_load_layer_rejects_non_wgs84_crs(spark, tmp_path):
    path = str(tmp_path / "layer")
    make_layer_df(spark, [SQUARE]).selectExpr("*", "3857 AS srid").write.parquet(path)
    with pytest.raises(SparkRuntimeException, match="not marked as WGS84"):
        load_layer(spark, path).collect()


def test_validate_layer_rejects_unclosed_ring(spark):
    with pytest.raises(ValueError, match="1 of the 2 shapes"):
        validate_layer(
            make_layer_df(spark, [SQUARE, [[box(0, 0, 1, 1)[:-1]]]]), "trial"
        )


def test_export_can_be_rerun_but_fails_on_stale_files(spark, tmp_path, monkeypatch):
    def export(count):
        layer = make_layer_df(spark, [SQUARE] * count).selectExpr(
            "*", "concat('a b', id) AS name"
        )
        shapefiles.write_shapefiles(layer, f"{tmp_path}/layer", folder_by="name")
        return shapefiles.open_folder(spark, f"{tmp_path}/layer").records().count()

    with monkeypatch.context() as patch, pytest.raises(PythonException):
        patch.setattr(writer, "write_table", None)
        export(2)
    assert [export(2), export(2), export(3)] == [2, 2, 3]
    with pytest.raises(FileExistsError, match="left over"):
        export(2)


def test_large_prj_file_is_not_truncated(spark, tmp_path):
    shapefiles.write_shapefiles(make_layer_df(spark, [SQUARE]), f"{tmp_path}/layer")
    text = writer.WGS84_PRJ.replace("[", " " * 2_000_000 + "[", 1)
    (tmp_path / "layer/part-00000.prj").write_text(text)
    files = shapefiles.open_folder(spark, f"{tmp_path}/layer").files
    assert rows(files.select("status", "prj")) == [("sound", text)]
