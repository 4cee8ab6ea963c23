"""End-to-end CLI tests, from building a layer to saving the result."""

import inspect
from pathlib import Path

import pytest

import polypin
from polypin import cli, settings
from polypin.catalog import JOBS
from polypin.sources.layers import load_layer, save_layer
from polypin.sources.shapefiles import write_shapefiles
from tests.support.compare import rows, read_tsv_rows
from tests.support.frames import frame, make_layer_df, shape_to_tuples
from tests.support.geometry import box, parse_wkt
from tests.support.model import Model, covering
from tests.support.world import HOT_POINT

PACKAGE_DIR = Path(polypin.__file__).parent


@pytest.fixture(autouse=True)
def in_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "submitted_session", lambda _: spark)


@pytest.mark.parametrize(
    ("layer_format", "save"), [("shapefile", write_shapefiles), ("parquet", save_layer)]
)
def test_geocode_reads_configured_table_from_given_database(
    spark, tmp_path, configure, layer_format, save
):
    database = f"trial_{layer_format}"
    spark.sql(f"CREATE DATABASE {database}")
    records_df = frame(
        spark, "decimallatitude double, decimallongitude double", [(1, 3), (3, 1)] * 2
    )
    records_df.write.saveAsTable(f"{database}.sightings")
    configure(f"{settings.TABLE_KEY_PREFIX}occurrences", "sightings")
    layer_path = str(tmp_path / "layer")
    output_path = str(tmp_path / "pairs")
    save(make_layer_df(spark, [[[box(0, 0, 4, 2)]]]), layer_path)

    cli.main(["geocode", layer_path, output_path, database, "--format", layer_format])
    assert [row[1:] for row in read_tsv_rows(output_path)] == [
        ["0", "POINT (3.0 1.0)", "1.0", "3.0"]
    ]


def test_run_passes_options_and_saves_result(spark, handmade, tmp_path):
    lat, lon = map(str, HOT_POINT)
    bbox_args = ["--west", lon, "--east", lon, "--south", lat, "--north", lat]
    result_path = str(tmp_path / "result")
    cli.main(
        ["run", "occurrences_in_window", handmade, *bbox_args, "--result", result_path]
    )
    assert set(rows(spark.read.parquet(result_path).select("lat", "lon"))) == {
        HOT_POINT
    }


def test_every_job_is_listed_with_its_summary(capsys):
    cli.main(["jobs"])
    summaries = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert summaries == {
        name: inspect.getdoc(job).splitlines()[0] for name, job in JOBS.items()
    }


def test_readme_documents_every_job():
    readme = (PACKAGE_DIR.parent / "README.md").read_text()
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_every_sql_file_matches_a_job():
    for package in ("plans", "streaming"):
        assert {
            path.stem for path in PACKAGE_DIR.glob(f"{package}/sql/*.sql")
        } <= JOBS.keys()


@pytest.mark.parametrize(
    ("name", "below"),
    [
        ("build_country_centroid_layer", ""),
        ("build_institution_layer", ""),
        ("build_hex_layer", "layers"),
        ("build_land_grid_layer", ""),
        ("build_county_sample_layer", ""),
        ("build_uncertainty_layer", ""),
        ("build_species_range_layer", ""),
        ("construct_hex_grid", "layer"),
        ("read_shapefile_shapes", ""),
        ("reproject_shapefile_layer", "layer"),
    ],
)
def test_every_saved_layer_can_be_geocoded(spark, handmade, tmp_path, name, below):
    layer_path = f"{tmp_path}/built/{below}"
    output_path = f"{tmp_path}/pairs"
    JOBS[name](spark, handmade, f"{tmp_path}/built")
    cli.main(["geocode", layer_path, output_path, handmade, "--format", "parquet"])

    shapes = [
        shape_to_tuples(shape)
        for (shape,) in rows(load_layer(spark, layer_path).select("shape"))
    ]
    matches = covering(enumerate(shapes), Model(handmade).points)
    expected = [
        (shapes[i], *point) for point, indices in matches.items() for i in indices
    ]
    actual = [
        (parse_wkt(row[0]), *map(float, row[-2:])) for row in read_tsv_rows(output_path)
    ]
    assert expected and sorted(actual) == sorted(expected)
