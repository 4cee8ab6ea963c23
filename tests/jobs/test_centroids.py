"""Tests for the jobs that build the centroid table."""

from collections import Counter

from polypin.plans import centroids
from tests.support.compare import assert_result


def test_flatten_gazetteer_features(run, model):
    assert_result(
        run(centroids.flatten_gazetteer_features),
        """response_id bigint, feature_no int, status string, parse_pattern string, radius string,
           lon double, lat double""",
        model.features,
    )


def test_country_name_variants(run, model):
    query_counts = Counter(
        response.asked_name for response in model.table("gazetteer_responses")
    )
    assert_result(
        run(centroids.country_name_variants),
        "iso2c string, iso3c string, variant string, times_asked bigint",
        [(*row, query_counts[row[2]]) for row in model.name_variants],
    )


def test_build_gazetteer_centroids(run, model):
    assert_result(
        run(centroids.build_gazetteer_centroids),
        "variant string, lon double, lat double, iso2 string, iso3 string, source string",
        model.gazetteer_centroids,
    )


def test_build_centroid_table_overwrites_previous_output(run, model, tmp_path):
    run(centroids.build_centroid_table, str(tmp_path))
    assert_result(
        run(centroids.build_centroid_table, str(tmp_path)),
        """iso2 string, iso3 string, lon double, lat double, source string, country_name string,
           area_km2 double""",
        model.centroids,
    )


def test_land_area_of_centroid_countries(run, model):
    codes_with_centroid = {centroid[0] for centroid in model.centroids}
    assert_result(
        run(centroids.land_area_of_centroid_countries),
        "iso2 string, obs_year int, area_km2 double, large_enough boolean",
        [
            (iso2, year, area, (area or 0) >= 10000)
            for (iso2, year), area in model.land_areas.items()
            if iso2 in codes_with_centroid
        ],
    )
