"""Tests for the country boundary analysis jobs."""

import math
from collections import Counter
from functools import cache

from polypin.plans import countries
from tests.support import geometry
from tests.support.compare import (
    assert_result,
    assert_same,
    date_range,
    distinct,
    grouped,
    rows,
)
from tests.support.model import covering


def country_distances(model):
    """Return a function giving the distance in metres from a point to each country in a radius."""
    boundaries = {
        k: (geometry.edges(c.shape), geometry.extent(c.shape))
        for k, c in model.countries.items()
    }

    @cache
    def get_distances(point, radius_m):
        (lat, lon), distances = point, {}
        scale = math.cos(math.radians(lat))
        radius_deg = radius_m / 111195 + 1e-6
        for key, (edges, (west, east, south, north)) in boundaries.items():
            if south - radius_deg <= lat <= north + radius_deg:
                candidate_lons = [
                    x
                    for x in (lon - 360, lon, lon + 360)
                    if max(west - x, x - east) * scale <= radius_deg
                ]
                edge_distances = (
                    geometry.distance_to_edges(edges, x, lat, scale)
                    for x in candidate_lons
                )
                distances[key] = (
                    0
                    if key in model.countries_at[point]
                    else 111195 * min(edge_distances, default=math.inf)
                )
        return {
            key: distance_m
            for key, distance_m in distances.items()
            if distance_m <= radius_m
        }

    return get_distances


def test_geocode_admin_areas(run, model):
    assert_result(
        run(countries.geocode_admin_areas),
        "lat double, lon double, iso3 string, county_id bigint, countries bigint, counties bigint",
        [
            (
                *point,
                min(model.codes_at(point, "iso3"), default=None),
                min(model.counties_at[point], default=None),
                len(model.countries_at[point]),
                len(model.counties_at[point]),
            )
            for point in model.points
        ],
    )


def test_approx_country_lookup_matches_exact_lookup(run, model):
    assert_result(
        run(countries.approx_country_lookup),
        "occurrence_id bigint, iso3 string",
        [
            (r.occurrence_id, min(model.codes_at(r.point, "iso3"), default=None))
            for r in model.located
        ],
    )


def test_export_occurrences_by_country(spark, database, run, model, tmp_path):
    (tmp_path / "folder=GONE").mkdir()
    partitioned_records = [
        (code, r)
        for r in model.records
        for code in model.codes_at(r.point, "iso3") or ["unmatched"]
    ]
    expected = []
    for folder, entries in grouped(partitioned_records, lambda entry: entry[0]).items():
        ids = [record.occurrence_id for _, record in entries]
        expected.append(
            (
                folder,
                len(ids),
                len({r.datasetkey for _, r in entries}),
                min(ids),
                max(ids),
            )
        )
    assert_result(
        run(countries.export_occurrences_by_country, str(tmp_path)),
        "folder string, records bigint, datasets bigint, first_id bigint, last_id bigint",
        expected,
    )
    assert not (tmp_path / "folder=GONE").exists()
    columns = spark.read.parquet(f"{database}/occurrences.parquet").columns
    assert_same(
        rows(spark.read.parquet(str(tmp_path)).select("folder", *columns)),
        [
            (folder, *(getattr(record, name) for name in columns))
            for folder, record in partitioned_records
        ],
    )


def test_country_mismatch_counts(run, model):
    def get_stated_and_geocoded_iso2(record):
        codes = model.codes_at(record.point, "iso2")
        return record.stated, (
            record.stated if record.stated in codes else min(codes, default=None)
        )

    assert_result(
        run(countries.country_mismatch_counts),
        "stated_iso2 string, found_iso2 string, records bigint, datasets bigint",
        [
            (*key, len(records), distinct(records, "datasetkey"))
            for key, records in grouped(
                model.located, get_stated_and_geocoded_iso2
            ).items()
        ],
    )


def test_suggest_coordinate_fixes(run, model):
    def get_candidate_fixes(record):
        lat = record.decimallatitude
        lon = record.decimallongitude
        if (
            lat is None
            or lon is None
            or record.stated in model.codes_at(record.point, "iso2")
        ):
            return []
        names = ("negate_lat", "negate_lon", "negate_both", "swap", "wrap_lon")
        points = ((-lat, lon), (lat, -lon), (-lat, -lon), (lon, lat), (lat, lon - 360))
        return [
            (name, point)
            for name, point in zip(names, points)
            if geometry.is_valid_coordinate(*point)
        ]

    layer = [(country.iso2, country.shape) for country in model.countries.values()]
    codes_by_point = covering(
        layer, [point for r in model.records for _, point in get_candidate_fixes(r)]
    )
    expected = []
    for record in model.records:
        matching_fixes = [
            (name, *point)
            for name, point in get_candidate_fixes(record)
            if record.stated in codes_by_point[point]
        ]
        expected += [(record.occurrence_id, *fix) for fix in matching_fixes[:1]]
    assert_result(
        run(countries.suggest_coordinate_fixes),
        "occurrence_id bigint, fix string, lat double, lon double",
        expected,
    )


def test_nearest_country_offshore(run, model):
    get_distances = country_distances(model)
    expected = []
    for point in model.points:
        if not model.countries_at[point] and (distances := get_distances(point, 50000)):
            min_distance_m = min(distances.values())
            key = min(
                key
                for key, distance_m in distances.items()
                if distance_m <= min_distance_m + 0.001
            )
            expected.append((*point, key, model.countries[key].iso3, min_distance_m))
    assert_result(
        run(countries.nearest_country_offshore),
        "lat double, lon double, admin_id bigint, iso3 string, distance_m double",
        expected,
        tolerance=1e-5,
    )


def test_border_ambiguous_occurrences(run, model):
    get_distances = country_distances(model)
    expected = []
    for record in model.located:
        radius_m = record.coordinateuncertaintyinmeters or 0
        if 0 < radius_m < math.inf:
            codes = sorted(
                {
                    model.countries[key].iso3
                    for key in get_distances(record.point, radius_m)
                }
            )
            if len(codes) > 1:
                expected.append((record.occurrence_id, len(codes), ",".join(codes)))
    assert_result(
        run(countries.border_ambiguous_occurrences),
        "occurrence_id bigint, countries bigint, iso3_list string",
        expected,
    )


def test_admin_count_rollup(run, model):
    counties = model.admin("county")

    def get_rollup_scopes(county_ids):
        scope_pairs = (
            (("county", counties[k].iso3, k), ("country", counties[k].iso3, None))
            for k in county_ids
        )
        return {
            scope for pair in scope_pairs for scope in (*pair, ("world", None, None))
        }

    records_by_scope = model.records_by(
        {point: get_rollup_scopes(model.counties_at[point]) for point in model.points}
    )
    assert_result(
        run(countries.admin_count_rollup),
        "scope string, iso3 string, admin_id bigint, occurrences bigint, species bigint",
        [
            (
                *scope,
                len(records_by_scope[scope]),
                distinct(records_by_scope[scope], "specieskey"),
            )
            for scope in get_rollup_scopes(counties) | {("world", None, None)}
        ],
    )


def test_country_species_checklist(run, model):
    records_by_country = model.records_by(
        {point: model.codes_at(point, "iso3") for point in model.points}
    )
    entries = [
        (iso3, species, len(group), *date_range(group))
        for iso3, records in records_by_country.items()
        for species, group in grouped(records, lambda record: record.specieskey).items()
        if species is not None
    ]
    countries_per_species = Counter(entry[1] for entry in entries)
    assert_result(
        run(countries.country_species_checklist),
        """iso3 string, specieskey bigint, records bigint, first_date date, last_date date,
           only_here boolean""",
        [(*entry, countries_per_species[entry[1]] == 1) for entry in entries],
    )


def test_check_centroids_against_borders(run, model):
    centroids = {
        (c[1], c[4], (c[3], c[2]))
        for c in model.centroids
        if geometry.is_valid_coordinate(c[3], c[2])
    }
    layer = [(country.iso3, country.shape) for country in model.countries.values()]
    codes_by_point = covering(layer, [centroid[2] for centroid in centroids])
    expected = []
    for iso3, source, point in centroids:
        other_points = [
            other
            for code, other_source, other in centroids
            if code == iso3 and other_source != source
        ]
        is_inside = iso3 in codes_by_point[point] if iso3 in dict(layer) else None
        min_distance_m = min(
            geometry.great_circle_distances(point, other_points).tolist(), default=None
        )
        expected.append(
            (
                iso3,
                source,
                *point[::-1],
                is_inside,
                min(codes_by_point[point], default=None),
                min_distance_m,
            )
        )
    assert_result(
        run(countries.check_centroids_against_borders),
        """iso3 string, source string, lon double, lat double, inside boolean, found_iso3 string,
           other_source_m double""",
        expected,
        tolerance=1e-5,
    )
