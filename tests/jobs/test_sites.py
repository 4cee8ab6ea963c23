"""Tests for the institution and centroid proximity jobs."""

import math
from collections import Counter

import numpy as np

from polypin.plans import sites
from tests.support import geometry
from tests.support.compare import (
    assert_columns,
    assert_result,
    assert_same,
    distinct,
    grouped,
    rows,
)


def test_occurrences_within_distance(run, model):
    coords = np.array([site.point for site in model.institutions])
    assert_result(
        run(sites.occurrences_within_distance),
        "occurrence_id bigint, institution_id bigint, distance_m double",
        [
            (record.occurrence_id, model.institutions[i].institution_id, distances_m[i])
            for point, records in model.records_at.items()
            for distances_m in [geometry.great_circle_distances(point, coords)]
            for i in np.flatnonzero(distances_m <= 2000)
            for record in records
        ],
        tolerance=1e-6,
    )


def test_nearest_institutions(run, model):
    coords = np.array([site.point for site in model.institutions])
    assert_result(
        run(sites.nearest_institutions),
        "lat double, lon double, rank int, institution_id bigint, distance_m double",
        [
            (*point, rank, model.institutions[i].institution_id, distances_m[i])
            for point in model.points
            for distances_m in [geometry.great_circle_distances(point, coords)]
            for rank, i in enumerate(
                np.argsort(distances_m, kind="stable")[:3], start=1
            )
        ],
        tolerance=1e-5,
    )


def test_institution_clusters(run, model):
    ids = [site.institution_id for site in model.institutions]
    coords = np.array([site.point for site in model.institutions])
    edges = [
        (key, ids[i])
        for key, point in zip(ids, coords)
        for i in np.flatnonzero(geometry.great_circle_distances(point, coords) <= 4000)
    ]
    cluster_by_id = geometry.components(ids, edges)
    sizes = Counter(cluster_by_id.values())
    assert_result(
        run(sites.institution_clusters),
        "institution_id bigint, cluster_id bigint, cluster_size bigint",
        [(key, cluster, sizes[cluster]) for key, cluster in cluster_by_id.items()],
    )


def test_institution_hits_by_type(run, model):
    pairs = [
        (model.institution_buffers[key][0], record)
        for record in model.located
        for key in model.institutions_at[record.point]
    ]
    groups = grouped(
        pairs, lambda pair: (pair[0].institution_type, pair[1].basisofrecord)
    )
    assert_result(
        run(sites.institution_hits_by_type),
        """type string, basisofrecord string, matches bigint, occurrences bigint,
           institutions bigint, at_address bigint""",
        [
            (
                *group_key,
                len(hits),
                len({record.occurrence_id for _, record in hits}),
                len({site.institution_id for site, _ in hits}),
                len(
                    {
                        record.occurrence_id
                        for site, record in hits
                        if site.point == record.point
                    }
                ),
            )
            for group_key, hits in groups.items()
        ],
    )


def test_centroid_radius_sweep(run, model):
    centroids = {
        (row.place_type, row.centroid_lon, row.centroid_lat)
        for row in model.table("countryref")
        if row.place_type in ("country", "province")
        and geometry.is_valid_coordinate(row.centroid_lat, row.centroid_lon)
    }
    points = model.points
    coords = np.array(model.points)
    expected = []
    for place_type, lon, lat in centroids:
        distances_m = geometry.great_circle_distances((lat, lon), coords)
        for radius in (100, 500, 1000, 2000, 5000, 10000):
            matches = [
                r
                for i in np.flatnonzero(distances_m <= radius)
                for r in model.records_at[points[i]]
            ]
            counts = (
                len(matches),
                distinct(matches, "point"),
                distinct(matches, "datasetkey"),
            )
            expected.append((place_type, lon, lat, radius, *counts))
    assert_result(
        run(sites.centroid_radius_sweep),
        """place_type string, centroid_lon double, centroid_lat double, radius_m int,
           occurrences bigint, points bigint, datasets bigint""",
        expected,
    )


def test_approx_centroid_distance_quantiles(run, model):
    valid_centroids = (
        c for c in model.centroids if geometry.is_valid_coordinate(c[3], c[2])
    )
    coords = {
        k: [(c[3], c[2]) for c in group]
        for k, group in grouped(valid_centroids, lambda c: c[0]).items()
    }
    distances = {
        iso2: sorted(
            geometry.great_circle_distances(record.point, coords[iso2]).min()
            for record in records
        )
        for iso2, records in grouped(
            model.located, lambda record: record.stated
        ).items()
        if iso2 in coords
    }
    result = run(sites.approx_centroid_distance_quantiles)
    assert_columns(
        result, "iso2 string, records bigint, p10_m double, p50_m double, p90_m double"
    )
    actual = rows(result)
    assert_same(
        [row[:2] for row in actual],
        [(k, len(values)) for k, values in distances.items()],
    )
    for iso2, count, *estimates in actual:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            low = max(math.floor((quantile - 0.01) * count), 1)
            high = min(math.ceil((quantile + 0.01) * count), count)
            assert (
                distances[iso2][low - 1] - 1e-5
                <= estimate
                <= distances[iso2][high - 1] + 1e-5
            )
