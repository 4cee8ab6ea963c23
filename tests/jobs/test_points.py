"""Tests for the jobs that operate on point coordinates."""

from collections import Counter

from polypin.plans import points
from tests.support import geometry
from tests.support.compare import assert_result, grouped


def verdict(record):
    coordinates = record.decimallatitude, record.decimallongitude
    if any(value is None or value != value for value in coordinates):
        return "missing"
    if max(map(abs, coordinates)) >= 10000:
        return "unrepresentable"
    return "usable" if record.point else "out_of_range"


def test_number_distinct_points(run, model):
    eligible = (
        record
        for record in model.records
        if verdict(record) in ("usable", "out_of_range")
    )
    groups = grouped(
        eligible, lambda record: (record.decimallatitude, record.decimallongitude)
    )
    assert_result(
        run(points.number_distinct_points),
        "point_id bigint, lat double, lon double, occurrences bigint, first_id bigint",
        [
            (
                point_id,
                *point,
                len(groups[point]),
                min(record.occurrence_id for record in groups[point]),
            )
            for point_id, point in enumerate(sorted(groups), start=1)
        ],
    )


def test_validate_coordinates(spark, run, model, tmp_path):
    counts = Counter((record.datasetkey, verdict(record)) for record in model.records)
    totals = Counter(record.datasetkey for record in model.records)
    assert_result(
        run(points.validate_coordinates, str(tmp_path)),
        "datasetkey string, verdict string, records bigint, share double",
        [(*key, count, count / totals[key[0]]) for key, count in counts.items()],
    )
    assert spark.read.parquet(f"{tmp_path}/outcome=accepted").count() == len(
        model.located
    )
    assert spark.read.parquet(str(tmp_path)).count() == len(model.records)


def test_occurrences_in_window(spark, database, run, model):
    def get_expected_rows(lon_filter):
        matches = (
            r
            for r in model.located
            if -30 <= r.point[0] <= 0 and lon_filter(r.point[1])
        )
        return [
            (r.occurrence_id, r.datasetkey, r.specieskey, *r.point) for r in matches
        ]

    schema = "occurrence_id bigint, datasetkey string, specieskey bigint, lat double, lon double"
    antimeridian_df = run(points.occurrences_in_window)
    assert_result(
        antimeridian_df, schema, get_expected_rows(lambda lon: abs(lon) >= 170)
    )
    prime_meridian_df = points.occurrences_in_window(spark, database, west=-5, east=5)
    assert_result(
        prime_meridian_df, schema, get_expected_rows(lambda lon: abs(lon) <= 5)
    )


def test_approx_heavy_points(run, model):
    assert_result(
        run(points.approx_heavy_points),
        "lat double, lon double, records bigint, near_centroid boolean",
        [
            (*point, len(records), bool(model.centroids_at[point]))
            for point, records in model.records_at.items()
            if 1000 * len(records) >= len(model.located)
        ],
    )


def test_point_density_clusters(run, model):
    clusters = geometry.dbscan(model.points, 500, 5)
    assert_result(
        run(points.point_density_clusters),
        "lat double, lon double, role string, cluster_lat double, cluster_lon double",
        [
            (*point, role, *(label or (None, None)))
            for point, (role, label) in clusters.items()
        ],
    )
