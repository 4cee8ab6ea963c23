"""Tests for the data quality jobs that tag and clean occurrence records."""

from polypin.plans import quality
from tests.support.compare import assert_result, assert_same, grouped, rows

ALSO_ON = ["handmade-as-if-huge"]


def test_tag_occurrences(run, model):
    assert_result(
        run(quality.tag_occurrences),
        """occurrence_id bigint, iso3 string, county_id bigint, cell_id bigint, areas bigint,
           near_centroid boolean, near_institution boolean""",
        [
            (
                record.occurrence_id,
                min(model.codes_at(record.point, "iso3"), default=None),
                min(model.counties_at[record.point], default=None),
                min(model.cells_at(6)[record.point], default=None),
                len(model.areas_at[record.point]),
                bool(model.centroids_at[record.point]),
                bool(model.institutions_at[record.point]),
            )
            for record in model.records
        ],
    )


def test_clean_occurrences(spark, database, run, model, tmp_path):
    def classify(record):
        country_codes = model.codes_at(record.point, "iso2")
        rejection_rules = {
            "unusable": not record.point,
            "zero": record.point == (0, 0),
            "centroid": model.centroids_at[record.point],
            "institution": model.institutions_at[record.point],
            "wrong_country": record.stated
            and country_codes
            and record.stated not in country_codes,
        }
        return next(
            (reason for reason, applies in rejection_rules.items() if applies), "kept"
        )

    assert_result(
        run(quality.clean_occurrences, str(tmp_path)),
        "occurrence_id bigint, verdict string",
        [(record.occurrence_id, classify(record)) for record in model.records],
    )
    columns = spark.read.parquet(f"{database}/occurrences.parquet").columns
    assert_same(
        rows(spark.read.parquet(f"{tmp_path}/outcome=accepted").select(*columns)),
        [
            [getattr(r, name) for name in columns]
            for r in model.records
            if classify(r) == "kept"
        ],
    )


def test_dataset_suspect_shares(run, model):
    dataset_stats = []
    for key, records in grouped(
        model.records, lambda record: record.datasetkey
    ).items():
        points = [record.point for record in records if record.point]
        flags = [
            (bool(model.centroids_at[p]), bool(model.institutions_at[p]))
            for p in points
        ]
        counts = (
            sum(flag[0] for flag in flags),
            sum(flag[1] for flag in flags),
            sum(map(any, flags)),
        )
        dataset_stats.append(
            (
                key,
                len(records),
                len(points),
                *counts,
                counts[2] / len(points) if points else None,
            )
        )
    assert_result(
        run(quality.dataset_suspect_shares),
        """datasetkey string, records bigint, located bigint, near_centroid bigint,
           near_institution bigint, suspect bigint, suspect_share double, rank bigint""",
        [
            (*row, 1 + sum(other[5] > row[5] for other in dataset_stats))
            for row in dataset_stats
        ],
    )
