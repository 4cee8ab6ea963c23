"""Tests for the machine learning jobs, using held-out AUC and a reference k-means baseline."""

import shutil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from polypin.functions.sphere import EARTH_RADIUS_M
from polypin.plans import learning
from tests.support.compare import assert_columns, assert_same, rows
from tests.support.frames import frame, make_points_df


def split(record):
    if record.georeference_ok is None:
        return "unlabelled"
    return "train" if record.occurrence_id % 5 else "test"


def test_detects_bad_georeferences_in_held_out_records(spark, run, model, tmp_path):
    result = run(learning.learn_bad_georeferences, str(tmp_path))
    assert_columns(result, "occurrence_id bigint, split string, score double")
    actual = rows(result)
    assert_same(
        [row[:2] for row in actual],
        [(r.occurrence_id, split(r)) for r in model.located],
    )
    scores = {key: score for key, _, score in actual}
    assert all(0 <= score <= 1 for score in scores.values())

    held_out = [record for record in model.located if split(record) == "test"]
    bad_scores, good_scores = (
        np.array(
            [scores[r.occurrence_id] for r in held_out if r.georeference_ok == label]
        )
        for label in (False, True)
    )
    auc = (np.sign(bad_scores[:, None] - good_scores).mean() + 1) / 2
    assert auc >= 0.8
    assert_same(
        rows(spark.read.parquet(f"{tmp_path}/quality")), [(len(held_out), auc)], 1e-9
    )


def test_held_out_labels_do_not_leak_into_scores(spark, handmade, tmp_path):
    flipped_dir = shutil.copytree(handmade, tmp_path / "flipped")
    table = pq.read_table(flipped_dir / "occurrences.parquet")
    records = table.to_pylist()
    for record in records:
        if record["georeference_ok"] is not None and record["occurrence_id"] % 5 == 0:
            record["georeference_ok"] = not record["georeference_ok"]
    pq.write_table(
        pa.Table.from_pylist(records, table.schema), flipped_dir / "occurrences.parquet"
    )
    assert_same(
        *(
            rows(learning.learn_bad_georeferences(spark, str(path)))
            for path in (handmade, flipped_dir)
        )
    )


def between_group_sum_of_squares(gram, labels):
    """Compute the between-group sum of squares from a Gram matrix."""
    centroid_term = sum(
        gram[np.ix_(labels == k, labels == k)].mean() * (labels == k).sum()
        for k in set(labels)
    )
    return centroid_term - gram.mean() * len(gram)


def k_means(gram, seed):
    """Run Lloyd's algorithm (k=10, k-means++ seeding) to convergence and return the labels."""
    rng = np.random.default_rng(seed)
    centre_indices = [seed]
    while len(centre_indices) < 10:
        squared_distances = np.maximum(2 - 2 * gram[centre_indices].max(axis=0), 1e-12)
        centre_indices.append(
            rng.choice(len(gram), p=squared_distances / squared_distances.sum())
        )
    labels, prev_labels = gram[centre_indices].argmax(axis=0), None
    while prev_labels is None or (labels != prev_labels).any():
        weights = np.array(
            [(labels == k) / (labels == k).sum() for k in np.unique(labels)]
        )
        similarity = weights @ gram
        labels, prev_labels = (
            (2 * similarity - (similarity * weights).sum(axis=1)[:, None]).argmax(
                axis=0
            ),
            labels,
        )
    return labels


def test_bioregion_separation_is_comparable_to_k_means(run, model):
    records_by_cell = model.records_by(model.cells_at(5))
    species = {
        cell: {r.specieskey for r in records} - {None}
        for cell, records in records_by_cell.items()
    }
    result = run(learning.learn_bioregions)
    assert_columns(result, "cell_id bigint, species bigint, region int")
    actual = sorted(rows(result))
    assert_same(
        [row[:2] for row in actual],
        [(c, len(s)) for c, s in species.items() if len(s) >= 5],
    )

    region_ids = list(dict.fromkeys(row[2] for row in actual))
    assert region_ids == list(range(1, len(region_ids) + 1)) and len(region_ids) <= 10
    species_sets = [species[row[0]] for row in actual]
    gram = np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in species_sets]
            for a in species_sets
        ]
    )
    baseline = max(
        between_group_sum_of_squares(gram, k_means(gram, seed)) for seed in range(10)
    )
    assert (
        between_group_sum_of_squares(gram, np.array([row[2] for row in actual]))
        >= 0.8 * baseline
    )


def test_presence_vectors_have_no_feature_index_collisions(spark):
    occurrences_df = spark.range(60_000).selectExpr(
        "id DIV 6 AS cell_id", "xxhash64(id) AS specieskey"
    )
    vectors = [
        row.features for row in learning.presence_vectors(occurrences_df, 5).collect()
    ]
    assert sorted(index for vector in vectors for index in vector.indices) == list(
        range(60_000)
    )
    assert np.allclose([vector.norm(2) for vector in vectors], 1)


def test_site_distances_use_exact_site_coordinates(spark):
    site_df = frame(
        spark,
        "kind string, site_lat double, site_lon double",
        [("zoo", 0.0004, 0.0004)],
    )
    offsets_m = [95, 105, 1990, 2010]
    points_df = make_points_df(
        spark, [(0.0004 + np.degrees(m / EARTH_RADIUS_M), 0.0004) for m in offsets_m]
    )
    distances_df = learning.site_distances(points_df, site_df).select("distance_m")
    assert_same(rows(distances_df), [(95.0,), (105.0,), (1990.0,)], tolerance=1e-6)
