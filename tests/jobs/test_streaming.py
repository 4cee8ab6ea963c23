"""Test stream recovery by failing each query after it writes its second batch and restarting it."""

import shutil
from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from polypin import workspace
from polypin.streaming import arrivals, updates
from tests.support import shapefile_bytes
from tests.support.compare import assert_result, assert_same, grouped, rows
from tests.support.world import HOT_POINT, START, write_tables


@pytest.fixture
def interrupted(run, tmp_path, monkeypatch):
    mark_finished = workspace.mark_finished

    def fail_in_second_batch(session, folder):
        mark_finished(session, folder)
        if "/0000000002-" in folder:
            raise RuntimeError("stopped")

    def run_with_restart(job):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(workspace, "mark_finished", fail_in_second_batch)
            run(job, str(tmp_path))
        return run(job, str(tmp_path))

    return run_with_restart


def test_stream_geocode_updates(interrupted, model):
    assert_result(
        interrupted(updates.stream_geocode_updates),
        "update_id bigint, area_id bigint, occurrence_id bigint, lastinterpreted timestamp",
        [
            (message.update_id, key, message.occurrence_id, message.lastinterpreted)
            for message in model.located_messages
            for key in model.areas_at[message.point]
        ],
    )


def test_stream_new_points(interrupted, model):
    assert_result(
        interrupted(updates.stream_new_points),
        "lat double, lon double, messages bigint, first_published timestamp",
        [
            (*point, len(messages), min(message.published_at for message in messages))
            for point, messages in grouped(
                model.located_messages, lambda m: m.point
            ).items()
            if point not in model.records_at
        ],
    )


def test_stream_hex_daily_counts(interrupted, model):
    counts = Counter(
        (
            cell,
            m.lastinterpreted.date(),
            m.published_at - m.lastinterpreted > timedelta(hours=24),
        )
        for m in model.located_messages
        for cell in model.cells_at(5)[m.point]
    )
    assert_result(
        interrupted(updates.stream_hex_daily_counts),
        "cell_id bigint, day date, on_time bigint, late bigint",
        {
            (cell, day, counts[cell, day, False], counts[cell, day, True])
            for cell, day, _ in counts
        },
    )


def test_stream_current_country_counts(interrupted, model):
    before, after = (
        Counter(key for record in records for key in model.countries_at[record.point])
        for records in (model.records, model.merged)
    )
    assert_result(
        interrupted(updates.stream_current_country_counts),
        "admin_id bigint, iso3 string, occurrences bigint, net_change bigint",
        [
            (key, c.iso3, after[key], after[key] - before[key])
            for key, c in model.countries.items()
        ],
    )


def test_stream_centroid_alerts(interrupted, model):
    message_counts, hit_counts = Counter(), Counter()
    for message in model.located_messages:
        midnight = message.lastinterpreted.replace(
            hour=0, minute=0, second=0, microsecond=0
        )
        windows = [
            (message.datasetkey, midnight - timedelta(days=offset))
            for offset in range(7)
        ]
        message_counts.update(windows)
        hit_counts.update(windows if model.centroids_at[message.point] else [])
    assert_result(
        interrupted(updates.stream_centroid_alerts),
        "datasetkey string, window_start timestamp, messages bigint, hits bigint",
        [
            (*window, message_counts[window], n)
            for window, n in hit_counts.items()
            if n >= 3 and 4 * n >= message_counts[window]
        ],
    )


def test_stream_shapefile_arrivals(interrupted, model):
    records_by_shape = model.records_by(model.shapefile_shapes_at)
    shapes = grouped(
        enumerate(model.shapefile_shapes), lambda entry: entry[1].file.file_stem
    )

    def summarise_file(file):
        if shapefile_bytes.status(file) != "sound":
            return False, None, None, None
        ids = [
            r.occurrence_id
            for i, _ in shapes[file.file_stem]
            for r in records_by_shape[i]
        ]
        return True, len(shapes[file.file_stem]), len(ids), len(set(ids))

    assert_result(
        interrupted(arrivals.stream_shapefile_arrivals),
        "file_stem string, accepted boolean, polygons bigint, matches bigint, occurrences bigint",
        [(file.file_stem, *summarise_file(file)) for file in model.table("shapefiles")],
    )


def test_live_feed_deduplicates_and_retracts_alerts_below_threshold(
    spark, handmade, tmp_path
):
    def process_batch(ids, point):
        message = {
            "occurrence_id": 1,
            "is_deleted": False,
            "datasetkey": "d",
            "lastinterpreted": START,
        }
        coords = {"decimallatitude": point[0], "decimallongitude": point[1]}
        write_tables(
            tmp_path,
            occurrence_updates=[{**message, **coords, "update_id": n} for n in ids],
        )
        batch_df = spark.read.parquet(f"{tmp_path}/occurrence_updates.parquet")
        batch_df.write.mode("append").parquet(f"{tmp_path}/inbox")
        stream_df = spark.readStream.schema(batch_df.schema).parquet(
            f"{tmp_path}/inbox"
        )
        alerts_df = updates.stream_centroid_alerts(
            spark, handmade, f"{tmp_path}/alerts", stream_df
        )
        return rows(alerts_df.select("messages", "hits"))

    assert_same(process_batch([1, 2, 3], HOT_POINT), [(3, 3)] * 7)
    assert_same(process_batch([2, 3, 4], HOT_POINT), [(4, 4)] * 7)
    assert process_batch(range(5, 18), (1.0, 1.0)) == []


@pytest.mark.parametrize(
    "job",
    [
        updates.stream_geocode_updates,
        updates.stream_new_points,
        updates.stream_hex_daily_counts,
        updates.stream_current_country_counts,
        updates.stream_centroid_alerts,
        arrivals.stream_shapefile_arrivals,
    ],
)
def test_resumed_stream_processes_new_source_rows(spark, handmade, tmp_path, job):
    name = (
        "shapefiles"
        if job is arrivals.stream_shapefile_arrivals
        else "occurrence_updates"
    )
    source_dir = shutil.copytree(handmade, tmp_path / "growing")
    full_table = pq.read_table(source_dir / f"{name}.parquet")
    for table in (full_table[len(full_table) // 2 :], full_table):
        pq.write_table(table, source_dir / f"{name}.parquet")
        resumed_rows = rows(job(spark, str(source_dir), str(tmp_path / "output")))
    assert_same(resumed_rows, rows(job(spark, handmade)))
