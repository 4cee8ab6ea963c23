"""Tests for versioned tables."""

import pytest
from pyspark.sql.functions import explode

from polypin.operators.sizing import checkpoint_with_stats
from polypin.sources import parts, stored
from tests.support.compare import assert_same, rows
from tests.support.frames import frame, make_layer_df, make_points_df
from tests.support.geometry import box

COLUMNS = "key int, value int"


@pytest.fixture
def table(spark, tmp_path):
    return stored.KeyedTable(spark, str(tmp_path), COLUMNS, ["key"])


def test_keyed_table_matches_reference_dict_across_compactions(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "CHANGES_PER_FOLD", 2)
    history = [{}]
    for version in range(4):
        upserts, deleted_key = (
            dict.fromkeys(range(version + 1, version + 4), version),
            version,
        )
        table.merge(
            version,
            frame(spark, COLUMNS, upserts.items()),
            frame(spark, "key int", [(deleted_key,)]),
        )
        history.append(
            {k: v for k, v in (history[-1] | upserts).items() if k != deleted_key}
        )

    assert (tmp_path / "0000000003-since0").exists()
    for version, expected in enumerate(history):
        assert_same(rows(table.read(before=version)), expected.items())
    lookup_keys = checkpoint_with_stats(frame(spark, "key int", [(3,), (4,), (99,)]))
    assert rows(table.lookup(lookup_keys)) == [(4, 3)]


def test_partially_written_version_is_ignored_then_overwritten(spark, table, tmp_path):
    table.create(frame(spark, COLUMNS, [(1, 1)]))
    (tmp_path / "0000000001-changes").mkdir()
    # Simulate an interrupted write with a truncated Parquet file.
    (tmp_path / "0000000001-changes/part-00000.parquet").write_bytes(b"PAR1")
    assert rows(table.read()) == [(1, 1)]

    table.merge(table.next_version(), frame(spark, COLUMNS, [(1, 2)]))
    assert rows(table.read()) == [(1, 2)]


def test_merge_with_compaction_is_idempotent(spark, table, monkeypatch):
    monkeypatch.setattr(stored, "CHANGES_PER_FOLD", 2)
    table.create(frame(spark, COLUMNS, [(1, 1), (2, 2)]))
    for _ in range(2):
        table.merge(1, frame(spark, COLUMNS, [(3, 3)]), frame(spark, "key int", [(1,)]))
    assert_same(rows(table.read()), [(2, 2), (3, 3)])


def test_small_lookup_prunes_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parts, "IDS_PER_RANGE", 10)
    table = stored.KeyedTable(
        spark, str(tmp_path), COLUMNS, ["key"], parts.id_range_partition("key")
    )
    table.create(frame(spark, COLUMNS, [(key, 0) for key in range(100)]))
    table.merge(1, frame(spark, COLUMNS, [(31, 1)]))
    result = table.lookup(
        checkpoint_with_stats(frame(spark, "key int", [(30,), (31,), (500,)]))
    )
    assert_same(rows(result), [(30, 0), (31, 1)])
    assert {path.split("/")[-2] for path in result.inputFiles()} == {
        "part=3",
        "0000000001-changes",
    }


def test_read_prunes_zone_partitions_by_shape_bbox(spark, tmp_path):
    points = make_points_df(
        spark, [(-0.0, 32.0), (5.0, 31.0), (5.0, -1.0), (-60.0, 31.0)]
    )
    table = stored.AppendTable(spark, str(tmp_path), points.schema)
    table.append(0, points, part=parts.zone())
    layer = make_layer_df(spark, [[[box(30, 0, 32, 6)]]])
    nearby = table.read(
        parts=stored.collect_partition_values(layer, explode(parts.shape_bbox_zones()))
    )
    assert_same(rows(nearby), [(0.0, 32.0), (5.0, 31.0)])
    assert table.read(parts=[]).isEmpty()
