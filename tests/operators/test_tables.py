"""Tests for joins, row numbering and counts on skewed data (one key has a third of the rows)."""

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from polypin import settings
from polypin.operators import frequent
from polypin.operators.joins import lookup_join, sparse_join
from polypin.operators.numbering import number_rows, rank_descending
from polypin.operators.sizing import checkpoint_with_stats
from polypin.operators.tallies import sum_by_key
from tests.support.compare import assert_same, rows
from tests.support.frames import frame, get_physical_plan


@pytest.fixture
def skewed(spark):
    return spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 500, 7)) AS key"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(400).selectExpr("id % 300 AS key", "id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, lookup, configure, how):
    configure(settings.BROADCAST_BYTES_KEY, 0)
    joined = lookup_join(skewed, lookup, ["key"], how)
    assert "SortMergeJoin" in get_physical_plan(joined)
    assert_same(rows(joined), rows(skewed.join(lookup, "key", how)))


def test_hot_key_is_spread_across_partitions(skewed, lookup, configure):
    configure(settings.BROADCAST_BYTES_KEY, 0)
    configure("spark.sql.adaptive.enabled", False)
    joined = lookup_join(skewed, lookup, ["key"]).select("key", spark_partition_id())
    assert len({partition_id for key, partition_id in rows(joined) if key == 0}) >= 3


def test_lookup_join_rejects_join_type_incompatible_with_salting(skewed, lookup):
    with pytest.raises(ValueError, match="full"):
        lookup_join(skewed, lookup, ["key"], "full")


def test_size_estimate_includes_nested_data(spark, configure):
    configure(settings.BROADCAST_BYTES_KEY, 1_000_000)
    nested_df = spark.range(2).selectExpr(
        "array_repeat(struct(repeat('x', 1000) AS text), 600) AS all"
    )
    assert not checkpoint_with_stats(nested_df).is_small
    assert checkpoint_with_stats(spark.range(2000)).is_small


def test_row_numbers_are_consecutive_across_partitions(skewed, configure):
    configure("spark.sql.adaptive.enabled", False)
    numbered = number_rows(skewed, [desc("id")], "number").select("number", "id")
    assert_same(rows(numbered), enumerate(reversed(range(30_000)), start=1))


def test_equal_values_share_a_rank(spark):
    values = [0] * 50 + [9, 9, 4, 12]
    ranked = rank_descending(
        frame(spark, "id int, value int", enumerate(values)), "value", "rank"
    )
    expected = [
        (n, v, 1 + sum(other > v for other in values)) for n, v in enumerate(values)
    ]
    assert_same(rows(ranked), expected)


def test_finds_frequent_values_regardless_of_partition_distribution(spark, monkeypatch):
    monkeypatch.setattr(frequent, "_PARTITIONS_PER_GROUP", 2)
    values = spark.range(20_000, numPartitions=8).selectExpr(
        "CASE WHEN id % 50 = 0 THEN -1 WHEN id <= 408 THEN -2 WHEN id > 19700 THEN -3 ELSE id END v"
    )
    assert_same(
        rows(frequent.frequent_values(values, 50, "rows")), [(-1, 400), (-2, 400)]
    )


def test_sum_by_key_keeps_null_keys_and_fills_missing_with_zero(spark):
    seen = frame(spark, "key string, seen int", [("a", 1), ("a", 2), (None, 4)])
    heard = frame(spark, "key string, heard int", [(None, 8), ("b", 16)])
    assert_same(
        rows(sum_by_key(["key"], seen, heard)),
        [("a", 3, 0), ("b", 0, 16), (None, 4, 8)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.parametrize("broadcast_bytes", [0, 2000])
def test_sparse_join_matches_plain_join(
    skewed, lookup, configure, how, broadcast_bytes
):
    configure(settings.BROADCAST_BYTES_KEY, broadcast_bytes)
    int_key_df = skewed.withColumn("key", col("key").cast("int"))
    joined = sparse_join(int_key_df, lookup, ["key"], how)
    assert ("getbit" in get_physical_plan(joined)) == (broadcast_bytes > 0)
    assert_same(rows(joined), rows(int_key_df.join(lookup, "key", how)))
