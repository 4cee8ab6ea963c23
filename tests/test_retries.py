"""Tests that results are unchanged when a task fails after processing its rows and is retried."""

import pytest

from polypin.operators.numbering import number_rows
from polypin.operators.sizing import checkpoint_with_stats
from polypin.sources import shapefiles
from polypin.sources.quarantine import save_rejected_rows
from polypin.sources.tables import read_table
from tests.support.compare import assert_same, rows
from tests.support.frames import fail_first_attempt


@pytest.fixture
def numbers(spark):
    return fail_first_attempt(spark.range(30_000, numPartitions=2))


def test_retry_does_not_double_count_rows(numbers, tmp_path):
    assert checkpoint_with_stats(numbers).rows == 30_000
    assert save_rejected_rows(numbers, str(tmp_path), "numbers") == 30_000


def test_row_numbers_have_no_gaps_after_retry(numbers):
    assert_same(
        rows(number_rows(numbers, ["id"], "number")), enumerate(range(30_000), start=1)
    )


def test_unpacked_shapefiles_match_source_after_retry(spark, handmade, tmp_path):
    source_df = read_table(spark, handmade, "shapefiles")
    path = str(tmp_path / "unpacked")
    shapefiles.unpack_deliveries(fail_first_attempt(source_df), path)
    assert_same(
        rows(shapefiles.ShapefileFolder(spark, path).files.drop("file_stem")),
        rows(shapefiles.ShapefileTable(source_df).files.drop("file_stem")),
    )
