"""Tests for job output locations and overwrite protection."""

import pytest

from polypin import workspace
from polypin.concurrency import run_concurrently


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in workspace.stage(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("target", [".", "notes.txt"])
def test_save_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="not replaced"):
        workspace.save_table(spark.range(3), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


@pytest.mark.parametrize("marks_success", [True, False])
def test_save_does_not_overwrite_table_from_another_application(
    spark, tmp_path, marks_success
):
    path = str(tmp_path / "input")
    option_key = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    spark.range(5).write.option(option_key, marks_success).parquet(path)
    with pytest.raises(FileExistsError, match="not replaced"):
        workspace.save_table(spark.range(3), path)
    assert spark.read.parquet(path).count() == 5


def test_save_succeeds_after_interrupted_and_failed_writes(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    (tmp_path / "part-00000.parquet").touch()
    with pytest.raises(Exception, match="stopped"):
        failing_df = spark.range(3).selectExpr("int(raise_error('stopped')) AS id")
        workspace.save_table(failing_df, str(tmp_path))
    assert workspace.save_table(spark.range(3), str(tmp_path)).count() == 3


def test_rerun_removes_stale_partitions(spark, tmp_path, configure):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for count in (3, 1):
        df = spark.range(count).selectExpr("id", "id AS part")
        saved_df = workspace.save_table(df, str(tmp_path), folder_by=["part"])
    assert saved_df.count() == 1


def test_concurrent_steps_all_finish_before_a_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_staged_table_is_deleted_on_context_exit(spark):
    with workspace.staged(spark.range(3)) as staged_df:
        files = staged_df.inputFiles()
        assert staged_df.count() == 3
    assert not any(workspace.exists(spark, path) for path in files)
