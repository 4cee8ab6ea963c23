"""Shared storage for intermediate tables, so that they survive executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
FINISHED_MARKER = "_FINISHED"
OUTPUT_MARKER = "_POLYPIN"

# Matches the file and subfolder names that a write produces, whether committed or not.
_OUTPUT_NAME = re.compile(r"\.?(part-|_|spark-staging-)|\w+=")

# Staging folders where Spark's output committers keep uncommitted files.
_PENDING_NAMES = ("_temporary", "__magic", ".spark-staging-")


def shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(
            spark.conf.get(SHARED_FOLDER_SETTING, None) or _get_app_folder(spark)
        )
    return sc.getCheckpointDir()


def _get_app_folder(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    folder = tempfile.mkdtemp(prefix="polypin-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def output_folder(spark: SparkSession, output: str | None, name: str) -> str:
    """Return ``output`` if provided, otherwise a unique path in the shared folder."""
    return output or f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` and truncate its lineage with a reliable checkpoint."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def own_output(spark: SparkSession, path: str) -> Iterator[str]:
    """Guard a write to ``path``, which must be new, empty or a previous job output.

    Outputs get a marker file so that external data, such as an input, is never mistaken for one.
    """
    if not _is_safe_to_overwrite(spark, path):
        raise FileExistsError(
            f"{path} holds files that no job wrote, so it is not replaced."
        )
    try:
        yield path
    finally:
        touch(spark, f"{path}/{OUTPUT_MARKER}")


@contextmanager
def replacing(
    frame: DataFrame, path: str, folder_by: Sequence[str] = ()
) -> Iterator[DataFrameWriter]:
    """Yield a writer that overwrites a previous output at ``path``; raise if it holds other data.

    The output is partitioned by the ``folder_by`` columns into subfolders such as ``res=5``.
    """
    with own_output(frame.sparkSession, path):
        writer = frame.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        yield writer.partitionBy(*folder_by)


def _is_safe_to_overwrite(spark: SparkSession, path: str) -> bool:
    """Return whether a folder is missing, empty, a marked output or left by an interrupted write.

    Not all writers create ``_SUCCESS``, so Parquet files with no pending write count as committed.
    """
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path) or exists(spark, f"{path}/{OUTPUT_MARKER}"):
        return True
    names = [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
    if "_SUCCESS" in names or not all(map(_OUTPUT_NAME.match, names)):
        return False
    return any(
        name.startswith(_PENDING_NAMES) for name in names
    ) or not _contains_parquet(spark, path)


def _contains_parquet(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    files = fs.listFiles(hadoop_path, True)
    while files.hasNext():
        if files.next().getPath().getName().endswith(".parquet"):
            return True
    return False


def save_table(
    frame: DataFrame,
    path: str,
    folder_by: Sequence[str] = (),
    group_bytes: int | None = None,
) -> DataFrame:
    """Write ``frame`` as Parquet, overwriting any previous output, and read it back.

    ``group_bytes`` sets the row group size, so that multiple tasks can read a single file.
    """
    options = {"parquet.block.size": group_bytes} if group_bytes else {}
    with replacing(frame, path, folder_by) as writer:
        writer.options(**options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def stage(frame: DataFrame, group_bytes: int | None = None) -> DataFrame:
    """Stage a large intermediate result as Parquet, so later steps read only what they need."""
    return save_table(
        frame, output_folder(frame.sparkSession, None, "stage"), (), group_bytes
    )


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Stage ``frame`` like ``stage``, and delete the staging folder when the context exits."""
    path = output_folder(frame.sparkSession, None, "stage")
    try:
        yield save_table(frame, path)
    finally:
        fs, hadoop_path = _locate(frame.sparkSession, path)
        fs.delete(hadoop_path, True)


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with its scheme and authority, so it resolves identically on every node."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def resolve_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of an existing path, resolving symlinks and mount points."""
    fs, hadoop_path = _locate(spark, path)
    return fs.resolvePath(hadoop_path).toString()


def hadoop_settings(spark: SparkSession, prefix: str) -> dict[str, str]:
    """Return the Hadoop settings whose keys start with ``prefix``, as seen by Spark's writers."""
    properties = (
        spark._jsparkSession.sessionState().newHadoopConf().getPropsWithPrefix(prefix)
    )
    return {prefix + name: value for name, value in properties.items()}


def touch(spark: SparkSession, path: str) -> None:
    """Write an empty file at ``path``, creating parent folders as needed."""
    fs, hadoop_path = _locate(spark, path)
    fs.create(hadoop_path, True).close()


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Write a marker file indicating that ``folder`` is fully written."""
    touch(spark, f"{folder}/{FINISHED_MARKER}")


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the marker written by ``mark_finished``."""
    return exists(spark, f"{folder}/{FINISHED_MARKER}")


def children(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names directly under ``folder`` that match a glob pattern."""
    fs, hadoop_path = _locate(spark, f"{folder}/{pattern}")
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or []]


def list_finished_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the immediate subfolders of ``folder`` marked as finished."""
    fs, pattern = _locate(spark, f"{folder}/*/{FINISHED_MARKER}")
    markers = fs.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)
