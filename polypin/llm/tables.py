"""Readers and helpers for the tables in a corpus database.

``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0 or 1),
``benchmark`` has ``item_id`` and ``text``, and ``pages`` has ``page_id``, ``url`` and ``html``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from polypin.operators.joins import lookup_join
from polypin.sources.tables import read_table, repartition_if_small

_BYTES_PER_TASK = 1 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session already sets a limit.

    Spark's default suits narrow rows. With documents, the JVM and Python would each hold 64 MB.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def read_corpus_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read all columns of a table and limit the session's Arrow batch size for long texts."""
    limit_arrow_batch_size(spark)
    return read_table(spark, database, name, all_columns=True)


def read_repartitioned_table(
    spark: SparkSession, database: str, name: str
) -> DataFrame:
    """Read a corpus table, repartitioning it if its files are too small to use all cores."""
    return repartition_if_small(
        read_corpus_table(spark, database, name), _BYTES_PER_TASK
    )


def read_multi_pass_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read a corpus table for a job that scans it multiple times.

    Each pass would repeat the shuffle, so repartition only if there are fewer files than cores.
    """
    table = read_corpus_table(spark, database, name)
    if len(table.inputFiles()) >= spark.sparkContext.defaultParallelism:
        return table
    return repartition_if_small(table, _BYTES_PER_TASK)


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether the ``doc_id`` string's CRC-32 mod ``num_folds`` is ``fold``; false for null."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def build_toxicity_examples(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each labelled document's ``text`` and ``toxic`` flag (true if any label is toxic)."""
    doc_labels = labels.groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    return lookup_join(documents.select("doc_id", "text"), doc_labels, ["doc_id"]).drop(
        "doc_id"
    )
