"""Library settings, read from the Spark session config so they can be set with ``--conf``."""

from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.polypin.broadcastBytes"
TASK_ROWS_KEY = "spark.polypin.taskRows"
TABLE_KEY_PREFIX = "spark.polypin.table."


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes; tables measured above it are shuffled."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(128 * 1024 * 1024)))


def task_rows(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows (graph edges, points) to hold in memory per task."""
    return int(spark.conf.get(TASK_ROWS_KEY, "1000000"))


def resolve_table_name(spark: SparkSession, table: str) -> str:
    """Return the configured name of an input table in the database, defaulting to ``table``."""
    return spark.conf.get(TABLE_KEY_PREFIX + table, table)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
