"""SparkSession factories with settings tuned for the library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect results, and every job also runs without them.
JOB_SETTINGS = {
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs compile more classes than Spark caches by default (100); streams reuse them every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A megabyte of polygons or distinct points takes seconds to process, so allow small partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Let Spark clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
    # Batch jobs favour throughput over short GC pauses, and generate a lot of code.
    "spark.driver.extraJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages "
        "-XX:ReservedCodeCacheSize=512m"
    ),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def submitted_session(name: str) -> SparkSession:
    """Get or create a session whose master, memory and catalog are set by ``spark-submit``."""
    return (
        SparkSession.builder.appName(f"polypin {name}")
        .config(map=JOB_SETTINGS)
        .getOrCreate()
    )


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session, with ``settings`` overriding the library defaults."""
    spark_conf = {
        **JOB_SETTINGS,
        **LOCAL_SETTINGS,
        "spark.sql.shuffle.partitions": str(cores),
        **(settings or {}),
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("polypin")
    return builder.config(map=spark_conf).getOrCreate()
