"""Helpers for reading a feed as a stream and processing it in micro-batches."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from polypin import settings, workspace
from polypin.operators.joins import lookup_join
from polypin.operators.sizing import checkpoint_with_stats
from polypin.sources.stored import AppendTable
from polypin.sources.tables import estimated_bytes, read_table

REPLAY_BATCHES = 3
_REPLAY_FILE_BYTES = 32 * 1024 * 1024

BatchHandler = Callable[[DataFrame, int], None]


def replay_as_stream(
    table: DataFrame,
    key: str,
    order_by: list[str],
    folder: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table as a stream of roughly ``num_batches`` micro-batches.

    Rows with the same ``key`` are assumed to be duplicates. Each call appends the rows not yet in
    ``folder`` as a new version, range-partitioned by ``order_by``. New rows are therefore picked up
    whether the source table was appended to or rewritten.
    """
    spark = table.sparkSession
    max_files = num_batches * settings.shuffle_partitions(spark)
    num_files = min(
        max(num_batches, estimated_bytes(table) // _REPLAY_FILE_BYTES), max_files
    )
    replay_table = AppendTable(spark, folder, table.schema)
    if not (next_version := len(replay_table.versions())):
        replay_table.append(0, table.repartitionByRange(num_files, *order_by))
    elif (
        new_keys := checkpoint_with_stats(
            table.select(key).subtract(replay_table.read().select(key))
        )
    ).rows:
        new_rows = lookup_join(table, new_keys, [key], "left_semi")
        replay_table.append(next_version, new_rows.repartitionByRange(*order_by))
    return (
        spark.readStream.schema(table.schema)
        .option("maxFilesPerTrigger", math.ceil(num_files / num_batches))
        .parquet(f"{folder}/*")
    )


def get_update_feed(
    spark: SparkSession, database: str, folder: str, feed: DataFrame | None
) -> DataFrame:
    """Return ``feed`` if provided, otherwise replay ``occurrence_updates`` as a stream."""
    if feed is not None:
        return feed
    messages = read_table(spark, database, "occurrence_updates")
    return replay_as_stream(
        messages, "update_id", ["published_at", "update_id"], f"{folder}/feed"
    )


def deduplicate_messages(messages: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate the stream on ``update_id`` and any ``extra_keys`` columns.

    Messages and their duplicates can arrive arbitrarily late, so there is no watermark and IDs are
    never evicted from the state store. Use the RocksDB state store for long-running feeds.
    """
    return messages.dropDuplicates(["update_id", *extra_keys])


def process_available_batches(
    stream: DataFrame, handler: BatchHandler, folder: str
) -> None:
    """Call ``handler(batch, version)`` on each available micro-batch, resuming from the checkpoint.

    A batch contains the new rows or, for an aggregation, the updated groups. Versions start at 1.
    After a restart, the incomplete batch is replayed with the same rows and version, so a handler
    that commits under that version gets exactly-once semantics.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # A handler may read its batch several times, but streaming state must be updated only once.
        handler(workspace.checkpoint(batch), batch_id + 1)

    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{folder}/progress")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
