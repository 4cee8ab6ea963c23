"""Writers that quarantine rejected rows for later inspection."""

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count, when

from polypin.workspace import replacing, save_table

log = logging.getLogger(__name__)


def save_with_quarantine(df: DataFrame, is_valid: Column, path: str) -> DataFrame:
    """Write each row to the ``outcome=accepted`` or ``outcome=quarantine`` partition of ``path``.

    Both partitions are overwritten together in one pass, so every row ends up in exactly one.
    Returns all saved rows.
    """
    labelled_df = df.withColumn(
        "outcome", when(is_valid, "accepted").otherwise("quarantine")
    )
    return save_table(labelled_df, path, folder_by=["outcome"]).drop("outcome")


def save_rejected_rows(df: DataFrame, path: str, description: str) -> int:
    """Save rejected rows, overwriting any previous output, then log and return the row count."""
    observation = Observation()
    with replacing(df.observe(observation, count("*").alias("rows")), path) as writer:
        writer.parquet(path)
    log.info("Set aside %d %s in %s.", observation.get["rows"], description, path)
    return observation.get["rows"]
