"""Geocode results: TSV rows of polygon WKT, the layer's attributes, point WKT, lat and lon."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from polypin.sources.tsv import ESCAPED, Dialect, read_tsv, save_tsv

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20


def save_result(
    result: DataFrame,
    path: str,
    folder_by: Sequence[str] = (),
    dialect: Dialect = ESCAPED,
) -> DataFrame:
    """Overwrite ``path`` with a result, log its row count and a preview, and read it back."""
    observation = Observation()
    observed_df = result.observe(observation, count("*").alias("rows"))
    saved_df = save_tsv(
        observed_df, path, folder_by, ["polygon_wkt", "point_wkt"], dialect
    )
    preview = [
        "\t".join(f"{value!r:.40}" for value in row)
        for row in saved_df.take(PREVIEW_ROWS)
    ]
    log.info(
        "Saved %d rows in %s:\n%s", observation.get["rows"], path, "\n".join(preview)
    )
    return saved_df


def result_schema(attributes_ddl: str) -> str:
    """Return the result's DDL schema for the given layer attributes, such as ``"id bigint"``."""
    return f"polygon_wkt string, {attributes_ddl}, point_wkt string, lat double, lon double"


def read_result(
    spark: SparkSession, path: str, attributes_ddl: str, dialect: Dialect = ESCAPED
) -> DataFrame:
    """Read a saved result whose layer has the given attributes."""
    return read_tsv(spark, path, result_schema(attributes_ddl), dialect)
