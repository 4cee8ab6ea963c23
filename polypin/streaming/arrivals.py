"""Streaming geocoding of incoming shapefiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, explode

from polypin.concurrency import run_concurrently
from polypin.functions import shapes
from polypin.functions.coordinates import usable
from polypin.operators.containment import PolygonIndex
from polypin.plans import inputs
from polypin.registry import job
from polypin.sources import parts, shapefiles
from polypin.sources.stored import AppendTable, collect_partition_values
from polypin.sources.tables import read_table, repartition_if_small
from polypin.streaming.feed import process_available_batches, replay_as_stream
from polypin.workspace import checkpoint, output_folder

PAIRS_SCHEMA = "file_stem string, record_no int, occurrence_id bigint"
ACCEPTED_SCHEMA = "file_stem string, polygons bigint"
QUARANTINE_SCHEMA = "file_stem string, layer string, status string"


@job
def stream_shapefile_arrivals(
    spark: SparkSession,
    database: str,
    output: str | None = None,
    feed: DataFrame | None = None,
) -> DataFrame:
    """Spatially join incoming shapefiles to the occurrence snapshot and return a per-file summary.

    ``feed`` is a stream with the schema of the ``shapefiles`` table; if omitted, that table is
    replayed. Matches are appended to ``pairs``, valid files to ``accepted`` and invalid files to
    ``quarantine``. Rerunning with the same ``output`` resumes from the last checkpoint.

    The first run partitions the occurrences by zone, so each micro-batch reads only the partitions
    for its shapes.
    """
    folder = output_folder(spark, output, "stream-shapefiles")
    pairs = AppendTable(spark, f"{folder}/pairs", PAIRS_SCHEMA)
    accepted = AppendTable(spark, f"{folder}/accepted", ACCEPTED_SCHEMA)
    quarantine = AppendTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)
    records = inputs.records(spark, database, "occurrence_id").where(usable())
    snapshot = AppendTable(spark, f"{folder}/standing", records.schema)
    if not snapshot.versions():
        snapshot.append(0, records, part=parts.zone())

    def geocode_batch(batch: DataFrame, version: int) -> None:
        incoming = shapefiles.ShapefileTable(
            repartition_if_small(batch, shapefiles.BYTES_PER_SMALL_TASK)
        )
        polygons = shapefiles.polygons(incoming.records())
        layer = checkpoint(polygons.select("file_stem", "record_no", "shape"))
        with_interior = layer.where(shapes.has_interior())
        candidates = snapshot.read(
            parts=collect_partition_values(
                with_interior, explode(parts.shape_bbox_zones())
            )
        )
        run_concurrently(
            spark,
            lambda: pairs.append(
                version, PolygonIndex(with_interior).pairs(candidates)
            ),
            lambda: accepted.append(version, _polygon_counts(incoming.files, layer)),
            lambda: quarantine.append(
                version, incoming.files.where("status != 'sound'")
            ),
        )

    if feed is None:
        shapefiles_df = read_table(spark, database, "shapefiles")
        feed = replay_as_stream(
            shapefiles_df, "file_stem", ["file_stem"], f"{folder}/feed"
        )
    process_available_batches(feed, geocode_batch, folder)
    return _build_summary(pairs.read(), accepted.read(), quarantine.read())


def _polygon_counts(files: DataFrame, layer: DataFrame) -> DataFrame:
    """Count the ``polygons`` in each valid shapefile, including files with none."""
    return (
        files.where("status = 'sound'")
        .select("file_stem")
        .unionByName(layer.select("file_stem", "record_no"), allowMissingColumns=True)
        .groupBy("file_stem")
        .agg(count("record_no").alias("polygons"))
    )


def _build_summary(
    pairs: DataFrame, accepted: DataFrame, quarantine: DataFrame
) -> DataFrame:
    counts = pairs.groupBy("file_stem").agg(
        count("*").alias("matches"),
        count_distinct("occurrence_id").alias("occurrences"),
    )
    rejected = quarantine.selectExpr("file_stem", "false AS accepted")
    return (
        accepted.selectExpr("file_stem", "true AS accepted", "polygons")
        .join(counts, "file_stem", "left")
        .fillna(0)
        .unionByName(rejected, allowMissingColumns=True)
    )
