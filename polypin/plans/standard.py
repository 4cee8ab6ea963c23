"""Jobs for all four standard layers: centroid buffers, institution buffers and two grids."""

import logging
import threading
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, size

from polypin import workspace
from polypin.concurrency import run_concurrently
from polypin.functions import shapes
from polypin.functions.coordinates import normalize_point_columns, usable
from polypin.operators.geocoding import geocode
from polypin.operators.tallies import sum_by_key
from polypin.plans import inputs, layers
from polypin.registry import job
from polypin.sources import shapefiles
from polypin.sources.layers import load_layer, save_layer
from polypin.sources.results import read_result, save_result

log = logging.getLogger(__name__)


def _grid(resolution: int, spark: SparkSession, database: str) -> DataFrame:
    return inputs.grid_layer(spark, database, resolution).drop("res")


# Builder for each layer. A layer's first column is the polygon ID, shared by the polygon's pieces.
STANDARD_LAYERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "country_centroids": layers.centroid_layer,
    "institutions": layers.institution_layer,
    "hex_res5": partial(_grid, 5),
    "hex_res6": partial(_grid, 6),
}


@job
def geocode_all_layers_resumable(
    spark: SparkSession, database: str, output: str | None = None
) -> DataFrame:
    """Build and geocode the four standard layers in a resumable run.

    Each layer gets a folder with its ``layer`` and ``pairs``, marked complete once both are
    written. A rerun with the same ``output`` skips completed folders and overwrites the rest.
    Returns polygon, pair, point and record counts per layer, computed from the saved output.
    """
    folder = workspace.output_folder(spark, output, "all-layers")
    points = _count_records_per_point(spark, database, f"{folder}/points")
    # Geocode one layer at a time, so that only one index is being broadcast at once.
    geocode_lock = threading.Lock()

    def process_layer(name: str) -> None:
        path = f"{folder}/{name}"
        if workspace.is_finished(spark, path):
            log.info("Skipping the finished layer %s.", name)
        else:
            layer = save_layer(STANDARD_LAYERS[name](spark, database), f"{path}/layer")
            with geocode_lock:
                pairs = geocode(points.drop("count"), layer, already_distinct=True)
                save_result(pairs, f"{path}/pairs")
            workspace.mark_finished(spark, path)

    run_concurrently(spark, *(partial(process_layer, name) for name in STANDARD_LAYERS))
    return _summarize_saved_layers(folder, points)


def _count_records_per_point(
    spark: SparkSession, database: str, path: str
) -> DataFrame:
    """Return the record ``count`` per distinct coordinate, computed once for all layers."""
    counts = (
        inputs.records(spark, database)
        .where(usable())
        .groupBy(*normalize_point_columns())
        .count()
    )
    if not workspace.is_finished(spark, path):
        workspace.save_table(counts, path)
        workspace.mark_finished(spark, path)
    return spark.read.schema(counts.schema).parquet(path)


def _summarize_saved_layers(folder: str, points: DataFrame) -> DataFrame:
    """Count ``polygons``, ``pair_rows``, ``points`` and ``occurrences`` per saved ``layer``.

    Pair counts are pivoted to one column per layer, so the points only need to be joined once.
    """
    spark = points.sparkSession
    layer_names = list(STANDARD_LAYERS)
    id_dfs, pair_dfs = [], []
    for name in layer_names:
        attributes = load_layer(spark, f"{folder}/{name}/layer").drop("shape")
        id_dfs.append(
            attributes.select(lit(name).alias("layer"), attributes.columns[0])
        )
        saved_pairs = read_result(
            spark, f"{folder}/{name}/pairs", attributes.schema.toDDL()
        )
        pair_dfs.append(saved_pairs.select("lat", "lon", lit(1).alias(name)))
    polygons = (
        reduce(DataFrame.union, id_dfs).distinct().selectExpr("layer", "1L AS polygons")
    )
    matched_points = (
        sum_by_key(["lat", "lon"], *pair_dfs)
        .join(points, ["lat", "lon"])
        .unpivot("count", layer_names, "layer", "pair_rows")
        .where("pair_rows > 0")
        .selectExpr("layer", "pair_rows", "1L AS points", "count AS occurrences")
    )
    # Ensure that layers with no polygons still get a row of zeros.
    all_layers = spark.tvf.explode(lit(layer_names)).toDF("layer")
    return sum_by_key(["layer"], all_layers, polygons, matched_points)


@job
def publish_standard_layers(
    spark: SparkSession, database: str, output: str | None = None
) -> DataFrame:
    """Write the four standard layers as shapefiles, for GIS tools and later geocode runs.

    Each layer is written to a folder named after it. Reads the files back and returns the
    ``shapes`` and ``vertices`` counts and the extent of each non-empty layer.
    """
    folder = workspace.output_folder(spark, output, "standard-layers")

    def publish_layer(name: str) -> None:
        shapefiles.write_shapefiles(
            STANDARD_LAYERS[name](spark, database), f"{folder}/{name}"
        )

    run_concurrently(spark, *(partial(publish_layer, name) for name in STANDARD_LAYERS))
    return (
        shapefiles.polygons(shapefiles.open_folder(spark, folder).records())
        .select("layer", size(shapes.positions()).alias("vertices"), *shapes.extent())
        .groupBy("layer")
        .agg(
            count("*").alias("shapes"),
            F.sum("vertices").alias("vertices"),
            *shapes.aggregate_extent(),
        )
    )
