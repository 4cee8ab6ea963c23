"""Spark ML jobs that train models on occurrence records."""

import logging
import math
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    count,
    expr,
    from_json,
    lit,
)
from pyspark.sql.types import StructType

from polypin.concurrency import run_concurrently
from polypin.functions.coordinates import usable
from polypin.operators.join_back import join_back
from polypin.operators.joins import lookup_join
from polypin.operators.nearest import nearest_distance
from polypin.operators.numbering import number_rows
from polypin.operators.proximity import join_within_distance
from polypin.operators.sizing import Measured, checkpoint_with_stats
from polypin.plans import inputs
from polypin.plans.layers import SITE_RADIUS_M
from polypin.registry import job
from polypin.sources.tables import read_table
from polypin.workspace import checkpoint, output_folder, own_output, save_table, stage

log = logging.getLogger(__name__)

# Indicators of a possibly bad georeference. Each is one bit of a record's ``pattern`` bitmask.
WARNING_FLAGS = {
    "at_zero": "lat = 0 AND lon = 0",
    "at_sea": "size(covering) = 0",
    "at_sea_with_country": "size(covering) = 0 AND stated_iso2 IS NOT NULL",
    "other_country": "size(covering) > 0 AND NOT array_contains(covering, stated_iso2)",
    "no_country": "stated_iso2 IS NULL",
    "whole_degrees": "lat = rint(lat) AND lon = rint(lon)",
    "tenths_of_degrees": "lat * 10 = rint(lat * 10) AND lon * 10 = rint(lon * 10)",
    "near_country_centroid": "country_m IS NOT NULL",
    "near_province_centroid": "province_m IS NOT NULL",
    "on_centroid": "least(country_m, province_m) < 100",
    "near_institution": "institution_m IS NOT NULL",
    "on_institution": "institution_m < 100",
    "crowded_point": "crowded",
    "vague": "coordinateuncertaintyinmeters >= 100000",
    "living_specimen": "basisofrecord = 'LIVING_SPECIMEN'",
}
FREQUENT_POINT_ONE_IN = 1000
TEST_ONE_IN = 5

# Upper bound on the distance error from rounding both coordinates to three decimals.
_ROUNDING_M = 80

_KMEANS_STARTS = 4
_KMEANS_TASK_BYTES = 4 * 1024 * 1024


@job
def learn_bad_georeferences(
    spark: SparkSession, database: str, output: str | None = None
) -> DataFrame:
    """Predict the probability that a curator would reject each record's usable coordinates.

    Saves a logistic regression on the warning flags as ``model``, and its test-set ROC AUC as
    ``quality``. Records with the same flags are aggregated into weighted rows before fitting and
    share one prediction, so training cost doesn't grow with the table.
    """
    output_dir = output_folder(spark, output, "georeference-model")
    records = stage(_warning_patterns(spark, database))
    flags = [
        f"double(getbit(pattern, {bit})) AS {name}"
        for bit, name in enumerate(WARNING_FLAGS)
    ]
    counts = checkpoint(
        records.groupBy("pattern", "split", "label")
        .agg(count("*").alias("weight"))
        # There are at most 2 ** 15 patterns. One sorted partition makes training deterministic.
        .repartition(1)
        .sortWithinPartitions("pattern", "split", "label")
        .selectExpr("*", *flags)
    )
    with own_output(spark, f"{output_dir}/model") as path:
        _fit_warning_model(counts.where("split = 'train'")).write().overwrite().save(
            path
        )

    score = vector_to_array("probability")[1].alias("score")
    predictions = PipelineModel.load(f"{output_dir}/model").transform(counts)
    scored = checkpoint(
        predictions.select("pattern", "split", "label", "weight", score)
    )
    _report_auc(scored.where("split = 'test'"), f"{output_dir}/quality")
    scores = scored.select("pattern", "score").distinct()
    return lookup_join(records, scores, ["pattern"]).select(
        "occurrence_id", "split", "score"
    )


def _fit_warning_model(counts: DataFrame) -> PipelineModel:
    """Fit a logistic regression of ``label`` on the warning flags, weighted by record count."""
    # A pseudo-count of 0.5 per class keeps the model defined when there are no labelled records.
    labels = counts.sparkSession.range(2, numPartitions=1)
    prior = labels.selectExpr("double(id) AS label", "0.5D AS weight")
    train_df = (
        counts.unionByName(prior, allowMissingColumns=True).fillna(0.0).coalesce(1)
    )
    assembler = VectorAssembler(inputCols=list(WARNING_FLAGS), outputCol="features")
    classifier = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-5)
    return Pipeline(stages=[assembler, classifier]).fit(train_df)


def _report_auc(test_df: DataFrame, path: str) -> None:
    """Save and log the ROC AUC, which is null if the test set is empty."""
    total = test_df.agg(F.sum("weight")).first()[0] or 0
    roc = BinaryClassificationEvaluator(
        rawPredictionCol="score", weightCol="weight", numBins=0
    )
    auc = roc.evaluate(test_df) if total else None
    metrics = test_df.sparkSession.range(1, numPartitions=1).select(
        lit(total).cast("bigint").alias("records"),
        lit(auc).cast("double").alias("roc_area"),
    )
    save_table(metrics, path)
    log.info("The area under the ROC curve is %s on %d held-out records.", auc, total)


def _warning_patterns(spark: SparkSession, database: str) -> DataFrame:
    """Return ``occurrence_id``, ``split``, ``label`` and ``pattern`` for each usable record."""
    country_labeller, suspect_points = run_concurrently(
        spark,
        lambda: inputs.country_labeller(spark, database, "iso2"),
        lambda: _find_suspect_points(spark, database),
    )
    columns = (
        "occurrence_id",
        "georeference_ok",
        "basisofrecord",
        "coordinateuncertaintyinmeters",
    )
    records = inputs.records(spark, database, *columns, inputs.stated_country()).where(
        usable()
    )
    records = join_back(records, suspect_points, "left")
    bits = [
        f"if({flag}, {1 << bit}, 0)" for bit, flag in enumerate(WARNING_FLAGS.values())
    ]
    return country_labeller.label(records, "covering").selectExpr(
        "occurrence_id",
        f"""CASE WHEN georeference_ok IS NULL THEN 'unlabelled'
                 WHEN occurrence_id % {TEST_ONE_IN} = 0 THEN 'test' ELSE 'train' END AS split""",
        "double(NOT georeference_ok) AS label",
        f"{' + '.join(bits)} AS pattern",
    )


def _find_suspect_points(spark: SparkSession, database: str) -> Measured:
    """Find points that are frequent (``crowded``) or near a site, with distances by site kind."""
    point_counts = (
        inputs.records(spark, database).where(usable()).groupBy("lat", "lon").count()
    )
    points = checkpoint_with_stats(point_counts, total=F.sum("count"))
    is_frequent = col("count") * FREQUENT_POINT_ONE_IN > (points.figures["total"] or 0)
    distances = [
        expr(f"min(distance_m) FILTER (WHERE kind = '{kind}') AS {kind}_m")
        for kind in ("country", "province", "institution")
    ]
    return checkpoint_with_stats(
        site_distances(points.frame, _sites(spark, database))
        .unionByName(points.frame.where(is_frequent), allowMissingColumns=True)
        .groupBy("lat", "lon")
        .agg(bool_or(is_frequent).alias("crowded"), *distances)
    )


def site_distances(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Return each distinct point's ``distance_m`` to the nearest site of each ``kind`` within 2 km.

    Points are prefiltered against rounded, deduplicated site coordinates, which bounds the join
    fan-out however dense the sites are. The final distances use the exact site coordinates.
    """
    rounded = sites.withColumns(
        {name: F.round(name, 3) for name in ("site_lat", "site_lon")}
    )
    matches = join_within_distance(
        points, rounded.distinct(), SITE_RADIUS_M + _ROUNDING_M
    )
    candidates = checkpoint(matches.select(*points.columns, "kind").distinct())
    return nearest_distance(candidates, sites, ["kind"]).where(
        col("distance_m") <= SITE_RADIUS_M
    )


def _sites(spark: SparkSession, database: str) -> DataFrame:
    """Return centroid and institution coordinates, labelled by ``kind``."""
    centroids = read_table(spark, database, "countryref").selectExpr(
        "if(place_type ILIKE 'country', 'country', 'province') AS kind",
        "centroid_lat AS lat",
        "centroid_lon AS lon",
    )
    institutions = inputs.institutions(spark, database, lit("institution"))
    return inputs.as_sites(centroids.union(institutions))


@job
def learn_bioregions(
    spark: SparkSession,
    database: str,
    resolution: int = 5,
    regions: int = 10,
    fewest_species: int = 5,
) -> DataFrame:
    """Cluster grid cells into regions by species composition, numbered by their smallest cell id.

    Each cell is encoded as an L2-normalized species presence vector, and the lowest-cost of several
    k-means runs is used. Cells with fewer than ``fewest_species`` species carry too little signal
    and are excluded.
    """
    pairs = inputs.grid_index(spark, database, resolution).pairs(
        inputs.read_identified_records(spark, database)
    )
    vectors = presence_vectors(pairs, fewest_species)
    if vectors.count() < 2:
        return vectors.selectExpr("cell_id", "species", "1 AS region")

    runs = [
        partial(KMeans(k=regions, seed=seed).fit, vectors)
        for seed in range(_KMEANS_STARTS)
    ]
    best_model = min(
        run_concurrently(spark, *runs), key=lambda model: model.summary.trainingCost
    )
    clustered = checkpoint(
        best_model.transform(vectors).select("cell_id", "species", "prediction")
    )
    min_cell_ids = (
        clustered.groupBy("prediction").agg(F.min("cell_id").alias("cell_id")).collect()
    )
    cluster_order = [
        row.prediction for row in sorted(min_cell_ids, key=lambda row: row.cell_id)
    ]
    region = array_position(lit(cluster_order), col("prediction"))
    return clustered.select("cell_id", "species", region.cast("int").alias("region"))


def presence_vectors(occurrences: DataFrame, fewest_species: int) -> DataFrame:
    """Return the ``species`` count and sparse unit presence vector (``features``) per ``cell_id``.

    Each ``specieskey`` maps to its own dimension. k-means samples its initial centres per
    partition, so partitioning and row order depend only on the data to keep it reproducible.
    """
    presence = checkpoint_with_stats(
        occurrences.select("cell_id", "specieskey").distinct()
    )
    species = presence.frame.select("specieskey").distinct()
    species_index = checkpoint_with_stats(
        number_rows(species, ["specieskey"], "number")
    )
    num_partitions = max(math.ceil(presence.size_bytes / _KMEANS_TASK_BYTES), 1)
    cells = (
        lookup_join(presence.frame, species_index, ["specieskey"])
        .repartition(num_partitions, "cell_id")
        .groupBy("cell_id")
        .agg(
            count("*").alias("species"),
            expr("sort_array(collect_list(number - 1)) indices"),
        )
        .where(col("species") >= fewest_species)
        .sortWithinPartitions("cell_id")
    )
    # No built-in column function creates a sparse vector, so parse it from VectorUDT-shaped JSON.
    json_sql = f"""to_json(struct(struct(
        0 AS type, {species_index.rows} AS size, indices,
        array_repeat(1 / sqrt(species), int(species)) AS values) AS features))"""
    vector = from_json(expr(json_sql), StructType().add("features", VectorUDT()))[
        "features"
    ]
    return checkpoint(cells.select("cell_id", "species", vector.alias("features")))
