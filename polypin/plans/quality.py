"""Jobs that tag and clean records against multiple layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct, try_divide, when

from polypin.concurrency import run_concurrently
from polypin.functions.coordinates import usable
from polypin.operators.joins import lookup_join
from polypin.operators.labelling import Labeller
from polypin.operators.numbering import rank_descending
from polypin.operators.sizing import checkpoint_with_stats
from polypin.plans import inputs
from polypin.plans.layers import centroid_zone, institution_zone
from polypin.plans.protection import DistinctOutlines
from polypin.registry import job
from polypin.sources.quarantine import save_with_quarantine
from polypin.workspace import checkpoint, output_folder, save_table


class SuspectSites:
    """Buffer zones around country centroids and institutions, where bad georeferences cluster."""

    def __init__(self, spark: SparkSession, database: str):
        self._centroids, self._institutions = run_concurrently(
            spark,
            lambda: centroid_zone(spark, database),
            lambda: institution_zone(spark, database),
        )

    def flag(self, df: DataFrame) -> DataFrame:
        """Add ``near_centroid`` and ``near_institution``, which are never null."""
        return self._centroids.flag(
            self._institutions.flag(df, "near_institution"), "near_centroid"
        )


@job
def tag_occurrences(
    spark: SparkSession, database: str, output: str | None = None, resolution: int = 6
) -> DataFrame:
    """Save every record's country, county, grid cell, protected area count and proximity flags.

    The output has exactly one row per record. If several polygons in a layer cover it, the smallest
    code or id is used, except for protected ``areas``, which are counted.
    """
    records = inputs.records(spark, database, "occurrence_id")
    tagged = (
        lookup_join(
            records, _point_tags(spark, database, resolution), ["lat", "lon"], "left"
        )
        .fillna({"areas": 0, "near_centroid": False, "near_institution": False})
        .drop("lat", "lon")
    )
    return save_table(tagged, output_folder(spark, output, "tagged-records"))


def _point_tags(spark: SparkSession, database: str, resolution: int) -> DataFrame:
    """Tag the distinct points. Deduplicating first avoids repeated lookups across six layers."""
    (
        suspect_sites,
        protected,
        country_labeller,
        county_labeller,
        grid_labeller,
        points,
    ) = run_concurrently(
        spark,
        lambda: SuspectSites(spark, database),
        lambda: DistinctOutlines(spark, database).counting_index(),
        lambda: inputs.country_labeller(spark, database, "iso3"),
        lambda: Labeller(inputs.admin_index(spark, database, "county"), "admin_id"),
        lambda: inputs.grid_labeller(spark, database, resolution),
        lambda: checkpoint(inputs.points(spark, database)),
    )
    area_counts = (
        protected.pairs(points)
        .groupBy("lat", "lon")
        .agg(F.sum("copies").alias("areas"))
    )
    tagged = suspect_sites.flag(points).join(
        checkpoint_with_stats(area_counts).hinted, ["lat", "lon"], "left"
    )
    tagged = country_labeller.label(tagged, "countries")
    tagged = county_labeller.label(tagged, "counties")
    return grid_labeller.label(tagged, "cells").selectExpr(
        "lat",
        "lon",
        "get(countries, 0) AS iso3",
        "get(counties, 0) AS county_id",
        "get(cells, 0) AS cell_id",
        "areas",
        "near_centroid",
        "near_institution",
    )


@job
def clean_occurrences(
    spark: SparkSession, database: str, output: str | None = None
) -> DataFrame:
    """Save the records that pass all quality checks, and quarantine the rest with their verdict.

    The verdict is the first that applies: 'unusable', 'zero' (both coordinates), 'centroid',
    'institution', 'wrong_country' (on land, but not in the stated country) or 'kept'.
    """
    checked = records_with_verdict(spark, database)
    path = output_folder(spark, output, "clean-records")
    saved = save_with_quarantine(checked, col("verdict") == "kept", path)
    return saved.select("occurrence_id", "verdict")


def records_with_verdict(spark: SparkSession, database: str) -> DataFrame:
    """Return the full records with the ``verdict`` column described in ``clean_occurrences``."""
    country_labeller, suspect_sites = run_concurrently(
        spark,
        lambda: inputs.country_labeller(spark, database, "iso2"),
        lambda: SuspectSites(spark, database),
    )
    full_records = inputs.read_full_records(spark, database)
    records = inputs.located(
        full_records, struct("*").alias("record"), inputs.stated_country()
    )
    is_wrong_country = expr(
        "size(covering) > 0 AND NOT array_contains(covering, stated_iso2)"
    )
    verdict = (
        when(~usable().eqNullSafe(True), "unusable")
        .when(expr("lat = 0 AND lon = 0"), "zero")
        .when(col("near_centroid"), "centroid")
        .when(col("near_institution"), "institution")
        .when(is_wrong_country, "wrong_country")
        .otherwise("kept")
    )
    labelled = country_labeller.label(suspect_sites.flag(records), "covering")
    return labelled.select("record.*", verdict.alias("verdict"))


@job
def dataset_suspect_shares(spark: SparkSession, database: str) -> DataFrame:
    """Rank datasets by their number of records near country centroids or institutions.

    ``suspect_share`` is relative to the records with usable coordinates. Ties share a ``rank``.
    """
    dataset_stats = (
        SuspectSites(spark, database)
        .flag(inputs.records(spark, database, "datasetkey"))
        .groupBy("datasetkey")
        .agg(
            count("*").alias("records"),
            count_if(usable()).alias("located"),
            count_if("near_centroid").alias("near_centroid"),
            count_if("near_institution").alias("near_institution"),
            expr("count_if(near_centroid OR near_institution) AS suspect"),
        )
        .withColumn("suspect_share", try_divide("suspect", "located"))
    )
    return rank_descending(dataset_stats, "suspect", "rank")
