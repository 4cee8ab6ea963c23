"""Analyses of protected areas, a large layer with overlapping, nested and duplicate polygons.

The same outline is often listed under many ids. Spatial operations run once per distinct outline
and the results are joined back to the listings, so duplicates add no spatial work.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    collect_list,
    count,
    count_distinct,
    expr,
    isnotnull,
    pmod,
    sha2,
    unhex,
    xxhash64,
)

from polypin import settings
from polypin.concurrency import run_concurrently
from polypin.functions import shapes
from polypin.functions.coordinates import usable
from polypin.operators.complexes import find_shape_components
from polypin.operators.contacts import meeting_pairs, self_crossing
from polypin.operators.containment import PolygonIndex
from polypin.operators.coverage import compute_covered_area
from polypin.operators.dealing import split_by_complexity
from polypin.operators.joins import lookup_join
from polypin.operators.regions import planar_areas, decompose_into_trapezoids
from polypin.operators.sizing import Measured, checkpoint_with_stats
from polypin.operators.tallies import sum_by_key
from polypin.plans import inputs
from polypin.registry import job
from polypin.sources.layers import layer_from_wkt
from polypin.sources.tables import read_table
from polypin.workspace import checkpoint, output_folder, save_table, stage

# Areas whose sizes differ by at most this factor are treated as tied.
AREA_TIE_RATIO = 1.0001


def _wkt_digest() -> Column:
    return unhex(sha2("wkt", 256)).alias("digest")


class DistinctOutlines:
    """Parseable protected area outlines, deduplicated by WKT.

    ``table`` has one row per outline, with its ``shape``, its number of ``copies``, and their
    smallest area id as ``outline``.
    """

    def __init__(self, spark: SparkSession, database: str):
        self._areas = read_table(spark, database, "protected_areas")
        deduplicated = self._areas.groupBy("wkt").agg(
            F.min("area_id").alias("outline"), count("*").alias("copies")
        )
        self.table = checkpoint(layer_from_wkt(deduplicated.select("*", _wkt_digest())))
        self.layer = self.table.select("outline", "shape")

    def listings(self, *columns: str) -> DataFrame:
        """Return every ``area_id`` with ``columns`` and its ``outline`` (null if unparseable)."""
        areas = self._areas.select("area_id", *columns, _wkt_digest())
        return lookup_join(areas, self._digests, ["digest"], "left").drop("digest")

    def unreadable(self) -> DataFrame:
        """Return the full rows of areas that have no parseable outline."""
        areas = self._areas.select("*", _wkt_digest())
        return lookup_join(areas, self._digests, ["digest"], "left_anti").drop("digest")

    @cached_property
    def _digests(self) -> Measured:
        return checkpoint_with_stats(self.table.select("digest", "outline"))

    def counting_index(self) -> PolygonIndex:
        """Build a spatial index that returns each ``outline`` with its number of ``copies``."""
        return PolygonIndex(self.table.select("outline", "copies", "shape"))


def join_listings(
    df: DataFrame, listings: Measured, bucket_size: int = 1000
) -> DataFrame:
    """Inner join ``df`` to ``listings`` on ``outline``, keeping the columns of both.

    If the join needs a shuffle, the key is salted into buckets of about ``bucket_size`` listings
    so that heavily duplicated outlines don't cause skew.
    """
    if listings.is_small:
        return lookup_join(df, listings, ["outline"])
    num_buckets = ceil(count("*") / bucket_size).alias("_shares")
    bucket_counts = checkpoint_with_stats(
        listings.frame.groupBy("outline").agg(num_buckets)
    )
    salted = lookup_join(listings.frame, bucket_counts, ["outline"])
    salted = salted.withColumn("_share", pmod(xxhash64("area_id"), "_shares")).drop(
        "_shares"
    )
    replicated = lookup_join(stage(df), bucket_counts, ["outline"])
    replicated = replicated.withColumn(
        "_share", expr("explode(sequence(0L, _shares - 1))")
    )
    joined = lookup_join(replicated, listings.narrowed(salted), ["outline", "_share"])
    return joined.drop("_share", "_shares")


@job
def overlapping_area_pairs(spark: SparkSession, database: str) -> DataFrame:
    """Find pairs of areas that overlap or touch and could therefore double-count a record.

    ``same_vertices`` is true if both outlines have the same set of vertices.
    """
    outlines = DistinctOutlines(spark, database)
    outline_pairs = (
        meeting_pairs(PolygonIndex(outlines.layer)).selectExpr(
            "left.outline AS a_outline", "right.outline AS b_outline"
        )
        # Add self-pairs for duplicated outlines, since their listings overlap each other.
        .union(outlines.table.where("copies > 1").select("outline", "outline"))
    )
    vertex_digests = outlines.table.select(
        "outline", shapes.vertex_digest().alias("vertices")
    )
    listings = checkpoint_with_stats(
        lookup_join(outlines.listings(), vertex_digests, ["outline"])
    )
    a, b = (
        listings.frame.toDF(f"{side}_outline", f"{side}_id", f"{side}_vertices")
        for side in "ab"
    )
    # Each copy of an outline pairs with all the others, so repartition to spread the join fan-out.
    matches = lookup_join(a, outline_pairs, ["a_outline"])
    matches = matches.repartition(
        settings.shuffle_partitions(spark), "a_id", "b_outline"
    )
    return (
        lookup_join(matches, listings.narrowed(b), ["b_outline"])
        .where("a_outline != b_outline OR a_id < b_id")
        .selectExpr(
            "least(a_id, b_id) AS area_a",
            "greatest(a_id, b_id) AS area_b",
            "a_vertices = b_vertices AS same_vertices",
        )
    )


@job
def protected_area_counts(spark: SparkSession, database: str) -> DataFrame:
    """Count each area's records, distinct species and records that fall in no other area.

    Counts are zero for an area without records, and null if its outline can't be parsed.
    """
    outlines = DistinctOutlines(spark, database)
    counts = (
        outlines.counting_index()
        .pairs(inputs.records(spark, database, "specieskey"))
        .groupBy("lat", "lon", "specieskey", "outline", "copies")
        .count()
        .selectExpr(
            "*", "sum(copies) OVER (PARTITION BY lat, lon, specieskey) AS areas"
        )
        .groupBy("outline")
        .agg(
            expr("sum(count) AS occurrences"),
            expr("count(DISTINCT specieskey) AS species"),
            expr("sum(if(areas = 1, count, 0)) AS unshared"),
        )
    )
    filled = [
        f"nvl2(outline, coalesce({name}, 0), NULL) AS {name}"
        for name in counts.columns[1:]
    ]
    listings = lookup_join(outlines.listings(), counts, ["outline"], "left")
    return listings.selectExpr("area_id", *filled)


@job
def species_protected_share(spark: SparkSession, database: str) -> DataFrame:
    """Compute the share of each species' dated records inside a protected area (gap analysis).

    ``inside_ever`` counts records in any area, and ``inside_then`` counts those in an area that
    was active on the event date.
    """
    outlines = DistinctOutlines(spark, database)
    index, status_changes = run_concurrently(
        spark,
        lambda: PolygonIndex(outlines.layer),
        lambda: checkpoint_with_stats(
            _status_change_days(outlines.listings("listed_on", "delisted_on"))
        ),
    )
    records = inputs.read_identified_records(
        spark, database, "occurrence_id", "eventdate"
    )
    records = records.where(usable() & isnotnull("eventdate"))
    is_active = (
        "size(filter(coalesce(days, array()), day -> day <= unix_date(eventdate))) % 2"
    )
    protected_records = (
        lookup_join(index.pairs(records), status_changes, ["outline"], "left")
        .groupBy("specieskey", "occurrence_id")
        .agg(expr(f"max({is_active}) AS inside_then"))
        .selectExpr("specieskey", "1 AS inside_ever", "inside_then")
    )
    totals = sum_by_key(
        ["specieskey"],
        records.selectExpr("specieskey", "1 AS records"),
        protected_records,
    )
    return totals.selectExpr("*", "inside_then / records AS share_then")


def _status_change_days(listings: DataFrame) -> DataFrame:
    """Return the ``days`` on which each ``outline`` switches between active and inactive."""
    start_day = "coalesce(unix_date(listed_on), -2147483648)"
    end_day = "unix_date(delisted_on)"
    return (
        listings.where("outline IS NOT NULL")
        .where(f"delisted_on IS NULL OR {start_day} < {end_day}")
        .selectExpr(
            "outline", f"stack(2, {start_day}, 1, {end_day}, -1) AS (day, step)"
        )
        .where("day IS NOT NULL")
        .groupBy("outline", "day")
        .agg(F.sum("step").alias("step"))
        .selectExpr("*", "sum(step) OVER (PARTITION BY outline ORDER BY day) AS listed")
        .where("(listed > 0) != (listed - step > 0)")
        .groupBy("outline")
        .agg(collect_list("day").alias("days"))
    )


@job
def smallest_covering_area(spark: SparkSession, database: str) -> DataFrame:
    """Resolve overlaps by assigning each covered point to the smallest valid area that covers it.

    Sizes are planar. Ties within ``AREA_TIE_RATIO`` are broken by the smallest id.
    """
    outlines = DistinctOutlines(spark, database)
    simple_shapes, complex_shapes = split_by_complexity(outlines.layer)
    sizes = planar_areas(
        decompose_into_trapezoids(simple_shapes).union(
            decompose_into_trapezoids(complex_shapes)
        ),
        "size",
    )
    valid_outlines = (
        outlines.table.select("outline", "copies")
        .join(self_crossing(outlines.layer), "outline", "left_anti")
        .join(sizes, "outline", "left")
        .withColumn("size", expr("greatest(size, 0)"))
    )
    index, size_lookup = run_concurrently(
        spark,
        lambda: PolygonIndex(outlines.layer),
        lambda: checkpoint_with_stats(valid_outlines),
    )
    pairs = index.without_broadcast().point_pairs(inputs.records(spark, database))
    return (
        lookup_join(pairs, size_lookup, ["outline"])
        .selectExpr(
            "*",
            f"size <= {AREA_TIE_RATIO}D * min(size) OVER (PARTITION BY lat, lon) AS ties",
        )
        .groupBy("lat", "lon")
        .agg(
            expr("min(outline) FILTER (WHERE ties) AS area_id"),
            F.sum("copies").alias("candidates"),
        )
    )


@job
def protected_area_complexes(
    spark: SparkSession, database: str, output: str | None = None
) -> DataFrame:
    """Group areas that overlap or touch into complexes, and count each record in one complex only.

    A complex is a connected component of areas. Saves the ``complex_id`` of every parseable area.
    """
    outlines = DistinctOutlines(spark, database)
    index = PolygonIndex(outlines.layer)
    components = checkpoint_with_stats(
        find_shape_components(index).toDF("outline", "complex_id")
    )

    def assign_complex_id(df: DataFrame) -> DataFrame:
        joined = lookup_join(df, components, ["outline"], "left")
        return joined.withColumn("complex_id", coalesce("complex_id", "outline")).drop(
            "outline"
        )

    members = assign_complex_id(outlines.listings().where("outline IS NOT NULL"))
    members = save_table(members, output_folder(spark, output, "complexes"))
    # All areas covering a record are in the same complex, so deduplicate to one outline per record.
    protected_records = (
        index.pairs(inputs.records(spark, database, "occurrence_id", "specieskey"))
        .groupBy("occurrence_id", "specieskey")
        .agg(F.min("outline").alias("outline"))
    )
    record_counts = (
        assign_complex_id(protected_records)
        .groupBy("complex_id")
        .agg(
            count("*").alias("occurrences"),
            count_distinct("specieskey").alias("species"),
        )
    )
    area_counts = members.groupBy("complex_id").agg(count("*").alias("areas"))
    return area_counts.join(record_counts, "complex_id", "left").fillna(0)


@job
def approx_protected_coverage(
    spark: SparkSession,
    database: str,
    relative_error: float = 0.02,
    absolute_km2: float = 0.01,
) -> DataFrame:
    """Estimate the coverage of each country's current protected areas, counting overlaps once."""
    active_areas = read_table(spark, database, "protected_areas").where(
        "delisted_on IS NULL"
    )
    # Wrap the country code in an array to make it a null-safe join key.
    deduplicated = active_areas.groupBy(array("iso3").alias("zone"), "wkt").agg(
        F.min("area_id").alias("id"), count("*").alias("copies")
    )
    layer = checkpoint(layer_from_wkt(deduplicated))
    area_counts = layer.groupBy("zone").agg(F.sum("copies").alias("areas"))
    coverage = compute_covered_area(layer.drop("copies"), relative_error, absolute_km2)
    return area_counts.join(coverage, "zone").selectExpr(
        "zone[0] AS iso3", "areas", "covered_km2"
    )
