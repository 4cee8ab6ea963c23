"""Species richness maps on the global hexagonal grid.

A record counts once in each cell that covers it, but only once in a total over several cells.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    monotonically_increasing_id,
    try_divide,
    xxhash64,
)

from polypin.concurrency import run_concurrently
from polypin.functions.coordinates import normalize_point_columns
from polypin.operators import hexgrid
from polypin.operators.graph import connected_components
from polypin.operators.joins import lookup_join
from polypin.operators.numbering import first_per_group
from polypin.operators.sizing import Measured, checkpoint_with_stats
from polypin.operators.tallies import sum_by_key
from polypin.plans import inputs
from polypin.plans.layers import centroid_zone, land_cells
from polypin.registry import job
from polypin.workspace import checkpoint, output_folder, save_table

# Each HyperLogLog sketch has 2 ** 14 registers, giving a standard error of 0.8%.
SKETCH_BITS = 14


@job
def land_grid_richness(
    spark: SparkSession, database: str, resolution: int = 5
) -> DataFrame:
    """Compute species and genus counts and sampling completeness per cell that intersects land.

    Completeness is Good's coverage: the fraction of identified records that are not singletons.
    """
    land_cells_df, cell_index = land_cells(spark, database, resolution)
    species_filter = "is_species AND taxon IS NOT NULL"
    richness = (
        cell_index.pairs(inputs.records(spark, database, "specieskey", "genuskey"))
        .selectExpr(
            "cell_id",
            "stack(2, true, specieskey, false, genuskey) AS (is_species, taxon)",
        )
        .groupBy("cell_id", "is_species", "taxon")
        .count()
        .groupBy("cell_id")
        .agg(
            expr("sum(count) FILTER (WHERE is_species) AS occurrences"),
            expr(f"count_if({species_filter}) AS species"),
            expr("count(taxon) FILTER (WHERE NOT is_species) AS genera"),
            expr(f"count_if({species_filter} AND count = 1) AS singletons"),
            expr(f"sum(count) FILTER (WHERE {species_filter}) AS identified"),
        )
    )
    return (
        land_cells_df.select("cell_id")
        .join(richness, "cell_id", "left")
        .fillna(0)
        .withColumn("completeness", 1 - try_divide("singletons", "identified"))
        .drop("identified")
    )


@job
def top_species_per_cell(
    spark: SparkSession, database: str, resolution: int = 5, count: int = 5
) -> DataFrame:
    """Return the most recorded species in each cell, excluding records on country centroids.

    Ties go to the smaller ``specieskey``. ``share`` is the fraction of the cell's remaining
    identified records.
    """
    cell_index, centroids = run_concurrently(
        spark,
        lambda: inputs.grid_index(spark, database, resolution),
        lambda: centroid_zone(spark, database),
    )
    records = centroids.flag(inputs.read_identified_records(spark, database), "suspect")
    counts = checkpoint(
        cell_index.pairs(records.where("NOT suspect"))
        .groupBy("cell_id", "specieskey")
        .agg(F.count("*").alias("records"))
    )
    return (
        first_per_group(
            counts, ["cell_id"], [desc("records"), "specieskey"], count, "rank"
        )
        .join(counts.groupBy("cell_id").agg(F.sum("records").alias("total")), "cell_id")
        .selectExpr(
            "cell_id", "rank", "specieskey", "records", "records / total AS share"
        )
    )


def _count_sightings(spark: SparkSession, database: str, resolution: int) -> DataFrame:
    """Count records by ``specieskey`` (including null) and set of covering ``cells``.

    Grouping by the whole set lets downstream sums avoid double-counting records on a shared edge.
    """
    return checkpoint(
        inputs.grid_labeller(spark, database, resolution)
        .label(inputs.records(spark, database, "specieskey"), "cells")
        .where("size(cells) > 0")
        .groupBy("cells", "specieskey")
        .count()
    )


@job
def hex_neighbourhood_richness(
    spark: SparkSession, database: str, resolution: int = 6
) -> DataFrame:
    """Smooth richness by pooling species and records across each cell and its neighbours."""
    cells = inputs.grid_cells(spark, database, resolution)
    sightings, adjacency = run_concurrently(
        spark,
        lambda: _count_sightings(spark, database, resolution),
        lambda: checkpoint_with_stats(
            hexgrid.neighbours(cells).union(cells.select("cell_id", "cell_id"))
        ),
    )
    species_presence = sightings.selectExpr(
        "explode(cells) AS neighbour", "specieskey"
    ).dropna()
    species = (
        lookup_join(species_presence, adjacency, ["neighbour"])
        .groupBy("cell_id", "specieskey")
        .agg(expr("max(int(neighbour = cell_id)) AS own_species"))
        .selectExpr("cell_id", "own_species", "1 AS pooled_species")
    )
    totals = (
        sightings.groupBy("cells")
        .agg(F.sum("count").alias("pooled_occurrences"))
        .withColumn("neighbour", explode("cells"))
    )
    occurrences = (
        lookup_join(totals, adjacency, ["neighbour"]).drop("neighbour").distinct()
    )
    neighbours = adjacency.frame.selectExpr(
        "cell_id", "int(neighbour != cell_id) AS neighbours"
    )
    return sum_by_key(["cell_id"], neighbours, species, occurrences.drop("cells"))


@job
def species_range_patches(
    spark: SparkSession, database: str, resolution: int = 6
) -> DataFrame:
    """Group each species' cells into connected patches to reveal disjunct ranges and outliers.

    ``patch_id`` is the patch's smallest cell ID, and ``is_main`` flags the patch with the most
    records. The data collected per species is bounded by the grid size, regardless of record count.
    """
    sightings, neighbours = run_concurrently(
        spark,
        lambda: _count_sightings(spark, database, resolution).where(
            "specieskey IS NOT NULL"
        ),
        lambda: inputs.grid_neighbours(spark, database, resolution),
    )
    rank_window = "PARTITION BY specieskey ORDER BY records DESC, patch_id"
    return (
        _assign_patches(sightings, neighbours)
        .repartition("specieskey")
        # Avoid double-counting records on an edge between two cells of the same patch.
        .groupBy("specieskey", "patch", "cells", "count")
        .agg(
            F.min("cell_id").alias("first_cell"),
            collect_list("cell_id").alias("members"),
        )
        .groupBy("specieskey", "patch")
        .agg(
            F.min("first_cell").alias("patch_id"),
            expr(
                "bigint(size(array_distinct(flatten(collect_list(members))))) AS cells"
            ),
            F.sum("count").alias("records"),
        )
        .drop("patch")
        .selectExpr("*", f"row_number() OVER ({rank_window}) = 1 AS is_main")
    )


def _assign_patches(sightings: DataFrame, neighbours: Measured) -> DataFrame:
    """Explode sightings by ``cell_id`` and add each cell's connected component ID as ``patch``."""
    node_keys = ["specieskey", "cell_id"]
    # Consecutive node IDs keep each species' edges in one block of the graph, so nearly all
    # components are resolved in the first pass.
    occupied_cells = checkpoint(
        sightings.withColumn("cell_id", explode("cells"))
        .repartition("specieskey")
        .groupBy(*node_keys)
        .agg(expr("collect_list(struct(cells, count)) AS sightings"))
        .sortWithinPartitions(*node_keys)
        .withColumn("node", monotonically_increasing_id())
    )
    nodes = occupied_cells.select(*node_keys, "node")
    edges = (
        lookup_join(nodes, neighbours, ["cell_id"])
        .where("cell_id < neighbour")
        .selectExpr("specieskey", "neighbour AS cell_id", "node AS other")
        .join(nodes, node_keys)
        .select("other", "node")
    )
    return occupied_cells.join(connected_components(edges), "node", "left").selectExpr(
        *node_keys, "coalesce(component, node) AS patch", "inline(sightings)"
    )


@job
def approx_cell_richness(
    spark: SparkSession, database: str, output: str | None = None, resolution: int = 5
) -> DataFrame:
    """Estimate the number of distinct species and coordinates per cell.

    Saves a HyperLogLog sketch for each metric per cell and dataset. This job merges the sketches of
    all datasets; ``richness_from_sketches`` can do the same for any subset.
    """
    sketches = (
        inputs.grid_index(spark, database, resolution)
        .pairs(inputs.records(spark, database, "datasetkey", "specieskey"))
        .groupBy("cell_id", "datasetkey")
        .agg(
            F.count("*").alias("occurrences"),
            hll_sketch_agg("specieskey", SKETCH_BITS).alias("species"),
            hll_sketch_agg(xxhash64(*normalize_point_columns()), SKETCH_BITS).alias(
                "points"
            ),
        )
    )
    path = output_folder(spark, output, "cell-sketches")
    return richness_from_sketches(save_table(sketches, path))


def richness_from_sketches(sketches: DataFrame) -> DataFrame:
    """Merge saved sketches into ``occurrences``, ``species`` and ``points`` counts per cell."""

    def estimate_distinct(col_name: str) -> Column:
        # Until a full sketch has been merged, its estimate depends on row order.
        merged = hll_union_agg(col_name)
        return hll_sketch_estimate(hll_union(merged, merged)).alias(col_name)

    return sketches.groupBy("cell_id").agg(
        F.sum("occurrences").alias("occurrences"),
        estimate_distinct("species"),
        estimate_distinct("points"),
    )
