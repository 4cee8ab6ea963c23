"""Jobs that build the global hexagonal grid, overlay it on countries and map sampling effort.

A record is counted once per covering cell, so a record on a shared edge counts in both cells.
"""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    lit,
    row_number,
    xxhash64,
)

from polypin import settings
from polypin.concurrency import run_concurrently
from polypin.functions.coordinates import usable
from polypin.operators import hexgrid
from polypin.operators.antimeridian import assemble_rings, cut_at_antimeridian
from polypin.operators.contacts import meeting_pairs
from polypin.operators.containment import PolygonIndex
from polypin.operators.geocoding import geocode
from polypin.operators.graph import shortest_hops_from
from polypin.operators.joins import lookup_join
from polypin.operators.keys import with_short_key
from polypin.operators.numbering import first_per_group
from polypin.operators.regions import (
    intersection_areas,
    planar_areas,
    decompose_into_trapezoids,
)
from polypin.operators.sizing import Measured, checkpoint_with_stats
from polypin.plans import inputs
from polypin.registry import job
from polypin.sources.layers import save_layer
from polypin.sources.results import save_result
from polypin.sources.tables import read_table
from polypin.workspace import checkpoint, output_folder, save_table, stage

log = logging.getLogger(__name__)

# Overlaps of at most this many square degrees are dropped as slivers.
SLIVER_DEG2 = 1e-6

_PENTAGONS = 12
_KM_PER_MILE = 1.609344


@job
def construct_hex_grid(
    spark: SparkSession,
    database: str,
    output: str | None = None,
    spacing_km: float = 200.0,
) -> DataFrame:
    """Build the vertices of an equal-area hexagonal grid with cells at most ``spacing_km`` apart.

    The grid extends the delivered grids: it is at least one resolution finer than the finest, and
    has the same schema and the same twelve pentagon locations. It is saved as ``vertices`` and as a
    polygon ``layer``.
    """
    output_dir = output_folder(spark, output, "constructed-grid")
    source_vertices = read_table(spark, database, "hex_vertices")
    (max_res,) = source_vertices.agg(F.max("res")).first()
    resolution = max(
        hexgrid.resolution_for(spacing_km), 0 if max_res is None else max_res + 1
    )
    grid = hexgrid.hex_grid(spark, resolution, _infer_grid_orientation(source_vertices))
    vertices = save_table(grid, f"{output_dir}/vertices")
    save_layer(_cell_polygons(vertices), f"{output_dir}/layer")
    return vertices


def _infer_grid_orientation(vertices: DataFrame) -> list[tuple[float, float]]:
    """Return the pentagon centres of the finest delivered grid that contains pentagons."""
    pentagons = (
        vertices.groupBy("res", "cell_id")
        .agg(
            expr("count_if(centroid = 0) - 1 AS corners"),
            expr("max_by(struct(lat, lon), centroid) AS centre"),
        )
        .where("corners = 5")
        .orderBy(desc("res"), "cell_id")
        .take(_PENTAGONS + 1)
    )
    if not pentagons:
        log.warning(
            "No delivered grid has pentagons to follow, so two are put on the poles."
        )
        return hexgrid.UPRIGHT_ICOSAHEDRON
    centres = [cell.centre for cell in pentagons if cell.res == pentagons[0].res]
    if len(centres) != _PENTAGONS:
        raise ValueError(
            f"The delivered resolution {pentagons[0].res} doesn't have 12 pentagons."
        )
    return centres


def _cell_polygons(vertices: DataFrame) -> DataFrame:
    rings = assemble_rings(vertices.where("centroid = 0"), ["res", "cell_id"], "ord")
    return cut_at_antimeridian(rings).drop("piece")


@job
def geocode_constructed_grid(
    spark: SparkSession,
    database: str,
    output: str | None = None,
    spacings_miles: str = "300,100",
) -> DataFrame:
    """Build grids at the given spacings and count records, coordinates and species per land cell.

    Each comma-separated spacing is mapped to the nearest resolution. Cells that intersect a country
    are saved unclipped in ``layers/res=N``, and their matches with the distinct coordinates are
    saved as TSV in ``geocoded/res=N``. Empty cells have zero counts.
    """
    output_dir = output_folder(spark, output, "land-grids")
    cell_keys = ["res", "cell_id"]
    spacings_km = [float(miles) * _KM_PER_MILE for miles in spacings_miles.split(",")]
    resolutions = sorted(set(map(hexgrid.resolution_nearest, spacings_km)))
    cells = save_layer(
        _land_cells(spark, database, resolutions), f"{output_dir}/layers", ["res"]
    )
    pairs = geocode(inputs.records(spark, database), cells)
    matches = save_result(pairs, f"{output_dir}/geocoded", ["res"]).select(
        *cell_keys, "lat", "lon"
    )

    occurrences = inputs.records(spark, database, "specieskey").where(usable())
    occurrences = stage(occurrences.groupBy("lat", "lon", "specieskey").count())
    grouped_by_cell = lookup_join(occurrences, matches, ["lat", "lon"]).groupBy(
        *cell_keys
    )
    counts = grouped_by_cell.agg(
        F.sum("count").alias("occurrences"),
        count_distinct("specieskey").alias("species"),
    ).join(matches.groupBy(*cell_keys).agg(F.count("*").alias("points")), cell_keys)
    summary = (
        cells.select(*cell_keys).distinct().join(counts, cell_keys, "left").fillna(0)
    )
    return summary.select(*cell_keys, "occurrences", "points", "species")


def _land_cells(
    spark: SparkSession, database: str, resolutions: list[int]
) -> DataFrame:
    """Build grids at the given resolutions and return the cells that intersect a country."""
    pentagon_centres = _infer_grid_orientation(
        read_table(spark, database, "hex_vertices")
    )
    country_index, *grids = run_concurrently(
        spark,
        lambda: PolygonIndex(
            inputs.admin_layer(spark, database, "country", "admin_id")
        ),
        *(
            partial(hexgrid.hex_grid, spark, res, pentagon_centres)
            for res in resolutions
        ),
    )
    cell_index = PolygonIndex(
        checkpoint(_cell_polygons(reduce(DataFrame.union, grids)))
    )
    land_cell_ids = meeting_pairs(cell_index, country_index).select("left.*").distinct()
    return lookup_join(
        cell_index.layer, land_cell_ids, land_cell_ids.columns, "left_semi"
    )


@job
def country_hex_overlap(
    spark: SparkSession, database: str, resolution: int = 6
) -> DataFrame:
    """Compute the overlap of each country with each cell, for areal interpolation between layers.

    The intersection area is planar, in square degrees, and also given as a fraction of each shape.
    """
    country_layer = inputs.admin_layer(spark, database, "country", "admin_id", "iso3")
    cell_layer = inputs.grid_layer(spark, database, resolution).drop("res")
    countries, cells = run_concurrently(
        spark,
        lambda: checkpoint(decompose_into_trapezoids(country_layer)),
        lambda: checkpoint(decompose_into_trapezoids(cell_layer)),
    )
    return (
        intersection_areas(
            countries, cells, block_degrees=2 * hexgrid.cell_spacing_degrees(resolution)
        )
        .where(col("area_deg2") > SLIVER_DEG2)
        .join(planar_areas(cells, "cell_area"), "cell_id")
        .join(planar_areas(countries, "country_area"), ["admin_id", "iso3"])
        .selectExpr(
            "admin_id",
            "cell_id",
            "iso3",
            "area_deg2",
            "area_deg2 / country_area AS country_share",
            "area_deg2 / cell_area AS cell_share",
        )
    )


@job
def hex_cell_summary(spark: SparkSession, database: str) -> DataFrame:
    """Summarize sampling effort per cell at every resolution.

    Returns record, coordinate and dataset counts and the date range. Empty cells have zero counts.
    """
    keys = ["res", "cell_id"]
    # A window can't reuse a partitioning on double columns, so partition on their hash instead.
    point_hash = xxhash64("lat", "lon")
    point_window = Window.partitionBy("lat", "lon", point_hash).orderBy("datasetkey")
    point_dataset_stats = (
        inputs.records(spark, database, "datasetkey", "eventdate")
        # Shorten the dataset keys: they are only counted and would otherwise dominate shuffle size.
        .transform(with_short_key, "datasetkey")
        .where(usable())
        .groupBy("lat", "lon", "datasetkey")
        .agg(
            F.count("*").alias("records"),
            F.min("eventdate").alias("first_date"),
            F.max("eventdate").alias("last_date"),
        )
        # Each row fans out to one row per resolution, so small partitions must not be coalesced.
        .repartition(settings.shuffle_partitions(spark), point_hash)
        # A coordinate has at most one row per dataset. Counting only nth = 1 counts it once.
        .withColumn("nth", row_number().over(point_window))
    )
    tile_degrees = inputs.grid_tile_degrees(spark, database, resolution=5)
    summary = (
        PolygonIndex(inputs.grid_layer(spark, database), tile_degrees)
        .pairs(point_dataset_stats)
        .groupBy(*keys)
        .agg(
            F.sum("records").alias("occurrences"),
            expr("count_if(nth = 1) AS points"),
            count_distinct("datasetkey").alias("datasets"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
    return (
        inputs.grid_cells(spark, database)
        .select(*keys)
        .join(summary, keys, "left")
        .fillna(0)
    )


@job
def hops_to_sampled_cell(
    spark: SparkSession, database: str, resolution: int = 6, times_mean: int = 10
) -> DataFrame:
    """Map data gaps by computing each cell's hop distance to the nearest well-sampled cell.

    A cell is well sampled if its record count is at least ``times_mean`` times the mean. Ties for
    ``nearest_cell_id`` are broken by the lowest cell id.
    """

    def count_records_per_cell() -> Measured:
        index = inputs.grid_index(spark, database, resolution)
        counts = index.pairs(inputs.records(spark, database)).groupBy("cell_id").count()
        rings = inputs.grid_cells(spark, database, resolution)
        latitudes = rings.selectExpr("cell_id", "ring[0].y AS place")
        return checkpoint_with_stats(
            latitudes.join(counts, "cell_id", "left"), total=F.sum("count")
        )

    cells, neighbours = run_concurrently(
        spark,
        count_records_per_cell,
        lambda: inputs.grid_neighbours(spark, database, resolution),
    )
    is_well_sampled = col("count") * cells.rows >= times_mean * (
        cells.figures["total"] or 0
    )
    edges = neighbours.frame.join(cells.hinted, "cell_id")
    distances = shortest_hops_from(
        edges.selectExpr("cell_id AS source", "neighbour AS target", "place"),
        cells.frame.where(is_well_sampled).select("cell_id"),
    )
    return cells.frame.join(
        distances, col("cell_id") == col("node"), "left"
    ).selectExpr("cell_id", "int(hops) AS hops", "seed AS nearest_cell_id")


@job
def thin_occurrences_by_cell(
    spark: SparkSession,
    database: str,
    resolution: int = 6,
    count: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Sample at most ``count`` records per species and cell to reduce sampling bias.

    Records are ranked by a seeded hash of their id, so the sample is uniform and reproducible.
    A record on a shared edge is assigned to the cell with the lower id.
    """
    group_keys = ["specieskey", "cell_id"]
    cell_records = stage(
        inputs.grid_labeller(spark, database, resolution)
        .label(
            inputs.read_identified_records(spark, database, "occurrence_id"), "cells"
        )
        .selectExpr("specieskey", "get(cells, 0) AS cell_id", "occurrence_id")
        .where("cell_id IS NOT NULL")
    )
    sort_keys = [xxhash64("occurrence_id", lit(seed)), "occurrence_id"]
    return (
        first_per_group(cell_records, group_keys, sort_keys, count, "draw_no")
        .join(
            cell_records.groupBy(*group_keys).agg(F.count("*").alias("available")),
            group_keys,
        )
        .select(*group_keys, "draw_no", "available", "occurrence_id")
    )
