"""Planar nearest-neighbour distances within groups of points.

Points are range partitioned once, by group and latitude, into blocks of bounded size, and each
block is searched locally. This splits a group that spans several blocks into latitude strips. A
point is checked against another strip only if that strip's bounding box is closer than the nearest
neighbour found so far.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id
from pyspark.sql.types import StructType

from polypin import settings
from polypin.kernels.gaps import nearest_neighbour_distances, update_nearest_distances
from polypin.operators.joins import lookup_join
from polypin.operators.sizing import Measured, checkpoint_with_stats
from polypin.workspace import stage

# Approximate cost of one point's search, in narrow rows of a task's row budget.
_TASK_ROWS_PER_POINT = 2

_DISTANCE_TO_BBOX = "hypot(greatest(_south - lat, lat - _north, 0), greatest(_west - lon, lon - _east, 0))"


def nearest_gaps(points: DataFrame, group: str, least: float) -> DataFrame:
    """Return the nearest-neighbour distance ``gap``, in degrees, per distinct ``group, lat, lon``.

    Coordinates must be valid. A point is omitted if its distance is below ``least``, it is the only
    point in its group, or its group is null.
    """
    point_keys = [group, "lat", "lon"]
    strip_keys = [group, "_block"]
    local_distances = stage(
        _nearest_within_blocks(points.select(*point_keys).dropna(), group, least)
    )
    strips = _strips(local_distances, group)
    meets_threshold = col("gap") >= least
    output_filter = meets_threshold & (col("gap") < math.inf)
    if not strips.rows:
        return local_distances.where(output_filter).select(*point_keys, "gap")

    with_bounds = lookup_join(
        local_distances.where(meets_threshold), strips, strip_keys, "left"
    )
    is_near_boundary = expr("(gap > least(lat - _south, _north - lat)) IS TRUE")
    boundary_points = with_bounds.where(is_near_boundary).select(
        *point_keys, "gap", col("_block").alias("_home")
    )
    queries = lookup_join(boundary_points, strips, [group]).where(
        f"_block != _home AND {_DISTANCE_TO_BBOX} < gap"
    )
    queries_by_strip = queries.select(*point_keys, "gap", "_block").groupBy(*strip_keys)
    candidates = lookup_join(local_distances, strips, strip_keys, "left_semi").select(
        *strip_keys, "lat", "lon"
    )
    candidates = candidates.toDF("_group", "_host", "_lat", "_lon").groupBy(
        "_group", "_host"
    )
    refined_distances = queries_by_strip.cogroup(candidates).applyInArrow(
        lambda left, right: _refine_strip_distances(left, right, least),
        boundary_points.drop("_home").schema,
    )
    min_distances = (
        refined_distances.union(boundary_points.drop("_home"))
        .groupBy(*point_keys)
        .agg(F.min("gap").alias("gap"))
    )
    return (
        with_bounds.where(~is_near_boundary)
        .select(*point_keys, "gap")
        .union(min_distances)
        .where(output_filter)
    )


def _nearest_within_blocks(points: DataFrame, group: str, least: float) -> DataFrame:
    """Add each point's ``_block`` and ``gap``, its nearest-neighbour distance in that block."""
    spark = points.sparkSession
    min_partitions = math.ceil(
        points.count() * _TASK_ROWS_PER_POINT / settings.task_rows(spark)
    )
    num_partitions = max(min_partitions, spark.sparkContext.defaultParallelism)
    partitioned = points.repartitionByRange(num_partitions, group, "lat", "lon")
    partitioned = partitioned.withColumn("_block", spark_partition_id())
    schema = StructType([*partitioned.schema]).add("gap", "double").toNullable()
    return partitioned.mapInArrow(partial(_search_block, group, least), schema)


def _search_block(
    group: str, least: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if batch_list := list(batches):
        block = pa.Table.from_batches(batch_list)
        group_ids = block[group].combine_chunks().dictionary_encode().indices
        distances = nearest_neighbour_distances(
            np.column_stack([group_ids, block["lat"], block["lon"]]), least
        )
        yield from block.append_column("gap", pa.array(distances)).to_batches()


def _strips(points: DataFrame, group: str) -> Measured:
    """Return the bounding box per group and ``_block``, for groups that span multiple blocks."""
    bounds = (
        "min(lat) AS _south",
        "max(lat) AS _north",
        "min(lon) AS _west",
        "max(lon) AS _east",
    )
    boxes = points.groupBy(group, "_block").agg(*map(expr, bounds))
    with_counts = boxes.withColumn(
        "_strips", count("*").over(Window.partitionBy(group))
    )
    return checkpoint_with_stats(with_counts.where("_strips > 1").drop("_strips"))


def _refine_strip_distances(
    queries: pa.Table, candidates: pa.Table, least: float
) -> pa.Table:
    """Update each query point's ``gap`` if the strip contains a closer candidate."""
    query_points = np.column_stack(
        [np.zeros(len(queries)), queries["lat"], queries["lon"]]
    )
    candidate_points = np.column_stack(
        [np.zeros(len(candidates)), candidates["_lat"], candidates["_lon"]]
    )
    distances = update_nearest_distances(
        query_points, queries["gap"].to_numpy(), candidate_points, least
    )
    return queries.drop_columns(["gap", "_block"]).append_column(
        "gap", pa.array(distances)
    )
