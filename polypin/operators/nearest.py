"""An exact k-nearest-neighbour join on the sphere with no distance limit, for two large tables.

Space is recursively subdivided into cubes, and each cube that contains points keeps only its
candidate sites. A site is pruned when ``count`` others dominate it, meaning they are closer
everywhere in the bounding box of the cube's points. This also works far from a dense cluster of
sites, where a radius search would return the entire cluster. A cube is resolved once it has few
points or few sites, and its points are then ranked against its own candidates only.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    count_if,
    expr,
    inline,
    lit,
    pmod,
    size,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from polypin import settings
from polypin.functions.coordinates import usable
from polypin.functions.sphere import AXES, great_circle_m, unit_vector
from polypin.kernels.ranking import nearest_in_block
from polypin.operators import cubes
from polypin.operators.joins import lookup_join
from polypin.operators.numbering import first_per_group
from polypin.operators.sizing import checkpoint_with_stats
from polypin.workspace import checkpoint, stage

# A cube is resolved when ranking it takes at most this many comparisons per input row (points
# plus sites), and its sites fit in one task.
COMPARISONS_PER_ROW = 500

# Points with at most this many candidate sites use a brute-force search.
FEW_SITES = 32

_SITE_COLUMNS = ("site_id", "site_lat", "site_lon")
# At depth n a cube is 2 ** -n Earth radii wide, so the finest are about 12 m.
_FINEST_DEPTH = 19
_LARGE_SITE_COUNT = 1_000_000
_BUCKETS_PER_PIVOT = 8
# Ranking one point uses about as much task capacity as this many narrow rows.
_TASK_ROWS_PER_POINT = 20


def nearest_sites(
    points: DataFrame, sites: DataFrame, count: int, within: Sequence[str] = ()
) -> DataFrame:
    """Join each valid point to its ``count`` nearest sites.

    Adds ``rank``, ``site_id`` and ``distance_m``. Points need ``lat`` and ``lon``; sites need
    ``site_id``, ``site_lat`` and ``site_lon``. Ties are broken by ascending ``site_id``. Only sites
    that match the point on the ``within`` columns are considered. Duplicate rows go to the same
    task, so deduplicate the points first.
    """
    within, point_cols = list(within), points.columns
    point_vectors = stage(points.where(usable())).withColumn("_at", unit_vector())
    sites = sites.where(usable("site_lat", "site_lon")).select(*within, *_SITE_COLUMNS)
    sites = first_per_group(
        sites, [*within, "site_lat", "site_lon"], ["site_id"], count
    )
    depths, resolved_cubes, candidates = _resolve_cube_candidates(
        point_vectors, sites, count, within
    )

    cube_keys = [*within, "_depth", "_cube"]
    points_per_shard = max(
        1, settings.task_rows(points.sparkSession) // _TASK_ROWS_PER_POINT
    )
    shard_counts = checkpoint_with_stats(
        resolved_cubes.selectExpr(
            *cube_keys, f"ceil(points / {points_per_shard}) AS _shards"
        )
    )
    cube_structs = [
        struct(lit(d).alias("_depth"), _cube_key_at_depth(d).alias("_cube"))
        for d in depths
    ]
    point_blocks = (
        lookup_join(
            point_vectors.select(*point_cols, inline(array(*cube_structs))),
            shard_counts,
            cube_keys,
        )
        .withColumn("_shard", pmod(xxhash64(*point_cols), "_shards"))
        .groupBy(*cube_keys, "_shard")
    )
    site_blocks = (
        lookup_join(candidates, shard_counts, cube_keys)
        .selectExpr(
            *cube_keys, *_SITE_COLUMNS, "explode(sequence(0, _shards - 1)) AS _shard"
        )
        .groupBy(*cube_keys, "_shard")
    )
    schema = (
        StructType([*points.schema]).add("rank", "integer").add(sites.schema["site_id"])
    )
    schema = schema.add("distance_m", "double").toNullable()
    return point_blocks.cogroup(site_blocks).applyInArrow(
        lambda point_block, site_block: _rank_block(
            point_block.select(point_cols), site_block, count
        ),
        schema,
    )


def nearest_distance(
    points: DataFrame, sites: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Return each valid point with ``distance_m`` to the nearest site that matches on ``within``.

    Points with no matching site are dropped. Points with few candidate sites use a row-wise
    brute-force search. The rest are deduplicated before the search, so a hot coordinate costs no
    more than any other.
    """
    within = list(within)
    coord_cols = ["site_lat", "site_lon"]
    points = points.where(usable())
    locations = checkpoint(
        sites.where(usable(*coord_cols)).select(*within, *coord_cols).distinct()
    )
    has_few_sites = size("_sites") <= FEW_SITES
    capped_groups = first_per_group(
        locations, within, coord_cols, FEW_SITES + 1
    ).groupBy(*within)
    site_lists = checkpoint_with_stats(
        capped_groups.agg(collect_list(struct(*coord_cols)).alias("_sites")),
        long=count_if(~has_few_sites),
    )
    distances = transform(
        "_sites",
        lambda site: great_circle_m("lat", "lon", site.site_lat, site.site_lon),
    )
    brute_force_df = lookup_join(
        points, site_lists.narrowed(site_lists.frame.where(has_few_sites)), within
    )
    brute_force_df = brute_force_df.select(
        *points.columns, array_min(distances).alias("distance_m")
    )
    if not site_lists.figures["long"]:
        return brute_force_df

    large_groups = site_lists.narrowed(
        site_lists.frame.where(~has_few_sites).select(*within)
    )
    remaining_points = lookup_join(points, large_groups, within, "left_semi")
    join_keys = [*within, "lat", "lon"]
    candidates = lookup_join(locations, large_groups, within, "left_semi").withColumn(
        "site_id", lit(0)
    )
    nearest_df = nearest_sites(
        remaining_points.select(*join_keys).distinct(), candidates, 1, within
    )
    return brute_force_df.unionByName(
        lookup_join(
            remaining_points, nearest_df.select(*join_keys, "distance_m"), join_keys
        )
    )


def _rank_block(points: pa.Table, sites: pa.Table, count: int) -> pa.Table:
    sites = sites.sort_by("site_id")
    point_indices, site_indices, ranks, distances_m = nearest_in_block(
        np.column_stack([points["lat"], points["lon"]]),
        np.column_stack([sites["site_lat"], sites["site_lon"]]),
        count,
    )
    return (
        points.take(point_indices)
        .append_column("rank", pa.array(ranks, pa.int32()))
        .append_column("site_id", sites["site_id"].take(site_indices))
        .append_column("distance_m", pa.array(distances_m))
    )


def _cube_key_at_depth(depth: int) -> Column:
    """Return the key of a point's cube. At depth 0, all points share a single cube."""
    return cubes.cube_key("_at", 2.0**-depth) if depth else lit(0).cast("bigint")


def _resolve_cube_candidates(
    points: DataFrame, sites: DataFrame, count: int, within: list[str]
) -> tuple[list[int], DataFrame, DataFrame]:
    """Return the depths used, the resolved cubes with ``points`` counts, and candidate sites."""
    cube_keys = [*within, "_cube"]
    depth = 0
    resolved_by_depth = {}
    candidates_by_depth = {}
    point_cubes = (
        points.withColumn("_cube", _cube_key_at_depth(0))
        .groupBy(*cube_keys)
        .agg(expr("count(*) AS points"))
    )
    site_vectors = sites.withColumns(
        {"_site": unit_vector("site_lat", "site_lon"), "_cube": _cube_key_at_depth(0)}
    )
    # Each site fans out to many cubes, so repartition even a small table to use every core.
    candidates = checkpoint_with_stats(
        site_vectors.repartition(settings.shuffle_partitions(sites.sparkSession))
    )
    fits_in_task = col("sites") <= settings.task_rows(sites.sparkSession)
    is_cheap_to_rank = expr(
        f"double(points) * sites <= {COMPARISONS_PER_ROW} * (points + sites)"
    )
    while True:
        is_resolved = (
            lit(True) if depth == _FINEST_DEPTH else fits_in_task & is_cheap_to_rank
        )
        site_counts = candidates.frame.groupBy(*cube_keys).agg(
            expr("count(*) AS sites")
        )
        cube_sizes = checkpoint_with_stats(
            point_cubes.select(*cube_keys, "points").join(site_counts, cube_keys),
            settled=count_if(is_resolved),
        )
        if cube_sizes.figures["settled"] or not cube_sizes.rows:
            resolved_by_depth[depth], candidates_by_depth[depth] = (
                cube_sizes.frame.where(is_resolved),
                candidates.frame,
            )
        if cube_sizes.figures["settled"] == cube_sizes.rows:
            return (
                list(resolved_by_depth),
                _union_with_depth(resolved_by_depth),
                _union_with_depth(candidates_by_depth),
            )

        unresolved_cubes = cube_sizes.narrowed(
            cube_sizes.frame.where(~is_resolved).select(*cube_keys)
        )
        points = points.withColumn("_cube", _cube_key_at_depth(depth))
        points = lookup_join(points, unresolved_cubes, cube_keys, "left_semi")
        depth = _next_depth(depth, candidates.rows)
        child_cubes = checkpoint_with_stats(
            points.groupBy(*cube_keys, _cube_key_at_depth(depth).alias("_child")).agg(
                expr("count(*) AS points"), *cubes.bounding_box("_at")
            )
        )
        child_candidates = lookup_join(
            candidates.frame, child_cubes, cube_keys
        ).withColumn("_cube", col("_child"))
        candidates = checkpoint_with_stats(
            _prune_dominated_sites(child_candidates, cube_keys, count).select(
                *candidates.frame.columns
            )
        )
        point_cubes = child_cubes.frame.withColumn("_cube", col("_child"))


def _union_with_depth(dfs_by_depth: dict[int, DataFrame]) -> DataFrame:
    tagged_dfs = [
        df.withColumn("_depth", lit(depth)) for depth, df in dfs_by_depth.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def _next_depth(depth: int, sites: int) -> int:
    """Choose a depth that fans each site out to about 64 cubes, or 16 if there are many sites."""
    if depth == 0:
        return 1
    return min(depth + (2 if sites > _LARGE_SITE_COUNT else 3), _FINEST_DEPTH)


def _prune_dominated_sites(
    candidates: DataFrame, cube_keys: list[str], count: int
) -> DataFrame:
    """Drop sites that are farther away than ``count`` pivot sites everywhere in a bounding box.

    Pivots are sites near the centre of the box. Any distinct sites are valid pivots, so they are
    chosen from the closest site in each hash bucket, which avoids a full sort.
    """
    closeness = cubes.sum_over_axes("(low.{0} + high.{0}) * _site.{0}")
    bucket = pmod(xxhash64(*_SITE_COLUMNS), lit(_BUCKETS_PER_PIVOT * count))
    closest_site_cols = [
        expr(f"max_by(_site.{axis}, {closeness}) AS {axis}") for axis in AXES
    ]
    ranked_sql = "sort_array(collect_list(struct(closeness, x, y, z)), false)"
    pivots = (
        candidates.groupBy(*cube_keys, bucket)
        .agg(expr(f"max({closeness}) AS closeness"), *closest_site_cols)
        .groupBy(*cube_keys)
        .agg(expr(f"slice({ranked_sql}, 1, {count}) AS _leaders"))
    )

    def build_dominance_check(pivot_index: int) -> str:
        delta = f"(get(_leaders, {pivot_index}).{{0}} - _site.{{0}})"
        return (
            cubes.sum_over_axes(f"least(low.{{0}} * {delta}, high.{{0}} * {delta})")
            + " > 1e-14"
        )

    is_dominated = " AND ".join(build_dominance_check(i) for i in range(count))
    return lookup_join(candidates, pivots, cube_keys).where(
        f"({is_dominated}) IS NOT TRUE"
    )
