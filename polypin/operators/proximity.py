"""Distance joins from points to sites on the sphere, and from points to shape outlines."""

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, struct

from polypin.functions.coordinates import usable
from polypin.functions.sphere import AXES, chord_length, great_circle_m, unit_vector
from polypin.operators import cubes
from polypin.operators.joins import lookup_join
from polypin.operators.sizing import Measured, checkpoint_with_stats
from polypin.operators.tiles import attribute_columns, edge_rows, x_at
from polypin.workspace import checkpoint

METRES_PER_DEGREE = 111_195.0

# Edges are indexed by one-degree blocks. Large-radius searches prune with coarser blocks first.
_BLOCK_DEGREES = (64, 8, 1)
_BLOCK = ["_y", "_x"]
_EDGE = ("x1", "y1", "x2", "y2")
_EPSILON = 1e-9

# The search radius in degrees of latitude and of longitude.
_RADIUS_LAT_DEG = f"(reach_m / {METRES_PER_DEGREE}D)"
_RADIUS_LON_DEG = f"least({_RADIUS_LAT_DEG} / cos(radians(lat)), 180)"


def join_within_distance(
    points: DataFrame, sites: DataFrame, radius_m: float
) -> DataFrame:
    """Return all point-site pairs at most ``radius_m`` apart, with all columns and ``distance_m``.

    Points need ``lat`` and ``lon``; sites need ``site_lat`` and ``site_lon``. Invalid coordinates
    never match. Each site is indexed in the eight surrounding cubes and each point probes only its
    own cube, so the large side is never replicated and there are no duplicate pairs.
    """
    chord_radius = chord_length(radius_m) + cubes.EPSILON
    cube_side = max(2 * chord_radius, cubes.MIN_SIDE)
    valid_sites = sites.where(usable("site_lat", "site_lon"))
    site_index = cubes.explode_bbox_cubes(
        valid_sites.withColumn("_at", unit_vector("site_lat", "site_lon")),
        [f"_at.{axis} - {chord_radius}D" for axis in AXES],
        [f"_at.{axis} + {chord_radius}D" for axis in AXES],
        cube_side,
        "_cube",
    )
    probes = points.where(usable()).withColumn("_at", unit_vector())
    probes = probes.withColumn("_cube", cubes.cube_key("_at", cube_side))
    distance = great_circle_m("lat", "lon", "site_lat", "site_lon").alias("distance_m")
    return (
        lookup_join(probes.drop("_at"), site_index.drop("_at"), ["_cube"])
        .select(*points.columns, *sites.columns, distance)
        .where(col("distance_m") <= radius_m)
    )


def outlines_within_radius(points: DataFrame, layer: DataFrame) -> DataFrame:
    """Join each distinct point to the shapes whose outline is within its radius, ``reach_m``.

    ``distance_m`` is the minimum distance to the outline in a local equirectangular projection: a
    degree of latitude is 111,195 m, and a degree of longitude is that times the cosine of the
    point's latitude. The search wraps across the antimeridian. Points must have valid coordinates.
    The distance to every edge in range is computed, so this suits small radii;
    ``shapes_within_radius`` handles any radius.
    """
    return (
        _within_reach(
            lookup_join(
                _explode_probe_blocks(points, 1), _edges_by_block(layer), _BLOCK
            )
        )
        .groupBy(*points.columns, *attribute_columns(layer))
        .agg(F.min("distance_m").alias("distance_m"))
    )


def shapes_within_radius(points: DataFrame, layer: DataFrame) -> DataFrame:
    """Return the same pairs as ``outlines_within_radius`` for any radius, without distances.

    The result may contain duplicates. A large-radius search starts with blocks about the size of
    its search circle. One sample edge per shape and block resolves the shapes that are well within
    range. Only unresolved shapes are refined through the smaller blocks that intersect the circle,
    and finally checked edge by edge.
    """
    pair_cols = [*points.columns, *attribute_columns(layer)]
    edges = _edges_by_block(layer)
    has_small_radius = expr(f"{_RADIUS_LON_DEG} <= 2")
    nearby_edges = lookup_join(
        _explode_probe_blocks(points.where(has_small_radius), 1), edges, _BLOCK
    )
    matched_df = _within_reach(nearby_edges).select(*pair_cols)
    large_radius_points = checkpoint_with_stats(points.where(~has_small_radius))
    if not large_radius_points.rows:
        return matched_df

    coarsest_size, middle_size, _ = _BLOCK_DEGREES
    initial_size = expr(
        f"if({_RADIUS_LON_DEG} <= {2 * middle_size}, {middle_size}, {coarsest_size})"
    )
    shape_block_keys = [*attribute_columns(layer), *_BLOCK]
    unresolved_df = None
    for parent_size, size in pairwise((coarsest_size, *_BLOCK_DEGREES)):
        samples = checkpoint_with_stats(_sample_edges(edges.frame, size))
        candidates = lookup_join(
            _explode_probe_blocks(
                large_radius_points.frame.where(initial_size == size), size
            ),
            samples,
            _BLOCK,
        )
        if unresolved_df is not None:
            parent_cols = {
                axis: floor(col(axis) * size / parent_size) for axis in _BLOCK
            }
            samples_by_parent = samples.narrowed(samples.frame.withColumns(parent_cols))
            candidates = candidates.unionByName(
                lookup_join(unresolved_df, samples_by_parent, shape_block_keys)
            )
        checked_df = checkpoint(_check_sample_edges(candidates, pair_cols, size))
        matched_df = matched_df.union(
            checked_df.where("_settled").select(*pair_cols).distinct()
        )
        unresolved_df = checked_df.where("NOT _settled").drop("_settled")
    return matched_df.union(
        _within_reach(lookup_join(unresolved_df, edges, shape_block_keys)).select(
            *pair_cols
        )
    )


def _explode_blocks_sql(low: str, high: str, size: int) -> str:
    first = f"floor(({low} - {_EPSILON}) / {size})"
    last = f"floor(({high} + {_EPSILON}) / {size})"
    return f"explode(sequence({first}, {last}))"


def _edges_by_block(layer: DataFrame) -> Measured:
    x_bounds = f"{x_at('_y')}, {x_at('(_y + 1)')}"
    return checkpoint_with_stats(
        edge_rows(layer)
        .selectExpr("*", f"{_explode_blocks_sql('y1', 'y2', 1)} AS _y")
        .selectExpr(
            "*",
            f"{_explode_blocks_sql(f'least({x_bounds})', f'greatest({x_bounds})', 1)} AS _x",
        )
        .select(*attribute_columns(layer), *_BLOCK, *_EDGE)
    )


def _explode_probe_blocks(points: DataFrame, size: int) -> DataFrame:
    """Explode each point to the blocks in its search bounding box, wrapping at the antimeridian."""
    y_blocks = _explode_blocks_sql(
        f"greatest(lat - {_RADIUS_LAT_DEG}, -90)",
        f"least(lat + {_RADIUS_LAT_DEG}, 90)",
        size,
    )
    x_blocks = _explode_blocks_sql(
        "greatest(_lon - _dx, -180)", "least(_lon + _dx, 180)", size
    )
    return (
        points.selectExpr("*", "cos(radians(lat)) AS _cos", f"{_RADIUS_LON_DEG} AS _dx")
        .selectExpr("*", "explode(array(lon, lon - 360, lon + 360)) AS _lon")
        .where(f"abs(_lon) - _dx <= 180 + {_EPSILON}")
        .selectExpr("*", f"{y_blocks} AS _y")
        .selectExpr(*points.columns, "_cos", "_lon", "_y", f"{x_blocks} AS _x")
    )


def _sample_edges(edges: DataFrame, size: int) -> DataFrame:
    """Select one edge per shape and block of the given size; ``_own`` copies the block key."""
    block_edges = edges.withColumns({axis: floor(col(axis) / size) for axis in _BLOCK})
    keys = block_edges.drop(*_EDGE).columns
    sampled_df = block_edges.groupBy(*keys).agg(F.min(struct(*_EDGE)).alias("_edge"))
    return sampled_df.select(*keys, "_edge.*", struct(*_BLOCK).alias("_own"))


def _check_sample_edges(
    candidates: DataFrame, pair_cols: list[str], size: int
) -> DataFrame:
    """Keep blocks that intersect the search circle, and flag pairs with a sample edge in range."""

    def build_axis_distance(axis: str, coord: str) -> str:
        return f"greatest(_own.{axis} * {size} - {coord}, {coord} - (_own.{axis} + 1) * {size}, 0)"

    intersects_circle = f"hypot({build_axis_distance('_x', '_lon')} * _cos, {build_axis_distance('_y', 'lat')}) <= {_RADIUS_LAT_DEG} + {_EPSILON}"
    is_resolved = F.max(expr("distance_m <= reach_m")).over(
        Window.partitionBy(*pair_cols)
    )
    distances_df = _with_distance(candidates.where(intersects_circle))
    return distances_df.select(
        *pair_cols, "_cos", "_lon", "_own.*", is_resolved.alias("_settled")
    )


def _with_distance(pairs: DataFrame) -> DataFrame:
    segment_fraction = (
        "coalesce(try_divide(-(_px * _ex + _py * _ey), _ex * _ex + _ey * _ey), 0)"
    )
    distance_deg = "sqrt(pow(_px + _t * _ex, 2) + pow(_py + _t * _ey, 2))"
    return (
        pairs.selectExpr("*", "(x1 - _lon) * _cos AS _px", "y1 - lat AS _py")
        .selectExpr("*", "(x2 - x1) * _cos AS _ex", "y2 - y1 AS _ey")
        .selectExpr("*", f"least(greatest({segment_fraction}, 0), 1) AS _t")
        .selectExpr("*", f"{distance_deg} * {METRES_PER_DEGREE}D AS distance_m")
    )


def _within_reach(pairs: DataFrame) -> DataFrame:
    return _with_distance(pairs).where("distance_m <= reach_m")
