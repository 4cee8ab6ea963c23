"""Exact DBSCAN clustering on the sphere, without enumerating point pairs in dense regions.

Points are binned into cubes small enough that all points in a cube are neighbours. A dense cube
then contains only core points, and clusters are the connected components of a graph of cubes.
(Gan and Tao, "DBSCAN revisited", 2015.)
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, struct

from polypin.functions.sphere import AXES, chord_length, unit_vector
from polypin.operators import cubes
from polypin.operators.graph import connected_components
from polypin.operators.joins import lookup_join
from polypin.operators.sizing import Measured, checkpoint_with_stats
from polypin.workspace import checkpoint, stage

# Two bounding boxes are compared point by point once either has at most this many points.
FEW_POINTS = 32
# Side length of the blocks used as neighbour join keys, as a multiple of the search radius.
_BLOCK_SIDE_IN_RADII = 4
_SPLITS_PER_AXIS = 4

_CUBE_PAIR = ["a_cube", "b_cube"]
_IS_UNRESOLVED = "NOT (linked OR small)"


def density_clusters(points: DataFrame, radius_m: float, min_points: int) -> DataFrame:
    """Assign a ``role`` and ``cluster`` to distinct points with valid ``lat`` and ``lon``.

    A point is 'core' if at least ``min_points`` points, itself included, lie within ``radius_m``;
    'edge' if it isn't core but lies within that radius of a core point; and 'noise' otherwise.
    ``cluster`` is the smallest ``struct<lat, lon>`` among the core points connected to it, or null
    for noise.
    """
    radius = chord_length(radius_m)
    point_cols = ["lat", "lon"]
    vectors = points.select(*point_cols, unit_vector().alias("at"))
    binned_points = stage(
        vectors.withColumn("cube", cubes.cube_key("at", _cube_side(radius)))
    )
    if min_points <= 1:
        return _label_core_points(
            binned_points, checkpoint_with_stats(_cube_clusters(binned_points, radius))
        )

    with_counts = stage(_with_neighbour_count(binned_points, radius, min_points))
    core_points = with_counts.where(f"company >= {min_points}").drop("company")
    non_core_points = with_counts.where(f"company < {min_points}")
    clusters = checkpoint_with_stats(_cube_clusters(core_points, radius))
    border_points = _join_neighbours(
        non_core_points.where("company > 1"), core_points, radius
    ).selectExpr(*point_cols, "_other AS cube")
    border_labels = (
        lookup_join(border_points, clusters, ["cube"])
        .groupBy(*point_cols)
        .agg(F.min("cluster").alias("cluster"))
    )
    return (
        non_core_points.join(border_labels, point_cols, "left")
        .selectExpr(*point_cols, "nvl2(cluster, 'edge', 'noise') AS role", "cluster")
        .union(_label_core_points(core_points, clusters))
    )


def _with_neighbour_count(
    points: DataFrame, radius: float, min_points: int
) -> DataFrame:
    """Add the neighbour count as ``company``, or just ``min_points`` if the cube has that many."""
    dense_cubes = checkpoint_with_stats(
        points.groupBy("cube").count().where(f"count >= {min_points}").drop("count")
    )
    dense_points = lookup_join(points, dense_cubes, ["cube"], "left_semi")
    sparse_points = lookup_join(points, dense_cubes, ["cube"], "left_anti")
    return (
        _join_neighbours(sparse_points, points, radius)
        .groupBy(*points.columns)
        .agg(count("*").alias("company"))
        .unionByName(dense_points.withColumn("company", lit(min_points)))
    )


def _label_core_points(core_points: DataFrame, clusters: Measured) -> DataFrame:
    labelled = lookup_join(core_points, clusters, ["cube"])
    return labelled.selectExpr("lat", "lon", "'core' AS role", "cluster")


def _cube_side(radius: float) -> float:
    return (radius - cubes.EPSILON) / math.sqrt(3)


def _join_neighbours(
    query_points: DataFrame, candidates: DataFrame, radius: float
) -> DataFrame:
    """Join query points to candidates within ``radius``, adding the candidate's cube as ``_other``.

    ``query_points`` must have a bounded number of points per cube to keep the pair count linear.
    """
    side = _BLOCK_SIDE_IN_RADII * radius
    margin = f"{radius + cubes.EPSILON}D"
    lower_bounds, upper_bounds = (
        [f"at.{axis} {sign} {margin}" for axis in AXES] for sign in "-+"
    )
    exploded_queries = cubes.explode_bbox_cubes(
        query_points, lower_bounds, upper_bounds, side, "_block"
    )
    keyed_candidates = candidates.select(cubes.cube_key("at", side), "at", "cube").toDF(
        "_block", "_at", "_other"
    )
    pairs = lookup_join(keyed_candidates, exploded_queries, ["_block"])
    return pairs.where(f"{cubes.squared_distance_sql('at', '_at')} <= {radius**2}D")


def _cube_clusters(core_points: DataFrame, radius: float) -> DataFrame:
    """Return the ``cluster`` of each ``cube`` that contains core points."""
    min_coordinate = expr("min(struct(lat, lon)) AS first")
    boxes = stage(
        core_points.groupBy("cube").agg(min_coordinate, _bbox_summary().alias("box"))
    )
    components = connected_components(
        _cube_links(core_points, boxes.drop("first"), radius)
    )
    members = boxes.join(components.toDF("cube", "component"), "cube", "left")
    members = members.selectExpr(
        "cube", "first", "coalesce(component, cube) AS component"
    )
    labels = members.groupBy("component").agg(F.min("first").alias("cluster"))
    return lookup_join(members, labels, ["component"]).select("cube", "cluster")


def _bbox_summary() -> Column:
    """Aggregate a group of points into a struct of count, sample point and bounding box."""
    sample = F.min("at").alias("sample")
    return struct(count("*").alias("points"), sample, *cubes.bounding_box("at"))


def _cube_links(core_points: DataFrame, boxes: DataFrame, radius: float) -> DataFrame:
    """Return the cube pairs ``a_cube, b_cube`` linked by two points at most ``radius`` apart.

    Most pairs are resolved by their sample points or the distance between their bounding boxes.
    Dense, unresolved boxes are subdivided until they are resolved or small enough to compare point
    by point.
    """
    side, links = _cube_side(radius), []
    members = core_points.selectExpr("cube", "at", "array(cube) AS part")
    pairs = _candidate_cube_pairs(boxes, radius)
    while True:
        close_pairs = checkpoint_with_stats(
            _filter_close_boxes(pairs, radius),
            in_doubt=expr(f"count_if({_IS_UNRESOLVED})"),
        )
        linked_pairs = close_pairs.frame.where("linked").select(*_CUBE_PAIR)
        pending_pairs = close_pairs.frame.where("NOT linked")
        if links:
            # After subdivision, one linked pair of parts links both cubes, so skip the other pairs.
            pending_pairs = pending_pairs.join(linked_pairs, _CUBE_PAIR, "left_anti")
        links += [
            linked_pairs,
            _compare_points(pending_pairs.where("small"), members, radius),
        ]
        if not close_pairs.figures["in_doubt"]:
            return reduce(DataFrame.union, links)
        side /= _SPLITS_PER_AXIS
        members, pairs = _subdivide_boxes(
            checkpoint(pending_pairs.where(_IS_UNRESOLVED)), members, side
        )


def _filter_close_boxes(pairs: DataFrame, radius: float) -> DataFrame:
    """Keep box pairs at most ``radius`` apart, with ``a_part`` as the box with fewer points."""
    squared_distance = cubes.sum_over_axes(
        "pow(greatest(a.low.{0} - b.high.{0}, b.low.{0} - a.high.{0}, 0), 2)"
    )
    return pairs.where(f"{squared_distance} <= {radius**2}D").selectExpr(
        *_CUBE_PAIR,
        "if(a.points <= b.points, a_part, b_part) AS a_part",
        "if(a.points <= b.points, b_part, a_part) AS b_part",
        f"{cubes.squared_distance_sql('a.sample', 'b.sample')} <= {radius**2}D AS linked",
        f"least(a.points, b.points) <= {FEW_POINTS} AS small",
    )


def _candidate_cube_pairs(boxes: DataFrame, radius: float) -> DataFrame:
    """Return cube pairs that may be within ``radius``. The cube count per block is bounded."""
    side = _BLOCK_SIDE_IN_RADII * radius
    margin = radius + cubes.EPSILON
    lower_bounds = [f"a.low.{axis} - {margin + _cube_side(radius)}D" for axis in AXES]
    upper_bounds = [f"a.high.{axis} + {margin}D" for axis in AXES]
    left = cubes.explode_bbox_cubes(
        boxes.toDF("a_cube", "a"), lower_bounds, upper_bounds, side, "_block"
    )
    right = boxes.toDF("b_cube", "b").withColumn(
        "_block", cubes.cube_key("b.low", side)
    )
    return (
        left.join(right.hint("shuffle_hash"), "_block")
        .where("a_cube < b_cube")
        .selectExpr(
            "a_cube", "b_cube", "a", "b", "array(a_cube) a_part", "array(b_cube) b_part"
        )
    )


def _compare_points(pairs: DataFrame, members: DataFrame, radius: float) -> DataFrame:
    """Find linked cubes by pairwise point comparison. Each pair's ``a_part`` must be small."""
    query_points = lookup_join(
        members, pairs.selectExpr(*_CUBE_PAIR, "a_part AS part", "b_part"), ["part"]
    )
    query_points = query_points.selectExpr(*_CUBE_PAIR, "b_part AS part", "at AS _at")
    return (
        lookup_join(members, query_points, ["part"])
        .where(f"{cubes.squared_distance_sql('at', '_at')} <= {radius**2}D")
        .select(*_CUBE_PAIR)
        .distinct()
    )


def _subdivide_boxes(
    pairs: DataFrame, members: DataFrame, side: float
) -> tuple[DataFrame, DataFrame]:
    """Subdivide the paired boxes and return their rebinned points and the pairs of child boxes."""
    parent_parts = pairs.selectExpr("explode(array(a_part, b_part)) AS part").distinct()
    indexes = ", ".join(f"floor(at.{axis} / {side}D)" for axis in AXES)
    parent_points = lookup_join(members, parent_parts, ["part"], "left_semi")
    subdivided = stage(
        parent_points.selectExpr(
            "cube", "at", "part AS whole", f"array({indexes}) AS part"
        )
    )
    boxes = stage(subdivided.groupBy("whole", "part").agg(_bbox_summary().alias("box")))
    pairs = pairs.selectExpr(
        "a_cube", "b_cube", "a_part AS a_whole", "b_part AS b_whole"
    )
    for prefix in "ab":
        pairs = pairs.join(
            boxes.toDF(f"{prefix}_whole", f"{prefix}_part", prefix), f"{prefix}_whole"
        )
    return subdivided.drop("whole"), pairs.drop("a_whole", "b_whole")
