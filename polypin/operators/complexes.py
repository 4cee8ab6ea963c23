"""Connected components of intersecting shapes, without enumerating all pairs in dense clusters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polypin.operators.contacts import find_intersecting_groups, meeting_pairs
from polypin.operators.containment import PolygonIndex
from polypin.operators.graph import connected_components
from polypin.operators.joins import lookup_join
from polypin.operators.rays import filter_covered
from polypin.operators.sizing import checkpoint_with_stats
from polypin.workspace import checkpoint

# Use pairwise comparison within tiles only if no tile contains more shapes than this.
MOST_SHAPES_PAIRED = 128


def find_shape_components(index: PolygonIndex) -> DataFrame:
    """Return ``node`` and ``component``, the smallest id reachable through intersecting shapes.

    The index must have a single attribute, an integer id. Isolated shapes are omitted.

    In a dense layer, shapes that cover the same tile corner are clustered first, which needs only
    one graph edge each. Only shapes in different clusters are then compared.
    """
    (key,) = index.attributes
    if index.shared_tiles.figures["most"] <= MOST_SHAPES_PAIRED:
        return connected_components(
            meeting_pairs(index).select(f"left.{key}", f"right.{key}")
        )

    clusters = checkpoint_with_stats(
        connected_components(_corner_links(index, key)).toDF(key, "_pile")
    )
    return connected_components(
        find_intersecting_groups(index.grouped(clusters), "_pile").union(clusters.frame)
    )


def _corner_links(index: PolygonIndex, key: str) -> DataFrame:
    """Link each shape that covers a tile's south-west corner to the smallest id that covers it.

    Tiles with a single shape can't form a cluster, so they are skipped for a large index.
    """
    shared_tiles, _ = index.probed(index.shared_tiles.frame, index.tiles.frame)
    corners = shared_tiles.frame.selectExpr(
        "*", "_row / pow(2, _level) AS lat", "_col / pow(2, _level) AS lon"
    )
    covered_corners = checkpoint(filter_covered(corners).select(key, "lat", "lon"))
    min_ids = covered_corners.groupBy("lat", "lon").agg(F.min(key).alias("_first"))
    return (
        lookup_join(covered_corners, min_ids, ["lat", "lon"])
        .select(key, "_first")
        .distinct()
    )
