"""Find candidate pairs of edges within a shape that are close enough to intersect.

A shape's tiles are sized for its average edge, so a detailed section can put too many edges in one
tile. Dense tiles are subdivided until their width is about the length of their edges. Only tiles
with many long, closely spaced edges stay dense, and a salted join spreads their pairs across tasks.

Only the edges of dense tiles and complex shapes are shuffled. All others are grouped within their
shape's partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    expr,
    inline,
    size,
    sqrt,
    struct,
)

from polypin.operators import tiles
from polypin.operators.dealing import split_by_complexity
from polypin.operators.joins import lookup_join
from polypin.operators.sizing import Measured, checkpoint_with_stats
from polypin.workspace import checkpoint

MOST_EDGES = 64

# Tiles at this level are about a millimetre wide.
_FINEST_LEVEL = 26
_EDGE = ("x1", "y1", "x2", "y2")

# Edge length in tile widths, capped at one tile.
_EDGE_LENGTH_IN_TILES = "least(greatest(abs(x2 - x1), y2 - y1) * pow(2, _level), 1)"


def intra_shape_edge_pairs(layer: DataFrame) -> DataFrame:
    """Return each shape's attributes with its edge pairs ``a < b``, once per shared tile."""
    shape_keys = tiles.attribute_columns(layer)
    tile_keys = [*shape_keys, *tiles.TILE_COLUMNS]
    simple_shape_edges, complex_shape_edges = (
        tiles.edges_by_tile(subset)
        .where("x1 != x2 OR y1 != y2")
        .select(*tile_keys, *_EDGE)
        for subset in split_by_complexity(layer)
    )
    grouped_edges = checkpoint(_collect_tile_edges(simple_shape_edges, tile_keys))
    is_dense = size("_edges") > MOST_EDGES
    pairs = _explode_edge_pairs(grouped_edges.where(~is_dense), shape_keys)
    edges = complex_shape_edges.union(
        grouped_edges.where(is_dense).select(*tile_keys, inline("_edges"))
    )
    while True:
        edges = checkpoint(edges.select(*tile_keys, *_EDGE))
        dense_tiles = _find_dense_tiles(edges, tile_keys)
        edges = lookup_join(edges, dense_tiles, tile_keys, "left")
        new_pairs = _explode_edge_pairs(
            _collect_tile_edges(edges.where("_count IS NULL"), tile_keys), shape_keys
        )
        if dense_tiles.figures["divisible"] < dense_tiles.rows:
            new_pairs = new_pairs.union(
                _salted_edge_pairs(edges.where("_halvings = 0"), shape_keys, tile_keys)
            )
        pairs = pairs.union(new_pairs)
        if not dense_tiles.figures["divisible"]:
            return pairs.where("a < b")
        edges = tiles.subdivide_tiled_edges(edges.where("_halvings > 0"), "_halvings")


def _find_dense_tiles(edges: DataFrame, tile_keys: list[str]) -> Measured:
    """Return dense tiles with their edge ``_count`` and the levels to subdivide (``_halvings``)."""
    ideal_depth = f"floor(-log2(greatest(avg({_EDGE_LENGTH_IN_TILES}), 1 / count(*))))"
    subdivision_depth = expr(
        f"int(least({ideal_depth}, {_FINEST_LEVEL} - _level)) AS _halvings"
    )
    tile_stats = edges.groupBy(*tile_keys).agg(
        count("*").alias("_count"), subdivision_depth
    )
    dense_tiles = tile_stats.where(col("_count") > MOST_EDGES)
    return checkpoint_with_stats(dense_tiles, divisible=expr("count_if(_halvings > 0)"))


def _collect_tile_edges(edges: DataFrame, tile_keys: list[str]) -> DataFrame:
    """Collect each tile's edges into ``_edges``, dropping tiles with only one edge."""
    return (
        edges.groupBy(*tile_keys)
        .agg(collect_list(struct(*_EDGE)).alias("_edges"))
        .where("size(_edges) > 1")
    )


def _explode_edge_pairs(grouped_edges: DataFrame, shape_keys: list[str]) -> DataFrame:
    exploded = grouped_edges.selectExpr(*shape_keys, "_edges", "explode(_edges) AS a")
    return exploded.selectExpr(*shape_keys, "a", "explode(_edges) AS b")


def _salted_edge_pairs(
    edges: DataFrame, shape_keys: list[str], tile_keys: list[str]
) -> DataFrame:
    """Hash each tile's edges into salt buckets and self-join with one join key per bucket pair."""
    salted = edges.select(
        *tile_keys, struct(*_EDGE).alias("_edge"), "_count"
    ).distinct()
    salted = salted.withColumn("_lots", ceil(sqrt(col("_count") / MOST_EDGES)))
    salt = "pmod(xxhash64(_edge), _lots)"
    all_salts = "explode(sequence(0L, _lots - 1))"
    left = salted.selectExpr(
        *tile_keys, "_edge AS a", f"{salt} AS _a_lot", f"{all_salts} AS _b_lot"
    )
    right = salted.selectExpr(
        *tile_keys, "_edge AS b", f"{all_salts} AS _a_lot", f"{salt} AS _b_lot"
    )
    return left.join(right.hint("merge"), [*tile_keys, "_a_lot", "_b_lot"]).select(
        *shape_keys, "a", "b"
    )
