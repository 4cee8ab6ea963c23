"""Label rows with the shapes that cover them, returning each input row exactly once.

A small layer is broadcast, so the rows are not shuffled. A large or dense layer is joined to the
distinct coordinates, so that a hot coordinate is tested only once, and the labels are then joined
back to the rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, count_if, expr, isnotnull, lit, size

from polypin.functions.columns import with_column_no_pushdown
from polypin.functions.coordinates import usable
from polypin.operators import rays, tiles
from polypin.operators.containment import TileIndex
from polypin.operators.join_back import join_back
from polypin.operators.sizing import Measured, checkpoint_with_stats

# A layer is considered dense if any of its tiles holds more shapes than this.
MOST_SHAPES_IN_A_TILE = 64

# If one shape of a zone fully covers a tile, the other shapes in that tile can be ignored.
_CANDIDATE_SHAPES_SQL = """
    if(any(_edges IS NULL),
       array(struct(1L AS _backdrop, NULL AS _edges)),
       collect_list(struct(_backdrop, _edges)))"""


class Labeller:
    """Labels rows with ``attribute``, an SQL expression on the attributes of an index."""

    def __init__(self, index: TileIndex, attribute: str):
        self.index = index
        self._attribute = attribute
        shapes_sql = f"collect_list(struct({attribute} AS label, _backdrop, _edges))"
        self._by_tile = _shapes_by_tile(index, shapes_sql)

    def label(self, rows: DataFrame, name: str) -> DataFrame:
        """Add column ``name`` with the sorted distinct labels of covering shapes, empty if none."""
        if self._by_tile is None:
            labels = (
                self.index.point_pairs(rows)
                .groupBy("lat", "lon")
                .agg(expr(f"sort_array(collect_set({self._attribute})) AS _labels"))
            )
            labelled_df = join_back(rows, checkpoint_with_stats(labels), "left")
            return labelled_df.select(
                *rows.columns, coalesce("_labels", array()).alias(name)
            )

        candidates_df, candidate_cols = _with_candidates(
            rows, self._by_tile, self.index.levels
        )
        matches_sql = (
            f"concat({', '.join(map(_covering_labels, candidate_cols))}) AS _found"
        )
        labels = expr(
            "if(size(_found) > 1, sort_array(array_distinct(_found)), _found)"
        )
        labelled_df = with_column_no_pushdown(
            candidates_df.selectExpr("*", matches_sql), name, labels
        )
        return labelled_df.select(*rows.columns, name)


class Zone:
    """The area covered by the union of all shapes in an index."""

    def __init__(self, index: TileIndex):
        self.index = index
        self._by_tile = _shapes_by_tile(index, _CANDIDATE_SHAPES_SQL)
        if self._by_tile is None:
            self.index = index.dissolved()
            self._by_tile = _shapes_by_tile(self.index, _CANDIDATE_SHAPES_SQL)

    def flag(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a non-null boolean column ``name`` indicating whether the row is in the zone."""
        if self._by_tile is None:
            inside = self.index.point_pairs(rows).distinct()
            flagged_df = join_back(
                rows, checkpoint_with_stats(inside.withColumn(name, lit(True))), "left"
            )
            return flagged_df.select(*rows.columns, isnotnull(name).alias(name))

        candidates_df, candidate_cols = _with_candidates(
            rows, self._by_tile, self.index.levels
        )
        inside = expr(" OR ".join(map(_any_covers, candidate_cols)))
        return with_column_no_pushdown(candidates_df, name, inside).select(
            *rows.columns, name
        )


def _covering_labels(shapes: str) -> str:
    """Build SQL for the labels of a tile's shapes that cover the row. Most rows skip the loop."""
    return f"""
        CASE WHEN {shapes} IS NULL THEN array()
             WHEN size({shapes}) = 1 AND {shapes}[0]._edges IS NULL THEN array({shapes}[0].label)
             ELSE filter({shapes}, shape -> {rays.covers("shape")}).label END"""


def _any_covers(shapes: str) -> str:
    """Build SQL that checks whether any of a tile's shapes covers the row."""
    return f"""
        CASE WHEN {shapes} IS NULL THEN false
             WHEN {shapes}[0]._edges IS NULL THEN true
             ELSE exists({shapes}, shape -> {rays.covers("shape")}) END"""


def _shapes_by_tile(index: TileIndex, shapes: str) -> Measured | None:
    """Compute the aggregate ``shapes`` per tile, or return None if the index is large or dense."""
    if not index.tiles.is_small:
        return None
    grouped = index.tiles.frame.repartition("_tile").groupBy("_tile")
    tile_shapes = checkpoint_with_stats(
        grouped.agg(expr(shapes).alias("_shapes")),
        crowded_tiles=count_if(size("_shapes") > MOST_SHAPES_IN_A_TILE),
    )
    return (
        tile_shapes
        if tile_shapes.is_small and not tile_shapes.figures["crowded_tiles"]
        else None
    )


def _with_candidates(
    rows: DataFrame, tile_shapes: Measured, levels: list[int]
) -> tuple[DataFrame, list[str]]:
    """Add an array of candidate shapes per tile level; return the rows and the new column names."""
    candidates_df = rows.withColumn("_usable", usable())
    candidate_cols = [f"_shapes{i}" for i in range(len(levels))]
    for level, name in zip(levels, candidate_cols):
        in_tile = expr(f"if(_usable, {tiles.point_tile_key(level)}, NULL) = _tile")
        candidates_df = candidates_df.join(
            tile_shapes.hinted.toDF("_tile", name), in_tile, "left"
        ).drop("_tile")
    return candidates_df, candidate_cols
