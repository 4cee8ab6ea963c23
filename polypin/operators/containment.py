"""Point-in-polygon join.

A shape covers a point if the point lies on one of its rings or a ray from the point crosses its
rings an odd number of times. Points are rows with ``lat`` and ``lon``; invalid ones never match.
"""

import copy
import sys
from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, collect_set, count_if, expr

from polypin.functions.coordinates import in_bbox, normalize_point_columns, usable
from polypin.operators import tiles
from polypin.operators.joins import key_counts, lookup_join
from polypin.operators.rays import filter_covered
from polypin.operators.sieves import TileBitmapFilter, max_broadcast_masks
from polypin.operators.sizing import Measured, checkpoint_with_stats
from polypin.workspace import checkpoint, stage

_GLOBE_DEG2 = 360 * 180


def _checkpoint_tiles(covering: DataFrame) -> Measured:
    return checkpoint_with_stats(
        covering.withColumn("_tile", expr(tiles.tile_key(*tiles.TILE_COLUMNS))),
        levels=collect_set("_level"),
        south=expr("min(_row / pow(2, _level))"),
        north=expr("max((_row + 1) / pow(2, _level))"),
        west=expr("min(_col / pow(2, _level))"),
        east=expr("max((_col + 1) / pow(2, _level))"),
        area=expr("coalesce(sum(pow(4, -_level)), 0)"),
        crowded=count_if(tiles.needs_subdivision()),
    )


class TileIndex:
    """Checkpointed ``covering_tiles`` with dense tiles subdivided, reusable across point joins."""

    def __init__(self, covering: DataFrame, attributes: list[str]):
        self.attributes = attributes
        self.tiles = _checkpoint_tiles(covering)
        while self.tiles.figures["crowded"]:
            current_tiles = self.tiles.frame.drop("_tile")
            subtiles = tiles.subdivide_boundary_tiles(
                current_tiles.where(tiles.needs_subdivision()), attributes
            )
            self.tiles = _checkpoint_tiles(
                current_tiles.where(~tiles.needs_subdivision()).unionByName(subtiles)
            )
        self.levels = sorted(self.tiles.figures["levels"]) or [0]

    def pairs(self, points: DataFrame) -> DataFrame:
        """Return one row per point and covering shape, with the columns of both.

        A shape's tiles don't overlap, so the join produces no duplicate pairs.
        A small index is broadcast. For a large one, only matching tiles and points are shuffled,
        which requires scanning ``points`` twice. ``points`` may be a streaming DataFrame.
        """
        probes = self.probes(points)
        lookup, counts = self.probed(probes, self.tiles.frame.drop(*tiles.TILE_COLUMNS))
        candidates = lookup_join(probes, lookup, ["_tile"], counts=counts)
        return filter_covered(candidates).select(*points.columns, *self.attributes)

    def point_pairs(
        self, records: DataFrame, *, already_distinct: bool = False
    ) -> DataFrame:
        """Return ``pairs`` for the records' distinct ``lat, lon``, normalizing -0.0 to 0.0.

        Records far from every shape are filtered out before the deduplication shuffle. For a
        sparse layer, such as buffers around sites, this removes nearly all of them. The extra
        lookup is skipped if the tiles could cover the globe, as it would remove almost nothing.
        With ``already_distinct`` coordinates and a small index, the join needs no shuffle.
        """
        if self.tiles.is_small and (
            already_distinct or self.tiles.figures["area"] >= _GLOBE_DEG2
        ):
            points_in_extent = records.where(usable() & self._in_extent()).select(
                *normalize_point_columns()
            )
            return self.pairs(
                points_in_extent if already_distinct else points_in_extent.distinct()
            )
        candidates = self.probes(records.select("lat", "lon"))
        if not self.tiles.is_small:
            return self.pairs(
                stage(candidates.select(*normalize_point_columns()).distinct())
            )
        candidates = candidates.join(
            self.tiles.hinted.select("_tile"), "_tile", "left_semi"
        )
        return self.pairs(candidates.select(*normalize_point_columns()).distinct())

    def dissolved(self) -> "TileIndex":
        """Return an index with the same coverage, no attributes and few matches per point.

        A tile that lies entirely inside a shape is stored once, however many shapes overlap it.
        """
        all_tiles = self.tiles.frame.drop(*self.attributes)
        interior_tiles = checkpoint_with_stats(
            all_tiles.where("_edges IS NULL").distinct()
        )
        interior_keys = interior_tiles.narrowed(interior_tiles.frame.select("_tile"))
        boundary_tiles = lookup_join(all_tiles, interior_keys, ["_tile"], "left_anti")
        return TileIndex(
            interior_tiles.frame.unionByName(boundary_tiles), attributes=[]
        )

    def probes(self, points: DataFrame) -> DataFrame:
        """Return one row per point and candidate ``_tile`` join key.

        If the join needs a shuffle, points are prefiltered against the non-empty blocks and then
        against the tiles themselves.
        """
        keys = f"array({', '.join(map(tiles.point_tile_key, self.levels))})"
        points_in_extent = points.where(usable() & self._in_extent())
        if self.tiles.is_small:
            return points_in_extent.selectExpr("*", f"explode_outer({keys}) AS _tile")
        return self.held(
            points_in_extent.withColumn(
                "_block", expr(tiles.point_tile_key(tiles.BLOCK_LEVEL))
            )
            .join(self._levels_by_block.hinted, "_block")
            .selectExpr("*", f"posexplode_outer({keys}) AS (_nth, _tile)")
            .where("getbit(_levels, _nth) = 1")
            .select(*points.columns, "_tile")
        )

    @property
    def is_sifted(self) -> bool:
        """Whether joins with this index need a shuffle and use bitmap filters to reduce it."""
        return (
            not self.tiles.is_small
            and max_broadcast_masks(self.tiles.frame.sparkSession) > 0
        )

    def held(self, probes: DataFrame) -> DataFrame:
        """Prefilter probes to avoid shuffling those whose ``_tile`` is not in the index."""
        return self._sieve.sift(probes) if self.is_sifted else probes

    def probed(
        self, probes: DataFrame, lookup: DataFrame
    ) -> tuple[Measured, Measured | None]:
        """Prefilter ``lookup``, a selection of the tiles, to avoid shuffling unmatched tiles.

        Also returns the probes' ``key_counts``, or None if they were not computed.
        """
        if not self.is_sifted or probes.isStreaming:
            return self.tiles.narrowed(lookup), None
        counts = key_counts(probes, ["_tile"])
        return self.tiles.narrowed(TileBitmapFilter(counts.frame).sift(lookup)), counts

    @cached_property
    def shared_tiles(self) -> Measured:
        """Each ``_tile`` with multiple shapes. The ``most`` statistic is the maximum per tile."""
        shared = self.tiles.frame.groupBy("_tile").count().where("count > 1")
        return checkpoint_with_stats(shared, most=expr("coalesce(max(count), 1)"))

    @cached_property
    def _sieve(self) -> TileBitmapFilter:
        return TileBitmapFilter(self.tiles.frame)

    def _in_extent(self) -> Column:
        """Return a predicate for the tiles' bounding box that can be pushed down to the scan."""
        bbox = {
            side: self.tiles.figures[side]
            for side in ("south", "north", "west", "east")
        }
        if not self.tiles.rows:
            bbox = dict.fromkeys(bbox, 0.0)
        return in_bbox("lat", "lon", **bbox)

    @cached_property
    def _levels_by_block(self) -> Measured:
        """A bitmask of the ``levels`` present in each non-empty block."""

        def explode_blocks(index_col: str) -> str:
            ratio = f"pow(2, {tiles.BLOCK_LEVEL} - _level)"
            return f"explode(sequence(floor({index_col} * {ratio}), ceil(({index_col} + 1) * {ratio}) - 1))"

        level_idx = (
            f"array_position(array({', '.join(map(str, self.levels))}), _level) - 1"
        )
        return checkpoint_with_stats(
            self.tiles.frame.selectExpr(
                "_level", "_col", f"{explode_blocks('_row')} AS _y"
            )
            .selectExpr("_level", "_y", f"{explode_blocks('_col')} AS _x")
            .groupBy(
                expr(tiles.tile_key(str(tiles.BLOCK_LEVEL), "_y", "_x")).alias("_block")
            )
            .agg(expr(f"bit_or(shiftleft(1, int({level_idx}))) AS _levels"))
        )


class PolygonIndex(TileIndex):
    """A tile-based spatial index of a polygon layer.

    ``layer`` has a ``shape`` with closed rings, and attributes that together form a unique key.
    Attributes are copied to every tile, so it is better to join large ones afterwards.

    By default, tile size is chosen per shape. For similarly sized shapes, ``tile_degrees`` sets a
    single size so that each point is looked up only once. Halving the tile size ``finer`` times
    makes the index larger and each lookup cheaper. Neither option affects the results.
    """

    def __init__(
        self, layer: DataFrame, tile_degrees: float | None = None, finer: int = 0
    ):
        level = (
            tiles.OWN_LEVEL if tile_degrees is None else tiles.level_for(tile_degrees)
        )
        covering = tiles.covering_tiles(layer, f"{level} + {finer}")
        super().__init__(covering, tiles.attribute_columns(layer))
        self.layer = layer

    def without_broadcast(self) -> "PolygonIndex":
        """Return a copy that is always joined as a large index, for layers that grow with data."""
        index = copy.copy(self)
        index.tiles = replace(self.tiles, size_bytes=sys.maxsize)
        return index

    def grouped(self, groups: Measured) -> "PolygonIndex":
        """Return a copy with each shape's group as an additional attribute.

        ``groups`` maps shape ids to groups. Shapes missing from it use their own id as the group.
        """
        key, group_col = groups.frame.columns

        def with_group(df: DataFrame) -> DataFrame:
            joined = lookup_join(df, groups, [key], "left")
            joined = joined.withColumn(group_col, coalesce(group_col, key))
            return joined if groups.is_small else checkpoint(joined)

        index = copy.copy(self)
        index.attributes, index.layer = [*self.attributes, group_col], with_group(
            self.layer
        )
        index.tiles = self.tiles.narrowed(with_group(self.tiles.frame))
        return index
