"""Broadcast bitmap filters on tile keys, used to drop non-matching rows before a shuffle.

A shape's tiles are adjacent, so each 8x8 patch of tiles is stored as one 64-bit mask.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from polypin import settings
from polypin.operators import tiles
from polypin.operators.sizing import checkpoint_with_stats
from polypin.workspace import checkpoint

# Size of one mask as a broadcast row.
_BYTES_PER_MASK = 32

_PATCH_KEY = f"_tile & ~(shiftleft(7L, {tiles.COLUMN_BITS}) + 7)"
_BIT_INDEX = f"int((shiftright(_tile, {tiles.COLUMN_BITS}) & 7) * 8 + (_tile & 7))"


def max_broadcast_masks(spark: SparkSession) -> int:
    """Return the maximum number of masks per filter, or 0 if broadcasting is disabled."""
    return max(settings.broadcast_bytes(spark) // _BYTES_PER_MASK, 0)


class TileBitmapFilter:
    """A membership filter built from a DataFrame's ``_tile`` column.

    If the tiles span more patches than ``max_broadcast_masks``, patches are hashed into shared
    masks, which allows false positives.
    """

    def __init__(self, tile_keys: DataFrame):
        self._patch = expr(_PATCH_KEY)
        by_patch = tile_keys.groupBy(self._patch.alias("_patch"))
        masks = checkpoint_with_stats(
            by_patch.agg(expr(f"bit_or(shiftleft(1L, {_BIT_INDEX})) AS _mask"))
        )
        self._masks = masks.frame
        if masks.rows > (max_masks := max_broadcast_masks(tile_keys.sparkSession)):
            self._patch = pmod(xxhash64(self._patch), lit(max_masks))
            by_bucket = masks.frame.groupBy(
                pmod(xxhash64("_patch"), lit(max_masks)).alias("_patch")
            )
            self._masks = checkpoint(by_bucket.agg(bit_or("_mask").alias("_mask")))

    def sift(self, df: DataFrame) -> DataFrame:
        """Return all rows whose ``_tile`` is in the filter, possibly with a few false positives.

        ``df`` may be a streaming DataFrame.
        """
        join_condition = (self._patch == col("_patch")) & expr(
            f"getbit(_mask, {_BIT_INDEX}) = 1"
        )
        return df.join(broadcast(self._masks), join_condition, "left_semi")
