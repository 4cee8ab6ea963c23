"""Join per-coordinate results back to the input rows.

The results can be too large to broadcast yet cover only a small part of the globe, such as the
areas around sites. Their block keys are always small enough to broadcast, so they serve as a
pre-filter that lets rows in all other blocks skip the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from polypin.functions.coordinates import usable
from polypin.operators import tiles
from polypin.operators.joins import lookup_join
from polypin.operators.sizing import Measured, checkpoint_with_stats


def join_back(
    rows: DataFrame, results: Measured, how: str, on: Sequence[str] = ("lat", "lon")
) -> DataFrame:
    """Join rows to results with an 'inner' or 'left' join; ``on`` must include the coordinates."""
    if results.is_small:
        return lookup_join(rows, results, on, how)
    near_df, far_df = split_by_proximity(rows, results.frame)
    joined_df = lookup_join(near_df, results, on, how)
    return (
        joined_df.unionByName(far_df, allowMissingColumns=True)
        if how == "left"
        else joined_df
    )


def split_by_proximity(
    rows: DataFrame, locations: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that share a block with any of ``locations`` and those that don't.

    Invalid coordinates are treated as one additional block.
    """
    block_key = when(usable(), expr(tiles.point_tile_key(tiles.BLOCK_LEVEL))).otherwise(
        0
    )
    blocks_df = checkpoint_with_stats(
        locations.select(block_key.alias("_block")).distinct()
    ).hinted
    same_block = block_key == col("_block")
    return rows.join(blocks_df, same_block, "left_semi"), rows.join(
        blocks_df, same_block, "left_anti"
    )
