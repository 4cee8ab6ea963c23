"""Row numbering and ranking without moving a whole table or skewed group into one partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    monotonically_increasing_id,
    shiftright,
    xxhash64,
)

from polypin.functions.columns import ColumnOrName
from polypin.operators.joins import lookup_join
from polypin.operators.sizing import checkpoint_with_stats

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Prepend ``output_col`` with consecutive 1-based row numbers in the given order.

    Each range partition numbers its own rows; only one count per partition is collected.
    """
    sorted_df = df.orderBy(*order_by).withColumn("_slot", monotonically_increasing_id())
    partition_id = shiftright("_slot", _ROW_BITS).cast("int")
    checkpointed = checkpoint_with_stats(sorted_df, last_part=F.max(partition_id))
    last_partition = checkpointed.figures["last_part"] or 0
    partition_sizes = (
        dict(checkpointed.frame.groupBy(partition_id).count().collect())
        if last_partition
        else {}
    )
    offsets = accumulate(
        (partition_sizes.get(index, 0) for index in range(last_partition)), initial=1
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    row_number = partition_offset + col("_slot") % (1 << _ROW_BITS)
    return checkpointed.frame.select(row_number.alias(output_col), *df.columns)


def rank_descending(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add ``output_col`` with the descending SQL rank of ``value_col``, which must not be null."""
    # The hash tiebreaker spreads rows with a very common value across several range partitions.
    numbered_df = number_rows(df, [desc(value_col), xxhash64(*df.columns)], "_place")
    ranks_df = numbered_df.groupBy(value_col).agg(F.min("_place").alias(output_col))
    return lookup_join(numbered_df, ranks_df, [value_col]).select(
        *df.columns, output_col
    )


def first_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int = 1,
    output_col: str | None = None,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``output_col`` if given.

    Spark applies a limit on ``row_number`` in every task before the shuffle, so a skewed group
    shuffles only ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    top_rows = df.withColumn("_place", row_number).where(col("_place") <= limit)
    return (
        top_rows.withColumnRenamed("_place", output_col)
        if output_col
        else top_rows.drop("_place")
    )
