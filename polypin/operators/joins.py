"""Equi-joins that broadcast a lookup if its measured size allows, and salt hot keys otherwise."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    expr,
    getbit,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from polypin import settings
from polypin.operators.sizing import Measured, checkpoint_with_stats
from polypin.workspace import checkpoint

# Hot keys are detected from a sample. This only affects partitioning; every row is still joined.
HOT_KEY_SAMPLE_FRACTION = 0.01

# Salts hash to arbitrary partitions, so a hot key gets several salts per partition it needs.
_SALTS_PER_SHARE = 4

# Broadcast size of a row holding one 64-bit word of the Bloom filter.
_BYTES_PER_BITMAP_WORD = 32

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | Measured,
    on: Sequence[str],
    how: str = "inner",
    counts: Measured | None = None,
) -> DataFrame:
    """Join a large, possibly skewed table to a lookup table of any size.

    A small lookup is broadcast, so ``rows`` is not shuffled. A larger one uses a shuffle join with
    the hot keys of ``rows`` salted across several tasks. Detecting hot keys takes an extra pass
    over ``rows``, so it is skipped for streams; pass the result of ``key_counts`` as ``counts`` to
    avoid that pass. ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"A lookup join can't be a {how!r} join.")
    on = list(on)
    if isinstance(lookup, DataFrame):
        lookup = checkpoint_with_stats(lookup)
    hot_keys = (
        None
        if lookup.is_small or rows.isStreaming
        else _find_hot_keys(rows, on, counts)
    )
    if hot_keys is None:
        return rows.join(lookup.hinted, on, how)
    return _salted_join(rows, lookup.frame, hot_keys, on, how)


def sparse_join(
    rows: DataFrame, lookup: DataFrame | Measured, on: Sequence[str], how: str
) -> DataFrame:
    """Run a ``lookup_join`` where few rows match; ``how`` is 'inner', 'left' or 'left_semi'.

    A lookup that is too large to broadcast may still fit as a single-hash Bloom filter. Rows that
    the filter rejects then skip the shuffle.
    """
    measured_lookup = (
        checkpoint_with_stats(lookup) if isinstance(lookup, DataFrame) else lookup
    )
    num_words = settings.broadcast_bytes(rows.sparkSession) // _BYTES_PER_BITMAP_WORD
    if measured_lookup.is_small or measured_lookup.rows > 64 * num_words:
        return lookup_join(rows, measured_lookup, on, how)

    def get_bitmap_position(df: DataFrame) -> tuple[Column, Column]:
        key_hash = xxhash64(
            *(df[key].cast(measured_lookup.frame.schema[key].dataType) for key in on)
        )
        return pmod(shiftright(key_hash, 6), lit(num_words)), key_hash.bitwiseAND(
            63
        ).cast("int")

    word, bit = get_bitmap_position(measured_lookup.frame)
    mask = bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit))
    bloom_filter = checkpoint(
        measured_lookup.frame.groupBy(word.alias("word")).agg(mask.alias("mask"))
    )
    word, bit = get_bitmap_position(rows)
    may_match = (word == bloom_filter["word"]) & (
        getbit(bloom_filter["mask"], bit) == 1
    )
    joined_df = lookup_join(
        rows.join(broadcast(bloom_filter), may_match, "left_semi"),
        measured_lookup,
        on,
        how,
    )
    if how != "left":
        return joined_df
    unmatched_df = rows.join(broadcast(bloom_filter), may_match, "left_anti")
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def key_counts(rows: DataFrame, on: Sequence[str]) -> Measured:
    """Return the row ``count`` for each key, with the statistics ``total`` and ``largest``."""
    return checkpoint_with_stats(
        rows.groupBy(*on).count(), total=F.sum("count"), largest=F.max("count")
    )


def _find_hot_keys(
    rows: DataFrame, on: list[str], counts: Measured | None
) -> DataFrame | None:
    """Return the keys that would fill more than half a partition, with a salt count for each.

    There are fewer than twice as many hot keys as partitions, so they are safe to broadcast.
    """
    frequencies = counts or key_counts(
        rows.select(*on).sample(HOT_KEY_SAMPLE_FRACTION, seed=1), on
    )
    if frequencies.rows == 0:
        return None
    num_partitions = settings.shuffle_partitions(rows.sparkSession)
    threshold = max(frequencies.figures["total"] / (2 * num_partitions), 2)
    if frequencies.figures["largest"] <= threshold:
        return None
    return frequencies.frame.where(col("count") > threshold).select(
        *(col(key).alias(f"_hot_{key}") for key in on),
        ceil(_SALTS_PER_SHARE * col("count") / threshold).alias("_salts"),
    )


def _salted_join(
    rows: DataFrame, lookup: DataFrame, hot_keys: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Join with one salt per hot-key row, replicating the matching lookup rows for every salt."""

    def add_salt_counts(df: DataFrame) -> DataFrame:
        same_key = [col(key).eqNullSafe(col(f"_hot_{key}")) for key in on]
        return df.join(broadcast(hot_keys), same_key, "left")

    # Unlike a random salt, a hash is deterministic across task retries.
    row_hash = xxhash64(*rows.columns, spark_partition_id())
    row_salt = when(col("_salts") > 1, pmod(row_hash, "_salts")).otherwise(0)
    exploded_salts = expr("explode(sequence(0L, coalesce(_salts, 1) - 1))")
    salted_rows = add_salt_counts(rows).select(*rows.columns, row_salt.alias("_salt"))
    salted_lookup = add_salt_counts(lookup).select(
        *lookup.columns, exploded_salts.alias("_salt")
    )
    return salted_rows.join(salted_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )
