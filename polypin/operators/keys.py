"""Numeric surrogate keys that replace long keys to reduce shuffle and aggregation size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, isnotnull, when, xxhash64

# Ordered by output width, narrowest first.
HASHES = (F.hash, xxhash64)


def with_short_key(table: DataFrame, key: str) -> DataFrame:
    """Replace the column ``key`` with its hash, for use in equality comparisons only.

    A single pass over the column finds the narrowest collision-free hash, so groups and distinct
    counts stay exact. If every hash collides, the original keys are kept. Nulls are preserved.
    """
    hash_cols = [hash_fn(key) for hash_fn in HASHES]
    distinct_keys = table.select(key).dropna().distinct()
    key_count, *hash_counts = distinct_keys.agg(
        count("*"), *map(count_distinct, hash_cols)
    ).first()
    for hash_col, hash_count in zip(hash_cols, hash_counts):
        if hash_count == key_count:
            return table.withColumn(key, when(isnotnull(key), hash_col))
    return table
