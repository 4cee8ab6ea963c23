"""Combine metrics from several DataFrames by key without an outer join."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit


def sum_by_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and sum every non-key column, returning one row per key.

    Sums with no input values default to 0, and null keys are grouped like any other key. Partial
    aggregation runs before the single shuffle, so hot keys do not cause skew.
    """
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    metric_columns = [name for name in unioned.columns if name not in keys]
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in metric_columns]
    return unioned.groupBy(*keys).agg(*sums)
