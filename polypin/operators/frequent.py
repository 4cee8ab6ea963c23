"""Find heavy hitters among billions of distinct rows without shuffling the full dataset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, xxhash64

from polypin.operators.joins import lookup_join
from polypin.operators.sizing import checkpoint_with_stats
from polypin.workspace import checkpoint

# A frequent-items sketch that tracks k items has an error below 3 / k of the total row count.
_TRACKED_PER_SHARE = 10

# Maximum number of partition sketches merged by one task.
_PARTITIONS_PER_GROUP = 256


def frequent_values(frame: DataFrame, inverse_support: int, name: str) -> DataFrame:
    """Return the distinct rows that make up at least ``1 / inverse_support`` of all rows.

    Any such row meets the threshold in at least one group of partitions, so that group's
    bounded-size sketch is guaranteed to include it. A second pass counts only the sketches'
    candidates, so the result is exact. Counts are returned in the column given by ``name``.
    """
    hashed = frame.withColumn("item", xxhash64(*frame.columns))
    sketch = expr(
        f"approx_top_k(item, {2 * inverse_support}, {_TRACKED_PER_SHARE * inverse_support}).item"
    )
    group_sketches = checkpoint_with_stats(
        hashed.groupBy(
            expr(f"spark_partition_id() DIV {_PARTITIONS_PER_GROUP} AS part")
        ).agg(sketch.alias("items"), count("*").alias("size")),
        total=F.sum("size"),
    )
    candidates = group_sketches.narrowed(
        group_sketches.frame.selectExpr("explode(items) AS item")
    )
    return checkpoint(
        lookup_join(hashed, candidates, ["item"], "left_semi")
        .groupBy(*frame.columns)
        .agg(count("*").alias(name))
        .where(col(name) * inverse_support >= (group_sketches.figures["total"] or 0))
    )
