"""Document fingerprinting by consistent weighted sampling, using only built-in Spark functions.

Each sample selects a term and a quantized weight (Ioffe, "Improved consistent sampling, weighted
minhash and L1 sketching", 2010). Two documents match on a sample with probability equal to their
generalised Jaccard similarity: the sum of per-term minimum weights over the sum of the maximums.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count_if,
    expr,
    length,
    lit,
    lower,
    sequence,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
)

from polypin.llm.frames import words_of

# Samples computed per row, limited to keep the generated code small enough to compile.
_BAND = 16
_DIGITS = 8

# Gamma variates come from a quantile lookup table, as Spark's logarithm would dominate the runtime.
_QUANTILE_BITS = 16
_NEWTON_STEPS = 4
_COST_UNIT = 1 << 20


def fingerprint_texts(
    rows: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = 64
) -> DataFrame:
    """Return the ``keys`` and ``fingerprint`` of each row, with eight hex digits per sample.

    ``text`` is lowercased and split on ASCII whitespace, and terms are weighted by frequency. Texts
    with no words, including nulls, match only each other. Every row gets its own fingerprint,
    including duplicate rows and rows with duplicate or null keys. Long text is not truncated,
    other columns are dropped, and empty input produces empty output.

    Only samples are shuffled. No shuffle is needed if the input is partitioned by one of the keys.
    """
    key_aliases = [f"key{i}" for i in range(len(keys))]
    hashes = transform(words_of(lower("text")), lambda word: xxhash64(word))
    hashed_df = rows.select(
        *(col(key).alias(name) for key, name in zip(keys, key_aliases)),
        xxhash64("text").alias("version"),
        sort_array(hashes).alias("terms"),
    ).withColumn("terms", expr("if(size(terms) = 0, array(0L), terms)"))
    # Sorting makes equal terms adjacent, so run lengths give their counts without an aggregation.
    runs_df = hashed_df.selectExpr(
        "*",
        "filter(sequence(0, size(terms)), i -> NOT get(terms, i - 1) <=> get(terms, i)) AS edges",
    )
    terms_df = runs_df.selectExpr(
        "*", "explode_outer(sequence(0, size(edges) - 2)) AS run"
    ).selectExpr(
        *key_aliases,
        "version",
        "terms[edges[run]] AS term",
        "edges[run + 1] - edges[run] AS weight",
        "run = 0 AS first",
    )
    fingerprints_df = _sample_fingerprints(
        terms_df, [*key_aliases, "version"], samples, count_if("first")
    )
    exploded_df = fingerprints_df.withColumn(
        "copy", expr("explode_outer(sequence(1, tally))")
    )
    return exploded_df.select(*key_aliases, "fingerprint").toDF(*keys, "fingerprint")


def weighted_minhash(
    terms_df: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = 64
) -> DataFrame:
    """Compute a ``fingerprint`` per ``keys`` group from ``term`` and real-valued ``weight`` rows.

    Terms with non-finite or non-positive weights are ignored. Duplicate terms use their maximum
    weight.
    """
    key_aliases = [f"key{i}" for i in range(len(keys))]
    valid_df = terms_df.where((col("weight") > 0) & (col("weight") < float("inf")))
    hashed_df = valid_df.select(*keys, xxhash64("term"), "weight").toDF(
        *key_aliases, "term", "weight"
    )
    return (
        _sample_fingerprints(hashed_df, key_aliases, samples, F.count("*"))
        .drop("tally")
        .toDF(*keys, "fingerprint")
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate similarity as the fraction of matching samples in two fingerprints."""
    positions = sequence(lit(1), length(left), lit(_DIGITS))

    def samples_match(pos: Column) -> Column:
        return substring(left, pos, _DIGITS) == substring(right, pos, _DIGITS)

    return when(
        right.isNotNull(),
        array_size(F.filter(positions, samples_match)) / array_size(positions),
    )


def _sample_fingerprints(
    terms_df: DataFrame, keys: list[str], samples: int, count_expr: Column
) -> DataFrame:
    """Compute a ``fingerprint`` per group of hashed terms, plus ``count_expr`` as ``tally``."""
    if samples < 1 or samples % _BAND:
        raise ValueError(f"The number of samples must be a multiple of {_BAND}.")
    prepared_df = terms_df.withColumns(
        {
            "log_weight": expr("if(weight = 1, 0D, coalesce(ln(weight), 0D))"),
            "gammas": _gamma_quantiles(terms_df.sparkSession, "x"),
            "log_gammas": _gamma_quantiles(terms_df.sparkSession, "ln(x)"),
        }
    )
    bands_df = prepared_df.withColumn(
        "band", expr(f"explode(sequence(0, {samples // _BAND - 1}))")
    )
    min_exprs = [expr(f"min({_sample_key_sql(i)}) AS least{i}") for i in range(_BAND)]
    samples_df = (
        bands_df.withColumn("seed", xxhash64("term", "band"))
        .groupBy(*keys, "band")
        .agg(count_expr.alias("tally"), *min_exprs)
    )
    hex_sql = ", ".join(
        f"lpad(hex(least{i} & {(1 << 32) - 1}L), {_DIGITS}, '0')" for i in range(_BAND)
    )
    sorted_sql = (
        f"sort_array(collect_list(struct(band, concat({hex_sql}) AS digits))).digits"
    )
    return samples_df.groupBy(*keys).agg(
        F.max("tally").alias("tally"),
        expr(f"lower(array_join({sorted_sql}, '')) AS fingerprint"),
    )


def _sample_key_sql(sample_index: int) -> str:
    """Build the SQL for a term's sort key in one sample.

    The high bits hold the log cost, and the low 32 bits identify the term and its quantized weight.
    The step and scale are Gamma(2, 1) and the offset is uniform. All three depend only on the term
    and the sample, never on the document.
    """
    bits = f"xxhash64(seed ^ {sample_index}L)"
    mask = (1 << _QUANTILE_BITS) - 1
    step = f"gammas[int({bits} & {mask})]"
    log_scale = f"log_gammas[int(({bits} >> {_QUANTILE_BITS}) & {mask})]"
    offset = f"(({bits} >>> 32) * {2.0**-32}D)"
    level = f"if(log_weight = 0, 0L, floor(log_weight / {step} + {offset}))"
    log_cost = f"{log_scale} - {step} * ({level} + 1D - {offset})"
    return f"(floor(({log_cost}) * {_COST_UNIT}D) << 32) | ((term ^ {level}) & {(1 << 32) - 1}L)"


def _gamma_quantiles(spark: SparkSession, value_sql: str) -> Column:
    """Return an array of ``value_sql`` at each Gamma(2, 1) quantile ``x``, computed once per query.

    Uses Newton's method to solve ``x - ln(1 + x) = -ln(1 - p)``.
    """
    count = 1 << _QUANTILE_BITS
    tails_sql = (
        f"transform(sequence(0, {count - 1}), at -> -log1p(-(at + 0.5D) / {count}))"
    )
    newton_sql = f"""aggregate(
        sequence(1, {_NEWTON_STEPS}),
        tail + sqrt(2 * tail),
        (x, step) -> x - (x - log1p(x) - tail) * (1 + x) / x,
        x -> coalesce({value_sql}, 0D))"""
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.selectExpr(
        f"transform({tails_sql}, tail -> {newton_sql})"
    ).scalar()
