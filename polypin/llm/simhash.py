"""Detect near-duplicates by the Hamming distance between SimHash fingerprints.

Candidates are generated with deletion variants (Zhang et al., "HmSearch", 2013). When split into
``d // 2 + 1`` segments, two fingerprints within distance ``d`` have a segment that differs in at
most one bit, so it matches either exactly or with one wildcard bit. These longer join keys produce
far fewer candidates than exact matching on ``d + 1`` short segments.
"""

from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from polypin import settings
from polypin.llm.frames import (
    ascii_lower,
    document_key,
    select_with_document_key,
    words_of,
)
from polypin.operators.graph import connected_components
from polypin.operators.joins import lookup_join, sparse_join
from polypin.operators.sizing import checkpoint_with_stats
from polypin.workspace import checkpoint, stage

_BITS = 64
_MAX_HAMMING_DISTANCE = 4


def simhash_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the key, ``doc_id``, 64-bit ``fingerprint`` and ``copies`` per distinct id and text.

    Texts are lowercased (ASCII only) and split on ASCII whitespace. A fingerprint bit is set if it
    is set in the XXH64 hash of more than half the shingles, counting duplicates. A text shorter
    than a shingle is treated as one shingle, and a text with no words has fingerprint 0.
    """
    words = select_with_document_key(
        documents, doc_id=col("doc_id"), words=words_of(ascii_lower(col("text")))
    )
    positions_expr = (
        f"explode(sequence(0, greatest(size(words) - {shingle_words}, 0))) AS at"
    )
    shingle_expr = ", ".join(
        f"get(words, at + {offset})" for offset in range(shingle_words)
    )
    hash_expr = (
        f"if(size(words) = 0, 0L, xxhash64(concat_ws(' ', {shingle_expr}))) AS hash"
    )
    hashed = words.selectExpr("*", positions_expr).selectExpr(
        *document_key(), "doc_id", "at", hash_expr
    )
    # Each sum packs two bit counters into its 32-bit halves, which one partition cannot overflow.
    half = _BITS // 2
    count_exprs = [
        expr(f"sum((hash >> {n}) & {1 << half | 1}L) AS count{n}") for n in range(half)
    ]
    with_partition_id = hashed.withColumn("task", spark_partition_id())
    bit_counts = with_partition_id.groupBy(*document_key(), "doc_id", "task").agg(
        F.count("*").alias("shingles"),
        count_if(col("at") == 0).alias("copies"),
        *count_exprs,
    )
    majority_expr = " | ".join(
        f"if(2 * ((count{bit % half} >> {bit - bit % half}) & {(1 << half) - 1}L) > shingles,"
        f" 1L << {bit}, 0L)"
        for bit in range(_BITS)
    )
    fingerprints = bit_counts.selectExpr(
        *document_key(), "doc_id", f"{majority_expr} AS fingerprint", "copies"
    )
    return fingerprints.groupBy(fingerprints.columns[:-1]).agg(
        F.sum("copies").alias("copies")
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    crowd: int = 32,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row, dropping other columns.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. Texts with no words and rows
    with null ids are linked normally; a component with only null ids has a null ``component_id``.
    Duplicate rows are preserved, long texts are not truncated, and empty input returns no rows.
    """
    clustered = _cluster_fingerprints(documents, shingle_words, max_distance, crowd)
    component_ids = clustered.groupBy("group").agg(
        F.min("doc_id").alias("component_id")
    )
    copy_number = explode(sequence(lit(1), "copies"))
    labelled = lookup_join(clustered, component_ids, ["group"]).withColumn(
        "copy", copy_number
    )
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    crowd: int = 32,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each ``near_duplicate_groups`` group.

    Ties are broken by a hash of the text. Among rows with the same id and text, an arbitrary one
    is kept. The output has the same columns as the input.
    """
    key_columns = list(document_key())
    clustered = _cluster_fingerprints(documents, shingle_words, max_distance, crowd)
    sort_key = struct(col("doc_id").isNull(), *key_columns)
    group_stats = clustered.groupBy("group").agg(
        F.min(sort_key).alias("first"), F.sum("copies").alias("rows")
    )
    group_members = lookup_join(clustered, group_stats.where("rows > 1"), ["group"])
    keep_flags = group_members.select(
        *key_columns, "copies", (sort_key == col("first")).alias("stays")
    )
    # Look up only the rows to drop or deduplicate, leaving most of the corpus untouched.
    duplicates = checkpoint_with_stats(
        keep_flags.where("NOT stays OR copies > 1"), repeats=count_if("stays")
    )
    flagged = sparse_join(
        select_with_document_key(documents, row=struct("*")),
        duplicates,
        key_columns,
        "left",
    )
    deduplicated = flagged.where("stays IS NULL")
    if duplicates.figures["repeats"]:
        deduplicated = deduplicated.union(
            flagged.where("stays").dropDuplicates(key_columns)
        )
    return deduplicated.select("row.*")


def _cluster_fingerprints(
    documents: DataFrame, shingle_words: int, max_distance: int, crowd: int
) -> DataFrame:
    """Compute fingerprints and label each with its connected component in ``group``."""
    fingerprints = stage(simhash_fingerprints(documents, shingle_words))
    edges = find_hamming_links(fingerprints.select("fingerprint"), max_distance, crowd)
    components = connected_components(edges).toDF("fingerprint", "group")
    joined = lookup_join(fingerprints, components, ["fingerprint"], "left")
    return joined.withColumn("group", coalesce("group", "fingerprint"))


def find_hamming_links(
    fingerprints: DataFrame, max_distance: int, crowd: int = 32
) -> DataFrame:
    """Return enough ``fingerprint`` pairs within ``max_distance`` bits to connect all such pairs.

    Fingerprints are joined on their signatures and verified by Hamming distance. Buckets larger
    than ``crowd``, such as copies of one page, are connected without enumerating all pairs.
    """
    if not 0 <= max_distance <= _MAX_HAMMING_DISTANCE:
        raise ValueError(
            f"The distance must be between 0 and {_MAX_HAMMING_DISTANCE} bits."
        )
    # Spark would coalesce these narrow rows into few partitions, but each row explodes into dozens.
    num_partitions = settings.shuffle_partitions(fingerprints.sparkSession)
    distinct = checkpoint(
        fingerprints.distinct().repartition(num_partitions, xxhash64("fingerprint"))
    )
    signatures = _build_signatures(distinct, max_distance)
    # Pairs with the same wildcard bit value already match on the full segment and can be skipped.
    buckets = signatures.groupBy("signature").agg(
        F.count("*").alias("size"), bit_or("sides").alias("sides")
    )
    candidate_buckets = buckets.where("size > 1 AND sides = 3").select(
        "signature", "size"
    )
    members = checkpoint_with_stats(
        sparse_join(signatures, candidate_buckets, ["signature"], "inner"),
        size=F.max("size"),
    )

    non_skewed = members.frame.where(col("size") <= crowd)
    left = non_skewed.where("sides & 1 > 0").selectExpr(
        "signature", "sides", "fingerprint AS a"
    )
    right = non_skewed.where("sides & 2 > 0").selectExpr(
        "signature", "fingerprint AS b"
    )
    match_condition = f"(sides < 3 OR a < b) AND bit_count(a ^ b) <= {max_distance}"
    edges = (
        left.join(right.hint("merge"), "signature")
        .where(match_condition)
        .select("a", "b")
    )
    if (members.figures["size"] or 0) > crowd:
        skewed = (
            members.frame.where(col("size") > crowd).select("fingerprint").distinct()
        )
        edges = edges.union(_links_by_midpoints(skewed, max_distance))
    return edges


def _build_signatures(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build an exact signature for each fingerprint segment, plus one with each bit as a wildcard.

    ``sides`` is a bitmask: 1 if the wildcard bit is clear, 2 if set, and 3 for an exact signature.
    """
    num_segments = max_distance // 2 + 1
    variants = [
        f"struct({_sql_long_literal((1 << high) - (1 << low) - wildcard)} mask, {_sql_long_literal(wildcard)} wildcard)"
        for low, high in pairwise(
            _BITS * segment // num_segments for segment in range(num_segments + 1)
        )
        for wildcard in (0, *(1 << bit for bit in range(low, high)))
    ]
    masked = fingerprints.selectExpr(
        "fingerprint", f"inline(array({', '.join(variants)}))"
    )
    return masked.selectExpr(
        "fingerprint",
        "xxhash64(mask, fingerprint & mask) AS signature",
        "CASE WHEN wildcard = 0 THEN 3 WHEN fingerprint & wildcard = 0 THEN 1 ELSE 2 END AS sides",
    )


def _links_by_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect fingerprints within ``max_distance`` bits by joining on Hamming-space midpoints.

    Two fingerprints match if and only if some value is within ``max_distance // 2`` bits of one
    and within the remaining distance of the other. It is therefore enough to link all fingerprints
    around a midpoint to a single hub within the smaller radius.
    """

    def expand_hamming_ball(radius: int) -> DataFrame:
        return fingerprints.select(
            "fingerprint", explode(_bit_flip_masks(radius)).alias("flips")
        ).select("fingerprint", expr("fingerprint ^ flips AS midpoint"))

    hubs = (
        expand_hamming_ball(max_distance // 2)
        .groupBy("midpoint")
        .agg(F.min("fingerprint").alias("hub"))
    )
    edges = expand_hamming_ball(max_distance - max_distance // 2).join(
        hubs.hint("merge"), "midpoint"
    )
    return edges.where("hub != fingerprint").select("hub", "fingerprint").distinct()


def _bit_flip_masks(radius: int) -> Column:
    """Return an array of all masks with at most ``radius`` bits set."""
    bit_combinations = (
        bits
        for count in range(radius + 1)
        for bits in combinations(range(_BITS), count)
    )
    return expr(
        f"array({', '.join(_sql_long_literal(sum(1 << bit for bit in bits)) for bits in bit_combinations)})"
    )


def _sql_long_literal(bits: int) -> str:
    """Format a 64-bit pattern as a signed SQL BIGINT literal."""
    return f"{bits - (bits >> _BITS - 1 << _BITS)}L"
