"""Co-locate all occurrences of a repeated window in one partition, shuffling mostly hashes.

Both passage deduplication methods share this partitioning and differ in how a task finds repeats.

1. Split texts into fragments by winnowed anchors. Only fragment hashes and positions are shuffled.
2. Drop fragments with a unique anchor, which cannot contain a repeat. This prunes most of a corpus.
3. Deduplicate fragments into *variants*, so a million copies cost a task no more than one.
   Fragments are treated as equal if their anchors and 64-bit digests match.
4. For anchors with multiple variants, fetch the text and partition it into *shards* by anchor.
5. Anchors with too many variants, such as a licence line in many different contexts, would cause
   partition skew. Their variants go through the same steps again, using each window as its anchor.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    struct,
)

from polypin import settings
from polypin.llm.kernels.ragged import merge_spans
from polypin.llm.kernels.texts import chunks
from polypin.llm.kernels.winnowing import split_into_fragments
from polypin.operators.joins import lookup_join, sparse_join
from polypin.operators.sizing import checkpoint_with_stats
from polypin.workspace import stage, staged

Batches = Iterator[pa.RecordBatch]

_FRAGMENT_SCHEMA = """
    doc bigint, version bigint, start int, length int, seed int, anchor bigint, digest bigint"""
_MATCH_SCHEMA = "doc bigint, digest bigint, start bigint, stop bigint"
_TEXT_KEY = ["doc", "version"]
_VARIANT_KEY = ["anchor", "digest"]


@dataclass(frozen=True)
class SymbolCodec:
    """Conversions between texts and sequences of symbols, such as words or bytes.

    ``read`` returns an Arrow column's flattened symbols and each text's bounds. ``split`` and
    ``excerpt`` operate on Spark columns: ``split`` converts a text to symbols, and ``excerpt``
    converts a slice of them back to text, given a one-based start position and a length.
    """

    read: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    split: Callable[[Column], Column]
    excerpt: Callable[[Column, Column, Column], Column]


@dataclass(frozen=True)
class RepeatSearch:
    """Configuration for finding repeated windows of ``window`` symbols.

    ``match`` receives a shard's variants with the columns ``doc`` (the smallest containing the
    variant), ``digest``, ``anchor``, ``seed`` and ``text``. It yields the ``doc``, ``digest``,
    ``start`` and ``stop`` of their repeated spans. With ``keep_first``, exact copies of a variant
    within its smallest ``doc`` are not automatically marked as repeats. Each shard holds up to
    about ``shard_symbols`` symbols and at most ``crowd`` variants per anchor (the skew threshold).
    """

    symbols: SymbolCodec
    window: int
    anchor: int
    match: Callable[[Batches], Batches]
    keep_first: bool
    shard_symbols: int
    crowd: int

    def __post_init__(self):
        if not 1 <= self.anchor <= self.window:
            raise ValueError(
                "An anchor has at least one symbol and is no longer than a window."
            )


def find_repeated_spans(texts: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return the repeated ``spans`` for each ``doc`` and ``version`` whose ``text`` has any.

    Spans are unordered and may overlap.
    """
    spans = collect_set(struct("start", "stop")).alias("spans")
    return _find_repeats(texts, search).groupBy(*_TEXT_KEY).agg(spans)


def _merge_adjacent_spans(batches: Batches) -> Batches:
    """Merge spans across consecutive rows of a text, so a duplicated passage becomes one span."""
    for batch in batches:
        doc, version, starts, stops = (column.to_numpy() for column in batch.columns)
        is_new_text = np.r_[True, (doc[1:] != doc[:-1]) | (version[1:] != version[:-1])]
        text_idx, starts, stops = merge_spans(np.cumsum(is_new_text) - 1, starts, stops)
        key_columns = {
            "doc": doc[is_new_text][text_idx],
            "version": version[is_new_text][text_idx],
        }
        yield pa.record_batch(key_columns | {"start": starts, "stop": stops})


def _find_repeats(texts: DataFrame, search: RepeatSearch) -> DataFrame:
    with staged(
        _extract_fragments(texts, search.symbols.read, search.window, search.anchor)
    ) as fragments:
        shared_anchors = (
            fragments.groupBy("anchor").count().where("count > 1").select("anchor")
        )
        candidates = stage(
            sparse_join(fragments, shared_anchors, ["anchor"], "left_semi")
        )
    first_occurrence = F.min(struct(*_TEXT_KEY, "start", "length", "seed")).alias(
        "first"
    )
    variants = candidates.groupBy(*_VARIANT_KEY).agg(
        count("*").alias("copies"), first_occurrence
    )
    variants = stage(variants.select(*_VARIANT_KEY, "copies", "first.*"))

    repeated_variants = variants.where("copies > 1").select(
        *_VARIANT_KEY, col("doc").alias("first_doc")
    )
    exact_duplicates = lookup_join(candidates, repeated_variants, _VARIANT_KEY)
    if search.keep_first:
        exact_duplicates = exact_duplicates.where("doc > first_doc")
    matches = _match_variants(texts, variants, search).toDF(
        "doc", "digest", "begin", "end"
    )
    partial_matches = lookup_join(candidates, matches, ["doc", "digest"])
    spans = partial_matches.selectExpr(
        *_TEXT_KEY, "start + begin AS start", "start + end AS stop"
    )
    spans = spans.union(
        exact_duplicates.selectExpr(*_TEXT_KEY, "start", "start + length")
    )
    return spans.mapInArrow(_merge_adjacent_spans, spans.schema)


def _extract_fragments(
    texts: DataFrame, read_symbols: Callable, window: int, anchor_length: int
) -> DataFrame:
    def split_texts(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in (batch[rows] for rows in chunks(batch["text"])):
                fragments = split_into_fragments(
                    *read_symbols(chunk["text"]), window, anchor_length
                )
                rows = fragments.pop("row")
                yield pa.record_batch(
                    {key: chunk[key].take(rows) for key in _TEXT_KEY} | fragments
                )

    return texts.mapInArrow(split_texts, _FRAGMENT_SCHEMA)


def _match_variants(
    texts: DataFrame, variants: DataFrame, search: RepeatSearch
) -> DataFrame:
    """Find the spans of each variant that also occur in other variants with the same anchor."""
    needs_matching = lit(search.keep_first) | (F.min("copies") == 1)
    is_skewed = lit(search.anchor < search.window) & (count("*") > search.crowd)
    anchor_stats = variants.groupBy("anchor").agg(
        (needs_matching & (count("*") > 1)).alias("in_doubt"),
        is_skewed.alias("crowded"),
        F.sum("length").alias("symbols"),
    )
    anchor_stats = checkpoint_with_stats(
        anchor_stats.where("in_doubt"),
        symbols=F.sum("symbols"),
        crowded=F.max("crowded"),
    )

    def fetch_variants(condition: str) -> DataFrame:
        anchors = anchor_stats.narrowed(
            anchor_stats.frame.where(condition).select("anchor")
        )
        selected_variants = lookup_join(variants, anchors, ["anchor"], "left_semi")
        return _fetch_variant_text(texts, selected_variants, search.symbols)

    min_shards = math.ceil(
        (anchor_stats.figures["symbols"] or 0) / search.shard_symbols
    )
    num_shards = max(min_shards, settings.shuffle_partitions(texts.sparkSession))
    sharded = fetch_variants("NOT crowded").repartition(num_shards, "anchor")
    matches = sharded.mapInArrow(search.match, _MATCH_SCHEMA)
    if not anchor_stats.figures["crowded"]:
        return matches
    skewed_variants = stage(
        fetch_variants("crowded").selectExpr("doc", "digest AS version", "text")
    )
    return matches.union(
        _find_repeats(skewed_variants, replace(search, anchor=search.window))
    )


def _fetch_variant_text(
    texts: DataFrame, variants: DataFrame, codec: SymbolCodec
) -> DataFrame:
    """Extract each variant's ``text`` from its first occurrence."""
    location = struct("digest", "anchor", "seed", "start", "length")
    locations = variants.groupBy(*_TEXT_KEY).agg(collect_list(location).alias("places"))
    sources = sparse_join(texts, locations, _TEXT_KEY, "inner").dropDuplicates(
        _TEXT_KEY
    )
    tokenized = sources.select(
        "doc", "places", codec.split(col("text")).alias("symbols")
    )
    excerpt = codec.excerpt(col("symbols"), col("start") + 1, col("length"))
    exploded = tokenized.select("doc", "symbols", inline("places"))
    return exploded.select("doc", "digest", "anchor", "seed", excerpt.alias("text"))
