"""Detect benchmark contamination in a corpus, so models are not evaluated on their training data.

The benchmark's search index is sent to every task, and the corpus is scanned without a shuffle.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from polypin.llm.frames import (
    document_key,
    select_with_document_key,
    make_text_udf,
    with_struct_fields,
    with_lookup,
)
from polypin.llm.kernels.ragged import find_sequence_indices, to_list_array
from polypin.llm.kernels.texts import ALPHANUMERIC, Words
from polypin.llm.kernels.wu_manber import WindowSearch
from polypin.operators.sizing import checkpoint_with_stats
from polypin.workspace import stage

_MATCH_SCHEMA = "n_words: bigint, hit_words: array<bigint>, item_ids: array<string>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    *,
    max_words_per_hit: int = 20,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Flag document words covered by a ``window``-word n-gram from a benchmark item.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A to Z lowercased. Items shorter than ``window`` must match in full,
    and items with no words never match.

    Adds ``n_words``, ``hit_words`` (zero-based word positions), ``n_hit``, ``item_ids`` (distinct
    non-null ids as sorted strings) and ``contaminated``, which is true if the document has hits
    and they make up at least ``1 / max_words_per_hit`` of its words.

    Returns one row per input row, including duplicates; empty input produces empty output. Null
    text has no words, and long text is not truncated. Added columns overwrite existing columns
    with the same names.

    A benchmark larger than ``block_bytes`` is split into blocks of about that size, with one
    corpus scan per block.
    """
    first_block, *other_blocks = _split_benchmark(benchmark, block_bytes)
    result = with_struct_fields(documents, _build_search_column(first_block, window))
    if other_blocks:
        hits = [
            _find_contaminated_documents(documents, block, window)
            for block in other_blocks
        ]
        grouped = reduce(DataFrame.union, hits).groupBy(*document_key())
        aggs = [
            flatten(collect_set(name)).alias(name) for name in ("hit_words", "item_ids")
        ]
        result = with_lookup(result, document_key(), grouped.agg(*aggs), _merge_hits)
    hit_count = size("hit_words").cast("bigint")
    return result.withColumns(
        {
            "item_ids": sort_array(array_distinct(array_compact("item_ids"))),
            "n_hit": hit_count,
            "contaminated": (hit_count > 0)
            & (max_words_per_hit * hit_count >= col("n_words")),
        }
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    items = checkpoint_with_stats(
        benchmark.select(col("item_id").cast("string"), "text").distinct()
    )
    n_blocks = items.size_bytes // block_bytes + 1
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    return [items.frame.where(block_id == i) for i in range(n_blocks)]


def _build_search_column(block: DataFrame, window: int) -> Column:
    item_ids, texts = (column.combine_chunks() for column in block.toArrow().columns)
    return make_text_udf(
        partial(_find_matches, WindowSearch(texts, window), item_ids), _MATCH_SCHEMA
    )("text")


def _find_matches(
    search: WindowSearch, item_ids: pa.Array, texts: pa.Array
) -> dict[str, object]:
    words = Words.of(texts, ALPHANUMERIC)
    hit_mask, pairs = search.find(words)
    positions = np.flatnonzero(hit_mask)
    rows = find_sequence_indices(words.bounds, positions)
    return {
        "n_words": words.counts,
        "hit_words": to_list_array(
            rows, pa.array(positions - words.bounds[rows]), len(texts)
        ),
        "item_ids": to_list_array(pairs[:, 0], item_ids.take(pairs[:, 1]), len(texts)),
    }


def _find_contaminated_documents(
    documents: DataFrame, block: DataFrame, window: int
) -> DataFrame:
    """Find one block's document matches and materialize them so its search index can be freed."""
    matches_df = select_with_document_key(
        documents, found=_build_search_column(block, window)
    ).where("size(found.hit_words) > 0")
    return stage(
        matches_df.select(*document_key(), "found.hit_words", "found.item_ids")
    )


def _merge_hits(found: Column) -> Column:
    def merge_field(name: str) -> Column:
        return sort_array(array_union(name, coalesce(found[name], array()))).alias(name)

    return struct(merge_field("hit_words"), merge_field("item_ids"))
