"""Remove passages that occur in an earlier document, using seed-and-extend matching.

``repeats`` joins documents on their winnowed anchors, each with its surrounding words. Each anchor
is a seed that is extended left and right against the earliest document containing it. Matches that
reach the minimum length are repeats, and overlapping matches from adjacent seeds are merged into
maximal repeated passages.
"""

from dataclasses import dataclass, fields
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col

from polypin.kernels.arrays import unnest
from polypin.llm.frames import (
    document_key,
    select_with_document_key,
    make_text_udf,
    with_lookup,
    words_of,
)
from polypin.llm.kernels.ragged import (
    SPANS_TYPE,
    common_prefix_lengths,
    merge_span_column,
    merge_spans,
    to_span_array,
)
from polypin.llm.kernels.texts import CASE_SENSITIVE, Words, remove_spans
from polypin.llm.repeats import Batches, RepeatSearch, SymbolCodec, find_repeated_spans

_RESULT_SCHEMA = (
    f"n_words: bigint, n_removed: bigint, removed: {SPANS_TYPE}, kept: string"
)


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts, CASE_SENSITIVE)
    return words.hashes(), words.bounds


_WORD_CODEC = SymbolCodec(
    _word_hashes, words_of, lambda *args: array_join(F.slice(*args), " ")
)


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 50,
    *,
    shard_words: int = 4_000_000,
    crowd: int = 2000,
) -> DataFrame:
    """Remove every run of ``min_words`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. The earliest document
    keeps all its occurrences of a passage. Rows with the same id are not deduplicated against each
    other, and rows with a null id are excluded from matching.

    Adds ``n_words``, ``n_removed``, ``removed`` (maximal spans, as word offsets) and ``kept`` (the
    text without the removed words and their trailing whitespace, or null for a null text),
    overwriting existing columns with those names. Each input row is returned exactly once, long
    texts are not truncated, and empty input returns no rows.

    Each task compares up to about ``shard_words`` words, and skewed anchors with more than
    ``crowd`` variants are split across tasks. Neither setting affects the result.
    """
    search = RepeatSearch(
        symbols=_WORD_CODEC,
        window=min_words,
        anchor=max(min_words // 4, 1),
        match=partial(_extend_seeds, window=min_words),
        keep_first=True,
        shard_symbols=shard_words,
        crowd=crowd,
    )
    documents_with_id = documents.where(col("doc_id").isNotNull())
    spans = find_repeated_spans(
        select_with_document_key(documents_with_id, text=col("text")), search
    )
    remove_spans_udf = make_text_udf(_remove_word_spans, _RESULT_SCHEMA)
    return with_lookup(
        documents,
        document_key(),
        spans,
        lambda matched: remove_spans_udf("text", matched["spans"]),
    )


@dataclass(frozen=True)
class _Seeds:
    """Variants grouped by shared seed, each with its range of unresolved windows.

    These windows start between ``nearest`` and ``farthest`` words before the variant's anchor.
    """

    group: np.ndarray
    variant: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray

    def __getitem__(self, index: np.ndarray) -> "_Seeds":
        return _Seeds(*(getattr(self, field.name)[index] for field in fields(self)))


def _extend_seeds(batches: Batches, window: int) -> Batches:
    """Match each variant against the earliest in its group, avoiding an all-pairs comparison.

    A window that differs from the earliest variant may still match a later one, which must then
    have the same mismatching word at the same position. The seed is extended by that word and the
    group is split, until no two variants share a seed.
    """
    if not (buffered_batches := list(batches)):
        return
    shard = pa.concat_batches(buffered_batches)
    words, bounds = unnest(pc.split_pattern(shard["text"], " "))
    words = words.dictionary_encode().indices.to_numpy()
    docs = shard["doc"].to_numpy()
    reversed_words = words[::-1].copy()
    prefix_lengths = shard["seed"].to_numpy().astype(np.int64)
    anchor_positions = bounds[:-1] + prefix_lengths
    suffix_lengths = np.diff(bounds) - prefix_lengths

    seeds = _Seeds(
        shard["anchor"].to_numpy(),
        np.arange(len(shard)),
        window - suffix_lengths,
        prefix_lengths,
    )
    matches = []
    while len(seeds.variant):
        seeds, earliest = _pair_with_earliest(seeds, docs)
        positions = anchor_positions[seeds.variant]
        ref_positions = anchor_positions[earliest]
        limits = [
            np.minimum(lengths[seeds.variant], lengths[earliest])
            for lengths in (prefix_lengths, suffix_lengths)
        ]
        left = common_prefix_lengths(
            reversed_words,
            len(words) - positions,
            len(words) - ref_positions,
            limits[0],
        )
        right = common_prefix_lengths(words, positions, ref_positions, limits[1])
        offsets = prefix_lengths[seeds.variant]
        is_repeat = (left + right >= window) & (docs[seeds.variant] > docs[earliest])
        matches.append(
            np.stack([seeds.variant, offsets - left, offsets + right])[:, is_repeat]
        )
        seeds = _regroup_by_mismatch(seeds, words, positions, left, right, window)

    rows, starts, stops = merge_spans(*np.concatenate(matches, axis=1))
    yield pa.record_batch(
        {
            "doc": docs[rows],
            "digest": shard["digest"].take(rows),
            "start": starts,
            "stop": stops,
        }
    )


def _pair_with_earliest(seeds: _Seeds, docs: np.ndarray) -> tuple[_Seeds, np.ndarray]:
    """Return all but the earliest seed per group, each paired with its group's earliest variant."""
    seeds = seeds[np.lexsort((docs[seeds.variant], seeds.group))]
    is_first = np.r_[True, seeds.group[1:] != seeds.group[:-1]]
    return seeds[~is_first], seeds.variant[is_first][np.cumsum(is_first) - 1][~is_first]


def _regroup_by_mismatch(
    seeds: _Seeds,
    words: np.ndarray,
    positions: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    window: int,
) -> _Seeds:
    """Regroup windows that extend past a match by the offset and word of the first mismatch."""
    mismatch_offsets = np.r_[-left - 1, right]
    candidates = _Seeds(
        np.column_stack(
            [
                np.tile(seeds.group, 2),
                mismatch_offsets,
                words.take(np.tile(positions, 2) + mismatch_offsets, mode="clip"),
            ]
        ),
        np.tile(seeds.variant, 2),
        np.r_[np.maximum(seeds.nearest, left + 1), seeds.nearest],
        np.r_[
            seeds.farthest,
            np.minimum.reduce([seeds.farthest, left, window - right - 1]),
        ],
    )
    unresolved = candidates[candidates.nearest <= candidates.farthest]
    group_ids = np.unique(unresolved.group, axis=0, return_inverse=True)[1].ravel()
    return _Seeds(
        group_ids, unresolved.variant, unresolved.nearest, unresolved.farthest
    )


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> dict[str, object]:
    rows, starts, stops = merge_span_column(spans)
    words = Words.of(texts, CASE_SENSITIVE)
    first_word_idx = words.bounds[rows]
    text_starts = words.origins[rows]
    text_ends = words.origins[rows + 1] - 1
    byte_stops = np.minimum(
        np.r_[words.starts, len(words.data)][first_word_idx + stops], text_ends
    )
    deduplicated = remove_spans(
        texts,
        rows,
        words.starts[first_word_idx + starts] - text_starts,
        byte_stops - text_starts,
    )
    return {
        "n_words": words.counts,
        "n_removed": np.bincount(rows, stops - starts, len(texts)).astype(np.int64),
        "removed": to_span_array(rows, starts, stops, len(texts)),
        "kept": pc.if_else(texts.is_valid(), deduplicated.view(pa.string()), None),
    }
