"""Remove long byte strings that occur more than once in a corpus, using suffix arrays.

Occurrences of a string are adjacent in a suffix array (Lee et al., "Deduplicating training data
makes language models better", 2022). A full corpus is too large to suffix-sort on one machine, so
``repeats`` partitions the candidate text into shards that co-locate equal strings. Each task builds
its shard's suffix array and longest common prefix (LCP) array by external induced sorting.
"""

from functools import partial
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring

from polypin.llm.frames import (
    document_key,
    select_with_document_key,
    make_text_udf,
    with_lookup,
)
from polypin.llm.kernels.induced_sort import MAX_LCP, sort_suffixes
from polypin.llm.kernels.ragged import (
    SPANS_TYPE,
    lengths_to_bounds,
    merge_span_column,
    merge_spans,
    find_sequence_indices,
    batch_slices,
    to_span_array,
)
from polypin.llm.kernels.spill import ScratchSpace, Spool
from polypin.llm.kernels.texts import chunks, flat_bytes, remove_spans
from polypin.llm.repeats import Batches, RepeatSearch, SymbolCodec, find_repeated_spans
from polypin.workspace import shared_folder

SPILL_FOLDER_SETTING = "spark.polypin.spillFolder"

_BYTE_CODEC = SymbolCodec(flat_bytes, lambda text: text.cast("binary"), substring)

# Shard encoding: 0 is the end sentinel, byte b maps to b + 1, and _SEPARATOR follows each variant.
_SEPARATOR = 257
_VARIANT_DTYPE = np.dtype(
    [("doc", np.int64), ("digest", np.int64), ("length", np.int64)]
)
_RESULT_SCHEMA = (
    f"n_bytes: bigint, n_removed: bigint, removed: {SPANS_TYPE}, kept: binary"
)


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = 200,
    *,
    shard_bytes: int = 256 << 20,
    memory_bytes: int = 16 << 20,
    crowd: int = 2000,
) -> DataFrame:
    """Remove all occurrences of every repeated substring of at least ``min_bytes`` bytes.

    Texts are compared as UTF-8. A substring cannot span texts, but may repeat within a text or in
    any other row, so duplicate rows match each other. Adds ``n_bytes``, ``n_removed``, ``removed``
    (maximal byte spans) and ``kept`` (the remaining text, as binary because a span boundary may
    split a character), overwriting existing columns with those names.

    Each input row is returned exactly once regardless of its id, and empty input returns no rows.
    Null texts are treated as empty, and long texts are not truncated.

    Each shard holds up to about ``shard_bytes``. Each array and queue in a task spills to disk
    above ``memory_bytes``. Spill files go to ``spark.polypin.spillFolder`` if set, or to the shared
    folder otherwise; the folder must be mounted on the executors. Skewed anchors with more than
    ``crowd`` variants are split across shards. These three parameters do not affect the result.
    """
    if min_bytes > MAX_LCP:
        raise ValueError(f"Common prefixes are counted up to {MAX_LCP} bytes only.")
    scratch = ScratchSpace(_get_spill_folder(documents.sparkSession), memory_bytes)
    search = RepeatSearch(
        symbols=_BYTE_CODEC,
        window=min_bytes,
        anchor=max(min_bytes // 3, 1),
        match=partial(_find_repeats_in_shard, window=min_bytes, scratch=scratch),
        keep_first=False,
        shard_symbols=shard_bytes,
        crowd=crowd,
    )
    spans = find_repeated_spans(
        select_with_document_key(documents, text=col("text")), search
    )
    remove_spans_udf = make_text_udf(_remove_spans, _RESULT_SCHEMA)
    return with_lookup(
        documents,
        document_key(),
        spans,
        lambda matched: remove_spans_udf("text", matched["spans"]),
    )


def _get_spill_folder(spark: SparkSession) -> str:
    folder_uri = urlsplit(
        spark.conf.get(SPILL_FOLDER_SETTING, None) or shared_folder(spark)
    )
    if folder_uri.scheme not in ("", "file"):
        raise ValueError(
            f"Set {SPILL_FOLDER_SETTING} to a folder that executors have mounted."
        )
    return folder_uri.path


def _find_repeats_in_shard(
    batches: Batches, window: int, scratch: ScratchSpace
) -> Batches:
    symbols, variants = _spool_shard(batches, scratch)
    is_repeat_start = _repeat_start_mask(symbols, window, scratch)
    block_offset = 0
    for block in scratch.blocks(len(variants)):
        bounds = block_offset + lengths_to_bounds(variants["length"][block] + 1)
        for chunk in batch_slices(bounds, scratch.block):
            low = bounds[chunk.start]
            high = bounds[chunk.stop]
            positions = low + np.flatnonzero(is_repeat_start[low:high])
            rows = find_sequence_indices(bounds, positions)
            in_bounds = positions + window < bounds[rows + 1]
            starts = (positions - bounds[rows])[in_bounds]
            rows, starts, stops = merge_spans(rows[in_bounds], starts, starts + window)
            matched = variants[block][rows]
            yield pa.record_batch(
                {
                    "doc": matched["doc"],
                    "digest": matched["digest"],
                    "start": starts,
                    "stop": stops,
                }
            )
        block_offset = bounds[-1]


def _spool_shard(
    batches: Batches, scratch: ScratchSpace
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate all variants into one symbol array and return it with per-variant metadata."""
    symbols = Spool(scratch, np.uint16)
    variants = Spool(scratch, _VARIANT_DTYPE)
    for batch in batches:
        for chunk in (batch[rows] for rows in chunks(batch["text"])):
            data, bounds = flat_bytes(chunk["text"])
            symbols.append(
                np.insert(data.astype(np.uint16) + 1, bounds[1:], _SEPARATOR)
            )
            fields = [
                chunk["doc"].to_numpy(),
                chunk["digest"].to_numpy(),
                np.diff(bounds),
            ]
            variants.append(np.rec.fromarrays(fields, _VARIANT_DTYPE))
    symbols.append([0])
    return symbols.finish(), variants.finish()


def _repeat_start_mask(
    symbols: np.ndarray, window: int, scratch: ScratchSpace
) -> np.ndarray:
    """Flag suffixes whose first ``window`` symbols match an adjacent entry in the suffix array."""
    suffixes = sort_suffixes(symbols, _SEPARATOR + 1, window, scratch)
    is_repeat_start = scratch.zeros(len(symbols), np.bool_)
    for block in scratch.blocks(len(symbols)):
        is_match = suffixes.common[block.start : block.stop + 1] >= window
        is_repeat_start[suffixes.positions[block][is_match[:-1] | is_match[1:]]] = True
    return is_repeat_start


def _remove_spans(texts: pa.Array, spans: pa.Array) -> dict[str, object]:
    rows, starts, stops = merge_span_column(spans)
    return {
        "n_bytes": np.diff(flat_bytes(texts)[1]),
        "n_removed": np.bincount(rows, stops - starts, len(texts)).astype(np.int64),
        "removed": to_span_array(rows, starts, stops, len(texts)),
        "kept": remove_spans(texts, rows, starts, stops),
    }
