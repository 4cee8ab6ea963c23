"""Multi-pattern search over words instead of characters (Wu and Manber, "A fast algorithm for
multi-pattern searching", 1994)."""

import numpy as np
import pyarrow as pa

from polypin.llm.kernels.ragged import (
    lengths_to_bounds,
    find_sequence_indices,
    batch_slices,
    concat_ranges,
    segment_sums,
)
from polypin.llm.kernels.texts import ALPHANUMERIC, Words, combine, mix64

_BLOCK_WORDS = 2
_SLOTS_PER_BLOCK = 16

# The search advances many cursors at once, each scanning a lane of this many words.
_LANE_WORDS = 192
_COMPARE_BATCH_SIZE = 1 << 13
_HIGH_32_MASK = np.uint64(0xFFFFFFFF00000000)


class WindowSearch:
    """Searches texts for the items' ``window``-word n-grams. Shorter items are matched whole."""

    def __init__(self, items: pa.Array, window: int):
        self._items = Words.of(items, ALPHANUMERIC)
        hashes = self._items.hashes()
        counts = self._items.counts
        lengths = np.minimum(counts, window)
        # Shifts are limited by the shortest pattern, so build a separate table for each length.
        self._patterns = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            indices = np.flatnonzero(lengths == length)
            starts = concat_ranges(
                self._items.bounds[indices], counts[indices] - length + 1
            )
            self._patterns.append(_PatternIndex(hashes, starts, length))

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of matched words and the sorted, distinct (text, item) index pairs."""
        word_mask = np.zeros(len(words), bool)
        pairs = [np.empty((0, 2), np.int64)]
        for index in self._patterns:
            for text_pos, item_pos in index.candidates(words):
                rows = find_sequence_indices(words.bounds, text_pos)
                is_match = text_pos + index.length <= words.bounds[rows + 1]
                is_match &= _word_runs_equal(
                    words, text_pos, self._items, item_pos, index.length
                )
                word_mask[text_pos[is_match, None] + np.arange(index.length)] = True
                item_rows = find_sequence_indices(
                    self._items.bounds, item_pos[is_match]
                )
                pairs.append(
                    np.unique(np.column_stack([rows[is_match], item_rows]), axis=0)
                )
        return word_mask, np.unique(np.concatenate(pairs), axis=0)


class _PatternIndex:
    """Shift table and hash buckets for patterns of a single length.

    ``_shifts`` maps a block of words to the minimum distance to the end of a pattern. Patterns are
    bucketed by the hash of their last block and sorted within a bucket by that of their first.
    """

    def __init__(self, hashes: np.ndarray, starts: np.ndarray, length: int):
        self.length = length
        self._block = min(_BLOCK_WORDS, (length + 1) // 2)
        max_shift = length - self._block + 1
        num_blocks = min(len(starts) * max_shift, len(hashes))
        self._slot_bits = (num_blocks * _SLOTS_PER_BLOCK // 2).bit_length()
        self._shifts = np.full(
            1 << self._slot_bits, max_shift, np.min_scalar_type(length)
        )
        for shift in reversed(range(max_shift)):
            ends = starts + length - 1 - shift
            self._shifts[self._slots(self._block_hashes(hashes.take, ends))] = shift
        keys = self._bucket_keys(hashes.take, starts)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._starts = starts[order]

    def candidates(self, words: Words):
        """Yield batches of candidate matches as start positions in the text and in the items."""
        starts = self._possible_ends(words) - self.length + 1
        keys = self._bucket_keys(words.hashes, starts)
        bucket_starts = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, side="right") - bucket_starts
        for batch in batch_slices(lengths_to_bounds(counts), _COMPARE_BATCH_SIZE):
            pattern_starts = self._starts[
                concat_ranges(bucket_starts[batch], counts[batch])
            ]
            yield np.repeat(starts[batch], counts[batch]), pattern_starts

    def _possible_ends(self, words: Words) -> np.ndarray:
        """Return the word positions where the shift is 0. Skipped words are never hashed."""
        cursors = np.arange(self.length - 1, len(words), _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, len(words))
        ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[
                self._slots(self._block_hashes(words.hashes, cursors))
            ]
            ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(ends)

    def _block_hashes(self, get_hashes, ends: np.ndarray) -> np.ndarray:
        hashes = get_hashes(ends)
        for offset in range(1, self._block):
            hashes = combine(hashes, get_hashes(ends - offset))
        return mix64(hashes)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes >> (64 - self._slot_bits)

    def _bucket_keys(self, get_hashes, starts: np.ndarray) -> np.ndarray:
        suffix = self._block_hashes(get_hashes, starts + self.length - 1)
        return (
            suffix & _HIGH_32_MASK
            | self._block_hashes(get_hashes, starts + self._block - 1) >> 32
        )


def _word_runs_equal(
    text: Words, text_pos: np.ndarray, items: Words, item_pos: np.ndarray, length: int
) -> np.ndarray:
    """Check whether the n-grams at ``text_pos[i]`` and ``item_pos[i]`` match byte for byte."""
    text_pos, item_pos = (
        (starts[:, None] + np.arange(length)).ravel() for starts in (text_pos, item_pos)
    )
    sizes = text.stops[text_pos] - text.starts[text_pos]
    is_equal = sizes == items.stops[item_pos] - items.starts[item_pos]
    sizes = sizes * is_equal
    text_idx = concat_ranges(text.starts[text_pos], sizes)
    item_idx = concat_ranges(items.starts[item_pos], sizes)
    is_equal &= (
        segment_sums(
            text.data[text_idx] != items.data[item_idx], lengths_to_bounds(sizes)
        )
        == 0
    )
    return is_equal.reshape(-1, length).all(axis=1)
