"""Build suffix and longest common prefix (LCP) arrays by induced sorting in external memory.

This follows Bingmann, Fischer and Osipov, "Inducing suffix and LCP arrays in external memory"
(2013). A suffix is *S-type* if it is smaller than the next one and *L-type* otherwise; an S-type
suffix after an L-type one is *leftmost S-type* (LMS). Given sorted LMS suffixes, an ascending scan
sorts all L-type suffixes, since each is queued when its successor is scanned. A descending scan
does the same for S-type suffixes. The LMS suffixes are sorted by naming (ranking) the LMS
substrings and recursively sorting the suffixes of the reduced text.

To vectorize with numpy, the queue is keyed by symbol ranges (bands) and scanned in batches.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from polypin.llm.kernels.ragged import common_prefix_lengths
from polypin.llm.kernels.spill import ScratchSpace, SpillQueue, Spool

# A queue entry packs a suffix's position (high bits) and its LCP with the previous entry (low bits).
_LCP_BITS = 16
_UNKNOWN_LCP = (1 << _LCP_BITS) - 1
MAX_LCP = _UNKNOWN_LCP - 1

_INDEX_BITS = 26
_BANDS = 48
_MIN_BAND_SIZE = 8192
_SAMPLES_PER_BAND = 32
_NO_TUPLES = np.empty(0, np.int64)


@dataclass(frozen=True)
class Suffixes:
    """A suffix array with LCPs. ``common[i]`` is the LCP of the suffixes at ``i - 1`` and ``i``.

    ``common`` has one more item than ``positions``, and is 0 at both ends.
    """

    positions: np.ndarray
    common: np.ndarray

    def reversed(self) -> "Suffixes":
        """Return the suffixes in reverse order."""
        return Suffixes(self.positions[::-1], self.common[::-1])


def sort_suffixes(
    symbols: np.ndarray, alphabet_size: int, max_lcp: int, scratch: ScratchSpace
) -> Suffixes:
    """Return all suffixes in ascending order, with LCP values capped at ``max_lcp``.

    Symbols must be less than ``alphabet_size``, and must end with a unique 0 sentinel.
    """
    if len(symbols) == 1:
        return Suffixes(np.zeros(1, np.int64), np.zeros(2, np.uint16))
    text = _TypedText(symbols, alphabet_size, scratch)
    lms_positions = text.valleys()
    unsorted_lms = Suffixes(
        lms_positions, scratch.zeros(len(lms_positions) + 1, np.uint16)
    )
    names, name_count = _name_lms_substrings(
        text, lms_positions, _induce(text, unsorted_lms, 0).positions
    )
    if name_count < len(names):
        reduced = sort_suffixes(names, name_count, max_lcp, scratch)
    else:
        reduced = Suffixes(
            scratch.zeros(len(names), text.index_type), unsorted_lms.common
        )
        for block in scratch.blocks(len(names)):
            reduced.positions[names[block]] = np.arange(block.start, block.stop)
    return _induce(
        text, _map_sorted_lms_suffixes(text, lms_positions, reduced, max_lcp), max_lcp
    )


class _TypedText:
    """A text with suffix types: ``coded[i]`` is ``2 * symbols[i]``, plus 1 if suffix i is S-type."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int, scratch: ScratchSpace):
        self.symbols = symbols
        self.alphabet = alphabet_size
        self.scratch = scratch
        self.index_type = np.int32 if len(symbols) < 1 << 30 else np.int64
        self.coded = self._coded()
        self.band_edges = self._band_edges()

    def _coded(self) -> np.ndarray:
        coded = self.scratch.zeros(
            len(self.symbols), np.min_scalar_type(-2 * self.alphabet)
        )
        coded[-1] = 1
        for block in reversed(list(self.scratch.blocks(len(coded) - 1))):
            symbols = self.symbols[block]
            next_symbols = self.symbols[block.start + 1 : block.stop + 1]
            is_s_type = np.r_[symbols < next_symbols, bool(coded[block.stop] & 1)]
            changes = np.where(
                symbols != next_symbols, np.arange(len(symbols)), len(symbols)
            )
            next_change = np.minimum.accumulate(changes[::-1])[::-1]
            coded[block] = 2 * symbols.astype(coded.dtype) + is_s_type[next_change]
        return coded

    def _band_edges(self) -> np.ndarray:
        """Partition the alphabet into bands that each fit in memory or hold a single symbol."""
        band_size = min(
            max(len(self.symbols) // _BANDS, _MIN_BAND_SIZE), self.scratch.block
        )
        sample_size = _SAMPLES_PER_BAND * (len(self.symbols) // band_size)
        sample = np.sort(np.random.default_rng(0).choice(self.symbols, sample_size))
        distinct, counts = np.unique(sample.astype(np.int64), return_counts=True)
        frequent = distinct[counts >= _SAMPLES_PER_BAND // 4]
        edges = [
            [0, self.alphabet],
            sample[::_SAMPLES_PER_BAND],
            frequent,
            frequent + 1,
        ]
        return np.unique(np.concatenate(edges))

    def is_valley(self, positions: np.ndarray) -> np.ndarray:
        """Return whether each position starts an LMS suffix."""
        return self.coded.take(positions) & 1 > self.coded.take(positions - 1) & 1

    def valleys(self) -> np.ndarray:
        """Return the LMS positions in text order."""
        lms_positions = Spool(self.scratch, self.index_type)
        for block in self.scratch.blocks(len(self.coded) - 1):
            is_s_type = self.coded[block.start : block.stop + 1] & 1
            lms_positions.append(
                block.start + 1 + np.flatnonzero(is_s_type[1:] > is_s_type[:-1])
            )
        return lms_positions.finish()


def _name_lms_substrings(
    text: _TypedText, lms_positions: np.ndarray, order: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the dense rank of each LMS substring and the number of distinct ranks.

    ``order`` holds all suffixes, sorted at least by their symbols up to the next LMS position.
    """
    scratch = text.scratch
    # LMS positions are never adjacent, so position // 2 is a unique slot. It holds a length, then a name.
    slots = scratch.zeros(len(text.symbols) // 2 + 1, text.index_type)
    for block in scratch.blocks(len(lms_positions) - 1):
        slots[lms_positions[block] // 2] = (
            np.diff(lms_positions[block.start : block.stop + 1]) + 1
        )
    name_count, last_position, last_length = 0, 0, -1
    for block in scratch.blocks(len(order)):
        positions = order[block][text.is_valley(order[block])].astype(np.int64)
        if len(positions):
            lengths = slots[positions // 2]
            lcp_limits = np.where(
                lengths == np.r_[last_length, lengths[:-1]], lengths, 0
            )
            lcp = common_prefix_lengths(
                text.symbols,
                positions,
                np.r_[last_position, positions[:-1]],
                lcp_limits,
            )
            counts = name_count + np.cumsum(lcp < np.maximum(lengths, 1))
            slots[positions // 2] = counts - 1
            name_count = int(counts[-1])
            last_position = positions[-1]
            last_length = lengths[-1]
    names = scratch.zeros(len(lms_positions), text.index_type)
    for block in scratch.blocks(len(lms_positions)):
        names[block] = slots[lms_positions[block] // 2]
    return names, name_count


def _map_sorted_lms_suffixes(
    text: _TypedText, lms_positions: np.ndarray, reduced: Suffixes, max_lcp: int
) -> Suffixes:
    """Map the reduced text's sorted suffixes and LCP values back to the original text."""
    positions = text.scratch.zeros(len(lms_positions), text.index_type)
    lcp = text.scratch.zeros(len(lms_positions) + 1, np.uint16)
    positions[0] = lms_positions[-1]
    for previous in text.scratch.blocks(len(lms_positions) - 1):
        block = slice(previous.start + 1, previous.stop + 1)
        lms_indices = reduced.positions[block]
        positions[block] = starts = lms_positions.take(lms_indices)
        base_lcp = (
            lms_positions.take(lms_indices + reduced.common[block]).astype(np.int64)
            - starts
        )
        extra_lcp = common_prefix_lengths(
            text.symbols,
            starts + base_lcp,
            positions[previous] + base_lcp,
            max_lcp - base_lcp,
        )
        lcp[block] = np.minimum(base_lcp + extra_lcp, max_lcp)
    return Suffixes(positions, lcp)


def _induce(text: _TypedText, lms_suffixes: Suffixes, max_lcp: int) -> Suffixes:
    """Induce the order of all suffixes from the order of the LMS suffixes."""
    with SpillQueue(text.scratch) as queue:
        l_suffixes = _InductionPass(text, queue, max_lcp, rising=False).run(
            lms_suffixes
        )
    with SpillQueue(text.scratch) as queue:
        return (
            _InductionPass(text, queue, max_lcp, rising=True)
            .run(l_suffixes.reversed())
            .reversed()
        )


class _InductionPass:
    """One pass that induces S-type (if ``rising``) or L-type suffixes from seeds of the other type.

    A suffix's *key* is twice its first symbol, numbered in scan direction, plus 1 if it has the
    seeds' type. A band's induced suffixes have priority ``2 * band``, and its seeds ``2 * band + 1``.
    """

    def __init__(self, text: _TypedText, queue: SpillQueue, max_lcp: int, rising: bool):
        self._text = text
        self._queue = queue
        self._longest = max_lcp
        self._rising = rising
        self._edges = 2 * (
            text.alphabet - text.band_edges[::-1] if rising else text.band_edges
        )
        # Per symbol, the minimum LCP scanned since a suffix starting with it was last queued.
        self._least_since = text.scratch.zeros(text.alphabet, np.uint16)
        self._last_position, self._last_key = 0, -2

    def run(self, seeds: Suffixes) -> Suffixes:
        """Return the suffixes in scan order. The ascending scan excludes its seeds."""
        scratch = self._text.scratch
        for block in scratch.blocks(len(seeds.positions)):
            positions = seeds.positions[block].astype(np.int64)
            keys, order = _stable_sort_with_indices(self._keys(positions))
            self._push(keys, (positions << _LCP_BITS | seeds.common[block])[order])
        position_spool = Spool(scratch, self._text.index_type)
        lcp_spool = Spool(scratch, np.uint16)
        while (priority := self._queue.least()) is not None:
            entries, keys, min_key = self._next_tuples(priority // 2)
            positions = entries >> _LCP_BITS
            lcp = self._common_prefixes(positions, keys, entries.astype(np.uint16))
            self._queue_predecessors(positions, lcp, min_key)
            output_indices = (
                slice(None) if self._rising else np.flatnonzero(keys & 1 == 0)
            )
            position_spool.append(positions[output_indices])
            lcp_spool.append(lcp[output_indices])
        lcp_spool.append([0])
        return Suffixes(position_spool.finish(), lcp_spool.finish())

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        coded = self._text.coded.take(positions)
        return 2 * self._text.alphabet - 1 - coded if self._rising else coded

    def _push(self, keys: np.ndarray, entries: np.ndarray) -> None:
        """Enqueue entries by band. They must have the same suffix type and be sorted by key."""
        type_bit = int(keys[0] & 1) if len(keys) else 0
        for band, (start, stop) in enumerate(
            pairwise(np.searchsorted(keys, self._edges).tolist())
        ):
            if start < stop:
                self._queue.push(2 * band + type_bit, entries[start:stop])

    def _next_tuples(self, band: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the next sorted batch of entries, their keys, and the minimum key still to enqueue."""
        low, high = self._edges[band : band + 2].tolist()
        if high - low == 2:
            key = low + self._queue.least() % 2
            entries = self._queue.pop(self._text.scratch.block)
            return entries, np.full(len(entries), key, self._text.coded.dtype), low
        queued, seeds = (
            self._queue.pop() if self._queue.least() == priority else _NO_TUPLES
            for priority in (2 * band, 2 * band + 1)
        )
        induced = self._induced_within(np.r_[queued, seeds] >> _LCP_BITS, high)
        entries = np.r_[queued, induced << _LCP_BITS | _UNKNOWN_LCP, seeds]
        keys, order = _stable_sort_with_indices(self._keys(entries >> _LCP_BITS))
        return entries[order], keys, high

    def _induced_within(self, positions: np.ndarray, high: int) -> np.ndarray:
        """Return the sorted suffixes that a band's own suffixes induce into the same band."""

        def find_inducing_indices(candidates: np.ndarray) -> np.ndarray:
            keys = self._keys(candidates - 1)
            return np.flatnonzero((keys & 1 == 0) & (keys < high))

        roots = positions[find_inducing_indices(positions)]
        chain = [roots]
        successors = [np.arange(len(roots))]
        offset = 0
        while len(active_indices := find_inducing_indices(chain[-1])):
            successors.append(offset + active_indices)
            offset += len(chain[-1])
            chain.append((chain[-1][active_indices] - 1) % len(self._text.symbols))
        suffixes = np.concatenate(chain)
        successor = np.concatenate(successors)
        # The roots are already ordered. Break ties among the other suffixes by prefix doubling.
        tiebreakers = np.minimum(np.arange(len(suffixes)), len(roots))
        rank = self._keys(suffixes).astype(np.int64) * len(suffixes) + tiebreakers
        while True:
            distinct, rank = np.unique(rank, return_inverse=True)
            if len(distinct) == len(suffixes):
                return suffixes[len(roots) :][np.argsort(rank[len(roots) :])]
            rank = rank * len(suffixes) + rank[successor]
            successor = successor[successor]

    def _common_prefixes(
        self, positions: np.ndarray, keys: np.ndarray, stored_lcp: np.ndarray
    ) -> np.ndarray:
        """Return each suffix's LCP with the previously scanned suffix.

        Entries already store this value, except where seeds follow induced suffixes and where the
        entry bypassed the queue.
        """
        if not self._longest:
            return np.zeros_like(stored_lcp)
        key_diff = keys ^ np.concatenate(
            [[self._last_key], keys[:-1]], dtype=keys.dtype
        )
        lcp = stored_lcp * (key_diff == 0)
        unknown_indices = np.flatnonzero((key_diff == 1) | (lcp == _UNKNOWN_LCP))
        prev_positions = np.where(
            unknown_indices > 0, positions[unknown_indices - 1], self._last_position
        )
        lcp[unknown_indices] = common_prefix_lengths(
            self._text.symbols,
            positions[unknown_indices],
            prev_positions,
            self._longest,
        )
        self._last_position, self._last_key = int(positions[-1]), int(keys[-1])
        return lcp

    def _queue_predecessors(
        self, positions: np.ndarray, lcp: np.ndarray, min_key: int
    ) -> None:
        """Enqueue the suffixes starting one position earlier. Position 0 wraps to the sentinel."""
        keys = self._keys(positions - 1)
        inducing_indices = np.flatnonzero((keys & 1 == 0) & (keys >= min_key))
        keys, order = _stable_sort_with_indices(keys[inducing_indices])
        inducing_indices = inducing_indices[order]
        predecessors = positions[inducing_indices] - 1
        predecessors[predecessors < 0] = len(self._text.symbols) - 1
        induced_lcp = (
            self._induced_prefixes(keys >> 1, inducing_indices, lcp)
            if self._longest
            else 0
        )
        self._push(keys, predecessors << _LCP_BITS | induced_lcp)

    def _induced_prefixes(
        self, symbols: np.ndarray, inducing_indices: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        """Return the LCPs of consecutive suffixes queued for a symbol: 1 plus their successors' LCP."""
        group_starts = np.flatnonzero(np.diff(symbols, prepend=-1))
        group_ends = np.r_[group_starts, len(symbols)][1:] - 1
        range_starts = np.roll(inducing_indices, 1) + 1
        range_starts[group_starts] = 0
        range_min = _SparseTable(np.append(lcp, np.uint16(self._longest)))
        min_lcp = range_min.between(range_starts, inducing_indices)
        min_lcp[group_starts] = np.minimum(
            min_lcp[group_starts], self._least_since[symbols[group_starts]]
        )
        # Only update symbols the scan hasn't finished, since the others are never read again.
        pending_minima = self._least_since[self._last_key >> 1 :]
        np.minimum(pending_minima, lcp.min(), out=pending_minima)
        self._least_since[symbols[group_ends]] = range_min.between(
            inducing_indices[group_ends] + 1, len(lcp)
        )
        return np.minimum(min_lcp + 1, self._longest)


def _stable_sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stably sorted keys and their original indices."""
    packed = keys.astype(np.int64) << _INDEX_BITS | np.arange(len(keys))
    if (keys[1:] < keys[:-1]).any():
        packed.sort()
    return packed >> _INDEX_BITS, packed & (1 << _INDEX_BITS) - 1


class _SparseTable:
    """Answers range minimum queries by covering each range with two power-of-two windows."""

    def __init__(self, values: np.ndarray):
        self._table = np.empty((len(values).bit_length(), len(values)), values.dtype)
        self._table[0] = values
        for level, (prev_row, row) in enumerate(pairwise(self._table)):
            np.minimum(
                prev_row[: -(1 << level)],
                prev_row[1 << level :],
                out=row[: -(1 << level)],
            )

    def between(self, first: np.ndarray, last: np.ndarray | int) -> np.ndarray:
        """Return the minimum of each inclusive range ``[first, last]``."""
        level = np.frexp(last - first + 1)[1].astype(np.int64) - 1
        row_offset = level * self._table.shape[1]
        return np.minimum(
            self._table.take(row_offset + first),
            self._table.take(row_offset + last + 1 - (1 << level)),
        )
