"""Split texts into fragments of consecutive windows that share an anchor.

A window's *anchor* (minimizer) is its k-gram with the minimum hash, taking the leftmost on ties
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003). It depends only on the window's contents, so
identical windows have the same anchor at the same offset.
"""

import numpy as np
import xxhash

from polypin.llm.kernels.ragged import find_sequence_indices
from polypin.llm.kernels.texts import combine, mix64, rolling_reduce

_WINDOW_BATCH_SIZE = 1 << 15
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def split_into_fragments(
    symbols: np.ndarray, bounds: np.ndarray, window: int, anchor_length: int
) -> dict[str, np.ndarray]:
    """Return the spans covered by consecutive windows that share the same anchor occurrence.

    Every window of every text belongs to exactly one fragment. Each fragment has its text's
    ``row``, its ``start`` offset in that text, its ``length``, the ``anchor`` hash, the anchor's
    offset within the fragment (``seed``), and a ``digest`` of all its symbols.
    """
    run_starts, anchor_positions, hashes = _anchor_runs(symbols, window, anchor_length)
    split_points = np.unique(
        np.r_[run_starts, bounds, np.maximum(bounds - window + 1, 0)]
    )
    starts, stops = split_points[:-1], split_points[1:] + window - 1
    rows = find_sequence_indices(bounds, starts)
    in_bounds = stops <= bounds[rows + 1]
    starts, stops, rows = starts[in_bounds], stops[in_bounds], rows[in_bounds]
    run_indices = find_sequence_indices(run_starts, starts)
    view = memoryview(symbols)
    digests = (
        xxhash.xxh3_64_intdigest(view[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    )
    return {
        "row": rows,
        "start": (starts - bounds[rows]).astype(np.int32),
        "length": (stops - starts).astype(np.int32),
        "seed": (anchor_positions[run_indices] - starts).astype(np.int32),
        "anchor": hashes[run_indices].view(np.int64),
        "digest": np.fromiter(digests, np.uint64, len(starts)).view(np.int64),
    }


def _anchor_runs(
    symbols: np.ndarray, window: int, anchor_length: int
) -> list[np.ndarray]:
    """Return the start, anchor position and anchor hash of each window where the anchor changes."""
    runs = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    for start in range(0, len(symbols) - window + 1, _WINDOW_BATCH_SIZE):
        batch = symbols[start : start + _WINDOW_BATCH_SIZE + window].astype(np.uint64)
        hashes = mix64(rolling_reduce(batch, anchor_length, combine))
        keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        min_keys = rolling_reduce(keys, window - anchor_length + 1, np.minimum)
        changes = np.flatnonzero(np.r_[start == 0, min_keys[1:] != min_keys[:-1]])
        positions = (min_keys[changes] & _POSITION_MASK).view(np.int64)
        runs.append((start + changes, start + positions, hashes[positions]))
    return [np.concatenate(column) for column in zip(*runs)]
