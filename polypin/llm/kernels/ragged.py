"""Ragged array utilities. Sequence i is the slice ``bounds[i]:bounds[i + 1]`` of a flat array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from polypin.kernels.arrays import nest, unnest

SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"

_COMPARE_BATCH_SIZE = 1 << 14


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_sequence_indices(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that contains each position."""
    return np.searchsorted(bounds, positions, side="right") - 1


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence, or 0 for an empty one."""
    totals = np.zeros(len(bounds) - 1, np.result_type(values, np.int64))
    non_empty = bounds[:-1] < bounds[1:]
    totals[non_empty] = np.add.reduceat(
        values, bounds[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def batch_slices(bounds: np.ndarray, max_items: int) -> Iterator[slice]:
    """Yield slices of sequences totalling at most ``max_items``. Longer sequences get their own."""
    start = 0
    while start < len(bounds) - 1:
        stop = max(
            int(find_sequence_indices(bounds, bounds[start] + max_items)), start + 1
        )
        yield slice(start, stop)
        start = stop


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans in each row. The result is sorted by row and start."""
    if not len(rows):
        return rows, starts, stops
    order = np.lexsort((starts, rows))
    rows, starts = rows[order], starts[order]
    row_offsets = rows * (int(stops.max()) + 1)
    max_stops = np.maximum.accumulate(stops[order] + row_offsets) - row_offsets
    is_new_span = np.r_[True, (rows[1:] != rows[:-1]) | (starts[1:] > max_stops[:-1])]
    return (
        rows[is_new_span],
        starts[is_new_span],
        max_stops[np.r_[is_new_span[1:], True]],
    )


def merge_span_column(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the spans in a ``SPANS_TYPE`` column and return their rows, starts and stops."""
    items, bounds = unnest(spans)
    starts, stops = (field.to_numpy() for field in items.flatten())
    return merge_spans(
        find_sequence_indices(bounds, np.arange(len(items))), starts, stops
    )


def to_list_array(rows: np.ndarray, items: pa.Array, row_count: int) -> pa.Array:
    """Group the items into one list per row. They must already be sorted by ``rows``."""
    return nest(items, np.searchsorted(rows, np.arange(row_count + 1)))


def to_span_array(
    rows: np.ndarray, starts: np.ndarray, stops: np.ndarray, row_count: int
) -> pa.Array:
    """Build a ``SPANS_TYPE`` column from spans sorted by row."""
    fields = [pa.array(offsets, pa.int64()) for offsets in (starts, stops)]
    return to_list_array(
        rows, pa.StructArray.from_arrays(fields, ["start", "stop"]), row_count
    )


def common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray, limit: np.ndarray | int
) -> np.ndarray:
    """Return the common prefix length at offsets ``left[i]`` and ``right[i]``, up to ``limit``."""
    limit = np.broadcast_to(limit, left.shape)
    lengths = np.zeros(len(left), np.int64)
    active, num_compared, width = np.flatnonzero(limit > 0), 0, 1
    while len(active):
        offsets = np.arange(num_compared, num_compared + width)[:, None]
        lhs, rhs = (
            symbols.take(side[active] + offsets, mode="clip") for side in (left, right)
        )
        matches = np.logical_and.accumulate(lhs == rhs) if width > 1 else lhs == rhs
        lengths[active] = num_compared + matches.sum(axis=0)
        num_compared += width
        active = active[matches[-1] & (limit[active] > num_compared)]
        width = max(1, min(4 * width, _COMPARE_BATCH_SIZE // max(len(active), 1)))
    return np.minimum(lengths, np.maximum(limit, 0))
