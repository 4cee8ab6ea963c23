"""Text column utilities: flat byte buffers, word splitting by byte range, and hashing."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from polypin.llm.kernels.ragged import lengths_to_bounds, batch_slices, concat_ranges

# Sized so that a chunk of text and its derived arrays roughly fit in one core's cache.
CHUNK_BYTES = 1 << 19

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def _build_translation_table(
    is_word_byte: Callable[[bytes], bool], lower: bool
) -> bytes:
    """Build a translation table that maps every non-word byte to a space."""
    table = bytes(
        byte if is_word_byte(bytes([byte])) else _SPACE for byte in range(256)
    )
    return table.lower() if lower else table


# Translation tables for word splitting. The first two split on ASCII whitespace, and the last on
# any non-alphanumeric ASCII character. Lowercasing only affects A-Z.
CASE_SENSITIVE = _build_translation_table(lambda byte: not byte.isspace(), lower=False)
LOWER_CASED = _build_translation_table(lambda byte: not byte.isspace(), lower=True)
ALPHANUMERIC = _build_translation_table(
    lambda byte: byte.isalnum() or not byte.isascii(), lower=True
)


def as_bytes(texts: pa.Array) -> pa.LargeBinaryArray:
    """Cast texts to UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def as_strings(texts: pa.Array) -> list[str]:
    """Convert texts to Python strings, treating nulls as empty and replacing invalid UTF-8."""
    encoded = as_bytes(texts).to_numpy(zero_copy_only=False)
    return [text.decode(errors="replace") for text in encoded]


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the bounds of each text."""
    texts = as_bytes(texts)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_flat_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array from flat bytes and bounds. Inverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def remove_spans(
    texts: pa.Array, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Remove the given byte spans from each text. Spans must be sorted and non-overlapping."""
    data, bounds = flat_bytes(texts)
    edges = np.r_[
        0, (np.column_stack([starts, stops]) + bounds[rows, None]).ravel(), len(data)
    ]
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    removed_lengths = np.bincount(rows, stops - starts, len(texts)).astype(np.int64)
    return from_flat_bytes(data[keep_mask], bounds - lengths_to_bounds(removed_lengths))


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split the column into row slices of about ``size`` bytes each."""
    return batch_slices(
        lengths_to_bounds(pc.binary_length(texts).fill_null(0).to_numpy()), size
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return (first ^ (first >> 29)) * _GOLDEN + second


def rolling_reduce(
    values: np.ndarray, width: int, op: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``op``.

    Works by merging progressively longer subwindows, which may overlap.
    """
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = op(values[:-step], values[step:])
        current_width = current_width + step
    return values


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte ranges.

    Word i is ``data[starts[i]:stops[i]]``. Text t contains the words ``bounds[t]:bounds[t + 1]``
    and starts at ``origins[t]`` in ``data``. Byte offsets within each text are preserved.
    """

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Split texts into words using one of this module's translation tables."""
        encoded = as_bytes(texts)
        # Pad with trailing spaces so that an 8-byte read from any word stays in bounds.
        joined = b" ".join([b"", *encoded.to_pylist(), b" " * 8])
        data = np.frombuffer(joined.translate(translation_table), np.uint8)
        in_word = data != _SPACE
        starts, stops = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        origins = lengths_to_bounds(pc.binary_length(encoded).to_numpy() + 1) + 1
        return cls(data, starts, stops, np.searchsorted(starts, origins), origins)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return a 64-bit hash of each selected word."""
        starts = self.starts[indices]
        lengths = self.stops[indices] - starts
        hashes = (
            mix64(self._octets(starts, lengths)) + lengths.view(np.uint64) * _GOLDEN
        )
        long_words = np.flatnonzero(lengths > 8)
        block_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, block_counts)
        offsets = 8 * concat_ranges(1, block_counts)
        blocks = self._octets(
            starts[word_indices] + offsets, lengths[word_indices] - offsets
        )
        tail_hashes = mix64(blocks + offsets.view(np.uint64) * _GOLDEN)
        hashes[long_words] += np.add.reduceat(
            tail_hashes, lengths_to_bounds(block_counts)[:-1]
        )
        return hashes

    def beginnings(self) -> np.ndarray:
        """Return the 8-byte prefix of each word as a little-endian integer."""
        return self._octets(self.starts, self.stops - self.starts)

    def _octets(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        unaligned_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return unaligned_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
