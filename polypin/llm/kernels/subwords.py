"""Subword tokenization with a ``tokenizers`` vocabulary, cached per distinct word."""

import os
import string
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from polypin.kernels.arrays import nest, unnest
from polypin.llm.kernels.ragged import lengths_to_bounds, segment_sums
from polypin.llm.kernels.texts import (
    as_bytes,
    as_strings,
    from_flat_bytes,
    chunks,
    flat_bytes,
)

DEFAULT_VOCABULARY = "word_bpe_49k.json"

ID_TYPE = np.dtype("<u4")

_REMEMBERED_WORDS = 800_000
_WORDS_PER_CALL = 256
_LETTERS = np.frombuffer(string.ascii_letters.encode(), np.uint8)

# Detects whitespace-sensitive tokenizers, which encode this text differently word by word.
_PROBE_TEXT = " It's  12,5 km, a.b ok.\r\n\tÉté\x0b(x)\x0c- - y \n"


def read_vocabulary(path: str | None) -> str:
    """Read a tokenizer file, defaulting to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return Path(path).read_text(encoding="utf-8")


def rebatch_by_text_bytes(
    batches: Iterator[pa.RecordBatch], block_bytes: int = 32 << 20
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about ``block_bytes`` in the ``text`` column."""
    pending, pending_bytes = [], 0
    for batch in batches:
        for rows in chunks(batch["text"], block_bytes):
            if pending and pending_bytes + batch[rows].nbytes > block_bytes:
                yield _drain_batches(pending)
                pending_bytes = 0
            pending.append(batch[rows])
            pending_bytes += pending[-1].nbytes
    if pending:
        yield _drain_batches(pending)


def _drain_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    combined = pa.concat_batches(batches)
    batches.clear()
    return combined


def _distinct_words(
    texts: pa.Array, punct: bytes, known: pa.Array
) -> tuple[pa.Array, list[tuple[np.ndarray, np.ndarray]]]:
    """Return the distinct words (``known`` first) and each text chunk's word indices and bounds."""
    split = [
        unnest(pc.ascii_split_whitespace(_split_punctuation(texts[rows], punct)))
        for rows in chunks(texts)
    ]
    word_arrays = [known, *(words for words, _ in split)]
    encoded = pa.chunked_array(word_arrays).dictionary_encode()
    indices = np.concatenate([part.indices for part in encoded.chunks])
    _, *parts = np.split(indices, np.cumsum([len(words) for words in word_arrays])[:-1])
    return encoded.chunk(0).dictionary, [
        (part, bounds) for part, (_, bounds) in zip(parts, split)
    ]


def _split_punctuation(texts: pa.Array, punct: bytes) -> pa.Array:
    """Insert a space between a letter and a following ``punct`` byte, for fewer distinct words."""
    data, bounds = flat_bytes(texts)
    is_punct = bytes(byte in punct for byte in range(256))
    stops = np.flatnonzero(np.frombuffer(data.tobytes().translate(is_punct), bool))
    stops = stops[np.isin(data[stops - 1], _LETTERS)]
    spaced = from_flat_bytes(
        np.insert(data, stops, ord(" ")), bounds + np.searchsorted(stops, bounds)
    )
    return spaced.view(pa.string())


class SubwordEncoder:
    """Produces the same ids as tokenizing whole texts without adding special tokens.

    A tokenizer that drops whitespace and splits on punctuation encodes each word independently, so
    it is only called for uncached words. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, vocabulary: str):
        # Each task has a single core, so the library's thread pool only adds overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Disable the tokenizer's own cache: words are deduplicated, so it would never get a hit.
        if hasattr(self._tokenizer.model, "_resize_cache"):
            self._tokenizer.model._resize_cache(0)
        # Cache of words and their ids, packed as bytes. The empty word has no ids.
        self._words = pa.array([""])
        self._spellings = pa.array([b""], pa.large_binary())
        token_ids = self._tokenizer.get_vocab()
        self.size = max(token_ids.values()) + 1
        self._ends_word = np.zeros(self.size, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [i for token, i in token_ids.items() if token.endswith(suffix)]
            ] = True
        # Don't split on apostrophes, which may be part of a word, or on special-token punctuation.
        protected = "'" + "".join(
            map(str, self._tokenizer.get_added_tokens_decoder().values())
        )
        self._marks = "".join(
            char for char in string.punctuation if char not in protected
        )
        probe = pa.array([_PROBE_TEXT + "ab".join(self._marks)])
        self._wordwise = np.array_equal(
            self._by_word(probe, 0)[0], self._by_text(probe, 0)[0]
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat ids, with ``end_id`` appended to each text, and each text's bounds."""
        ids, lengths = (self._by_word if self._wordwise else self._by_text)(
            texts, end_id
        )
        return ids, lengths_to_bounds(lengths)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _by_text(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            np.array([*self._ids([text])[0], end_id], ID_TYPE)
            for text in as_strings(texts)
        ]
        return np.concatenate(encoded), np.array([len(ids) for ids in encoded])

    def _by_word(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self._words) > _REMEMBERED_WORDS:
            self._forget()
        distinct, parts = _distinct_words(texts, self._marks.encode(), self._words)
        self._remember(distinct)
        ids_per_word = np.diff(flat_bytes(self._spellings)[1]) // ID_TYPE.itemsize
        lengths = [
            segment_sums(ids_per_word.take(indices), bounds)
            for indices, bounds in parts
        ]
        offsets = lengths_to_bounds(
            [(text_lengths + 1).sum() for text_lengths in lengths]
        )
        ids = np.empty(offsets[-1], ID_TYPE)
        for (indices, _), text_lengths, (start, stop) in zip(
            parts, lengths, pairwise(offsets)
        ):
            chunk_ids = flat_bytes(self._spellings.take(indices))[0].view(ID_TYPE)
            ids[start:stop] = np.insert(chunk_ids, np.cumsum(text_lengths), end_id)
        return ids, np.concatenate(lengths) + 1

    def _forget(self) -> None:
        """Evict the newest cache entries, since frequent words tend to be seen first."""
        num_retained = _REMEMBERED_WORDS * 3 // 4
        self._words, self._spellings = (
            self._words[:num_retained],
            self._spellings[:num_retained],
        )

    def _remember(self, words: pa.Array) -> None:
        """Encode and cache new words. ``words`` must start with the words already cached."""
        if len(new_words := words[len(self._words) :]):
            self._words = words
            self._spellings = pa.concat_arrays(
                [self._spellings, self._encode_distinct(new_words)]
            )

    def _encode_distinct(self, words: pa.Array) -> pa.Array:
        """Return each word's ids, packed as bytes."""
        is_alpha = pc.match_substring_regex(words, r"^\pL+$").to_numpy(
            zero_copy_only=False
        )
        order = np.argsort(~is_alpha, kind="stable")
        bounds = np.r_[0 : len(words) : _WORDS_PER_CALL, len(words)]
        batches = nest(words.take(order), bounds)
        all_alpha = is_alpha[order[bounds[1:] - 1]]
        encoded = [
            (
                self._encode_joined(text, count)
                if can_join
                else self._encode_apart(text.split(" "))
            )
            for text, count, can_join in zip(
                as_strings(pc.binary_join(batches, " ")), np.diff(bounds), all_alpha
            )
        ]
        ids, counts = map(np.concatenate, zip(*encoded))
        packed_ids = from_flat_bytes(ids, lengths_to_bounds(counts) * ID_TYPE.itemsize)
        return as_bytes(packed_ids.take(np.argsort(order, kind="stable")))

    def _encode_joined(self, text: str, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words as a single text for speed.

        Falls back to per-word encoding if word boundaries can't be recovered from the ids.
        """
        ids = np.array(self._ids([text])[0], ID_TYPE)
        ends = self._ends_word.take(ids).nonzero()[0]
        if len(ends) != words:
            return self._encode_apart(text.split(" "))
        return ids, ends - np.concatenate([[-1], ends[:-1]])

    def _encode_apart(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = self._ids(words)
        return np.fromiter(chain(*encoded), ID_TYPE), np.array(
            [len(ids) for ids in encoded]
        )
