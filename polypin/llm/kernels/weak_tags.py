"""Weak supervision: infer word-level toxicity tags from text-level labels."""

import numpy as np
import pyarrow as pa

from polypin.llm.kernels.crf import hash_word_forms
from polypin.llm.kernels.texts import (
    ALPHANUMERIC,
    Words,
    chunks,
    combine,
    mix64,
    rolling_reduce,
)

# Minimum toxic-to-clean frequency ratio and log-likelihood ratio for a word form to be a cue.
_MIN_RATIO = 12
_MIN_EVIDENCE = 9.0

_SHINGLE_WORDS = 5
_NUM_MINHASHES = 3


class ToxicCues:
    """Words and prefixes that are significantly overrepresented in toxic texts."""

    def __init__(self, texts: pa.Array, is_toxic: np.ndarray):
        forms, labels = [], [is_toxic[:0]]
        for rows in chunks(texts):
            words = Words.of(texts[rows], ALPHANUMERIC)
            hashes = np.stack(hash_word_forms(words))
            # Deduplicate words within each text. A prefix counts once per distinct word with it.
            unique_idx = np.unique(
                combine(hashes[0], mix64(words.rows.view(np.uint64))), return_index=True
            )[1]
            forms.append(hashes[:, unique_idx])
            labels.append(is_toxic[rows][words.rows[unique_idx]])
        word_labels = np.concatenate(labels)
        self._by_form = [
            _select_cues(np.concatenate(parts), word_labels) for parts in zip(*forms)
        ]

    def found_in(self, words: Words) -> np.ndarray:
        """Return a mask of the words that match a cue, either exactly or by prefix."""
        return np.any(
            [np.isin(*pair) for pair in zip(hash_word_forms(words), self._by_form)],
            axis=0,
        )


def _select_cues(forms: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Return the distinct forms that meet the cue thresholds, given each occurrence's label."""
    prior = (is_toxic.sum() + 1) / (len(is_toxic) + 2)
    candidates, n_toxic = np.unique(forms[is_toxic], return_counts=True)
    clean = np.sort(forms[~is_toxic])
    n_clean = np.searchsorted(clean, candidates, side="right") - np.searchsorted(
        clean, candidates
    )
    p_toxic = n_toxic / (n_toxic + n_clean)
    llr = n_toxic * np.log(p_toxic / prior) + n_clean * np.log(
        (1 - p_toxic + 1e-12) / (1 - prior)
    )
    overrepresented = n_toxic * (1 - prior) >= _MIN_RATIO * n_clean * prior
    return candidates[overrepresented & (llr >= _MIN_EVIDENCE)]


def near_dedup_mask(texts: pa.Array, is_toxic: np.ndarray) -> np.ndarray:
    """Return a mask of the texts that share no MinHash with an earlier text of the same label.

    Without deduplication, near-duplicates of one toxic text make all its rare words look like cues.
    """
    minhashes = [np.empty((_NUM_MINHASHES, 0), np.uint64)]
    for rows in chunks(texts):
        words = Words.of(texts[rows], ALPHANUMERIC)
        padded = np.r_[words.hashes(), np.zeros(_SHINGLE_WORDS, np.uint64)]
        shingles = rolling_reduce(padded, _SHINGLE_WORDS, combine)
        hashed = mix64(
            shingles + np.arange(1, _NUM_MINHASHES + 1, dtype=np.uint64)[:, None]
        )
        minhashes.append(np.minimum.reduceat(hashed, words.bounds[:-1], axis=1))
    first_idx = [
        np.unique(band + is_toxic, return_index=True)[1]
        for band in np.hstack(minhashes)
    ]
    return (
        np.bincount(np.concatenate(first_idx), minlength=len(texts)) == _NUM_MINHASHES
    )
