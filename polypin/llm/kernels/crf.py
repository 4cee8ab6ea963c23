"""A linear-chain conditional random field (CRF) that tags each word as inside or outside a span.

The score of a tag sequence is the sum of the feature weights of its in-span words, plus a
transition weight for each adjacent pair of them. With two tags, this is equivalent to a full
transition matrix. Texts are concatenated into one chain with a transition weight of 0 between texts.
"""

import math
from dataclasses import dataclass

import numpy as np

from polypin.llm.kernels.texts import Words

_SLOT_BITS = 20
_PREFIX_BYTES = (4, 5, 6, 8)
_MAX_SCORE = 30.0

_LEARNING_RATE = 1.0
_DAMPING = 1.0
_EPOCHS = 3
_MIN_STEPS = 100

# Each feature type is hashed with its own odd multiplier.
_HASH_MULTIPLIERS = np.random.default_rng(0).integers(
    1 << 64, size=8, dtype=np.uint64
) | np.uint64(1)


def hash_word_forms(words: Words) -> list[np.ndarray]:
    """Return hashes of each whole word and of its prefixes, which inflected forms share."""
    leading_bytes = words.beginnings()
    prefixes = [
        leading_bytes & np.uint64((1 << 8 * size) - 1) for size in _PREFIX_BYTES
    ]
    return [words.hashes(), *prefixes]


def features(words: Words) -> np.ndarray:
    """Return hashed feature indices, with one row per word form and per adjacent word."""
    forms = hash_word_forms(words)
    is_first_word = first_word_mask(words)
    forms += [
        np.roll(forms[0], 1) * ~is_first_word,
        np.roll(forms[0] * ~is_first_word, -1),
    ]
    feature_indices = np.empty((len(forms), len(words)), np.int32)
    for row, form, multiplier in zip(feature_indices, forms, _HASH_MULTIPLIERS):
        row[:] = form * multiplier >> 64 - _SLOT_BITS
    return feature_indices


def first_word_mask(words: Words) -> np.ndarray:
    """Return a boolean mask marking the first word of each text."""
    is_first_word = np.zeros(len(words) + 1, bool)
    is_first_word[words.bounds] = True
    return is_first_word[:-1]


@dataclass(frozen=True)
class TaggedWords:
    """A training batch: the words' ``features``, ``first_word_mask`` and ground-truth tags."""

    slots: np.ndarray
    opens: np.ndarray
    tags: np.ndarray


@dataclass
class LinearChainCRF:
    """A CRF whose ``weights`` are the feature weights, then the bias and the transition weight."""

    weights: np.ndarray

    def marginals(
        self, feature_indices: np.ndarray, is_first_word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's in-span probability, alone and jointly with the previous word."""
        scores = (
            self.weights.take(feature_indices).sum(axis=0, dtype=np.float64)
            + self.weights[-2]
        )
        odds = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
        transitions = np.where(is_first_word, 1.0, math.exp(self.weights[-1]))
        forward = odds * _forward_messages(odds, transitions)
        backward = (
            odds * _forward_messages(odds[::-1], np.roll(transitions, -1)[::-1])[::-1]
        )
        marginal_odds = forward * backward / odds
        prev_forward = np.roll(forward, 1) * ~is_first_word
        joint = prev_forward * backward * transitions
        return marginal_odds / (1 + marginal_odds), joint / (
            1 + prev_forward + backward + joint
        )


def _forward_messages(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Run the forward pass, returning the factor by which earlier words scale each word's odds.

    The chain is split into chunks so the pass can be vectorized across them. The first sweep
    multiplies each chunk's transition matrices to get the exact incoming message for every chunk.
    The second propagates those messages through the chunks.
    """
    chunk_size = math.isqrt(len(odds) // 16) + 1
    padding = np.ones(-len(odds) % chunk_size)
    prev_odds = np.r_[np.roll(odds, 1), padding].reshape(-1, chunk_size).T.copy()
    weighted_odds = prev_odds * np.r_[transitions, padding].reshape(-1, chunk_size).T

    untagged, tagged = np.eye(2)[:, :, None].repeat(prev_odds.shape[1], axis=2)
    for to_untagged, to_tagged in zip(prev_odds, weighted_odds):
        untagged, tagged = (
            untagged + to_untagged * tagged,
            untagged + to_tagged * tagged,
        )
        scale = 1 / untagged[0]
        untagged = untagged * scale
        tagged = tagged * scale
    incoming, message = [], 1.0
    for denom_intercept, denom_slope, numer_intercept, numer_slope in zip(
        *untagged.tolist(), *tagged.tolist()
    ):
        incoming.append(message)
        message = (numer_intercept + numer_slope * message) / (
            denom_intercept + denom_slope * message
        )

    messages = np.empty_like(prev_odds)
    message = np.array(incoming)
    for step, (to_untagged, to_tagged) in enumerate(zip(prev_odds, weighted_odds)):
        messages[step] = message = (1 + to_tagged * message) / (
            1 + to_untagged * message
        )
    return messages.T.ravel()[: len(odds)]


def fit_crf(batches: list[TaggedWords]) -> LinearChainCRF:
    """Fit by maximum likelihood with AdaGrad. With no positive tags, all probabilities are near 0."""
    model = LinearChainCRF(np.zeros((1 << _SLOT_BITS) + 2, np.float32))
    num_tagged, num_words = (
        sum(map(count_fn, (batch.tags for batch in batches)))
        for count_fn in (np.sum, len)
    )
    model.weights[-2] = (
        math.log(num_tagged / (num_words - num_tagged + 1))
        if num_tagged
        else -_MAX_SCORE
    )
    sum_squared_grads = np.full(len(model.weights), _DAMPING)
    for step in range(max(_EPOCHS * len(batches), _MIN_STEPS) if num_tagged else 0):
        indices, gradient = _gradient(model, batches[step % len(batches)])
        sum_squared_grads[indices] += gradient**2
        model.weights[indices] += (
            _LEARNING_RATE * gradient / np.sqrt(sum_squared_grads[indices])
        )
    return model


def _gradient(
    model: LinearChainCRF, batch: TaggedWords
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's sparse gradient (observed minus expected counts) as indices and values."""
    unary, pairwise = model.marginals(batch.slots, batch.opens)
    errors = batch.tags - unary
    feature_errors = np.tile(errors, len(batch.slots))
    gradient = np.bincount(batch.slots.ravel(), feature_errors, len(model.weights))
    gradient[-2] = errors.sum()
    gradient[-1] = (
        batch.tags & np.roll(batch.tags, 1) & ~batch.opens
    ).sum() - pairwise.sum()
    indices = np.flatnonzero(gradient != 0)
    return indices, gradient[indices]
