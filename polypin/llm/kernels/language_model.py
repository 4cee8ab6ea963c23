"""A small causal self-attention language model, with context windowing, scoring and training."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from polypin.llm.kernels.attention import (
    ATTENTION_BATCH_WINDOWS,
    MAX_LOGIT,
    BufferPool,
    ClassSoftmax,
    Matrices,
    SelfAttention,
)
from polypin.llm.kernels.ragged import concat_ranges

_NO_CLASS = np.uint8(255)

# Ids that occur less than once per this many tokens are too rare to learn an embedding for.
_MAX_INVERSE_FREQUENCY = 2_000_000

# The softmax runs one class at a time, so it needs larger batches than the attention layer.
_SCORING_BATCH_WINDOWS = 2048


@dataclass(frozen=True)
class ModelShape:
    """Model dimensions.

    A window has ``context`` tokens. During scoring, the first ``overlap`` are context only. The
    ``tokens`` most frequent subwords get their own embeddings and form up to ``classes`` classes.
    """

    width: int = 16
    hidden: int = 16
    context: int = 16
    overlap: int = 4
    tokens: int = 16384
    classes: int = 32

    def __post_init__(self):
        if not 0 <= self.overlap < self.context:
            raise ValueError("The overlap must leave something of a window to predict.")
        if self.width % 2 or not 1 <= self.classes <= _NO_CLASS:
            raise ValueError(
                f"The width must be even, and the classes from 1 to {_NO_CLASS}."
            )


@dataclass(frozen=True)
class Windows:
    """Context windows over a flat token array. Each predicts its positions ``skip:stop``."""

    row: np.ndarray
    start: np.ndarray
    skip: np.ndarray
    stop: np.ndarray

    @classmethod
    def over(cls, bounds: np.ndarray, context: int, overlap: int) -> "Windows":
        """Build windows that predict every token exactly once without crossing text boundaries."""
        stride = context - overlap
        counts = np.maximum(-((overlap - np.diff(bounds)) // stride), 1)
        row = np.repeat(np.arange(len(counts)), counts)
        index = concat_ranges(0, counts)
        start = bounds[row] + index * stride
        return cls(
            row,
            start,
            overlap * (index > 0),
            np.minimum(bounds[row + 1] - start, context),
        )

    def batches(self, batch_size: int, order: np.ndarray) -> Iterator["Windows"]:
        """Yield the windows in ``order``, in evenly sized batches of at most ``batch_size``."""
        ordered = self.take(order)
        num_batches = math.ceil(len(order) / batch_size)
        size, remainder = divmod(len(order), num_batches)
        for start, stop in pairwise(
            i * size + min(i, remainder) for i in range(num_batches + 1)
        ):
            yield ordered.take(slice(start, stop))

    def by_skip(self) -> list[tuple[int, "Windows"]]:
        """Group the windows by ``skip`` and return ``(skip, windows)`` pairs."""
        skips = np.bincount(self.skip).nonzero()[0].tolist()
        return [
            (skip, self.take(self.skip == skip) if len(skips) > 1 else self)
            for skip in skips
        ]

    def take(self, index: np.ndarray | slice) -> "Windows":
        """Select windows by index array, boolean mask or slice."""
        return Windows(
            self.row[index], self.start[index], self.skip[index], self.stop[index]
        )


class LanguageModel:
    """Model weights and the mapping from subword ids to tokens.

    Tokens are numbered by descending frequency. All rare and unseen ids map to the last token and
    split its probability by smoothed count, so the probabilities of all ids sum to 1.
    """

    def __init__(self, counts: np.ndarray, shape: ModelShape):
        self.shape = shape
        num_frequent = np.count_nonzero(counts * _MAX_INVERSE_FREQUENCY > counts.sum())
        top_ids = np.argsort(-counts, kind="stable")[: min(num_frequent, shape.tokens)]
        self.token_of = np.full(
            len(counts), len(top_ids), np.min_scalar_type(len(top_ids))
        )
        self.token_of[top_ids] = np.arange(len(top_ids))
        smoothed = counts + len(top_ids) ** 0.5 / len(counts) + 1e-9
        freqs = np.bincount(self.token_of, smoothed)
        self.log_share = np.log(smoothed / freqs[self.token_of])

        # Bin by cumulative square-root frequency so that frequent tokens get small classes.
        sqrt_freqs = np.sqrt(freqs)
        bins = (
            (np.cumsum(sqrt_freqs) - sqrt_freqs) / sqrt_freqs.sum() * shape.classes
        ).astype(int)
        _, starts, class_of = np.unique(bins, return_index=True, return_inverse=True)
        self.class_of = class_of.astype(np.uint8)
        self.class_bounds = [*starts.tolist(), len(freqs)]
        self._shapes = {
            "embedding": (len(freqs), shape.width),
            "position": (shape.context, shape.width),
            "query": (shape.width, shape.width),
            "own": (shape.width, shape.hidden),
            "value": (shape.width, shape.hidden),
            "classes": (len(starts), shape.hidden),
            "members": (len(freqs), shape.hidden),
        }
        self.weights = np.zeros(sum(map(math.prod, self._shapes.values())), np.float32)
        self._initialise(freqs)

    def _initialise(self, token_freqs: np.ndarray) -> None:
        """Initialise the weights so that the model predicts the unigram distribution."""
        params = self.parts(self.weights)
        rng = np.random.default_rng(0)
        stds = dict.fromkeys(("own", "value"), self.shape.width**-0.5)
        for name, std in (
            stds | {"embedding": 0.5, "position": 0.02, "query": 0.02}
        ).items():
            params[name][:] = rng.normal(0, std, params[name].shape)
        class_freqs = np.bincount(self.class_of, token_freqs)
        params["classes"][:, 0] = np.log(class_freqs / token_freqs.sum())
        params["members"][:, 0] = np.log(token_freqs / class_freqs[self.class_of])

    def parts(self, flat: np.ndarray) -> Matrices:
        """Split a flat array of weights or gradients into named matrix views."""
        starts = accumulate(map(math.prod, self._shapes.values()), initial=0)
        return {
            name: flat[start : start + math.prod(shape)].reshape(shape)
            for (name, shape), start in zip(self._shapes.items(), starts)
        }

    def stretches(self, ids: np.ndarray) -> np.ndarray:
        """Return a view of the token window at each position, prefixed with the previous token.

        Each text is preceded by another text's end token, which serves as its start token.
        """
        tokens = np.pad(self.token_of.take(ids), (1, self.shape.context), mode="wrap")
        return sliding_window_view(tokens, self.shape.context + 1)

    def log_probabilities(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each text. All texts must end with the same id."""
        token_windows = self.stretches(ids)
        buffers = BufferPool(self.weights.dtype)
        totals = np.add.reduceat(self.log_share[ids], bounds[:-1])
        windows = Windows.over(bounds, self.shape.context, self.shape.overlap)
        for batch in windows.batches(
            _SCORING_BATCH_WINDOWS, np.arange(len(windows.row))
        ):
            batch_pass = BatchPass(self, token_windows, batch, buffers)
            totals += np.bincount(
                batch_pass.rows(), batch_pass.log_probabilities(), len(totals)
            )
        return totals


class BatchPass:
    """Forward and backward pass over a batch of windows.

    ``places`` holds the predicted positions, sorted by target token class. Skipped positions are
    only attended to, so they have no index and no hidden state.
    """

    def __init__(
        self,
        model: LanguageModel,
        token_windows: np.ndarray,
        windows: Windows,
        buffers: BufferPool | None = None,
    ):
        self._model = model
        self._weights = model.parts(model.weights)
        self._buffers = buffers or BufferPool(model.weights.dtype)
        self._alike, targets, classes, context = [], [], [], model.shape.context
        for skip, group in windows.by_skip():
            tokens = token_windows[group.start]
            self._alike.append(
                (group.row, tokens[:, :-1].astype(np.intp), context - skip)
            )
            targets.append(tokens[:, skip + 1 :].astype(np.intp))
            classes.append(model.class_of.take(targets[-1], mode="clip"))
            # Positions past the end of a text get a sentinel class that sorts last and is dropped.
            short = (group.stop < context).nonzero()[0]
            classes[-1][short] |= (
                np.arange(skip, context) >= group.stop[short, None]
            ) * _NO_CLASS
        classes, targets = (
            np.concatenate(parts, axis=None) for parts in (classes, targets)
        )
        self._size = len(targets)
        self.places = classes.argsort(kind="stable")[
            : (windows.stop - windows.skip).sum()
        ]
        sorted_cols = (
            column.take(self.places, mode="clip") for column in (classes, targets)
        )
        self._output = ClassSoftmax(
            self._weights, model.class_bounds, *sorted_cols, self._buffers
        )

    def rows(self) -> np.ndarray:
        """Return the text index for each position in ``places``."""
        rows = [np.repeat(row, num_queries) for row, _, num_queries in self._alike]
        return np.concatenate(rows).take(self.places, mode="clip")

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log probability of the target token at each position in ``places``."""
        return self._output.log_probabilities(self._hidden(keep=None))

    def gradient(self) -> np.ndarray:
        """Return the gradient of the total negative log-likelihood, laid out like the weights.

        The result is overwritten by the next gradient computed with the same buffer pool.
        """
        flat_grad = self._buffers("gradient", len(self._model.weights))
        layers = []
        flat_grad.fill(0)
        grads = self._model.parts(flat_grad)
        hidden_grad = self._output.backward(self._hidden(keep=layers), grads)
        inverse_order = np.full(self._size, len(self.places))
        inverse_order[self.places] = np.arange(len(self.places))
        for group, layer in layers:
            grad_buffer = self._buffers(
                "slope", group.stop - group.start, hidden_grad.shape[1]
            )
            layer.backward(
                hidden_grad.take(inverse_order[group], 0, grad_buffer, "clip"), grads
            )
        return flat_grad

    def _hidden(self, keep: list[tuple[slice, SelfAttention]] | None) -> np.ndarray:
        """Compute the hidden states at ``places``.

        If ``keep`` is given, append each window group's slice and layer for the backward pass.
        """
        dim, group = self._model.shape.hidden, slice(0)
        states = self._buffers("units", self._size, dim)
        for _, inputs, num_queries in self._alike:
            for start in range(0, len(inputs), ATTENTION_BATCH_WINDOWS):
                tokens = inputs[start : start + ATTENTION_BATCH_WINDOWS]
                group = slice(group.stop, group.stop + len(tokens) * num_queries)
                out = states[group].reshape(len(tokens), num_queries, dim)
                layer = SelfAttention(
                    self._weights, tokens, out, self._buffers, len(keep or ())
                )
                if keep is not None:
                    keep.append((group, layer))
        return states.take(
            self.places, 0, self._buffers("sorted", len(self.places), dim), "clip"
        )


class Trainer:
    """Trains a model in place with Adam.

    Hidden activations lie in [-1, 1], so clipping the output weights prevents softmax overflow.
    """

    def __init__(self, model: LanguageModel, learning_rate: float, batch_size: int):
        self._model = model
        self._rate = learning_rate
        self._batch = batch_size
        self._steps = 0
        self._random = np.random.default_rng(0)
        self._buffers = BufferPool(model.weights.dtype)
        weights, self._mean, self._square = (
            self._buffers(name, len(model.weights))
            for name in ("weights", "mean", "square")
        )
        weights[:], self._mean[:], self._square[:] = model.weights, 0, 0
        model.weights, params = weights, model.parts(weights)
        # The two softmax matrices are at the end of the flat weight array.
        self._output = weights[-params["classes"].size - params["members"].size :]
        self._highest = np.full_like(self._output, MAX_LOGIT / model.shape.hidden)
        self._lowest = np.minimum(self._output, -self._highest)

    def learn(self, ids: np.ndarray, bounds: np.ndarray) -> None:
        """Train for one epoch over the texts, in shuffled mini-batches."""
        token_windows = self._model.stretches(ids)
        windows = Windows.over(bounds, self._model.shape.context, overlap=0)
        for batch in windows.batches(
            self._batch, self._random.permutation(len(windows.row))
        ):
            self._step(
                BatchPass(self._model, token_windows, batch, self._buffers).gradient()
            )

    def _step(self, gradient: np.ndarray) -> None:
        """Apply one Adam update (betas 0.9, 0.99), overwriting ``gradient`` for cache locality."""
        self._steps += 1
        # The epsilon keeps the moments of unused weights from decaying into slow subnormal floats.
        gradient += 1e-12
        self._mean *= 0.9
        self._mean += gradient
        self._square *= 0.99
        self._square += np.square(gradient, out=gradient)
        update = np.sqrt(self._square, out=gradient)
        update += 1e-2
        np.divide(self._mean, update, out=update)
        update *= self._rate * math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        self._model.weights -= update
        output = self._output
        np.maximum(
            np.minimum(output, self._highest, out=output), self._lowest, out=output
        )
