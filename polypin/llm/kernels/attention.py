"""The two layers of a small language model, with hand-written backward passes.

Weights and gradients are dictionaries of matrices. ``backward`` accumulates gradients in place.
"""

import math
from collections.abc import Callable, Hashable, Iterator

import numpy as np

Matrices = dict[str, np.ndarray]

MAX_LOGIT = 72

# Windows per batch, chosen so that the attention computation fits in a core's cache.
ATTENTION_BATCH_WINDOWS = 128

_EPSILON = 1e-37
_POSITION_BATCH_SIZE = 1024
_CACHE_LINE = 64


class Exponential:
    """Computes ``exp(x)`` as ``power(x * factor)``, using the faster exp2 if it is vectorized."""

    def __init__(self):
        targets = (
            np.lib.introspect.opt_func_info("exp2", "float32").get("exp2", {}).values()
        )
        is_vectorized = any(
            not target["current"].startswith("baseline") for target in targets
        )
        self.power, self.factor = (
            (np.exp2, 1 / math.log(2)) if is_vectorized else (np.exp, 1.0)
        )

    def __reduce__(self):
        """Reselect the implementation on the machine that unpickles this object."""
        return type(self), ()


_EXP = Exponential()


class BufferPool:
    """Scratch buffers that are reused across batches so they stay in a core's cache.

    Buffers are cache-line aligned. NumPy does not guarantee this, and an unaligned wide SIMD
    vector spans two cache lines.
    """

    def __init__(self, dtype: np.dtype):
        self._dtype = dtype
        self._memory = {}
        self._constants = {}

    def __call__(self, name: Hashable, *shape: int) -> np.ndarray:
        """Return an uninitialized array, reusing the buffer for ``name`` if it is large enough."""
        size = math.prod(shape)
        buffer = self._memory.get(name)
        if buffer is None or len(buffer) < size:
            raw = np.empty(size * self._dtype.itemsize + _CACHE_LINE, np.uint8)
            offset = -raw.ctypes.data % _CACHE_LINE
            buffer = self._memory[name] = np.ndarray(size, self._dtype, raw, offset)
        return buffer[:size].reshape(shape)

    def constant(
        self, factory: Callable[..., np.ndarray], *args: Hashable
    ) -> np.ndarray:
        """Return the memoized result of ``factory(*args)``."""
        if (factory, args) not in self._constants:
            self._constants[factory, args] = factory(*args)
        return self._constants[factory, args]


def causal_mask(context: int) -> np.ndarray:
    """Build a [key, query] mask that is 0 for future keys and otherwise decays with distance."""
    distance = np.arange(context) - np.arange(context)[:, None]
    return ((distance >= 0) / np.maximum(distance, 1) ** 2).astype(np.float32)


class SelfAttention:
    """Single-head causal attention from up to ``ATTENTION_BATCH_WINDOWS`` windows to hidden units.

    Only the last ``out.shape[1]`` positions of each window are queries. With a single head, the key
    projection is merged into the query projection. Hidden unit 0 is fixed at 1, so its weights in
    the next layer act as biases. ``backward`` is valid until another layer reuses ``slot``.
    """

    def __init__(
        self,
        weights: Matrices,
        tokens: np.ndarray,
        out: np.ndarray,
        buffers: BufferPool,
        slot: int,
    ):
        self._weights = weights
        self._tokens = tokens
        self._hidden = out
        self._buffers = buffers
        (n_windows, n_queries, hidden_dim), (context, embed_dim) = (
            out.shape,
            weights["position"].shape,
        )
        self._states = states = query_states = buffers(
            ("states", slot), n_windows, context, embed_dim
        )
        weights["embedding"].take(tokens, 0, states, "clip")
        states += weights["position"]
        if n_queries < context:
            query_states = buffers("third", n_windows, n_queries, embed_dim)
            query_states[:] = states[:, -n_queries:]

        # Use one row per key position and one column per query so the softmax runs on long rows.
        self._shares = attn = buffers(("shares", slot), context, n_windows * n_queries)
        by_window = _split_by_window(attn, n_windows)
        queries = buffers("first", embed_dim, n_windows * n_queries)
        np.matmul(
            np.multiply(weights["query"], _EXP.factor, order="F"),
            _rows(query_states).T,
            queries,
        )
        np.matmul(states, _split_by_window(queries, n_windows), by_window)
        if attn.max() > MAX_LOGIT * _EXP.factor:
            attn.clip(max=MAX_LOGIT * _EXP.factor, out=attn)
        _EXP.power(attn, attn)
        attn *= buffers.constant(_masks, context, n_queries)[:, : attn.shape[1]]
        totals = _column_sums(attn)
        totals += _EPSILON
        attn /= totals

        self._values = values = buffers(
            ("values", slot), n_windows, context, hidden_dim
        )
        _matmul(states, weights["value"], values)
        preact = np.matmul(by_window.mT, values, buffers("first", *out.shape))
        preact += _matmul(query_states, weights["own"], buffers("second", *out.shape))
        np.tanh(preact, out)
        out[..., 0] = 1

    def backward(self, hidden_grad: np.ndarray, grads: Matrices) -> None:
        """Backpropagate into ``grads``, overwriting ``hidden_grad`` and the hidden activations."""
        weights = self._weights
        states = self._states
        attn = self._shares
        buffers = self._buffers
        n_windows, n_queries, _ = self._hidden.shape
        query_states = states[:, -n_queries:]
        preact_grad = hidden_grad.reshape(self._hidden.shape)
        preact_grad *= np.subtract(
            1, np.square(self._hidden, self._hidden), self._hidden
        )
        preact_grad_t = self._hidden.reshape(preact_grad.mT.shape)
        preact_grad_t[:] = preact_grad.mT
        score_grad = buffers("first", *attn.shape)
        by_window = _split_by_window(score_grad, n_windows)
        np.matmul(self._values, preact_grad_t, by_window)
        value_grad = np.matmul(
            _split_by_window(attn, n_windows), preact_grad, self._values
        )
        score_grad *= attn
        attn *= _column_sums(score_grad)
        score_grad -= attn

        key_grad = np.matmul(by_window, query_states, buffers("second", *states.shape))
        state_grad = _matmul(
            key_grad, weights["query"].T, buffers("third", *states.shape)
        )
        query_grad = np.matmul(
            by_window.mT, states, buffers("second", *query_states.shape)
        )
        grads["query"] += _rows(query_grad).T @ _rows(query_states)
        query_state_grad = state_grad[:, -n_queries:]
        query_state_grad += _matmul(
            query_grad, weights["query"], buffers("first", *query_states.shape)
        )
        for name, inputs, input_grad, output_grad in (
            ("own", query_states, query_state_grad, preact_grad),
            ("value", states, state_grad, value_grad),
        ):
            grads[name] += _rows(inputs).T @ _rows(output_grad)
            input_grad += _matmul(
                output_grad, weights[name].T, buffers("first", *inputs.shape)
            )
        grads["position"] += state_grad.sum(axis=0)
        _scatter_add_rows(
            grads["embedding"], self._tokens.ravel(), _rows(state_grad), buffers
        )


class ClassSoftmax:
    """Class-factored softmax from hidden units to target token probabilities.

    Predicts a class and then a token within it (Goodman, "Classes for fast maximum entropy
    training", 2001), so each token needs only dozens of logits even with a large vocabulary. Class
    c contains the tokens in ``[bounds[c], bounds[c + 1])``. Targets must be sorted by class.
    """

    def __init__(
        self,
        weights: Matrices,
        bounds: list[int],
        classes: np.ndarray,
        targets: np.ndarray,
        buffers: BufferPool,
    ):
        self._weights = weights
        self._bounds = bounds
        self._buffers = buffers
        self._classes, self._targets = classes, targets

    def log_probabilities(self, hidden: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each target."""
        probs = self._buffers("chances", 2, len(hidden))
        for level_probs, name in zip(probs, ("classes", "members")):
            for _, positions, exp_logits, totals, target_idx in self._softmaxes(
                name, hidden
            ):
                np.divide(
                    exp_logits.take(target_idx, mode="clip"),
                    totals,
                    level_probs[positions],
                )
        probs += _EPSILON
        return np.add(*np.log(probs, probs))

    def backward(self, hidden: np.ndarray, grads: Matrices) -> np.ndarray:
        """Return the gradient of the total negative log-likelihood with respect to ``hidden``.

        The result has an extra trailing row of zeros. ``hidden`` is overwritten.
        """
        total_grad = self._buffers("total", len(hidden) + 1, hidden.shape[1])
        one = hidden.dtype.type(1)
        for name, hidden_grad in (("classes", total_grad), ("members", hidden)):
            weights = self._weights[name]
            weight_grad = grads[name]
            for rows, positions, logit_grad, totals, target_idx in self._softmaxes(
                name, hidden
            ):
                logit_grad *= np.reciprocal(totals, totals)
                np.subtract.at(logit_grad.ravel(), target_idx, one)
                block_grad = weight_grad[rows]
                block_grad += logit_grad.dot(hidden[positions])
                np.matmul(logit_grad.T, weights[rows], hidden_grad[positions])
        total_grad[:-1] += hidden
        total_grad[-1] = 0
        return total_grad

    def _softmaxes(self, name: str, hidden: np.ndarray) -> Iterator[tuple]:
        """Yield, per block: the named matrix's row slice, the position slice, the exponentiated
        logits by [row, position], their column sums, and the targets' flat indices into them.
        """
        weights = _scale_logit_weights(self._weights[name])
        ones = np.ones(len(weights), weights.dtype)
        blocks = self._class_blocks() if name == "classes" else self._member_blocks()
        for rows, positions, target_idx in blocks:
            block_weights = weights[rows]
            exp_logits = np.matmul(
                block_weights,
                hidden[positions].T,
                self._buffers("first", len(block_weights), len(target_idx)),
            )
            _EXP.power(exp_logits, exp_logits)
            yield rows, positions, exp_logits, ones[rows].dot(exp_logits), target_idx

    def _class_blocks(self) -> Iterator[tuple[slice, slice, np.ndarray]]:
        columns = np.arange(_POSITION_BATCH_SIZE)
        classes = self._classes.astype(np.intp)
        for start in range(0, len(classes), _POSITION_BATCH_SIZE):
            target_idx = classes[start : start + _POSITION_BATCH_SIZE]
            target_idx *= len(target_idx)
            target_idx += columns[: len(target_idx)]
            yield slice(None), slice(start, start + len(target_idx)), target_idx

    def _member_blocks(self) -> Iterator[tuple[slice, slice, np.ndarray]]:
        bounds = self._bounds
        offsets = np.searchsorted(
            self._classes, np.arange(len(bounds), dtype=self._classes.dtype)
        )
        sizes = np.diff(offsets)
        target_idx = self._targets * np.repeat(sizes, sizes) + np.arange(
            len(self._targets)
        )
        target_idx -= np.repeat(bounds[:-1] * sizes + offsets[:-1], sizes)
        for low, high, start, stop in zip(
            bounds, bounds[1:], offsets.tolist(), offsets[1:].tolist()
        ):
            if start < stop:
                yield slice(low, high), slice(start, stop), target_idx[start:stop]


def _scale_logit_weights(weights: np.ndarray) -> np.ndarray:
    """Scale weights for ``_EXP``, in the fastest memory layout for multiplying by a transpose."""
    # A matrix multiplication scales and reorders them faster than a copy does.
    scaling = np.eye(weights.shape[1], dtype=weights.dtype) * _EXP.factor
    return (scaling.T @ weights.T).T


def _masks(context: int, attending: int) -> np.ndarray:
    """Tile the causal mask for the last ``attending`` query positions across a batch of windows."""
    return np.tile(causal_mask(context)[:, -attending:], ATTENTION_BATCH_WINDOWS)


def _split_by_window(matrix: np.ndarray, n_windows: int) -> np.ndarray:
    return matrix.reshape(len(matrix), n_windows, -1).swapaxes(0, 1)


def _rows(matrices: np.ndarray) -> np.ndarray:
    return matrices.reshape(-1, matrices.shape[-1])


def _matmul(matrices: np.ndarray, weights: np.ndarray, out: np.ndarray) -> np.ndarray:
    np.matmul(_rows(matrices), np.ascontiguousarray(weights), _rows(out))
    return out


def _column_sums(matrix: np.ndarray) -> np.ndarray:
    """Sum each column using a dot product, which is faster than ``sum``."""
    return np.ones(len(matrix), matrix.dtype).dot(matrix)


def _cells(rows: int, columns: int) -> np.ndarray:
    return np.arange(rows * columns).reshape(rows, columns)


def _scatter_add_rows(
    totals: np.ndarray, indices: np.ndarray, rows: np.ndarray, buffers: BufferPool
) -> None:
    """Scatter-add ``rows`` into ``totals`` at ``indices``.

    NumPy's scatter is only fast element by element, so float pairs are packed as complex numbers.
    """
    pairs = totals.view(np.promote_types(totals.dtype, np.complex64))
    flat_indices = buffers.constant(_cells, *pairs.shape).take(indices, 0, mode="clip")
    np.add.at(pairs.ravel(), flat_indices.ravel(), rows.view(pairs.dtype).ravel())
