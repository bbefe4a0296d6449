"""A small causal self-attention language model in NumPy, with manual backpropagation.

It has one attention head with a learned relative position bias, and one hidden layer. The output over ``radix ** 2``
tokens is factorized into two digits, which takes two small softmaxes instead of one large one.

Text is processed in blocks. Each block's attention window covers that block and the previous one, so windows overlap by
half, every token has at least one block of context, and each token is predicted in exactly one window.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from math import ceil, prod
from types import SimpleNamespace

import numpy as np

_BLOCKS_PER_SLICE = 270


@contextmanager
def _minimal_numpy_buffer() -> Iterator[None]:
    """Temporarily shrink the ufunc buffer, since NumPy copies rows shorter than the buffer before broadcasting."""
    previous_size = np.setbufsize(256)
    try:
        yield
    finally:
        np.setbufsize(previous_size)


@dataclass(frozen=True)
class Architecture:
    """Model dimensions. Weights are stored in one flat float32 array, which is easy to serialize and average."""

    radix: int = 16
    width: int = 8
    hidden: int = 16
    block: int = 8

    @property
    def symbols(self) -> int:
        """The output vocabulary size, which is also the ID of the beginning-of-sequence token."""
        return self.radix**2

    def initial_weights(self, token_counts: np.ndarray, seed: int = 0) -> np.ndarray:
        """Initialize random weights, biased toward the unigram distribution and toward attending to nearby tokens."""
        size = sum(map(prod, self._shapes.values()))
        weights = np.random.default_rng(seed).normal(0, 0.2, size).astype(np.float32)
        w = self._named(weights)
        counts = token_counts.reshape(self.radix, self.radix).T + 1
        w.distance[:] = -np.log1p(np.arange(2 * self.block))
        w.first_bias[:, 0] = np.log(counts.sum(axis=0) / counts.sum())
        w.second_bias[:] = np.log(counts / counts.sum(axis=0))
        return weights

    @_minimal_numpy_buffer()
    def log_probabilities(
        self, weights: np.ndarray, inputs: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each target's natural log probability. ``inputs`` is a context block, then one token per target."""
        w = self._prepared(weights)
        log_probs = np.empty(len(targets), weights.dtype)
        for context, span in self._slices(len(targets)):
            log_probs[span] = sum(
                map(
                    _Softmax.log_share,
                    self._forward(w, inputs[context], targets[span]).choices,
                )
            )
        return log_probs

    @_minimal_numpy_buffer()
    def gradient(
        self,
        weights: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Compute the gradient of the total negative log-likelihood, with targets weighted by ``counts``."""
        flat_grad = np.zeros_like(weights)
        w = self._prepared(weights)
        grads = self._named(flat_grad)
        for context, span in self._slices(len(targets)):
            self._backward(
                w, self._forward(w, inputs[context], targets[span]), counts[span], grads
            )
        return flat_grad

    def _forward(
        self, w: SimpleNamespace, inputs: np.ndarray, targets: np.ndarray
    ) -> SimpleNamespace:
        """Compute all activations, one column per target. A single head needs no separate key or value projection."""
        acts = SimpleNamespace(inputs=inputs.astype(np.intp))
        n_targets = len(targets)
        embeddings = w.embedding.take(acts.inputs, axis=0)
        features = np.empty((2 * self.width, len(embeddings)), embeddings.dtype)
        features[: self.width] = embeddings.T
        acts.keys, acts.values = self._windows(embeddings, 0), self._windows(
            features[: self.width], 1
        )
        acts.features = features[:, self.block :]
        acts.own, acts.attended = (
            acts.features[: self.width],
            acts.features[self.width :],
        )
        acts.queries = w.query @ acts.own
        acts.attention = _Softmax(
            self._per_window(acts.keys, acts.queries), mask=w.mask[:, :n_targets]
        ).shares()
        self._per_window(acts.values, acts.attention, out=acts.attended)

        digit = targets // self.radix
        positions = np.arange(n_targets)
        first_idx = digit * n_targets + positions
        second_idx = (targets - digit * self.radix) * n_targets + positions
        acts.digits = np.zeros((self.radix, n_targets), embeddings.dtype)
        acts.digits.ravel()[first_idx] = 1
        acts.state = w.hidden @ acts.features
        acts.told = _affine(w.digit, acts.digits, acts.state)
        for layer in (acts.state.ravel(), acts.told.ravel()):
            np.maximum(layer, self._zeros[: len(layer)], out=layer)
        acts.choices = (
            _Softmax(_affine(w.first, acts.state, w.first_bias), first_idx),
            _Softmax(
                _affine(w.second, acts.told, w.second_bias @ acts.digits), second_idx
            ),
        )
        return acts

    def _backward(
        self,
        w: SimpleNamespace,
        acts: SimpleNamespace,
        counts: np.ndarray,
        grads: SimpleNamespace,
    ) -> None:
        """Accumulate gradients into ``grads``. The activations in ``acts`` are overwritten for cache locality."""
        d_first, d_second = (softmax.slope(counts) for softmax in acts.choices)
        ones = np.ones(len(counts), d_first.dtype)
        grads.second += d_second @ acts.told.T
        grads.second_bias += d_second @ acts.digits.T
        d_conditioned = _relu_backward(w.second, d_second, acts.told)
        grads.digit += d_conditioned @ acts.digits.T
        grads.first += d_first @ acts.state.T
        grads.first_bias += d_first @ ones[:, None]
        d_state = _relu_backward(w.first, d_first, acts.state)
        d_state += d_conditioned
        grads.hidden += d_state @ acts.features.T

        d_input, d_attended = (w.hidden.T @ d_state).reshape(2, self.width, -1)
        d_scores = self._per_window(acts.keys, d_attended)
        d_scores -= np.einsum("ij,ij->j", d_attended, acts.attended)
        d_scores *= acts.attention
        d_position_bias = ones[: len(acts.keys)] @ self._blocks(d_scores).swapaxes(0, 1)
        grads.distance += np.bincount(
            np.maximum(self._distances, 0).ravel(), d_position_bias.ravel()
        )
        d_queries = self._per_window(acts.values, d_scores, out=acts.attended)
        grads.query += d_queries @ acts.own.T
        d_input += w.query.T @ d_queries

        block_shape = (-1, self.block, self.width)
        d_windows = self._blocks(acts.attention) @ np.ascontiguousarray(
            d_attended.T
        ).reshape(block_shape)
        d_windows += self._blocks(d_scores) @ np.ascontiguousarray(
            acts.queries.T
        ).reshape(block_shape)
        d_embeddings = np.zeros((len(acts.inputs), self.width), d_input.dtype)
        d_embeddings.reshape(block_shape)[1:] = d_windows[:, self.block :]
        d_embeddings.reshape(block_shape)[:-1] += d_windows[:, : self.block]
        d_embeddings_t = np.ascontiguousarray(d_embeddings.T)
        d_embeddings_t[:, self.block :] += d_input
        for totals, values in zip(grads.embedding.T, d_embeddings_t):
            np.add.at(totals, acts.inputs, values)

    def _slices(self, n_targets: int) -> Iterator[tuple[slice, slice]]:
        """Yield evenly sized (input, target) slices that fit in the CPU cache."""
        size = self.block * ceil(
            n_targets / self.block / ceil(n_targets / self.block / _BLOCKS_PER_SLICE)
        )
        for start in range(0, n_targets, size):
            yield slice(start, start + self.block + size), slice(start, start + size)

    def _blocks(self, columns: np.ndarray) -> np.ndarray:
        """Return a view with one matrix per block of columns."""
        return columns.reshape(len(columns), -1, self.block).swapaxes(0, 1)

    def _windows(self, matrix: np.ndarray, axis: int) -> np.ndarray:
        """Return a sliding-window view with one matrix per pair of adjacent blocks along ``axis``."""
        shape = [matrix.shape[axis] // self.block - 1, *matrix.shape]
        shape[axis + 1] = 2 * self.block
        return np.ndarray(
            shape,
            matrix.dtype,
            matrix,
            strides=(self.block * matrix.strides[axis], *matrix.strides),
        )

    def _per_window(
        self, matrices: np.ndarray, columns: np.ndarray, out: np.ndarray | None = None
    ) -> np.ndarray:
        """Multiply each window's matrix by its block of columns in one batched matmul."""
        product = (
            np.empty((matrices.shape[1], columns.shape[1]), columns.dtype)
            if out is None
            else out
        )
        np.matmul(matrices, self._blocks(columns), out=self._blocks(product))
        return product

    def _prepared(self, weights: np.ndarray) -> SimpleNamespace:
        """Return the named weights plus a causal ``mask``: the exponentiated position bias, or 0 for future tokens."""
        w = self._named(weights)
        w.mask = np.tile(
            np.exp(w.distance)[self._distances] * (self._distances >= 0),
            _BLOCKS_PER_SLICE,
        )
        return w

    def _named(self, weights: np.ndarray) -> SimpleNamespace:
        views, offset = {}, 0
        for name, shape in self._shapes.items():
            views[name] = weights[offset : (offset := offset + prod(shape))].reshape(
                shape
            )
        return SimpleNamespace(**views)

    @cached_property
    def _shapes(self) -> dict[str, tuple[int, ...]]:
        return {
            "embedding": (self.symbols + 1, self.width),
            "query": (self.width, self.width),
            "distance": (2 * self.block,),
            "hidden": (self.hidden, 2 * self.width),
            "digit": (self.hidden, self.radix),
            "first": (self.radix, self.hidden),
            "first_bias": (self.radix, 1),
            "second": (self.radix, self.hidden),
            "second_bias": (self.radix, self.radix),
        }

    @cached_property
    def _zeros(self) -> np.ndarray:
        """Zero buffer for ReLU. ``np.maximum`` is several times faster with an array than with a scalar."""
        return np.zeros(self.hidden * self.block * _BLOCKS_PER_SLICE, np.float32)

    @cached_property
    def _distances(self) -> np.ndarray:
        """Distance from each key in a window to each query in its last block. Negative for future positions."""
        return self.block + np.arange(self.block) - np.arange(2 * self.block)[:, None]


def run_adam_steps(
    architecture: Architecture, weights: np.ndarray, batches: Iterable[tuple], lr: float
) -> np.ndarray:
    """Return the weights after one Adam update per (inputs, targets, counts) batch."""
    weights, exp_avg, exp_avg_sq = (
        weights.copy(),
        np.zeros_like(weights),
        np.zeros_like(weights),
    )
    for step, batch in enumerate(batches, 1):
        grad = architecture.gradient(weights, *batch)
        # The small constants keep the moment estimates of unused weights from decaying into slow subnormal floats.
        exp_avg += 0.1 * (grad - exp_avg + 1e-15)
        exp_avg_sq += 0.01 * (grad * grad - exp_avg_sq + 1e-8)
        weights -= (
            lr
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
            * exp_avg
            / np.sqrt(exp_avg_sq)
        )
    return weights


def _affine(weights: np.ndarray, inputs: np.ndarray, bias: np.ndarray) -> np.ndarray:
    output = weights @ inputs
    output += bias
    return output


def _relu_backward(
    weights: np.ndarray, grad_output: np.ndarray, activations: np.ndarray
) -> np.ndarray:
    """Backpropagate through ``weights @ activations`` and the preceding ReLU, overwriting ``activations``."""
    is_active = activations > 0
    np.matmul(weights.T, grad_output, out=activations)
    activations *= is_active.astype(activations.dtype)
    return activations


class _Softmax:
    """Column-wise softmax with an optional multiplicative ``mask``. ``shares`` and ``slope`` modify ``odds`` in place.

    ``target_indices`` holds the flat index of the target class in each column.
    """

    def __init__(
        self,
        logits: np.ndarray,
        target_indices: np.ndarray | None = None,
        mask: np.ndarray | None = None,
    ):
        self.cells = target_indices
        with np.errstate(over="ignore", invalid="ignore"):
            self._exponentiate(logits, mask)
        # Subtracting each column's max logit for numerical stability costs an extra pass and is rarely needed.
        if not 1e-20 < self.totals.min() <= self.totals.max() < 1e20:
            masked_logits = (
                logits if mask is None else np.where(mask > 0, logits, -np.inf)
            )
            self._exponentiate(masked_logits - masked_logits.max(axis=0), mask)

    def shares(self) -> np.ndarray:
        self.odds *= 1 / self.totals
        return self.odds

    def log_share(self) -> np.ndarray:
        return self.answers - np.log(self.totals)

    def slope(self, counts: np.ndarray) -> np.ndarray:
        """Compute the gradient of the ``counts``-weighted cross-entropy loss with respect to the logits."""
        self.odds *= counts / self.totals
        np.subtract.at(self.odds.ravel(), self.cells, counts)
        return self.odds

    def _exponentiate(self, logits: np.ndarray, mask: np.ndarray | None) -> None:
        self.odds = np.exp(logits)
        if mask is not None:
            self.odds *= mask
        if self.cells is not None:
            self.answers = logits.take(self.cells)
        self.totals = np.ones(len(logits), logits.dtype) @ self.odds
