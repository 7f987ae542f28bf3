"""A small causal self-attention network in NumPy, with manual backpropagation.

The network has one attention head with a learned relative position bias, one feed-forward layer,
and a two-level hierarchical softmax: first over groups of symbols, then within the target group
(Goodman, "Classes for fast maximum entropy training", 2001). The number of groups roughly equals
the group size, so the cost per symbol grows with the square root of the vocabulary size.

Texts are concatenated into one stream, which is split into windows with 50% overlap. Only the
second half of each window is scored, in one batched matrix multiplication, so every symbol is
scored once. A causal mask limits attention to the preceding ``CONTEXT_LENGTH`` symbols of the same
text, regardless of window boundaries.

Training amplifies floating-point error: changing the summation order shifts scores by about 1e-3.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import pairwise
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import as_strided

from remitscope.llm.arrays import lengths_to_offsets, concat_ranges

CONTEXT_LENGTH = 16

_START_SYMBOL = -1  # Indexes the last embedding row, after the vocabulary.
_SCORING_BATCH_SIZE = 4096
_UPDATE_CHUNK_SIZE = (
    1 << 15
)  # Number of parameters that stay in the CPU cache for a whole step.
_MAX_LOGIT = 30.0  # Clipping logits is cheaper than subtracting each row's maximum.
# Distance from each query position (second half of a window) back to each key position.
_DISTANCES = (
    CONTEXT_LENGTH + np.arange(CONTEXT_LENGTH)[:, None] - np.arange(2 * CONTEXT_LENGTH)
)
_ATTENTION_MASK = (_DISTANCES >= 0) & (_DISTANCES < CONTEXT_LENGTH)
_ATTENTION_MASK_BY_POSITION = np.float32(
    [_ATTENTION_MASK & (_DISTANCES <= pos) for pos in range(CONTEXT_LENGTH)]
)


class TokenStream(NamedTuple):
    """Target symbols, their preceding input symbols, and their positions in each text (``ages``).

    The first ``CONTEXT_LENGTH`` positions are context only, and the stream length is a multiple of
    ``CONTEXT_LENGTH``.
    """

    targets: np.ndarray
    inputs: np.ndarray
    ages: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray, offsets: np.ndarray) -> TokenStream:
        padding = CONTEXT_LENGTH, -len(symbols) % CONTEXT_LENGTH
        targets = np.pad(symbols, padding)
        positions = np.pad(concat_ranges(0, np.diff(offsets)), padding)
        return cls(
            targets,
            np.where(positions > 0, np.roll(targets, 1), _START_SYMBOL),
            positions,
        )

    def take(self, indices: slice | np.ndarray) -> TokenStream:
        return TokenStream(*[values[indices] for values in self])


class AttentionNetwork:
    """A network whose layers are views of one flat ``parameters`` vector, for model averaging."""

    def __init__(
        self, width: int, n_symbols: int, parameters: np.ndarray | None = None
    ):
        group_size = math.ceil(math.sqrt(n_symbols))
        n_groups = math.ceil(n_symbols / group_size)
        shapes = {
            "embedding": (n_symbols + 1, width),
            "query": (width, width),
            "key": (width, width),
            "value": (width, width),
            "distance_bias": (CONTEXT_LENGTH,),
            "expand": (width, 2 * width),
            "contract": (2 * width, width),
            "group_weights": (width, n_groups),
            "group_bias": (n_groups,),
            "member_weights": (n_groups, width, group_size),
            "member_bias": (n_groups, group_size),
        }
        offsets = lengths_to_offsets(
            np.array([math.prod(shape) for shape in shapes.values()])
        )
        self.width = width
        self.n_symbols = n_symbols
        self.group_size = group_size
        self.parameters = (
            np.zeros(offsets[-1], np.float32) if parameters is None else parameters
        )
        parts = zip(shapes, np.split(self.parameters, offsets[1:-1]))
        self.layers = SimpleNamespace(
            **{name: part.reshape(shapes[name]) for name, part in parts}
        )

    def __reduce__(self):
        return AttentionNetwork, (self.width, self.n_symbols, self.parameters)

    def with_parameters(self, parameters: np.ndarray) -> AttentionNetwork:
        """Return a network with the same architecture and the given parameters."""
        return AttentionNetwork(self.width, self.n_symbols, parameters)

    @classmethod
    def untrained(
        cls, width: int, frequencies: np.ndarray, seed: int = 0
    ) -> AttentionNetwork:
        """Initialise a network that predicts roughly the given frequencies in any context."""
        network = cls(width, len(frequencies))
        rng = np.random.default_rng(seed)
        layers, scale = network.layers, width**-0.5
        init_stds = {
            "embedding": 0.5,
            "expand": scale,
            "group_weights": 0.01,
            "member_weights": 0.01,
        }
        init_stds |= dict.fromkeys(("query", "key", "value", "contract"), scale / 2)
        for name, std in init_stds.items():
            weights = getattr(layers, name)
            weights[:] = rng.normal(0, std, weights.shape)
        padded = np.pad(frequencies, (0, -len(frequencies) % network.group_size))
        priors = padded.reshape(-1, network.group_size) / frequencies.sum() + 1e-9
        layers.group_bias[:] = np.log(priors.sum(axis=1))
        layers.member_bias[:] = np.log(priors / priors.sum(axis=1, keepdims=True))
        layers.distance_bias[:] = -np.abs(np.arange(CONTEXT_LENGTH) - 1) / 4
        return network

    def log_probabilities(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each symbol's natural log probability, given the preceding symbols in its text."""
        stream = TokenStream.of(symbols, offsets)
        batch_scores = [
            self._scores(
                stream.take(slice(start, start + CONTEXT_LENGTH + _SCORING_BATCH_SIZE))
            )
            for start in range(0, len(symbols), _SCORING_BATCH_SIZE)
        ]
        return np.concatenate(batch_scores)[: len(symbols)]

    def train(self, batches: Iterable[TokenStream], rate: float) -> int:
        """Run one Adam step per batch and return the number of symbols trained on."""
        gradient = self.with_parameters(np.zeros_like(self.parameters))
        embedding_opt, shared_opt, weights_opt, bias_opt = map(
            _Adam, self._tables(), gradient._tables()
        )
        n_symbols = 0
        for batch in batches:
            self._sum_gradients(batch, gradient.layers)
            batch_size = len(batch.targets) - CONTEXT_LENGTH
            groups = batch.targets // self.group_size
            embedding_opt.step(batch.inputs, batch_size, rate)
            shared_opt.step(np.arange(1), batch_size, rate)
            weights_opt.step(groups, batch_size, rate)
            bias_opt.step(groups, batch_size, rate)
            n_symbols += batch_size
        return n_symbols

    def gradient(self, stream: TokenStream) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood as a flat vector."""
        result = self.with_parameters(np.zeros_like(self.parameters))
        self._sum_gradients(stream, result.layers)
        return result.parameters / (len(stream.targets) - CONTEXT_LENGTH)

    def _tables(self) -> list[np.ndarray]:
        """Return 2-D parameter views: one row per input, one shared row, and two rows per group."""
        layers = self.layers
        weights = layers.member_weights
        bias = layers.member_bias
        shared = self.parameters[
            None, layers.embedding.size : -weights.size - bias.size
        ]
        return [layers.embedding, shared, weights.reshape(len(weights), -1), bias]

    def _scores(self, stream: TokenStream) -> np.ndarray:
        """Return log probabilities for all but the first ``CONTEXT_LENGTH`` positions."""
        cache = self._forward(stream)
        scores = np.empty(len(cache.order), cache.output.dtype)
        scores[cache.order] = (
            cache.group.log_probabilities() + cache.member.log_probabilities()
        )
        return scores

    def _sum_gradients(self, stream: TokenStream, grad: SimpleNamespace) -> None:
        """Backpropagate the summed negative log-likelihood into ``grad``, which must be zeroed."""
        cache, layers = self._forward(stream), self.layers

        d_group = cache.group.into_errors()
        d_member = cache.member.into_errors()
        grad.group_weights[:] = cache.output.T @ d_group
        np.einsum(
            "ij->j", d_group, out=grad.group_bias
        )  # Faster than ``sum`` for short rows.
        d_sorted = np.empty_like(cache.output)
        weights = layers.member_weights.mT
        for group, rows in cache.group_rows:
            d_logits = d_member[rows]
            np.matmul(cache.output[rows].T, d_logits, out=grad.member_weights[group])
            np.einsum("ij->j", d_logits, out=grad.member_bias[group])
            np.matmul(d_logits, weights[group], out=d_sorted[rows])
        d_sorted += d_group @ layers.group_weights.T
        # Free arrays early so that their memory is reused while still in the CPU cache.
        del d_group, d_member, d_logits, cache.group, cache.member, cache.output
        inverse_order = np.empty_like(cache.order)
        inverse_order[cache.order] = np.arange(len(inverse_order))
        d_output = d_sorted.take(inverse_order, axis=0)

        d_expanded = d_output @ layers.contract.T
        d_expanded *= cache.expanded > 0
        grad.contract[:], grad.expand[:] = (
            cache.expanded.T @ d_output,
            cache.hidden.T @ d_expanded,
        )
        d_hidden = d_expanded @ layers.expand.T
        d_hidden += d_output
        del d_output, d_expanded, cache.expanded, cache.hidden

        d_context = d_hidden.reshape(-1, CONTEXT_LENGTH, self.width)
        d_scores = d_context @ _transposed_windows(cache.values)
        d_scores -= (d_scores * cache.attention).sum(axis=2, keepdims=True)
        d_scores *= cache.attention
        grad.distance_bias[:] = np.bincount(
            _DISTANCES[_ATTENTION_MASK], d_scores.sum(axis=0)[_ATTENTION_MASK]
        )
        d_queries = (d_scores @ _sliding_windows(cache.keys)).reshape(-1, self.width)
        d_keys = _overlap_add(d_scores.mT @ cache.queries)
        d_values = _overlap_add(cache.attention.mT @ d_context)
        grad.query[:] = cache.embedded[CONTEXT_LENGTH:].T @ d_queries
        grad.key[:], grad.value[:] = (
            cache.embedded.T @ d_keys,
            cache.embedded.T @ d_values,
        )
        del d_scores, cache

        d_embedded = d_keys @ layers.key.T
        d_embedded += d_values @ layers.value.T
        d_hidden += d_queries @ layers.query.T
        d_embedded[CONTEXT_LENGTH:] += d_hidden
        _scatter_add(grad.embedding, stream.inputs, d_embedded)

    def _forward(self, stream: TokenStream) -> SimpleNamespace:
        """Return the ``group`` and ``member`` softmax outputs and the intermediate activations."""
        layers, cache = self.layers, SimpleNamespace()
        cache.embedded = layers.embedding.take(stream.inputs, axis=0)
        cache.queries = (cache.embedded[CONTEXT_LENGTH:] @ layers.query).reshape(
            -1, CONTEXT_LENGTH, self.width
        )
        cache.keys = cache.embedded @ layers.key
        cache.values = cache.embedded @ layers.value

        attention = _clipped_exp(cache.queries @ _transposed_windows(cache.keys))
        biases = _ATTENTION_MASK_BY_POSITION * np.exp(layers.distance_bias).take(
            _DISTANCES, mode="clip"
        )
        positions = np.minimum(
            stream.ages[CONTEXT_LENGTH:], CONTEXT_LENGTH - 1
        ).reshape(-1, CONTEXT_LENGTH)
        bias_indices = positions * CONTEXT_LENGTH + np.arange(CONTEXT_LENGTH)
        attention *= biases.reshape(-1, 2 * CONTEXT_LENGTH).take(bias_indices, axis=0)
        attention *= 1 / _row_sums(attention)[..., None]
        cache.attention = attention

        cache.hidden = (attention @ _sliding_windows(cache.values)).reshape(
            -1, self.width
        )
        cache.hidden += cache.embedded[CONTEXT_LENGTH:]
        cache.expanded = cache.hidden @ layers.expand
        cache.expanded.clip(0, np.inf, out=cache.expanded)
        output = cache.expanded @ layers.contract
        output += cache.hidden

        groups, members = np.divmod(stream.targets[CONTEXT_LENGTH:], self.group_size)
        cache.order = np.argsort(
            groups.astype(np.min_scalar_type(self.group_size)), kind="stable"
        )
        cache.output, groups = output.take(cache.order, axis=0), groups[cache.order]
        group_ranges = enumerate(
            pairwise(lengths_to_offsets(np.bincount(groups)).tolist())
        )
        cache.group_rows = [
            (group, slice(i, j)) for group, (i, j) in group_ranges if i < j
        ]
        member_logits = np.empty((len(groups), self.group_size), output.dtype)
        for group, rows in cache.group_rows:
            np.matmul(
                cache.output[rows],
                layers.member_weights[group],
                out=member_logits[rows],
            )
        member_logits += layers.member_bias.take(groups, axis=0)
        last_group, n_members = divmod(self.n_symbols, self.group_size)
        member_logits[np.searchsorted(groups, last_group) :, n_members:] = (
            -np.inf
        )  # Mask padding.
        cache.member = _SoftmaxOutput(member_logits, members[cache.order])
        group_logits = cache.output @ layers.group_weights
        window_logits = group_logits.reshape(
            -1, CONTEXT_LENGTH * len(layers.group_bias)
        )
        window_logits += np.tile(layers.group_bias, CONTEXT_LENGTH)
        cache.group = _SoftmaxOutput(group_logits, groups)
        return cache


class _SoftmaxOutput:
    """A row-wise softmax over ``logits``, where ``targets`` holds each row's true class index."""

    def __init__(self, logits: np.ndarray, targets: np.ndarray):
        self._odds = _clipped_exp(logits)
        self._totals = _row_sums(self._odds)
        self._right = np.arange(0, logits.size, logits.shape[1]) + targets

    def log_probabilities(self) -> np.ndarray:
        return np.log(self._odds.take(self._right) / self._totals)

    def into_errors(self) -> np.ndarray:
        """Return the probabilities minus the one-hot targets, overwriting ``_odds`` in place."""
        errors = np.divide(self._odds, self._totals[:, None], out=self._odds)
        errors.reshape(-1)[self._right] -= 1
        return errors


class _Adam:
    """Adam optimiser for a parameter table. Skips rows not yet used, as their update is zero."""

    def __init__(self, table: np.ndarray, gradient_sums: np.ndarray):
        self._table = table
        self._gradient_sums = gradient_sums
        self._steps = 0
        self._unused = np.ones(len(table), bool)
        # Row indices and their moment estimates are stored in order of first use.
        self._rows = np.arange(0)
        self._mean, self._square = np.zeros((2, *table.shape), table.dtype)

    def step(self, active_rows: np.ndarray, batch_size: int, rate: float) -> None:
        """Apply and reset the batch gradient, which must be zero outside ``active_rows``."""
        is_active = np.zeros(len(self._table), bool)
        is_active[active_rows] = True
        (active_rows,) = is_active.nonzero()
        new_rows = active_rows[self._unused.take(active_rows)]
        if len(new_rows):
            self._unused[new_rows], self._rows = False, np.append(self._rows, new_rows)
        self._steps += 1
        rows_per_chunk = math.ceil(_UPDATE_CHUNK_SIZE / self._table.shape[1])
        for start in range(0, len(self._rows), rows_per_chunk):
            chunk = slice(start, min(start + rows_per_chunk, len(self._rows)))
            rows = self._rows[chunk]
            first_moment = self._mean[chunk]
            second_moment = self._square[chunk]
            gradient = self._gradient_sums.take(rows, axis=0)
            gradient /= batch_size
            _update_moving_average(second_moment, gradient * gradient, 0.02)
            _update_moving_average(first_moment, gradient, 0.1)
            denom = np.sqrt(
                np.divide(second_moment, 1 - 0.98**self._steps, out=gradient),
                out=gradient,
            )
            denom += 1e-6
            update = np.divide(rate * first_moment, denom, out=denom)
            self._table[rows] = np.subtract(
                self._table.take(rows, axis=0), update, out=update
            )
        self._gradient_sums[active_rows] = 0


def _update_moving_average(mean: np.ndarray, values: np.ndarray, alpha: float) -> None:
    """Update the exponential moving average ``mean`` in place. Overwrites ``values``."""
    values -= mean
    values *= alpha
    mean += values


def _clipped_exp(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)


def _scatter_add(table: np.ndarray, indices: np.ndarray, updates: np.ndarray) -> None:
    """Compute ``table[indices] += updates``, accumulating over duplicate indices."""
    if (
        table.shape[1] % 2 == 0
    ):  # ``add.at`` works per element; a complex view adds two at once.
        complex_dtype = np.result_type(table, np.complex64)
        table = table.view(complex_dtype)
        updates = updates.view(complex_dtype)
    flat_indices = (
        indices.astype(np.intp) * table.shape[1] + np.arange(table.shape[1])[:, None]
    )
    np.add.at(table.reshape(-1), flat_indices.T.ravel(), updates.ravel())


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum along the last axis. For short rows, a matrix product is much faster than ``sum``."""
    ones = np.ones(values.shape[-1], values.dtype)
    return (values.reshape(-1, len(ones)) @ ones).reshape(values.shape[:-1])


def _sliding_windows(rows: np.ndarray) -> np.ndarray:
    """Return a view of ``rows`` as windows of length ``2 * CONTEXT_LENGTH`` with 50% overlap."""
    shape = len(rows) // CONTEXT_LENGTH - 1, 2 * CONTEXT_LENGTH, rows.shape[1]
    return as_strided(
        rows, shape, (CONTEXT_LENGTH * rows.strides[0], *rows.strides), writeable=False
    )


def _transposed_windows(rows: np.ndarray) -> np.ndarray:
    """Return transposed :func:`_sliding_windows`. Copying once avoids a BLAS copy per window."""
    return _sliding_windows(np.asfortranarray(rows)).mT


def _overlap_add(windows: np.ndarray) -> np.ndarray:
    """Sum each row's contributions from the :func:`_sliding_windows` that contain it."""
    rows = np.zeros((len(windows) + 1, CONTEXT_LENGTH, windows.shape[2]), windows.dtype)
    rows[:-1] = windows[:, :CONTEXT_LENGTH]
    rows[1:] += windows[:, CONTEXT_LENGTH:]
    return rows.reshape(-1, windows.shape[2])
