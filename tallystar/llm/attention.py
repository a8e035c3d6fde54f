"""A single-head, single-layer causal self-attention network in numpy, with a softmax over next-token classes."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

# Attention scores are capped, and the hidden state is bounded, so no softmax needs to subtract its maximum.
_SCORE_CAP = 30
_EPSILON = 1e-30


class ModelShape(NamedTuple):
    """The number of input ``embeddings`` and output ``classes``, the hidden ``width``, and the ``context`` length."""

    embeddings: int = 1024
    classes: int = 32
    width: int = 16
    context: int = 16

    def layout(self) -> list[tuple[int, ...]]:
        """Return the shape of each ``Weights`` field, in order."""
        projection_shape = (self.width, self.width)
        embedding_shapes = [(self.embeddings, self.width), (self.context, self.width)]
        return [
            *embedding_shapes,
            projection_shape,
            projection_shape,
            (self.width, self.classes),
            (self.classes,),
        ]

    @property
    def size(self) -> int:
        return sum(map(math.prod, self.layout()))


class Weights(NamedTuple):
    """Views into a flat parameter vector. With a single head, ``query_key`` fuses the query and key projections."""

    tokens: np.ndarray
    positions: np.ndarray
    query_key: np.ndarray
    value: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def unflatten(parameters: np.ndarray, shape: ModelShape) -> Weights:
    ends = np.cumsum([math.prod(dimensions) for dimensions in shape.layout()])
    return Weights(*map(np.reshape, np.split(parameters, ends[:-1]), shape.layout()))


def initial_parameters(
    shape: ModelShape, class_priors: np.ndarray, seed: int
) -> np.ndarray:
    """Return small random weights. Output weights are zero, so the untrained network predicts the class priors."""
    parameters = (
        np.random.default_rng(seed).normal(0, 0.2, shape.size).astype(np.float32)
    )
    weights = unflatten(parameters, shape)
    weights.output[:], weights.bias[:] = 0, np.log(class_priors)
    return parameters


class Attention:
    """A self-attention network backed by a flat parameter vector. ``windows`` has shape ``(batch, context)``.

    Sums along a short last axis are written as matrix products with ones, and classes are on the first axis,
    because numpy is fast only along a long, contiguous axis.
    """

    def __init__(self, parameters: np.ndarray, shape: ModelShape):
        self._weights = unflatten(parameters, shape)
        self._shape = shape
        self._ones = np.ones((shape.context, shape.context), parameters.dtype)
        # Causal mask: scores for future positions are capped at negative infinity.
        self._caps = np.where(np.tri(shape.context), _SCORE_CAP, -np.inf).astype(
            parameters.dtype
        )

    def log_probabilities(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each target class. Targets align with the end of each window."""
        state = self._forward(windows, self._shape.context - targets.shape[1])
        odds = state.odds.take(_flat_target_indices(targets)) * state.priors.take(
            targets.ravel()
        )
        return np.log(odds / state.totals + _EPSILON).reshape(targets.shape)

    def gradient(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the cross-entropy loss, summed over all positions, as a flat vector."""
        weights, width = self._weights, self._shape.width
        inputs, inputs_t, queries, attention, attended, hidden, priors, odds, totals = (
            self._forward(windows, 0)
        )
        # The logit gradients are these values times the priors, which are applied to smaller arrays instead.
        odds *= 1 / totals
        odds.ravel()[_flat_target_indices(targets)] -= (1 / priors).take(
            targets.ravel()
        )
        d_hidden = odds.T @ np.ascontiguousarray((weights.output * priors).T)
        d_output = (odds @ hidden).T * priors
        d_hidden *= np.subtract(1, np.square(hidden, out=hidden), out=hidden)
        d_attended = (d_hidden @ weights.value.T.copy()).reshape(inputs.shape)
        d_scores = d_attended @ inputs_t
        d_scores -= self._row_totals(d_scores * attention)
        d_scores *= attention
        d_queries = (d_scores @ inputs).reshape(-1, width)
        d_inputs = (
            d_queries @ (weights.query_key.T.copy() / math.sqrt(width))
        ).reshape(inputs.shape)
        d_inputs += d_hidden.reshape(inputs.shape)
        d_inputs += attention.transpose(0, 2, 1) @ d_attended
        d_inputs += d_scores.transpose(0, 2, 1) @ queries
        gradient = Weights(
            tokens=_scatter_add_rows(
                np.zeros_like(weights.tokens),
                windows.ravel(),
                d_inputs.reshape(-1, width),
            ),
            positions=d_inputs.sum(axis=0),
            query_key=inputs.reshape(-1, width).T @ d_queries / math.sqrt(width),
            value=attended.T @ d_hidden,
            output=d_output,
            bias=odds @ np.ones_like(totals) * priors,
        )
        return np.concatenate(gradient, axis=None)

    def _forward(self, windows: np.ndarray, query_start: int) -> _ForwardState:
        """Run the forward pass for positions from ``query_start`` onward. Earlier positions are only attended to."""
        weights, width = self._weights, self._shape.width
        inputs = weights.tokens.take(windows, axis=0)
        inputs += weights.positions
        inputs_t = np.ascontiguousarray(inputs.transpose(0, 2, 1))
        query_inputs = inputs[:, query_start:].reshape(-1, width)
        queries = (query_inputs @ (weights.query_key / math.sqrt(width))).reshape(
            len(windows), -1, width
        )
        attention = queries @ inputs_t
        np.exp(
            np.minimum(attention, self._caps[query_start:], out=attention),
            out=attention,
        )
        attention /= self._row_totals(attention) + _EPSILON
        attended = (attention @ inputs).reshape(-1, width)
        hidden = attended @ weights.value
        hidden += query_inputs
        odds = weights.output.T @ np.tanh(hidden, out=hidden).T
        priors = np.exp(weights.bias)
        totals = priors @ np.exp(odds, out=odds)
        return _ForwardState(
            inputs, inputs_t, queries, attention, attended, hidden, priors, odds, totals
        )

    def _row_totals(self, rows: np.ndarray) -> np.ndarray:
        """Return the row sums, broadcast to the shape of ``rows``."""
        return (rows.reshape(-1, len(self._ones)) @ self._ones).reshape(rows.shape)


class _ForwardState(NamedTuple):
    """Intermediate results of a forward pass. The class probabilities are ``priors * odds / totals``."""

    inputs: np.ndarray
    across: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    gathered: np.ndarray
    hidden: np.ndarray
    priors: np.ndarray
    odds: np.ndarray
    totals: np.ndarray


def _flat_target_indices(targets: np.ndarray) -> np.ndarray:
    return targets.ravel() * targets.size + np.arange(targets.size)


def _scatter_add_rows(
    table: np.ndarray, indices: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Add ``rows`` to ``table`` in place at ``indices``, which may repeat. A complex view adds two columns at once."""
    complex_dtype = np.result_type(table.dtype, np.complex64)
    for column, values in zip(table.view(complex_dtype).T, rows.view(complex_dtype).T):
        np.add.at(column, indices, values)
    return table


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates a flat parameter vector in place."""

    MEAN_DECAY = 0.9
    SQUARE_DECAY = 0.99
    # Keeps the moment estimates of unused weights from decaying into subnormal floats, which are slow on CPUs.
    FLOOR = 1e-12

    def __init__(self, parameters: np.ndarray, learning_rate: float):
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        gradient = gradient + self.FLOOR
        self._mean += (1 - self.MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - self.SQUARE_DECAY) * (gradient * gradient - self._square)
        step_size = (
            self._rate
            * math.sqrt(1 - self.SQUARE_DECAY**self._steps)
            / (1 - self.MEAN_DECAY**self._steps)
        )
        self._parameters -= step_size * self._mean / (np.sqrt(self._square) + 1e-3)
