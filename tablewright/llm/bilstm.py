"""A NumPy implementation of a bidirectional LSTM for binary sequence labelling.

Sequences are passed as one matrix of concatenated rows plus their lengths. Time step ``t`` processes only the sequences
longer than ``t``, so no padding is needed and one very long sequence does not slow the others down.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from tablewright.llm.batches import lengths_to_offsets

UNLABELLED = -1
_DIRECTIONS = ("forward", "backward")

Weights = dict[str, np.ndarray]
# Concatenated feature rows, sequence lengths, and one label per row.
Batch = tuple[np.ndarray, np.ndarray, np.ndarray]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _steps(lengths: np.ndarray, direction: str) -> list[np.ndarray]:
    """Return the row indices for each time step, longest sequence first so that active sequences form a prefix."""
    order = np.argsort(-lengths, kind="stable")
    offsets = lengths_to_offsets(lengths)
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    start_rows, sign = (
        (offsets[:-1][order], 1)
        if direction == "forward"
        else (offsets[1:][order] - 1, -1)
    )
    return [
        start_rows[:count] + sign * step for step, count in enumerate(active_counts)
    ]


def _lstm_forward(
    gate_inputs: np.ndarray,
    recurrent: np.ndarray,
    steps: list[np.ndarray],
    cache: list | None,
) -> np.ndarray:
    """Compute each row's hidden state. If ``cache`` is given, append the activations that ``_lstm_backward`` needs."""
    size = len(recurrent)
    states = np.empty((len(gate_inputs), size), gate_inputs.dtype)
    state = cell = np.zeros((len(steps[0]) if steps else 0, size), gate_inputs.dtype)
    for rows in steps:
        prev_state = state[: len(rows)]
        prev_cell = cell[: len(rows)]
        preactivation = gate_inputs[rows] + prev_state @ recurrent
        gates = _sigmoid(preactivation[:, size:])
        candidate = np.tanh(preactivation[:, :size])
        cell = gates[:, :size] * prev_cell + gates[:, size:-size] * candidate
        cell_tanh = np.tanh(cell)
        states[rows] = state = gates[:, -size:] * cell_tanh
        if cache is not None:
            cache.append((rows, prev_state, prev_cell, gates, candidate, cell_tanh))
    return states


def _lstm_backward(
    d_states: np.ndarray, recurrent: np.ndarray, cache: list
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate hidden state gradients through time to get the gradients of ``gate_inputs`` and ``recurrent``."""
    size = len(recurrent)
    d_gate_inputs = np.empty((len(d_states), 4 * size), d_states.dtype)
    d_recurrent = np.zeros_like(recurrent)
    d_state_next, d_cell_next = np.zeros((2, len(cache[0][0]), size), d_states.dtype)
    for rows, prev_state, prev_cell, gates, candidate, cell_tanh in reversed(cache):
        count = len(rows)
        d_state = d_states[rows] + d_state_next[:count]
        d_cell = d_state * gates[:, -size:] * (1 - cell_tanh**2) + d_cell_next[:count]
        d_gates = (
            np.hstack([d_cell * prev_cell, d_cell * candidate, d_state * cell_tanh])
            * gates
            * (1 - gates)
        )
        d_gate_inputs[rows] = d_preactivation = np.hstack(
            [d_cell * gates[:, size:-size] * (1 - candidate**2), d_gates]
        )
        d_recurrent += prev_state.T @ d_preactivation
        d_state_next[:count], d_cell_next[:count] = (
            d_preactivation @ recurrent.T,
            d_cell * gates[:, :size],
        )
    return d_gate_inputs, d_recurrent


@dataclass(frozen=True)
class BiLstm:
    """A dense embedding layer, one LSTM per direction, and a logistic output layer over their concatenated outputs."""

    weights: Weights

    @classmethod
    def untrained(
        cls,
        input_dim: int,
        embedding_dim: int,
        hidden_dim: int,
        rng: np.random.Generator,
    ) -> BiLstm:
        shapes = {
            "embedding": (input_dim, embedding_dim),
            "output": (embedding_dim + 2 * hidden_dim, 1),
        }
        shapes |= dict.fromkeys(_DIRECTIONS, (embedding_dim, 4 * hidden_dim))
        biases = {f"{name}_bias": np.zeros(shape[1]) for name, shape in shapes.items()}
        for direction in _DIRECTIONS:
            shapes[f"{direction}_recurrent"] = (hidden_dim, 4 * hidden_dim)
            # Initialise the forget gate bias to 1 so that context is retained from the first update.
            biases[f"{direction}_bias"][hidden_dim : 2 * hidden_dim] = 1
        weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        return cls(
            {
                name: values.astype(np.float32)
                for name, values in (weights | biases).items()
            }
        )

    def probabilities(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return _sigmoid(
            self._layer("output", np.hstack(self._encode(features, lengths, {})))
        )[:, 0]

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute the gradients of the mean cross-entropy loss, ignoring ``UNLABELLED`` rows."""
        caches = {direction: [] for direction in _DIRECTIONS}
        embedded, *states = self._encode(features, lengths, caches)
        encoded = np.hstack([embedded, *states])
        label_mask = labels != UNLABELLED
        d_logits = (
            (_sigmoid(self._layer("output", encoded))[:, 0] - labels)
            * label_mask
            / max(label_mask.sum(), 1)
        )
        gradients: Weights = {}

        def backprop_layer(
            name: str, inputs: np.ndarray, d_outputs: np.ndarray
        ) -> np.ndarray:
            gradients[name], gradients[f"{name}_bias"] = (
                inputs.T @ d_outputs,
                d_outputs.sum(axis=0),
            )
            return d_outputs @ self.weights[name].T

        d_encoded = backprop_layer(
            "output", encoded, d_logits[:, None].astype(encoded.dtype)
        )
        d_embedded, d_states = np.hsplit(d_encoded, [embedded.shape[1]])
        for direction, d_direction_states in zip(_DIRECTIONS, np.hsplit(d_states, 2)):
            name = f"{direction}_recurrent"
            d_gate_inputs, gradients[name] = _lstm_backward(
                d_direction_states, self.weights[name], caches[direction]
            )
            d_embedded = d_embedded + backprop_layer(direction, embedded, d_gate_inputs)
        backprop_layer("embedding", features, d_embedded * (embedded > 0))
        return gradients

    def trained(
        self,
        batches: Iterable[Batch],
        learning_rates: Iterable[float],
        weight_decay: float = 0.05,
    ) -> BiLstm:
        """Return a copy of the network trained with one AdamW step per batch, at the corresponding learning rate."""
        network = BiLstm({name: values.copy() for name, values in self.weights.items()})
        exp_avg, exp_avg_sq = (dict.fromkeys(self.weights, 0.0) for _ in range(2))
        for step, (batch, learning_rate) in enumerate(
            zip(batches, learning_rates), start=1
        ):
            for name, gradient in network.gradients(*batch).items():
                exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * gradient
                exp_avg_sq[name] = 0.99 * exp_avg_sq[name] + 0.01 * gradient**2
                update = (
                    exp_avg[name]
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-8)
                )
                network.weights[name] -= learning_rate * (
                    update + weight_decay * network.weights[name]
                )
        return network

    def _layer(self, name: str, inputs: np.ndarray) -> np.ndarray:
        return inputs @ self.weights[name] + self.weights[f"{name}_bias"]

    def _encode(
        self, features: np.ndarray, lengths: np.ndarray, caches: dict[str, list]
    ) -> list[np.ndarray]:
        embedded = np.maximum(self._layer("embedding", features), 0)
        states = [
            _lstm_forward(
                self._layer(direction, embedded),
                self.weights[f"{direction}_recurrent"],
                _steps(lengths, direction),
                caches.get(direction),
            )
            for direction in _DIRECTIONS
        ]
        return [embedded, *states]
