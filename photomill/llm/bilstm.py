"""A bidirectional LSTM in NumPy for binary sequence labelling."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


class _PackedSequences:
    """Sequences packed time-major, longest first, so each timestep is a slice without padding.

    ``items[0]`` maps packed positions to input rows for the forward direction, and ``items[1]``
    for the backward direction.
    """

    def __init__(self, lengths: Sequence[int]):
        lengths = np.asarray(lengths, np.int64)
        seq_lengths = np.repeat(lengths, lengths)
        timesteps = np.arange(len(seq_lengths)) - np.repeat(
            lengths.cumsum() - lengths, lengths
        )
        self.items = np.stack(
            [
                np.lexsort((-seq_lengths, t))
                for t in (timesteps, seq_lengths - 1 - timesteps)
            ]
        )
        ends = np.bincount(timesteps).cumsum().tolist()
        self.slices = list(map(slice, [0, *ends], ends))


@dataclass
class BiLstm:
    """BiLSTM weights, with direction on axis 0. Gate order is input, forget, output, candidate."""

    inputs: np.ndarray
    recurrent: np.ndarray
    gate_bias: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, n_features: int, n_hidden: int, rng: np.random.Generator
    ) -> "BiLstm":
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, (2, *shape)).astype(np.float32)

        gate_dim = 4 * n_hidden
        lstm_weights = (
            init_weights(n_features, gate_dim),
            init_weights(n_hidden, gate_dim),
            init_weights(1, gate_dim),
        )
        return cls(*lstm_weights, init_weights(n_hidden, 1), np.zeros(1, np.float32))

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.gate_bias, self.outputs, self.bias]

    def logits(self, features: np.ndarray, lengths: Sequence[int]) -> np.ndarray:
        """Return a logit per row of `features`, which concatenates sequences of `lengths`."""
        return self._forward(features, _PackedSequences(lengths))[0]

    def gradients(
        self, features: np.ndarray, lengths: Sequence[int], labels: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss for each of the `parameters`."""
        packed = _PackedSequences(lengths)
        logits, gates, cells, hidden = self._forward(features, packed)
        d_logits = ((_sigmoid(logits) - labels) / len(labels)).astype(features.dtype)
        d_hidden = d_logits[packed.items][..., None] * self.outputs.mT
        d_cells = np.zeros_like(cells)
        d_gates = np.empty_like(gates)
        prev_cells = _get_previous_states(cells, packed)
        prev_hidden = _get_previous_states(hidden, packed)

        for step, prev_step in zip(packed.slices[::-1], [*packed.slices[-2::-1], None]):
            input_gate, forget_gate, output_gate, candidate = _split_gates(
                gates[:, step]
            )
            tanh_cell = np.tanh(cells[:, step])
            d_cell = d_cells[:, step] + d_hidden[:, step] * output_gate * (
                1 - tanh_cell**2
            )
            gate_grads = [
                d_cell * candidate * input_gate * (1 - input_gate),
                d_cell * prev_cells[:, step] * forget_gate * (1 - forget_gate),
                d_hidden[:, step] * tanh_cell * output_gate * (1 - output_gate),
                d_cell * input_gate * (1 - candidate**2),
            ]
            np.concatenate(gate_grads, axis=2, out=d_gates[:, step])
            if prev_step:
                d_hidden[:, _previous_step_slice(prev_step, step)] += (
                    d_gates[:, step] @ self.recurrent.mT
                )
                d_cells[:, _previous_step_slice(prev_step, step)] = d_cell * forget_gate

        return [
            features[packed.items].mT @ d_gates,
            prev_hidden.mT @ d_gates,
            d_gates.sum(axis=1, keepdims=True),
            hidden.mT @ d_logits[packed.items][..., None],
            d_logits.sum(keepdims=True),
        ]

    def _forward(
        self, features: np.ndarray, packed: _PackedSequences
    ) -> tuple[np.ndarray, ...]:
        gates = features[packed.items] @ self.inputs + self.gate_bias
        n_hidden = self.recurrent.shape[1]
        cells, hidden = np.zeros((2, 2, len(features), n_hidden), gates.dtype)
        for step, prev_step in zip(packed.slices, [None, *packed.slices]):
            step_gates = gates[:, step]
            if prev_step:
                step_gates += (
                    hidden[:, _previous_step_slice(prev_step, step)] @ self.recurrent
                )
            step_gates[..., :-n_hidden] = _sigmoid(step_gates[..., :-n_hidden])
            step_gates[..., -n_hidden:] = np.tanh(step_gates[..., -n_hidden:])
            input_gate, forget_gate, output_gate, candidate = _split_gates(step_gates)
            retained_cell = (
                forget_gate * cells[:, _previous_step_slice(prev_step, step)]
                if prev_step
                else 0
            )
            cells[:, step] = retained_cell + input_gate * candidate
            hidden[:, step] = output_gate * np.tanh(cells[:, step])
        directional_logits = (hidden @ self.outputs).ravel()
        return (
            np.bincount(packed.items.ravel(), directional_logits) + self.bias,
            gates,
            cells,
            hidden,
        )


def train_bilstm(
    features: Sequence[np.ndarray],
    labels: Sequence[np.ndarray],
    *,
    n_hidden: int = 24,
    n_updates: int = 400,
    batch_size: int = 24,
    seed: int = 0,
) -> BiLstm:
    """Train on labelled sequences with Adam, decaying the learning rate linearly towards zero."""
    rng = np.random.default_rng(seed)
    model = BiLstm.random(features[0].shape[1], n_hidden, rng)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in model.parameters]
    for update in range(1, n_updates + 1):
        batch = rng.integers(len(features), size=batch_size)
        gradients = model.gradients(
            np.concatenate([features[i] for i in batch]),
            [len(labels[i]) for i in batch],
            np.concatenate([labels[i] for i in batch]),
        )
        learning_rate = 0.03 * (1 - update / (n_updates + 1))
        for parameter, gradient, (exp_avg, exp_avg_sq) in zip(
            model.parameters, gradients, moments
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            denominator = np.sqrt(exp_avg_sq / (1 - 0.99**update)) + 1e-6
            parameter -= learning_rate * exp_avg / (1 - 0.9**update) / denominator
    return model


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    n = gates.shape[-1] // 4
    return [gates[..., i * n : (i + 1) * n] for i in range(4)]


def _previous_step_slice(prev_step: slice, step: slice) -> slice:
    """Return the part of `prev_step` whose sequences are still active at `step`."""
    return slice(prev_step.start, prev_step.start + step.stop - step.start)


def _get_previous_states(states: np.ndarray, packed: _PackedSequences) -> np.ndarray:
    prev_states = np.zeros_like(states)
    for prev_step, step in zip(packed.slices, packed.slices[1:]):
        prev_states[:, step] = states[:, _previous_step_slice(prev_step, step)]
    return prev_states
