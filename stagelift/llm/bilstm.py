"""A small bidirectional LSTM in NumPy that outputs one logit per timestep."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from stagelift.llm.fitting import sigmoid

# Limits the total timesteps per batch, including padding to the batch's longest sequence.
_TIMESTEPS_PER_BATCH = 8_192


@dataclass(frozen=True)
class BiLSTM:
    """An embedding layer, forward and backward LSTMs, and an output layer over all three.

    The recurrent weights have a leading axis of size two, so both directions run in one loop.
    """

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(
        cls,
        input_size: int,
        rng: np.random.Generator,
        embedded: int = 32,
        hidden: int = 16,
    ) -> "BiLSTM":
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-2] ** -0.5, shape)

        weights = {
            "embed": init_weights(input_size, embedded),
            "embed_bias": np.zeros(embedded),
            "feed": init_weights(2, embedded, 4 * hidden),
            "recur": init_weights(2, hidden, 4 * hidden),
            # Gate order: input, forget, output, candidate. A forget bias of 1 helps retain state.
            "gate_bias": np.tile(np.repeat([0.0, 1.0, 0.0, 0.0], hidden), (2, 1, 1)),
            "output": init_weights(embedded + 2 * hidden, 1)[:, 0],
            "output_bias": np.zeros(1),
        }
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def logits(self, sequences: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Compute per-timestep logits for each full sequence, batching by similar length."""
        results = [np.zeros(0)] * len(sequences)
        pending = sorted(range(len(sequences)), key=lambda idx: -len(sequences[idx]))
        while pending and (max_length := len(sequences[pending[0]])):
            batch_size = max(_TIMESTEPS_PER_BATCH // max_length, 1)
            batch, pending = pending[:batch_size], pending[batch_size:]
            logits = _ForwardPass(
                self.weights, [sequences[idx] for idx in batch]
            ).logits
            for column, idx in enumerate(batch):
                results[idx] = logits[: len(sequences[idx]), column]
        return results

    def gradients(
        self, sequences: Sequence[np.ndarray], labels: Sequence[np.ndarray]
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the summed logistic loss. NaN-labelled steps are context only."""
        forward = _ForwardPass(self.weights, sequences)
        return forward.backward(
            np.nan_to_num(sigmoid(forward.logits) - _pad_sequences(labels, np.nan))
        )

    def train(
        self,
        examples: Sequence[tuple[np.ndarray, np.ndarray]],
        rng: np.random.Generator,
        steps: int,
        batch_size: int = 24,
        learning_rate: float = 0.02,
        weight_decay: float = 0.05,
    ) -> None:
        """Fit the weights in place on (sequence, labels) pairs using Adam with weight decay."""
        exp_avg = {name: np.zeros_like(values) for name, values in self.weights.items()}
        exp_avg_sq = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        for step in range(1, steps + 1):
            batch = [
                examples[idx] for idx in rng.integers(len(examples), size=batch_size)
            ]
            step_size = learning_rate * (1 - (step - 1) / steps)
            for name, gradient in self.gradients(*zip(*batch)).items():
                exp_avg[name] += 0.1 * (gradient - exp_avg[name])
                exp_avg_sq[name] += 0.01 * (gradient**2 - exp_avg_sq[name])
                denominator = np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-6
                update = exp_avg[name] / (1 - 0.9**step) / denominator
                self.weights[name] -= step_size * (
                    update + weight_decay * self.weights[name]
                )


class _ForwardPass:
    """A forward pass with activations cached for backprop. Axes: direction, timestep, sequence."""

    def __init__(self, weights: dict[str, np.ndarray], sequences: Sequence[np.ndarray]):
        self._weights = weights
        self._inputs = _pad_sequences(sequences, 0)
        lengths = np.array([len(sequence) for sequence in sequences])
        steps = np.arange(lengths.max())[:, None]
        # Reverse each sequence within its own length so padding stays last in both directions.
        self._mirror = np.where(steps < lengths, lengths - 1 - steps, steps), range(
            len(lengths)
        )

        embedded = np.tanh(self._inputs @ weights["embed"] + weights["embed_bias"])
        self._embedded = np.stack((embedded, embedded[self._mirror]))
        self._gates = (
            self._embedded @ weights["feed"][:, None] + weights["gate_bias"][:, None]
        )
        hidden = weights["recur"].shape[1]
        self._states = np.zeros(
            (2, len(steps) + 1, len(lengths), hidden), embedded.dtype
        )
        self._cells = np.zeros_like(self._states)
        for step in range(len(steps)):
            gates = self._gates[:, step]
            gates += self._states[:, step] @ weights["recur"]
            gates[..., :-hidden] = sigmoid(gates[..., :-hidden])
            gates[..., -hidden:] = np.tanh(gates[..., -hidden:])
            in_gate, forget_gate, out_gate, candidate = _split_gates(gates)
            self._cells[:, step + 1] = (
                forget_gate * self._cells[:, step] + in_gate * candidate
            )
            self._states[:, step + 1] = out_gate * np.tanh(self._cells[:, step + 1])

        fwd_states, bwd_states = self._states[:, 1:]
        self._joined = np.concatenate(
            (fwd_states, bwd_states[self._mirror], embedded), axis=-1
        )
        self.logits = self._joined @ weights["output"] + weights["output_bias"]

    def backward(self, d_logits: np.ndarray) -> dict[str, np.ndarray]:
        """Backpropagate the logit gradients through time and return each weight's gradient."""
        weights = self._weights
        hidden = self._states.shape[-1]
        d_joined = np.split(
            d_logits[..., None] * weights["output"], [hidden, 2 * hidden], axis=-1
        )
        d_outputs = np.stack((d_joined[0], d_joined[1][self._mirror]))
        d_gates = np.empty_like(self._gates)
        d_state = d_cell = np.zeros_like(self._states[:, 0])
        for step in reversed(range(len(d_logits))):
            in_gate, forget_gate, out_gate, candidate = _split_gates(
                self._gates[:, step]
            )
            tanh_cell = np.tanh(self._cells[:, step + 1])
            d_state = d_state + d_outputs[:, step]
            d_cell = d_cell + d_state * out_gate * (1 - tanh_cell**2)
            d_gate_parts = (
                d_cell * candidate * in_gate * (1 - in_gate),
                d_cell * self._cells[:, step] * forget_gate * (1 - forget_gate),
                d_state * tanh_cell * out_gate * (1 - out_gate),
                d_cell * in_gate * (1 - candidate**2),
            )
            d_gates[:, step] = np.concatenate(d_gate_parts, axis=-1)
            d_state = d_gates[:, step] @ weights["recur"].mT
            d_cell = d_cell * forget_gate

        d_fwd, d_bwd = d_gates @ weights["feed"].mT[:, None]
        d_embedding = (d_joined[2] + d_fwd + d_bwd[self._mirror]) * (
            1 - self._embedded[0] ** 2
        )
        return {
            "embed": _sum_outer_products(self._inputs, d_embedding),
            "embed_bias": d_embedding.sum(axis=(0, 1)),
            "feed": _sum_outer_products(self._embedded, d_gates),
            "recur": _sum_outer_products(self._states[:, :-1], d_gates),
            "gate_bias": d_gates.sum(axis=(1, 2))[:, None],
            "output": _sum_outer_products(self._joined, d_logits[..., None])[:, 0],
            "output_bias": d_logits.sum()[None],
        }


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    width = gates.shape[-1] // 4
    return [gates[..., start : start + width] for start in range(0, 4 * width, width)]


def _sum_outer_products(inputs: np.ndarray, gradients: np.ndarray) -> np.ndarray:
    """Sum the outer products of the last axes over timesteps and sequences."""
    left, right = (
        arr.reshape(*arr.shape[:-3], -1, arr.shape[-1]) for arr in (inputs, gradients)
    )
    return left.mT @ right


def _pad_sequences(sequences: Sequence[np.ndarray], pad_value: float) -> np.ndarray:
    shape = max(map(len, sequences)), len(sequences), *sequences[0].shape[1:]
    padded = np.full(shape, pad_value, sequences[0].dtype)
    for column, sequence in enumerate(sequences):
        padded[: len(sequence), column] = sequence
    return padded
