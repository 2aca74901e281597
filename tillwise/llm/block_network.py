"""A bidirectional LSTM that classifies each block of a page using the other blocks as context."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tillwise.llm.learning import Weights, sigmoid

_DIRECTIONS = np.arange(2)[:, None]


class _TimeStep(NamedTuple):
    """Activations for one time step of the pages still active. Arrays are indexed by direction, then page.

    `state_before` and `memory_before` are the previous hidden and cell states; `shown` is tanh of the new cell state.
    """

    blocks: np.ndarray
    state_before: np.ndarray
    memory_before: np.ndarray
    gates: np.ndarray
    shown: np.ndarray
    state: np.ndarray


class BlockNetwork:
    """BiLSTM block classifier. Each page is a non-empty feature matrix with one row per block."""

    def __init__(
        self, rng: np.random.Generator, n_inputs: int, embedding: int, hidden: int
    ) -> None:
        weights = {
            "embedding": rng.normal(0, 0.15, (n_inputs, embedding)),
            "entering": rng.normal(0, embedding**-0.5, (2, embedding, 4 * hidden)),
            "recurrent": rng.normal(0, 0.5 * hidden**-0.5, (2, hidden, 4 * hidden)),
            # Gate order is input, forget, output, candidate. The forget gate bias is initialized to 1.
            "gate_bias": np.tile(np.repeat([0, 1, 0, 0], hidden), (2, 1, 1)),
            "output": np.zeros(embedding + 2 * hidden),
            "output_bias": np.zeros(1),
        }
        self.weights: Weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def probabilities(self, pages: Sequence[np.ndarray]) -> np.ndarray:
        """Return each block's probability of being main content, concatenated across pages."""
        embedded = np.tanh(np.vstack(pages) @ self.weights["embedding"])
        return self._read_out(embedded, self._steps(embedded, pages))[1]

    def gradients(self, pages: Sequence[np.ndarray], labels: np.ndarray) -> Weights:
        """Compute mean cross-entropy gradients by backpropagation through time. NaN labels contribute zero error."""
        weights, inputs = self.weights, np.vstack(pages)
        embedded = np.tanh(inputs @ weights["embedding"])
        steps = list(self._steps(embedded, pages))
        features, probabilities = self._read_out(embedded, steps)

        grad_logits = np.nan_to_num(probabilities - labels).astype(
            embedded.dtype
        ) / len(labels)
        grad_embedded, grad_concat_states = np.hsplit(
            np.outer(grad_logits, weights["output"]), [embedded.shape[1]]
        )
        grad_states = np.stack(np.hsplit(grad_concat_states, 2))
        grad_gates = np.zeros_like(np.tile(grad_states, 4))
        prev_states = np.zeros_like(grad_states)
        grad_state_next, grad_cell_next = np.zeros(
            (2, 2, len(pages), grad_states.shape[2]), embedded.dtype
        )
        for blocks, prev_state, prev_cell, gates, cell_tanh, _ in reversed(steps):
            input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
            active = slice(blocks.shape[1])
            grad_state = grad_states[_DIRECTIONS, blocks] + grad_state_next[:, active]
            grad_cell = (
                grad_state * output_gate * (1 - cell_tanh**2)
                + grad_cell_next[:, active]
            )
            grad_activations = [
                grad_cell * (2 * candidate - 1),
                grad_cell * prev_cell,
                grad_state * cell_tanh,
                2 * grad_cell * input_gate,
            ]
            grad_gates[_DIRECTIONS, blocks] = grad_step = (
                np.concatenate(grad_activations, axis=2) * gates * (1 - gates)
            )
            prev_states[_DIRECTIONS, blocks] = prev_state
            grad_state_next[:, active], grad_cell_next[:, active] = (
                grad_step @ weights["recurrent"].mT,
                grad_cell * forget_gate,
            )
        grad_embedded = grad_embedded + (grad_gates @ weights["entering"].mT).sum(
            axis=0
        )
        return {
            "embedding": inputs.T @ (grad_embedded * (1 - embedded**2)),
            "entering": embedded.T @ grad_gates,
            "recurrent": prev_states.mT @ grad_gates,
            "gate_bias": grad_gates.sum(axis=1, keepdims=True),
            "output": grad_logits @ features,
            "output_bias": grad_logits.sum(keepdims=True),
        }

    def _steps(
        self, embedded: np.ndarray, pages: Sequence[np.ndarray]
    ) -> Iterator[_TimeStep]:
        """Yield each LSTM time step. Pages are batched longest first and dropped as they end, which avoids padding."""
        lengths = np.array([len(page) for page in pages])
        order = np.argsort(-lengths, kind="stable")
        ends = np.cumsum(lengths)
        start_indices = np.array([ends - lengths, ends - 1])[:, order]
        strides = np.array([[1], [-1]])
        recurrent_weights = self.weights["recurrent"]
        state = cell = np.zeros(
            (2, len(pages), recurrent_weights.shape[1]), embedded.dtype
        )
        for t, n_active in enumerate(
            np.searchsorted(-lengths[order], -np.arange(lengths.max()))
        ):
            blocks = start_indices[:, :n_active] + t * strides
            prev_state = state[:, :n_active]
            prev_cell = cell[:, :n_active]
            input_projection = (
                embedded[blocks] @ self.weights["entering"] + self.weights["gate_bias"]
            )
            gates = sigmoid(input_projection + prev_state @ recurrent_weights)
            input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
            cell = forget_gate * prev_cell + input_gate * (2 * candidate - 1)
            cell_tanh = np.tanh(cell)
            state = output_gate * cell_tanh
            yield _TimeStep(blocks, prev_state, prev_cell, gates, cell_tanh, state)

    def _read_out(
        self, embedded: np.ndarray, steps: Iterator[_TimeStep] | list[_TimeStep]
    ) -> tuple[np.ndarray, np.ndarray]:
        states = np.empty(
            (2, len(embedded), self.weights["recurrent"].shape[1]), embedded.dtype
        )
        for step in steps:
            states[_DIRECTIONS, step.blocks] = step.state
        features = np.hstack([embedded, *states])
        return features, sigmoid(
            features @ self.weights["output"] + self.weights["output_bias"]
        )


def _split_gates(gates: np.ndarray) -> np.ndarray:
    return gates.reshape(2, gates.shape[1], 4, -1).transpose(2, 0, 1, 3)
