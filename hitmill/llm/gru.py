"""A bidirectional gated recurrent unit (GRU) network that labels every position of byte sequences.

Inputs are symbol arrays with one sequence per column. Both directions run in a single loop, stacked
along an axis of length two; the three gates (update, reset, candidate) are stacked along another.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

PAD_ID = 256

_VOCAB_SIZE = PAD_ID + 1
_CLOSED_GATE_LOGIT = -100.0


class _StepCache(NamedTuple):
    update: np.ndarray
    reset: np.ndarray
    candidate: np.ndarray
    recalled: np.ndarray
    state: np.ndarray


@dataclass(frozen=True)
class BidirectionalGru:
    """GRU weights. The gate activation is ``(1 + tanh(x)) / 2``, which equals ``sigmoid(2x)``."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, hidden_size: int, num_classes: int, dtype: type = np.float32
    ) -> Self:
        """Initialize small random weights. Padding closes the update gate, preserving the state."""
        rng = np.random.default_rng(0)
        input_weights = rng.normal(0, 0.1, (3, 2 * _VOCAB_SIZE, hidden_size))
        input_weights[0] -= np.linspace(0, 1.5, hidden_size)
        input_weights[0, PAD_ID::_VOCAB_SIZE] = _CLOSED_GATE_LOGIT
        recurrent_weights = rng.normal(
            0, 0.5 / np.sqrt(hidden_size), (3, 2, hidden_size, hidden_size)
        )
        output_weights = rng.normal(0, 0.3, (2, num_classes, hidden_size))
        params = (
            input_weights,
            recurrent_weights,
            output_weights,
            np.zeros((num_classes, 1, 1)),
        )
        return cls(*(param.astype(dtype) for param in params))

    def parameters(self) -> list[np.ndarray]:
        """Return the arrays that training updates in place, in the same order as ``gradients``."""
        return [self.inputs, self.recurrent, self.outputs, self.bias]

    def label(self, symbols: np.ndarray) -> np.ndarray:
        """Return probabilities with shape (class, position, sequence); zero at padded positions."""
        states = np.stack([step.state for step in self._run(symbols)], axis=1)
        return self._softmax(states, symbols)

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean per-position cross-entropy by backpropagation through time."""
        steps = list(self._run(symbols))
        non_pad_mask = symbols != PAD_ID
        states = np.stack([step.state for step in steps], axis=1)
        grad_logits = self._softmax(states, symbols)
        grad_logits[labels, :, np.arange(len(labels))] -= non_pad_mask.T
        grad_logits /= non_pad_mask.sum()
        grad_by_direction = np.stack([grad_logits, grad_logits[:, ::-1]]).reshape(
            2, len(grad_logits), -1
        )
        grad_from_outputs = (grad_by_direction.swapaxes(1, 2) @ self.outputs).reshape(
            states.shape
        )

        grad_gates = np.empty((3, len(steps), *steps[0].state.shape), states.dtype)
        grad_recurrent = np.zeros_like(self.recurrent)
        grad_from_next = 0
        for t, step in reversed(list(enumerate(steps))):
            prev_state = steps[t - 1].state if t else np.zeros_like(step.state)
            grad_state = grad_from_next + grad_from_outputs[:, t]
            grad_gates_t = grad_gates[:, t]
            grad_gates_t[2] = grad_state * step.update * (1 - step.candidate**2)
            grad_gates_t[1] = 2 * grad_gates_t[2] * step.recalled * (1 - step.reset)
            grad_gates_t[0] = (
                2 * grad_state * (step.state - prev_state) * (1 - step.update)
            )
            grad_hidden_proj = grad_gates_t.copy()
            grad_hidden_proj[2] *= step.reset
            grad_recurrent += prev_state.swapaxes(1, 2) @ grad_hidden_proj
            grad_from_next = grad_state * (1 - step.update) + (
                grad_hidden_proj @ self.recurrent.swapaxes(2, 3)
            ).sum(0)

        flat_idx = np.arange(self.inputs.size).reshape(self.inputs.shape)
        flat_idx = flat_idx.take(_bidirectional_indices(symbols), axis=1)
        grad_inputs = np.bincount(
            flat_idx.ravel(), grad_gates.ravel(), self.inputs.size
        )
        grad_outputs = grad_by_direction @ states.reshape(2, -1, states.shape[-1])
        grad_bias = grad_logits.sum(axis=(1, 2), keepdims=True)
        return [
            grad_inputs.reshape(self.inputs.shape),
            grad_recurrent,
            grad_outputs,
            grad_bias,
        ]

    def _run(self, symbols: np.ndarray) -> Iterator[_StepCache]:
        state = np.zeros(
            (2, symbols.shape[1], self.inputs.shape[-1]), self.inputs.dtype
        )
        for input_idx in _bidirectional_indices(symbols):
            gates = self.inputs.take(input_idx, axis=1)
            hidden_proj = state @ self.recurrent
            sigmoid_gates, candidate = gates[:2], gates[2]
            sigmoid_gates += hidden_proj[:2]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            hidden_proj[2] *= sigmoid_gates[1]
            candidate += hidden_proj[2]
            np.tanh(candidate, out=candidate)
            delta = candidate - state
            delta *= sigmoid_gates[0]
            state = np.add(state, delta, out=delta)
            yield _StepCache(*sigmoid_gates, candidate, hidden_proj[2], state)

    def _softmax(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        flat_states = states.reshape(2, -1, states.shape[-1]).swapaxes(1, 2)
        forward, backward = (self.outputs @ flat_states).reshape(2, -1, *symbols.shape)
        logits = forward + backward[:, ::-1] + self.bias
        probs = np.exp(logits - logits.max(axis=0))
        probs *= (symbols != PAD_ID) / probs.sum(axis=0)
        return probs


def _bidirectional_indices(symbols: np.ndarray) -> np.ndarray:
    """Return row indices into the input weights, with shape (step, direction, sequence)."""
    return np.stack([symbols, symbols[::-1] + _VOCAB_SIZE], axis=1).astype(np.intp)
