"""Forward and backward passes for a bidirectional GRU with attention pooling.

Inputs and states have shape (step, feature, window), so each gate at each time step is one
contiguous block covering all windows in the batch.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from tideline.llm.calibration import softmax

Weights = dict[str, np.ndarray]

DIRECTIONS = {"forward": slice(None), "backward": slice(None, None, -1)}


def init_weights(
    inputs: int, hidden: int, attention: int, random: np.random.Generator
) -> Weights:
    def init_matrix(rows: int, columns: int) -> np.ndarray:
        return random.normal(0, columns**-0.5, (rows, columns))

    weights = {
        "attention": init_matrix(attention, 2 * hidden),
        "attention_bias": np.zeros((attention, 1)),
        "query": init_matrix(1, attention),
        "output": init_matrix(1, 2 * hidden),
        "output_bias": np.zeros(1),
    }
    for direction in DIRECTIONS:
        weights[f"{direction}_input"] = init_matrix(3 * hidden, inputs)
        weights[f"{direction}_bias"] = np.zeros((3 * hidden, 1))
        weights[f"{direction}_recurrent"] = init_matrix(3 * hidden, hidden) / 2
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, tape: dict | None = None
) -> np.ndarray:
    """Return one logit per window, attending only where ``mask`` is true. Record activations in ``tape`` if given."""
    direction_states = []
    for direction, order in DIRECTIONS.items():
        step_cache = None if tape is None else tape.setdefault(direction, [])
        direction_states.append(
            _gru_forward(weights, direction, inputs[order], step_cache)[order]
        )
    states = np.concatenate(direction_states, axis=1)
    keys = np.tanh(weights["attention"] @ states + weights["attention_bias"])
    attention = softmax(
        np.where(mask, (weights["query"] @ keys)[:, 0], -np.inf), axis=0
    )
    pooled = np.einsum("tw,tfw->fw", attention, states)
    if tape is not None:
        tape.update(
            inputs=inputs, states=states, keys=keys, attention=attention, pooled=pooled
        )
    return (weights["output"] @ pooled)[0] + weights["output_bias"]


def backward(
    weights: Weights, tape: dict, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``d_logits`` and return the weight and input gradients."""
    states = tape["states"]
    keys = tape["keys"]
    attention = tape["attention"]
    d_pooled = weights["output"].T * d_logits
    d_attention = np.einsum("fw,tfw->tw", d_pooled, states)
    d_scores = (attention * (d_attention - (attention * d_attention).sum(axis=0)))[
        :, None
    ]
    d_keys = weights["query"].T * d_scores * (1 - keys * keys)
    d_states = attention[:, None] * d_pooled + weights["attention"].T @ d_keys
    gradients = {
        "output": d_logits[None] @ tape["pooled"].T,
        "output_bias": d_logits.sum(keepdims=True),
        "query": _sum_outer_products(d_scores, keys),
        "attention": _sum_outer_products(d_keys, states),
        "attention_bias": d_keys.sum(axis=(0, 2))[:, None],
    }
    d_inputs = np.zeros(tape["inputs"].shape, states.dtype)
    for (direction, order), d_direction_states in zip(
        DIRECTIONS.items(), np.split(d_states, 2, axis=1)
    ):
        d_input_proj, d_hidden_proj = _gru_backward(
            weights[f"{direction}_recurrent"],
            tape[direction],
            d_direction_states[order],
        )
        gradients[f"{direction}_input"] = _sum_outer_products(
            d_input_proj, tape["inputs"][order]
        )
        gradients[f"{direction}_bias"] = d_input_proj.sum(axis=(0, 2))[:, None]
        gradients[f"{direction}_recurrent"] = _sum_outer_products(
            d_hidden_proj, np.stack([step[0] for step in tape[direction]])
        )
        d_inputs[order] += weights[f"{direction}_input"].T @ d_input_proj
    return gradients, d_inputs


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass
class Adam:
    steps: int = 0
    means: Weights = field(default_factory=dict)
    squares: Weights = field(default_factory=dict)

    def update(
        self, weights: Weights, gradients: Weights, learning_rate: float
    ) -> None:
        self.steps += 1
        learning_rate *= (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            self.means[name] = 0.9 * self.means.get(name, 0) + 0.1 * gradient
            self.squares[name] = (
                0.99 * self.squares.get(name, 0) + 0.01 * gradient * gradient
            )
            weights[name] -= (
                learning_rate * self.means[name] / (np.sqrt(self.squares[name]) + 1e-6)
            )


def _gru_forward(
    weights: Weights, direction: str, inputs: np.ndarray, step_cache: list | None
) -> np.ndarray:
    """Compute the hidden states for one direction. Weight rows are ordered as reset gate, update gate, candidate."""
    input_weights, bias, recurrent_weights = (
        weights[f"{direction}_{suffix}"] for suffix in ("input", "bias", "recurrent")
    )
    hidden = recurrent_weights.shape[1]
    states = np.zeros(
        (len(inputs) + 1, hidden, inputs.shape[2]), recurrent_weights.dtype
    )
    for step, step_input in enumerate(inputs):
        prev_state = states[step]
        input_proj = input_weights @ step_input + bias
        hidden_proj = recurrent_weights @ prev_state
        gates = sigmoid(input_proj[:-hidden] + hidden_proj[:-hidden])
        reset, update = gates[:hidden], gates[hidden:]
        candidate = np.tanh(input_proj[-hidden:] + reset * hidden_proj[-hidden:])
        np.add(candidate, update * (prev_state - candidate), out=states[step + 1])
        if step_cache is not None:
            step_cache.append(
                (prev_state, reset, update, candidate, hidden_proj[-hidden:])
            )
    return states[1:]


def _gru_backward(
    recurrent_weights: np.ndarray, step_cache: list, d_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate through time and return the per-step gradients of the input and hidden-state projections."""
    hidden = recurrent_weights.shape[1]
    d_input_proj, d_hidden_proj = np.empty(
        (2, len(step_cache), 3 * hidden, d_states.shape[2]), d_states.dtype
    )
    d_prev_state = 0
    for step, (prev_state, reset, update, candidate, hidden_proj) in reversed(
        list(enumerate(step_cache))
    ):
        d_state = d_states[step] + d_prev_state
        d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
        d_input_proj[step, :hidden] = d_candidate * hidden_proj * reset * (1 - reset)
        d_input_proj[step, hidden:-hidden] = (
            d_state * (prev_state - candidate) * update * (1 - update)
        )
        d_input_proj[step, -hidden:] = d_candidate
        d_hidden_proj[step] = d_input_proj[step]
        d_hidden_proj[step, -hidden:] *= reset
        d_prev_state = d_state * update + recurrent_weights.T @ d_hidden_proj[step]
    return d_input_proj, d_hidden_proj


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the outer products of two feature vectors over all steps and windows."""
    return (left @ right.transpose(0, 2, 1)).sum(axis=0)
