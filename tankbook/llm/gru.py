"""A bidirectional GRU (Cho et al., 2014) with attention pooling, in NumPy.

Maps each window of input vectors to one logit. The batch of windows is on the last axis, so each
time step takes a few vectorized operations, and both directions are computed together.
"""

from typing import NamedTuple

import numpy as np

from tankbook.shipping import register_module_by_value

register_module_by_value(__name__)

Weights = dict[str, np.ndarray]


class ForwardPass(NamedTuple):
    """The logits of a forward pass and the activations cached for backpropagation."""

    logits: np.ndarray
    inputs: np.ndarray
    states: np.ndarray
    steps: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    attention: np.ndarray
    verdicts: np.ndarray


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize weights, stacked per direction in the order reset gate, update gate, candidate."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "state": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "bias": np.zeros((2, 3 * hidden_size, 1)),
        "heads": rng.normal(0, 0.1, (2, 2, hidden_size)),
        "intercept": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, keep: bool = False
) -> ForwardPass:
    """Run a forward pass on ``inputs`` of shape (steps, features, windows).

    ``mask`` marks the steps to attend to, and ``keep`` caches activations for ``backward``. Two
    heads project each step's hidden states to an attention score and a per-step logit. The
    attention-weighted mean of those logits equals a linear output on the pooled states.
    """
    hidden_size = weights["state"].shape[2]
    inputs = np.stack([inputs, inputs[::-1]], axis=1)
    states = np.zeros((len(inputs) + 1, 2, hidden_size, inputs.shape[-1]), inputs.dtype)
    steps = []
    for t, x in enumerate(inputs):
        x_proj = weights["input"] @ x + weights["bias"]
        h_proj = weights["state"] @ states[t]
        gates = sigmoid(x_proj[:, : 2 * hidden_size] + h_proj[:, : 2 * hidden_size])
        candidate = np.tanh(
            x_proj[:, 2 * hidden_size :]
            + gates[:, :hidden_size] * h_proj[:, 2 * hidden_size :]
        )
        states[t + 1] = candidate + gates[:, hidden_size:] * (states[t] - candidate)
        if keep:
            steps.append((gates, candidate, h_proj[:, 2 * hidden_size :]))

    heads = weights["heads"] @ states[1:]
    scores, step_logits = (heads[:, 0] + heads[::-1, 1]).swapaxes(0, 1)
    scores = np.where(mask, scores, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    logits = (attention * step_logits).sum(axis=0) + weights["intercept"]
    return ForwardPass(logits, inputs, states, steps, attention, step_logits)


def backward(
    weights: Weights, cache: ForwardPass, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the weight and input gradients for a forward pass run with ``keep=True``."""
    hidden_size = weights["state"].shape[2]
    d_step_logits = cache.attention * d_logits
    d_scores = d_step_logits * (cache.verdicts - (cache.logits - weights["intercept"]))
    d_heads = np.stack([d_scores, d_step_logits], axis=1)
    d_heads = np.stack([d_heads, d_heads[::-1]], axis=1)
    d_states = weights["heads"].mT @ d_heads

    shape = (len(cache.steps), 2, 3 * hidden_size, len(d_logits))
    d_x_proj = np.empty(shape, d_states.dtype)
    d_h_proj = np.empty(shape, d_states.dtype)
    d_recurrent = 0
    for t, (gates, candidate, h_proj) in reversed(list(enumerate(cache.steps))):
        reset = gates[:, :hidden_size]
        update = gates[:, hidden_size:]
        d_state = d_states[t] + d_recurrent
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_gates = [d_candidate * h_proj, d_state * (cache.states[t] - candidate)]
        d_gates = np.concatenate(d_gates, axis=1) * gates * (1 - gates)
        np.concatenate([d_gates, d_candidate], axis=1, out=d_x_proj[t])
        np.concatenate([d_gates, d_candidate * reset], axis=1, out=d_h_proj[t])
        d_recurrent = d_state * update + weights["state"].mT @ d_h_proj[t]

    gradients = {
        "input": (d_x_proj @ cache.inputs.mT).sum(axis=0),
        "state": (d_h_proj @ cache.states[:-1].mT).sum(axis=0),
        "bias": d_x_proj.sum(axis=(0, 3))[..., None],
        "heads": (d_heads @ cache.states[1:].mT).sum(axis=0),
        "intercept": d_logits.sum(keepdims=True),
    }
    d_inputs = weights["input"].mT @ d_x_proj
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights, lr: float) -> None:
        self._steps += 1
        lr *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            self._weights[name] -= (
                lr * self._means[name] / (np.sqrt(self._squares[name]) + 1e-8)
            )
