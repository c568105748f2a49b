"""Forward pass and backpropagation for a single-layer LSTM.

Weights and gradients are stored as flat vectors, and Spark sums the gradients across tasks.
Internally, the batch is the last axis so that each gate is contiguous in memory.
"""

from __future__ import annotations

import numpy as np


def initial_weights(
    input_size: int, hidden_size: int, output_size: int, seed: int
) -> np.ndarray:
    """Initialise small random gate weights, a forget-gate bias of 1 and an all-zero output layer."""
    gate_weights = np.random.default_rng(seed).normal(
        0,
        (input_size + hidden_size) ** -0.5,
        (input_size + hidden_size + 1, 4 * hidden_size),
    )
    gate_weights[-1] = np.repeat([0.0, 1.0, 0.0, 0.0], hidden_size)
    return np.append(gate_weights, np.zeros((hidden_size + 1) * output_size))


def _negated_sigmoid_inplace(z: np.ndarray) -> np.ndarray:
    """Compute 1 / (1 + exp(z)) in place. Overflow is ignored because it yields the correct limit of 0."""
    with np.errstate(over="ignore"):
        np.exp(z, out=z)
    z += 1
    return np.divide(1, z, out=z)


def _forward(weights: np.ndarray, x: np.ndarray, hidden_size: int):
    n_gate_weights = (x.shape[2] + hidden_size + 1) * 4 * hidden_size
    gate_weights = weights[:n_gate_weights].reshape(-1, 4 * hidden_size)
    head_weights = weights[n_gate_weights:].reshape(hidden_size + 1, -1)
    ones = np.ones((1, len(x)), x.dtype)
    hidden = cell = np.zeros((hidden_size, len(x)), x.dtype)
    # tanh(z) = 2 * sigmoid(2 * z) - 1, so one exp call covers the three gates and the candidate cell state.
    scaled_weights = (
        gate_weights.T * np.repeat([-1.0, -1.0, -1.0, -2.0], hidden_size)[:, None]
    )
    activations = []
    for x_t in np.ascontiguousarray(x.transpose(1, 2, 0)):
        stacked_input = np.concatenate([x_t, hidden, ones])
        input_gate, forget_gate, output_gate, candidate = _negated_sigmoid_inplace(
            scaled_weights @ stacked_input
        ).reshape(4, hidden_size, len(x))
        candidate, prev_cell = 2 * candidate - 1, cell
        cell = forget_gate * prev_cell + input_gate * candidate
        tanh_cell = 2 * _negated_sigmoid_inplace(-2 * cell) - 1
        hidden = output_gate * tanh_cell
        activations.append(
            (
                stacked_input,
                input_gate,
                forget_gate,
                output_gate,
                candidate,
                prev_cell,
                tanh_cell,
            )
        )
    return gate_weights, head_weights, activations, np.concatenate([hidden, ones]).T


def predict(weights: np.ndarray, x: np.ndarray, hidden_size: int) -> np.ndarray:
    """Return the network outputs for sequences ``x`` of shape (batch, steps, features)."""
    _, head_weights, _, final_hidden = _forward(weights, x, hidden_size)
    return final_hidden @ head_weights


def loss_and_gradient(
    weights: np.ndarray,
    x: np.ndarray,
    target: np.ndarray,
    hidden_size: int,
    epsilon: float = 0.1,
) -> tuple[float, np.ndarray]:
    """Return the Charbonnier (smoothed L1) loss summed over non-NaN targets, and its gradient."""
    gate_weights, head_weights, activations, final_hidden = _forward(
        weights, x, hidden_size
    )
    error = np.nan_to_num(final_hidden @ head_weights - target)
    smooth_abs_error = np.hypot(error, epsilon)
    d_output = error / smooth_abs_error
    d_hidden = head_weights[:-1] @ d_output.T
    d_cell = 0.0
    d_gate_weights = np.zeros_like(gate_weights)
    for (
        stacked_input,
        input_gate,
        forget_gate,
        output_gate,
        candidate,
        prev_cell,
        tanh_cell,
    ) in reversed(activations):
        d_cell = d_cell + d_hidden * output_gate * (1 - tanh_cell * tanh_cell)
        d_preactivation = np.concatenate(
            [
                d_cell * candidate * input_gate * (1 - input_gate),
                d_cell * prev_cell * forget_gate * (1 - forget_gate),
                d_hidden * tanh_cell * output_gate * (1 - output_gate),
                d_cell * input_gate * (1 - candidate * candidate),
            ]
        )
        d_gate_weights += stacked_input @ d_preactivation.T
        d_hidden = gate_weights[-hidden_size - 1 : -1] @ d_preactivation
        d_cell = d_cell * forget_gate
    return float((smooth_abs_error - epsilon).sum()), np.append(
        d_gate_weights, final_hidden.T @ d_output
    )
