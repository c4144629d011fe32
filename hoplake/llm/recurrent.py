"""Forward and backward passes for a bidirectional GRU with attention pooling.

Array axes are ordered (time step, direction, feature, batch), omitting any that don't apply. With
the batch axis last, each gate is a contiguous block and both directions run in one operation.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
BackwardFn = Callable[[np.ndarray], tuple[Weights, np.ndarray]]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "attention": (2 * hidden_size,),
        "output": (2 * hidden_size,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def logits(weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Compute one logit per sequence. Attention ignores padding, where ``mask`` is false."""
    return _attention_pool(
        weights, _bidirectional_forward(weights, inputs, None), mask
    )[0]


def logits_with_backward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, BackwardFn]:
    """Return the ``logits`` and a function mapping their gradient to weight and input gradients."""
    tape = []
    states = _bidirectional_forward(weights, inputs, tape)
    output, attention, step_logits = _attention_pool(weights, states, mask)

    def backward(d_output: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_step_logits = attention * d_output
        d_scores = d_step_logits * (step_logits - (attention * step_logits).sum(0))
        d_states = d_step_logits[:, None] * weights["output"][:, None]
        d_states += d_scores[:, None] * weights["attention"][:, None]
        gradients, d_inputs = _bidirectional_backward(weights, tape, d_states)
        gradients["output"] = np.einsum("tfs,ts->f", states, d_step_logits)
        gradients["attention"] = np.einsum("tfs,ts->f", states, d_scores)
        gradients["output_bias"] = d_output.sum(keepdims=True)
        return gradients, d_inputs

    return output, backward


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape)) for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-8
            self._weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._steps) / denominator
            )


def _bidirectional_forward(
    weights: Weights, inputs: np.ndarray, tape: list | None
) -> np.ndarray:
    """Return the concatenated hidden states of both directions for each time step."""
    hidden_size = weights["recurrent"].shape[-1]
    states = np.empty((len(inputs), 2 * hidden_size, inputs.shape[-1]), inputs.dtype)
    state = np.zeros((2, hidden_size, inputs.shape[-1]), inputs.dtype)
    for step in range(len(inputs)):
        x = np.stack([inputs[step], inputs[-1 - step]])
        x_proj = weights["input"] @ x + weights["gate_bias"]
        h_proj = weights["recurrent"] @ state
        gates = sigmoid(x_proj[:, :-hidden_size] + h_proj[:, :-hidden_size])
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        candidate_proj = h_proj[:, -hidden_size:]
        candidate = np.tanh(x_proj[:, -hidden_size:] + reset * candidate_proj)
        if tape is not None:
            tape.append((x, state, update, reset, candidate_proj, candidate))
        state = candidate + update * (state - candidate)
        states[step, :hidden_size], states[-1 - step, hidden_size:] = state
    return states


def _bidirectional_backward(
    weights: Weights, tape: list, d_states: np.ndarray
) -> tuple[Weights, np.ndarray]:
    hidden_size = weights["recurrent"].shape[-1]
    gradients = {
        name: np.zeros_like(weights[name])
        for name in ("input", "recurrent", "gate_bias")
    }
    d_inputs = np.zeros((len(tape), *tape[0][0].shape[1:]), d_states.dtype)
    d_state = 0
    for step, (x, prev_state, update, reset, candidate_proj, candidate) in reversed(
        list(enumerate(tape))
    ):
        d_state = d_state + np.stack(
            [d_states[step, :hidden_size], d_states[-1 - step, hidden_size:]]
        )
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_update = d_state * (prev_state - candidate) * update * (1 - update)
        d_reset = d_candidate * candidate_proj * reset * (1 - reset)
        d_x_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
        d_h_proj = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
        gradients["input"] += d_x_proj @ x.mT
        gradients["recurrent"] += d_h_proj @ prev_state.mT
        gradients["gate_bias"] += d_x_proj.sum(-1, keepdims=True)
        d_forward, d_reverse = weights["input"].mT @ d_x_proj
        d_inputs[step] += d_forward
        d_inputs[-1 - step] += d_reverse
        d_state = d_state * update + weights["recurrent"].mT @ d_h_proj
    return gradients, d_inputs


def _attention_pool(
    weights: Weights, states: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    scores = np.where(mask, weights["attention"] @ states, -np.inf)
    attention = np.exp(scores - scores.max(0))
    attention /= attention.sum(0)
    step_logits = weights["output"] @ states
    return (
        (attention * step_logits).sum(0) + weights["output_bias"],
        attention,
        step_logits,
    )
