"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

Inputs have shape (step, feature, window). Both directions are stacked on a separate axis and
computed together; the backward direction receives the time steps in reverse order.
"""

from typing import NamedTuple

import numpy as np


class Network(NamedTuple):
    """Model weights. The first three arrays stack reset gate, update gate and candidate rows."""

    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    attention: np.ndarray
    readout: np.ndarray
    readout_bias: np.ndarray


class Trace(NamedTuple):
    """Activations cached by the forward pass for use in `gradients`."""

    inputs: np.ndarray
    states: np.ndarray
    steps: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    outputs: np.ndarray
    focus: np.ndarray


def init_network(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Network:
    """Randomly initialize a network with `hidden_size` units in each direction."""

    def init_uniform(*shape: int) -> np.ndarray:
        return (rng.uniform(-1, 1, shape) * shape[-1] ** -0.5).astype(np.float32)

    readout = init_uniform(2 * hidden_size)
    return Network(
        from_input=init_uniform(2, 3 * hidden_size, input_size),
        from_state=init_uniform(2, 3 * hidden_size, hidden_size),
        gate_bias=0.1 * init_uniform(2, 3 * hidden_size, 1),
        # Start from the readout weights so attention initially favors steps that predict the label.
        attention=8 * readout,
        readout=8 * readout,
        readout_bias=np.zeros(1, np.float32),
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def forward(
    network: Network, inputs: np.ndarray, training: bool = False
) -> tuple[np.ndarray, Trace]:
    """Return one logit per window and a trace, which is complete only when `training` is set."""
    seq_len, _, n_windows = inputs.shape
    hidden_size = network.from_state.shape[-1]
    inputs = np.stack([inputs, inputs[::-1]], axis=1)
    states = np.zeros((seq_len + 1, 2, hidden_size, n_windows), inputs.dtype)
    step_cache = []
    for step in range(seq_len):
        state = states[step]
        input_proj = network.from_input @ inputs[step]
        hidden_proj = network.from_state @ state
        input_proj += network.gate_bias
        gates = sigmoid(
            input_proj[:, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
        )
        recurrent_term = hidden_proj[:, 2 * hidden_size :]
        candidate = np.tanh(
            input_proj[:, 2 * hidden_size :] + gates[:, :hidden_size] * recurrent_term
        )
        np.add(
            candidate,
            gates[:, hidden_size:] * (state - candidate),
            out=states[step + 1],
        )
        if training:
            step_cache.append((gates, recurrent_term, candidate))
    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    attn_scores = network.attention @ outputs
    attn_weights = np.exp(attn_scores - attn_scores.max(axis=0))
    attn_weights /= attn_weights.sum(axis=0)
    logits = (attn_weights * (network.readout @ outputs)).sum(
        axis=0
    ) + network.readout_bias
    return logits, Trace(inputs, states, step_cache, outputs, attn_weights)


def gradients(
    network: Network, trace: Trace, d_logits: np.ndarray
) -> tuple[Network, np.ndarray]:
    """Backpropagate the loss gradient from the logits to the weights and inputs."""
    inputs, states, step_cache, outputs, attn_weights = trace
    hidden_size = network.from_state.shape[-1]
    step_logits = network.readout @ outputs
    d_step_logits = attn_weights * d_logits
    d_attn_scores = d_step_logits * (
        step_logits - (attn_weights * step_logits).sum(axis=0)
    )
    d_outputs = network.readout[:, None] * d_step_logits[:, None]
    d_outputs += network.attention[:, None] * d_attn_scores[:, None]
    d_states = np.stack(
        [d_outputs[:, :hidden_size], d_outputs[::-1, hidden_size:]], axis=1
    )

    d_input_proj = np.empty(
        (len(step_cache), 2, 3 * hidden_size, len(d_logits)), inputs.dtype
    )
    d_hidden_proj = np.empty_like(d_input_proj)
    d_carry = 0
    for step, (gates, recurrent_term, candidate) in reversed(
        list(enumerate(step_cache))
    ):
        reset = gates[:, :hidden_size]
        update = gates[:, hidden_size:]
        d_state = d_states[step] + d_carry
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_gates = np.concatenate(
            [d_candidate * recurrent_term, d_state * (states[step] - candidate)], 1
        )
        d_gates *= gates * (1 - gates)
        np.concatenate([d_gates, d_candidate], axis=1, out=d_input_proj[step])
        np.concatenate([d_gates, d_candidate * reset], axis=1, out=d_hidden_proj[step])
        d_carry = d_state * update + network.from_state.mT @ d_hidden_proj[step]

    d_inputs = network.from_input.mT @ d_input_proj
    d_network = Network(
        from_input=(d_input_proj @ inputs.mT).sum(axis=0),
        from_state=(d_hidden_proj @ states[:-1].mT).sum(axis=0),
        gate_bias=d_input_proj.sum(axis=(0, 3))[..., None],
        attention=np.einsum("sfw,sw->f", outputs, d_attn_scores),
        readout=np.einsum("sfw,sw->f", outputs, d_step_logits),
        readout_bias=d_logits.sum(keepdims=True),
    )
    return d_network, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the network's weights in place."""

    def __init__(self, network: Network) -> None:
        self._network, self._steps = network, 0
        self._means = [np.zeros_like(weights) for weights in network]
        self._squares = [np.zeros_like(weights) for weights in network]

    def step(self, grads: Network, learning_rate: float) -> None:
        """Apply one update, changing each weight by at most about `learning_rate`."""
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        moments = zip(self._means, self._squares)
        for weights, grad, (exp_avg, exp_avg_sq) in zip(self._network, grads, moments):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.001 * (grad**2 - exp_avg_sq)
            weights -= learning_rate * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
