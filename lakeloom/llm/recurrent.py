"""A bidirectional gated recurrent network with attention pooling, and its gradients, in numpy.

Arrays are laid out as (position, feature, window), so that every step works on long contiguous rows.
The two directions are stacked and advance together.
"""

from collections.abc import Callable, Mapping

import numpy as np

from lakeloom.llm.training import sigmoid

Arrays = dict[str, np.ndarray]


def new_network(inputs: int, hidden: int, random: np.random.Generator) -> Arrays:
    """Random weights for ``inputs`` features per position and ``hidden`` units per direction."""

    def drawn(*shape: int) -> np.ndarray:
        return random.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": drawn(2, 3 * hidden, inputs),
        "recurrent": drawn(2, 3 * hidden, hidden) / 2,
        "gate_bias": np.zeros((2, 3 * hidden, 1), np.float32),
        "attention": drawn(hidden, 2 * hidden),
        "query": np.zeros(hidden, np.float32),
        "output": np.zeros(2 * hidden, np.float32),
        "bias": np.zeros(1, np.float32),
    }


def _outer_sum(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The outer products of two arrays' features, summed over positions and windows."""
    return (left @ right.mT).sum(axis=0)


def run_network(
    weights: Mapping[str, np.ndarray],
    inputs: np.ndarray,
    lengths: np.ndarray,
    training: bool = False,
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Arrays, np.ndarray]]]:
    """The logit of each window, whose positions beyond its length get no attention.

    When ``training``, the function that comes with them takes the loss's slope at each logit and gives
    the gradients of the weights and of the inputs.
    """
    positions, _, windows = inputs.shape
    size = len(weights["query"])
    fed = np.stack([inputs, inputs[::-1]], axis=1)
    states = np.zeros((positions + 1, 2, size, windows), inputs.dtype)
    tape = []
    for position, before in enumerate(states[:-1]):
        direct, echo = (
            weights["input"] @ fed[position] + weights["gate_bias"],
            weights["recurrent"] @ before,
        )
        gates = sigmoid(direct[:, size:] + echo[:, size:])
        keep, reset = gates[:, :size], gates[:, size:]
        candidate = np.tanh(direct[:, :size] + reset * echo[:, :size])
        np.add(candidate, keep * (before - candidate), out=states[position + 1])
        if training:
            tape.append((keep, reset, candidate, echo[:, :size]))

    contexts = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    keys = np.tanh(weights["attention"] @ contexts)
    energies = np.where(
        np.arange(positions)[:, None] < np.maximum(lengths, 1),
        weights["query"] @ keys,
        -np.inf,
    )
    shares = np.exp(energies - energies.max(axis=0))
    shares /= shares.sum(axis=0)
    votes = weights["output"] @ contexts
    pooled = (shares * votes).sum(axis=0)

    def backward(slopes: np.ndarray) -> tuple[Arrays, np.ndarray]:
        d_votes = (shares * slopes)[:, None]
        d_energies = d_votes * (votes - pooled)[:, None]
        d_keys = d_energies * weights["query"][:, None] * (1 - keys * keys)
        d_contexts = (
            d_votes * weights["output"][:, None] + weights["attention"].T @ d_keys
        )
        d_states = np.stack([d_contexts[:, :size], d_contexts[::-1, size:]], axis=1)

        d_direct, d_echo = np.empty((2, positions, 2, 3 * size, windows), inputs.dtype)
        carried = 0
        for position in reversed(range(positions)):
            keep, reset, candidate, echo = tape[position]
            d_state = d_states[position] + carried
            d_candidate = d_state * (1 - keep) * (1 - candidate * candidate)
            d_keep = d_state * (states[position] - candidate) * keep * (1 - keep)
            d_reset = d_candidate * echo * reset * (1 - reset)
            np.concatenate(
                [d_candidate, d_keep, d_reset], axis=1, out=d_direct[position]
            )
            np.concatenate(
                [d_candidate * reset, d_keep, d_reset], axis=1, out=d_echo[position]
            )
            carried = d_state * keep + weights["recurrent"].mT @ d_echo[position]

        gradients = {
            "input": _outer_sum(d_direct, fed),
            "recurrent": _outer_sum(d_echo, states[:-1]),
            "gate_bias": d_direct.sum(axis=(0, 3))[..., None],
            "attention": _outer_sum(d_keys, contexts),
            "query": _outer_sum(d_energies, keys)[0],
            "output": _outer_sum(d_votes, contexts)[0],
            "bias": slopes.sum(keepdims=True),
        }
        d_fed = weights["input"].mT @ d_direct
        return gradients, d_fed[:, 0] + d_fed[::-1, 1]

    return pooled + weights["bias"], backward
