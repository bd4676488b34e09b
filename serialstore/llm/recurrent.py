"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Both directions run side by side: arrays lead with a direction axis, and the second
direction reads its window from the end.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 8


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def initial(inputs: int, seed: int = 0) -> dict[str, np.ndarray]:
    """Parameters: gate weights for inputs and states, attention and output."""
    draw = np.random.default_rng(seed)
    normal = lambda *shape: (draw.normal(size=shape) / np.sqrt(shape[-2] if len(shape) > 1 else shape[0])).astype(np.float32)
    return {
        "input": normal(2, inputs, 3 * HIDDEN),
        "bias": np.zeros((2, 1, 3 * HIDDEN), np.float32),
        "gates": normal(2, HIDDEN, 2 * HIDDEN),
        "state": normal(2, HIDDEN, HIDDEN),
        "attention": normal(2 * HIDDEN),
        "output": normal(2 * HIDDEN),
        "offset": np.zeros(1, np.float32),
    }


def run(p: dict[str, np.ndarray], projected: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States (windows, words, 2 * HIDDEN) for gate inputs (2, words, windows, 3 * HIDDEN)."""
    _, words, windows, _ = projected.shape
    state = np.zeros((2, windows, HIDDEN), np.float32)
    states = np.empty((words, 2, windows, HIDDEN), np.float32)
    for t in range(words):
        # Direction 1 takes the words from the end.
        x = np.stack((projected[0, t], projected[1, words - 1 - t]))
        gates = sigmoid(x[..., : 2 * HIDDEN] + state @ p["gates"])
        keep, reset = gates[..., :HIDDEN], gates[..., HIDDEN:]
        new = np.tanh(x[..., 2 * HIDDEN :] + (reset * state) @ p["state"])
        if trace is not None:
            trace.append((state, keep, reset, new))
        state = new + keep * (state - new)
        states[t] = state
    return np.concatenate((states[:, 0], states[::-1, 1]), axis=-1).transpose(1, 0, 2)


def pool(p: dict[str, np.ndarray], states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Attention weights, pooled states and the logit of each window."""
    weight = states @ p["attention"]
    weight = np.exp(weight - weight.max(axis=1, keepdims=True))
    weight /= weight.sum(axis=1, keepdims=True)
    pooled = (weight[..., None] * states).sum(axis=1)
    return weight, pooled, pooled @ p["output"] + p["offset"]


def gradients(p: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean logistic loss of windows ``x`` (windows, words, inputs) with labels ``y``, and its gradients."""
    by_word = x.transpose(1, 0, 2)
    words, trace = len(by_word), []
    projected = by_word[None] @ p["input"][:, None] + p["bias"][:, None]
    states = run(p, projected, trace)
    weight, pooled, logit = pool(p, states)
    loss = float(np.mean(np.logaddexp(0, logit) - y * logit))
    slope = (sigmoid(logit) - y) / len(y)
    grad = {name: np.zeros_like(value) for name, value in p.items()}
    grad["output"], grad["offset"] = slope @ pooled, slope.sum(keepdims=True)
    to_pooled = slope[:, None] * p["output"]
    to_weight = (states * to_pooled[:, None]).sum(axis=-1)
    to_weight = weight * (to_weight - (weight * to_weight).sum(axis=1, keepdims=True))
    grad["attention"] = np.einsum("bt,bth->h", to_weight, states)
    to_states = weight[..., None] * to_pooled[:, None] + to_weight[..., None] * p["attention"]
    back = np.zeros_like(trace[0][0])
    for t in range(words - 1, -1, -1):
        before, keep, reset, new = trace[t]
        back = back + np.stack((to_states[:, t, :HIDDEN], to_states[:, words - 1 - t, HIDDEN:]))
        to_new = back * (1 - keep) * (1 - new**2)
        to_keep = back * (before - new) * keep * (1 - keep)
        through = to_new @ p["state"].transpose(0, 2, 1)
        to_reset = through * before * reset * (1 - reset)
        to_gates = np.concatenate((to_keep, to_reset), axis=-1)
        grad["state"] += (reset * before).transpose(0, 2, 1) @ to_new
        grad["gates"] += before.transpose(0, 2, 1) @ to_gates
        to_input = np.concatenate((to_gates, to_new), axis=-1)
        grad["input"] += np.stack((by_word[t].T @ to_input[0], by_word[words - 1 - t].T @ to_input[1]))
        grad["bias"] += to_input.sum(axis=1, keepdims=True)
        back = back * keep + through * reset + to_gates @ p["gates"].transpose(0, 2, 1)
    return loss, grad


def train(x: np.ndarray, y: np.ndarray, epochs: int = 6, batch: int = 256, rate: float = 0.01) -> dict[str, np.ndarray]:
    """Fit the network by Adam on windows ``x`` with labels ``y``."""
    p = initial(x.shape[-1])
    mean = {name: np.zeros_like(value) for name, value in p.items()}
    square = {name: np.zeros_like(value) for name, value in p.items()}
    draw, step = np.random.default_rng(0), 0
    for _ in range(epochs):
        order = draw.permutation(len(y))
        for start in range(0, len(y), batch):
            chosen = order[start : start + batch]
            _, grad = gradients(p, x[chosen], y[chosen])
            step += 1
            for name, g in grad.items():
                mean[name] = 0.9 * mean[name] + 0.1 * g
                square[name] = 0.99 * square[name] + 0.01 * g**2
                scale = np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8
                p[name] = (p[name] - rate * mean[name] / (1 - 0.9**step) / scale).astype(np.float32)
    return p
