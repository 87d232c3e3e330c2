"""A GRU language model over a fixed number of token slots, with a class-factored softmax.

The model predicts the next slot's class and then its index within that class, so each token needs two small softmaxes.
Documents are slot sequences terminated by `END`, which also serves as the start token and resets the hidden state.
"""

import math
from itertools import pairwise

import numpy as np

from blotter.llm.gru import (
    Adam,
    GruForwardPass,
    GruInferenceLayer,
    Weights,
    init_layer,
    random_weights,
    row_gradients,
)
from blotter.llm.ragged import run_offsets

END = 0

_TRAINING_WINDOW = 16
_TRAINING_BATCH_SIZE = 256
_MIN_UPDATES = 64
_SCORING_LANES = 256
_SCORED_AT_ONCE = 4096


def initial_weights(
    masses: np.ndarray, n_inputs: int, hidden_size: int, seed: int
) -> Weights:
    """Initialize weights to the unigram model given by the slot `masses`. The class count equals the class size."""
    rng = np.random.default_rng(seed)
    n_slots = len(masses)
    n_classes = math.isqrt(len(masses))
    masses_by_class = np.maximum(masses, 1e-6).reshape(n_classes, n_classes)
    classes = random_weights(rng, 0.05, n_classes, hidden_size + 1)
    members = random_weights(rng, 0.05, n_slots, hidden_size + 1)
    classes[:, -1], members[:, -1] = np.log(masses_by_class.sum(axis=1)), np.log(
        masses_by_class.ravel()
    )
    return {
        "embeddings": random_weights(rng, 0.3, n_slots, n_inputs),
        **init_layer(rng, "gru", n_inputs, hidden_size, memory=3.0),
        "classes": classes,
        "members": members.reshape(n_classes, n_classes, -1),
    }


class FactoredSoftmax:
    """Computes the `log_probabilities` of target slots from the preceding hidden states."""

    def __init__(
        self, weights: Weights, states: np.ndarray, targets: np.ndarray
    ) -> None:
        self._weights = weights
        self._order = targets.argsort(kind="stable")
        self._features = np.ones((len(states), states.shape[1] + 1), states.dtype)
        self._features[:, :-1] = states.take(self._order, axis=0)
        n_classes = len(weights["classes"])
        class_ids, member_ids = np.divmod(targets[self._order], n_classes)
        self._runs = [
            (class_ids[start], slice(start, stop))
            for start, stop in pairwise(run_offsets(class_ids).tolist())
        ]

        logits = np.empty((2, n_classes, len(states)), states.dtype)
        np.matmul(weights["classes"], self._features.T, out=logits[0])
        for class_id, run in self._runs:
            np.matmul(
                weights["members"][class_id],
                self._features[run].T,
                out=logits[1, :, run],
            )
        logits -= logits.max(axis=1, keepdims=True)
        self._chosen = np.stack((class_ids, n_classes + member_ids)).astype(
            np.intp
        ) * len(states) + np.arange(len(states))
        target_logits = logits.take(self._chosen)
        self._odds = np.exp(logits, out=logits)
        self._totals = self._odds.sum(axis=1)
        self.log_probabilities = np.empty(len(states))
        self.log_probabilities[self._order] = (
            target_logits - np.log(self._totals)
        ).sum(axis=0)

    def backward(self) -> tuple[np.ndarray, Weights]:
        """Return the state and weight gradients of the mean negative log-likelihood. Must be called only once."""
        d_logits = np.multiply(
            self._odds, 1 / (len(self._order) * self._totals[:, None]), out=self._odds
        )
        d_logits.ravel()[self._chosen] -= 1 / len(self._order)
        d_features = d_logits[0].T @ self._weights["classes"]
        d_members = np.zeros_like(self._weights["members"])
        for class_id, run in self._runs:
            d_members[class_id] = d_logits[1, :, run] @ self._features[run]
            d_features[run] += (
                d_logits[1, :, run].T @ self._weights["members"][class_id]
            )
        d_states = np.empty_like(d_features[:, :-1])
        d_states[self._order] = d_features[:, :-1]
        return d_states, {"classes": d_logits[0] @ self._features, "members": d_members}


def train(start: Weights, tokens: np.ndarray, rates: tuple[float, float]) -> Weights:
    """Return the weights after one epoch of truncated backpropagation through time.

    The learning rate is interpolated linearly between the two `rates`. Tokens are split into a batch of parallel
    sequences and processed one window at a time. Hidden state carries over between windows, but gradients do not.
    """
    weights = {name: values.copy() for name, values in start.items()}
    batch_size = min(
        max(len(tokens) // (_MIN_UPDATES * _TRAINING_WINDOW), 1), _TRAINING_BATCH_SIZE
    )
    stream = np.resize(tokens, -(-len(tokens) // batch_size) * batch_size)
    targets = stream.reshape(batch_size, -1).T
    inputs = np.roll(stream, 1).reshape(batch_size, -1).T
    optimizer, state = Adam(weights), None
    for window_start in range(0, len(inputs), _TRAINING_WINDOW):
        window = slice(window_start, window_start + _TRAINING_WINDOW)
        state_mask = (inputs[window, :, None] != END).astype(np.float32)
        layer = GruForwardPass(
            weights,
            "gru",
            weights["embeddings"].take(inputs[window], axis=0),
            state,
            state_mask,
        )
        states, state = layer.states, layer.states[-1]
        softmax = FactoredSoftmax(
            weights, states.reshape(-1, states.shape[-1]), targets[window].ravel()
        )
        d_states, gradients = softmax.backward()
        d_inputs, layer_gradients = layer.backward(d_states.reshape(states.shape))
        embedding_rows, gradients["embeddings"] = row_gradients(
            inputs[window], d_inputs
        )
        learning_rate = rates[0] + (rates[1] - rates[0]) * window_start / len(inputs)
        optimizer.step(
            gradients | layer_gradients, {"embeddings": embedding_rows}, learning_rate
        )
    return weights


def log_likelihoods(
    weights: Weights, tokens: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the natural log-probability of each full document, carrying hidden state across windows."""
    sizes = np.diff(offsets)
    layer = GruInferenceLayer(weights, "gru", weights["embeddings"])
    totals = np.zeros(len(sizes))
    longest_first = np.argsort(-sizes, kind="stable")
    for batch_start in range(0, len(sizes), _SCORING_LANES):
        docs = longest_first[batch_start : batch_start + _SCORING_LANES]
        window_start = 0
        state = None
        while len(docs):
            steps = np.arange(
                window_start,
                min(window_start + _SCORED_AT_ONCE // len(docs), sizes[docs[0]]),
            )[:, None]
            valid_mask = steps < sizes[docs]
            positions = offsets[docs] + steps * valid_mask
            states = layer.states(tokens[positions - 1], state)
            softmax = FactoredSoftmax(
                weights, states.reshape(-1, states.shape[-1]), tokens[positions.ravel()]
            )
            totals[docs] += softmax.log_probabilities.reshape(valid_mask.shape).sum(
                axis=0, where=valid_mask
            )
            window_start += len(steps)
            docs, state = (
                docs[sizes[docs] > window_start],
                states[-1, sizes[docs] > window_start],
            )
    return totals
