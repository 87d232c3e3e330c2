"""NumPy implementations of a gated recurrent unit (GRU) layer, backpropagation through time and the Adam optimiser."""

from collections.abc import Mapping

import numpy as np

from blotter.llm.ragged import run_offsets

Weights = dict[str, np.ndarray]


def random_weights(rng: np.random.Generator, scale: float, *shape: int) -> np.ndarray:
    """Return normally distributed float32 weights with standard deviation `scale`."""
    return scale * rng.standard_normal(shape, np.float32)


def init_layer(
    rng: np.random.Generator,
    name: str,
    input_size: int,
    hidden_size: int,
    memory: float,
) -> Weights:
    """Initialise update, reset and candidate weights. Update biases span 0 to `memory` to vary the units' timescales."""
    bias = np.zeros((3, 1, hidden_size), np.float32)
    bias[0] = np.linspace(0, memory, hidden_size)
    return {
        f"{name}.input": random_weights(
            rng, input_size**-0.5, 3, input_size, hidden_size
        ),
        f"{name}.recurrent": random_weights(
            rng, 0.5 * hidden_size**-0.5, 3, hidden_size, hidden_size
        ),
        f"{name}.bias": bias,
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def _gate_scale_factors(dtype: np.dtype) -> np.ndarray:
    """Return factors that fold the input scaling of `sigmoid` into the weights, saving a multiplication per step."""
    return np.array([0.5, 0.5, 1], dtype)[:, None, None]


class GruInferenceLayer:
    """Inference-only GRU layer that precomputes the input projection for each row of an embedding table."""

    def __init__(self, weights: Weights, name: str, embeddings: np.ndarray) -> None:
        input_proj = embeddings @ weights[f"{name}.input"] + weights[f"{name}.bias"]
        self._driven = input_proj * _gate_scale_factors(input_proj.dtype)
        self._recurrent = weights[f"{name}.recurrent"] / 2

    def states(self, ids: np.ndarray, state: np.ndarray | None = None) -> np.ndarray:
        """Return the `GruForwardPass` hidden states for `ids` of shape (step, sequence), without caching activations."""
        states = np.empty((*ids.shape, self._recurrent.shape[-1]), self._driven.dtype)
        state = np.zeros_like(states[0]) if state is None else state
        activations = np.empty((3, *state.shape), states.dtype)
        gates, (twice_update, twice_reset, candidate) = activations[:2], activations
        one = np.array(1, activations.dtype)
        half = np.array(0.5, activations.dtype)
        for step_ids, next_state in zip(ids, states):
            input_proj = self._driven.take(step_ids, axis=1)
            np.matmul(state, self._recurrent, out=activations)
            gates += input_proj[:2]
            np.tanh(gates, out=gates)
            gates += one
            candidate *= twice_reset
            candidate += input_proj[2]
            np.tanh(candidate, out=candidate)
            state = np.subtract(state, candidate, out=next_state)
            state *= twice_update
            state *= half
            state += candidate
        return states


class GruForwardPass:
    """GRU forward pass over `inputs` of shape (step, sequence, feature). `states` holds each step's hidden state.

    The initial `state` defaults to zeros. Where `continuation_mask` is 0, the state is zeroed before that step.
    """

    def __init__(
        self,
        weights: Weights,
        name: str,
        inputs: np.ndarray,
        state: np.ndarray | None = None,
        continuation_mask: np.ndarray | None = None,
    ) -> None:
        self._name = name
        self._inputs = inputs
        self._continues = continuation_mask
        self._input_weights = weights[f"{name}.input"]
        self._recurrent = weights[f"{name}.recurrent"]
        self.states = np.empty(
            (*inputs.shape[:2], self._recurrent.shape[-1]), inputs.dtype
        )
        state = np.zeros_like(self.states[0]) if state is None else state
        gate_scales = _gate_scale_factors(inputs.dtype)
        input_weights = self._input_weights * gate_scales
        recurrent_weights = self._recurrent * gate_scales
        bias = (weights[f"{name}.bias"] * gate_scales).repeat(len(state), axis=1)
        hidden_proj, self._trace = np.empty_like(bias), []
        for step, features in enumerate(inputs):
            prev_state = (
                state
                if continuation_mask is None or continuation_mask[step].all()
                else state * continuation_mask[step]
            )
            input_proj = features @ input_weights
            input_proj += bias
            np.matmul(prev_state, recurrent_weights, out=hidden_proj)
            gates, (update, reset, candidate) = input_proj[:2], input_proj
            gates += hidden_proj[:2]
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            candidate += np.multiply(reset, hidden_proj[2], out=hidden_proj[0])
            np.tanh(candidate, out=candidate)
            state = np.subtract(prev_state, candidate, out=self.states[step])
            state *= update
            state += candidate
            self._trace.append(
                (prev_state, update, reset, candidate, hidden_proj[2].copy())
            )

    def backward(self, d_states: np.ndarray) -> tuple[np.ndarray, Weights]:
        """Backpropagate `d_states` and return the input and weight gradients. The initial state gets no gradient."""
        d_input_proj = np.empty((len(d_states), 3, *d_states.shape[1:]), d_states.dtype)
        d_recurrent = np.zeros_like(self._recurrent)
        recurrent_t = self._recurrent.swapaxes(1, 2).copy()
        d_prev_state = 0
        for step in reversed(range(len(d_states))):
            prev_state, update, reset, candidate, hidden_proj = self._trace[step]
            d_state = d_states[step] + d_prev_state
            d_proj = d_input_proj[step]
            d_skip = d_state * update
            d_candidate = (d_state - d_skip) * (1 - candidate * candidate)
            np.multiply(d_skip * (prev_state - candidate), 1 - update, out=d_proj[0])
            np.multiply(d_candidate * hidden_proj * reset, 1 - reset, out=d_proj[1])
            # The reset gate scales only the candidate's hidden projection, not its input projection.
            np.multiply(d_candidate, reset, out=d_proj[2])
            d_recurrent += prev_state.T @ d_proj
            d_prev_state, *other_terms = d_proj @ recurrent_t
            for term in (*other_terms, d_skip):
                d_prev_state += term
            d_proj[2] = d_candidate
            if self._continues is not None and not self._continues[step].all():
                d_prev_state *= self._continues[step]
        gradients = {
            f"{self._name}.input": (
                self._inputs.swapaxes(1, 2)[:, None] @ d_input_proj
            ).sum(axis=0),
            f"{self._name}.recurrent": d_recurrent,
            f"{self._name}.bias": d_input_proj.sum(axis=0).sum(axis=1, keepdims=True),
        }
        return (d_input_proj @ self._input_weights.swapaxes(1, 2).copy()).sum(
            axis=1
        ), gradients


def row_gradients(
    ids: np.ndarray, d_embeddings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct embedding row indices in `ids` and the summed gradient for each."""
    order = ids.ravel().argsort(kind="stable")
    sorted_ids = ids.ravel()[order]
    starts = run_offsets(sorted_ids)[:-1]
    return sorted_ids[starts], np.add.reduceat(
        d_embeddings.reshape(-1, d_embeddings.shape[-1])[order], starts
    )


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates `weights` in place."""

    def __init__(self, weights: Weights, epsilon: float = 1e-6) -> None:
        self._weights = weights
        self._epsilon = epsilon
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(
        self,
        gradients: Weights,
        sparse_rows: Mapping[str, np.ndarray],
        learning_rate: float,
    ) -> None:
        """Apply one update. For tables listed in `sparse_rows`, the gradient covers only the given rows."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            rows, (first_moments, second_moments) = (
                sparse_rows.get(name, slice(None)),
                self._moments[name],
            )
            m = first_moments[rows]
            v = second_moments[rows]
            delta = 0.1 * gradient
            m *= 0.9
            m += delta
            v *= 0.99
            v += np.multiply(
                np.multiply(gradient, 0.01, out=delta), gradient, out=delta
            )
            first_moments[rows], second_moments[rows] = m, v
            denominator = np.sqrt(v)
            denominator += self._epsilon
            self._weights[name][rows] -= np.divide(
                np.multiply(m, learning_rate, out=delta), denominator, out=delta
            )
