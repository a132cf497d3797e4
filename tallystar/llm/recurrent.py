"""A bidirectional GRU with attention pooling, and an Adam optimizer to train it.

Inputs have shape (step, window, feature) and masks have shape (step, window). Padded steps leave
the hidden state unchanged.
"""

from dataclasses import dataclass, field

import numpy as np

from tallystar.llm.boosting import sigmoid

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize the weights. Axis 0 of the GRU weights is the direction: forward, backward."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_size, input_size),
        "recurrent": sample_normal(2, 3 * hidden_size, hidden_size),
        "bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": sample_normal(2 * hidden_size),
        "output": sample_normal(2 * hidden_size),
        "output_bias": np.zeros(1, np.float32),
    }


def _reverse_backward_direction(bidirectional: np.ndarray) -> np.ndarray:
    """Flip the backward direction's time axis to convert between token and processing order."""
    return np.stack([bidirectional[:, 0], bidirectional[::-1, 1]], axis=1)


class ForwardPass:
    """Compute `logits` for a batch of windows. `remember` caches activations for `gradients`."""

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        remember: bool = False,
    ):
        self._weights, self._cells = weights, []
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        (n_steps, n_windows), hidden_size = mask.shape, weights["recurrent"].shape[2]
        self._history = np.zeros((n_steps + 1, 2, hidden_size, n_windows), inputs.dtype)
        token_mask = np.stack([mask, mask[::-1]], axis=1)[:, :, None].astype(
            inputs.dtype
        )
        for step, state in enumerate(self._history[:-1]):
            input_proj = weights["input"] @ self._inputs[step].mT + weights["bias"]
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(
                input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size]
            )
            update = gates[:, :hidden_size] * token_mask[step]
            reset = gates[:, hidden_size:]
            candidate = np.tanh(
                input_proj[:, -hidden_size:] + reset * hidden_proj[:, -hidden_size:]
            )
            self._history[step + 1] = state + update * (candidate - state)
            if remember:
                self._cells.append(
                    (update, reset, candidate, hidden_proj[:, -hidden_size:])
                )

        self._states = _reverse_backward_direction(self._history[1:]).reshape(
            n_steps, 2 * hidden_size, n_windows
        )
        scores = np.where(mask, weights["attention"] @ self._states, -1e4)
        attention = np.exp(scores - scores.max(axis=0))
        self._attention = attention / attention.sum(axis=0)
        self._values = weights["output"] @ self._states
        self._pooled = (self._attention * self._values).sum(axis=0)
        self.logits = self._pooled + weights["output_bias"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate through time and return the loss gradients for the weights and inputs."""
        weights = self._weights
        grad_values = grad_logits * self._attention
        grad_scores = grad_values * (self._values - self._pooled)
        grad_states = (
            weights["output"][:, None] * grad_values[:, None]
            + weights["attention"][:, None] * grad_scores[:, None]
        )
        grad_states = _reverse_backward_direction(
            grad_states.reshape(self._history[1:].shape)
        )

        grad_input_proj = []
        grad_hidden_proj = []
        grad_state = 0
        for step, (update, reset, candidate, candidate_proj) in reversed(
            list(enumerate(self._cells))
        ):
            grad_state = grad_state + grad_states[step]
            grad_delta = grad_state * update
            grad_candidate = grad_delta * (1 - candidate * candidate)
            grad_update = grad_delta * (candidate - self._history[step]) * (1 - update)
            grad_candidate_proj = grad_candidate * reset
            grad_reset = grad_candidate_proj * candidate_proj * (1 - reset)
            grad_input_proj.append(
                np.concatenate([grad_update, grad_reset, grad_candidate], axis=1)
            )
            grad_hidden_proj.append(
                np.concatenate([grad_update, grad_reset, grad_candidate_proj], axis=1)
            )
            grad_state = (
                grad_state - grad_delta + weights["recurrent"].mT @ grad_hidden_proj[-1]
            )

        grad_input_proj = np.stack(grad_input_proj[::-1])
        grad_hidden_proj = np.stack(grad_hidden_proj[::-1])
        grad_weights = {
            "input": (grad_input_proj @ self._inputs).sum(axis=0),
            "recurrent": (grad_hidden_proj @ self._history[:-1].mT).sum(axis=0),
            "bias": grad_input_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("shw,sw->h", self._states, grad_scores),
            "output": np.einsum("shw,sw->h", self._states, grad_values),
            "output_bias": grad_logits.sum(keepdims=True),
        }
        return grad_weights, _reverse_backward_direction(
            grad_input_proj.mT @ weights["input"]
        ).sum(axis=1)


@dataclass
class Adam:
    """Adam optimizer that updates `weights` in place (Kingma and Ba, ICLR 2015)."""

    weights: Weights
    steps: int = 0
    moments: dict = field(default_factory=dict)

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self.steps += 1
        for name, gradient in gradients.items():
            exp_avg, exp_avg_sq = self.moments.get(name, (0, 0))
            exp_avg = 0.9 * exp_avg + 0.1 * gradient
            exp_avg_sq = 0.99 * exp_avg_sq + 0.01 * gradient**2
            self.moments[name] = exp_avg, exp_avg_sq
            scale = np.sqrt(exp_avg_sq / (1 - 0.99**self.steps)) + 1e-6
            self.weights[name] -= (
                learning_rate * exp_avg / (1 - 0.9**self.steps) / scale
            )
