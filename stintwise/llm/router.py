"""A classifier with one hidden layer that predicts which partitions contain a vector's neighbours."""

from typing import NamedTuple

import numpy as np

_HIDDEN = 128
_STEPS = 600
_BATCH_ROWS = 256
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.1
# Clip the scaled inputs to this magnitude so that a single outlier can't destabilise training.
_INPUT_CLIP = 10.0


class Router(NamedTuple):
    """Input scaling parameters and the weights and biases of both layers."""

    centre: np.ndarray
    spread: float
    parameters: list[np.ndarray]

    def _layers(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.parameters
        inputs = np.clip(
            (vectors - self.centre) / self.spread, -_INPUT_CLIP, _INPUT_CLIP
        )
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return inputs, hidden, hidden @ output_weights + output_bias

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions by descending probability for each vector."""
        return np.argsort(-self._layers(vectors)[2], axis=1, kind="stable").astype(
            np.int32
        )

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return the most probable partition for each vector."""
        return self._layers(vectors)[2].argmax(axis=1).astype(np.int32)

    def gradients(self, vectors: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each parameter."""
        inputs, hidden, logits = self._layers(vectors)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        logit_grad = (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets
        ) / len(vectors)
        hidden_grad = logit_grad @ self.parameters[2].T * (hidden > 0)
        return [
            inputs.T @ hidden_grad,
            hidden_grad.sum(axis=0),
            hidden.T @ logit_grad,
            logit_grad.sum(axis=0),
        ]


def train_router(vectors: np.ndarray, targets: np.ndarray, seed: int) -> Router:
    """Train a router with AdamW, given a target probability distribution over the partitions for each vector."""
    rng, (num_rows, dimension), num_partitions = (
        np.random.default_rng(seed),
        vectors.shape,
        targets.shape[1],
    )
    centre = np.median(vectors, axis=0)
    spread = float(np.median(np.abs(vectors - centre).mean(axis=1))) or 1.0
    hidden_weights = rng.normal(0, dimension**-0.5, (dimension, _HIDDEN))
    router = Router(
        centre,
        spread,
        [
            hidden_weights,
            np.zeros(_HIDDEN),
            np.zeros((_HIDDEN, num_partitions)),
            np.zeros(num_partitions),
        ],
    )
    first_moments, second_moments = (
        [np.zeros_like(param) for param in router.parameters] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(num_rows, size=_BATCH_ROWS)
        grads = router.gradients(vectors[batch_indices], targets[batch_indices])
        for param, grad, first_moment, second_moment in zip(
            router.parameters, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            direction = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
            param -= (
                _LEARNING_RATE
                * (1 - step / _STEPS)
                * (direction + _WEIGHT_DECAY * param)
            )
    return router
