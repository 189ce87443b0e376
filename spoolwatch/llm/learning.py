"""Numerical utilities shared by the trained models."""

from collections.abc import Sequence

import numpy as np


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    """Convert logits to probabilities along an axis."""
    exp_logits = np.exp(logits - logits.max(axis=axis, keepdims=True))
    return exp_logits / exp_logits.sum(axis=axis, keepdims=True)


class Adam:
    """Adam optimizer that updates parameter arrays in place, each with its own learning rate."""

    def __init__(
        self, parameters: Sequence[tuple[np.ndarray, float | np.ndarray]]
    ) -> None:
        self._parameters = parameters
        self._moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param, _ in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one optimization step, given a gradient for each parameter array."""
        self._steps += 1
        for (param, learning_rate), (first_moment, second_moment), gradient in zip(
            self._parameters, self._moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= (
                learning_rate
                * first_moment
                / (1 - 0.9**self._steps)
                / (np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-12)
            )
