"""Shared utilities for the NumPy networks: the sigmoid function and the Adam optimiser (Kingma and Ba 2015)."""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def minimise(
    weights: Weights,
    gradient_fn: Callable[[], Weights],
    steps: int,
    learning_rate: float,
    l2: float = 0,
) -> None:
    """Update `weights` in place with Adam, applying L2 regularisation to the weight matrices.

    The learning rate decays linearly towards 0 over the second half of training.
    """
    first_moments, second_moments = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            learning_rate
            * min(1, 2 * (steps + 1 - step) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in gradient_fn().items():
            if gradient.ndim > 1:
                gradient = gradient + l2 * weights[name]
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient * gradient - second_moments[name])
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-6)
            )
