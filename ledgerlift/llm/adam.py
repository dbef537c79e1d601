"""Adam optimizer (Kingma and Ba, 2015) for models stored as dicts of NumPy arrays."""

import numpy as np

Weights = dict[str, np.ndarray]


class Adam:
    """Adam optimizer that updates ``weights`` in place."""

    def __init__(
        self, weights: Weights, beta1: float = 0.9, beta2: float = 0.99
    ) -> None:
        self._weights = weights
        self._momentum, self._memory = beta1, beta2
        self._mean = {name: np.zeros_like(values) for name, values in weights.items()}
        self._square = {name: np.zeros_like(values) for name, values in weights.items()}
        self._steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one bias-corrected update, changing each weight by roughly ``learning_rate``."""
        self._steps += 1
        learning_rate *= (1 - self._memory**self._steps) ** 0.5 / (
            1 - self._momentum**self._steps
        )
        for name, gradient in gradients.items():
            first_moment = self._mean[name]
            second_moment = self._square[name]
            first_moment += (1 - self._momentum) * (gradient - first_moment)
            second_moment += (1 - self._memory) * (np.square(gradient) - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
