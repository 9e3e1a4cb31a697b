"""Adam optimiser used to train the small models in this package."""

from collections.abc import Sequence

import numpy as np

_BETA1 = 0.9
_BETA2 = 0.98


class Adam:
    """Updates parameters in place. The learning rate decays linearly to zero over the second half of `steps`."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float, steps: int):
        self._states = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = rate
        self._steps = steps
        self._taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one update, given one gradient per parameter."""
        learning_rate = self._rate * min(1, 2 * (1 - self._taken / self._steps))
        self._taken += 1
        for (param, first_moment, second_moment), gradient in zip(
            self._states, gradients, strict=True
        ):
            first_moment += (1 - _BETA1) * (gradient - first_moment)
            second_moment += (1 - _BETA2) * (gradient**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - _BETA2**self._taken)) + 1e-8
            param -= learning_rate * first_moment / (1 - _BETA1**self._taken) / scale
