"""AdaGrad optimizer used to train this package's models."""

from __future__ import annotations

import numpy as np


class AdaGrad:
    """Gradient descent with per-weight learning rates that decay as squared gradients accumulate.

    This lets rare features learn as fast as common ones. Gradients that are small relative to
    `damping` produce proportionally small updates. `weights` is updated in place.
    """

    def __init__(
        self, weights: np.ndarray, learning_rate: float, damping: float = 1.0
    ) -> None:
        self.weights, self.rate = weights, learning_rate
        self._squares = np.full_like(weights, damping**2)

    def descend(self, gradient: np.ndarray) -> None:
        self._squares += gradient**2
        self.weights -= self.rate * gradient / np.sqrt(self._squares)

    def descend_at(self, indices: np.ndarray, gradient: np.ndarray) -> None:
        """Apply a sparse update to the rows at `indices`, which must be unique."""
        self._squares[indices] = squared_sums = (
            self._squares.take(indices, axis=0) + gradient**2
        )
        step = self.rate * gradient / np.sqrt(squared_sums)
        self.weights[indices] = self.weights.take(indices, axis=0) - step
