"""Sparse logistic regression trained with FTRL-Proximal.

See McMahan et al., "Ad click prediction: a view from the trenches" (2013).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser with per-coordinate learning rate ``alpha / (beta + sqrt(n))``.

    As in the paper, ``n`` is the sum of squared gradients and ``z`` is the adjusted gradient sum.
    A weight is exactly zero unless ``abs(z)`` exceeds ``l1``.
    """

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 0.01
    epochs: int = 5

    def fit(
        self,
        examples: Sequence[np.ndarray],
        labels: Sequence[int],
        feature_values: np.ndarray,
    ) -> np.ndarray:
        """Fit the model and return one weight per feature.

        Each example is an array of feature indices, where every occurrence of ``i`` contributes ``feature_values[i]``.
        """
        feature_counts = [
            np.unique(features, return_counts=True) for features in examples
        ]
        z = np.zeros(len(feature_values))
        n = np.zeros(len(feature_values))
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for row in rng.permutation(len(examples)):
                features, counts = feature_counts[row]
                x = feature_values[features] * counts
                active_z = z[features]
                active_n = n[features]
                sqrt_n = np.sqrt(active_n)
                weights = self._weights(active_z, sqrt_n)
                gradient = (0.5 + 0.5 * math.tanh(weights @ x / 2) - labels[row]) * x
                n[features] = active_n = active_n + gradient**2
                z[features] = (
                    active_z
                    + gradient
                    - (np.sqrt(active_n) - sqrt_n) / self.alpha * weights
                )
        return self._weights(z, np.sqrt(n))

    def _weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + sqrt_n) / self.alpha + self.l2
        )
