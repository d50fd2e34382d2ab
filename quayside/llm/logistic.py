"""Logistic regression on a bounded table of features."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Logistic(NamedTuple):
    """Weights on standardised features, the constant last."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def odds(self, features: np.ndarray) -> np.ndarray:
        """Log-odds of label 1; values far beyond the training range count as at its edge."""
        scaled = np.clip((features - self.centre) / self.scale, -8, 8)
        return scaled @ self.weights[:-1] + self.weights[-1]


def fit(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0, rounds: int = 30) -> Logistic:
    """Newton's method with a ridge penalty; without both labels every text gets even odds."""
    width = features.shape[1]
    if len(np.unique(labels)) < 2:
        return Logistic(np.zeros(width), np.ones(width), np.zeros(width + 1))
    start = Logistic(features.mean(axis=0), np.maximum(features.std(axis=0), 1e-6), np.zeros(width + 1))
    scaled = np.column_stack((np.clip((features - start.centre) / start.scale, -8, 8), np.ones(len(features))))
    ridge = np.diag([penalty] * width + [1e-6])
    weights = start.weights
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(scaled @ weights, -30, 30)))
        slope = scaled.T @ (labels - chance) - ridge @ weights
        step = np.linalg.solve((scaled.T * (chance * (1 - chance) + 1e-9)) @ scaled + ridge, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-8:
            break
    return start._replace(weights=weights)
