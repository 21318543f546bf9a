"""Logistic regression over hashed features, learned one example at a time."""

from __future__ import annotations

import numpy as np


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(margin, -35.0, 35.0)))


class FollowTheRegularisedLeader:
    """Per-coordinate FTRL-proximal updates for sparse examples.

    Weights whose summed gradient stays under ``l1`` are exactly zero, so
    features that carry no signal drop out of the model.
    """

    def __init__(self, size: int, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.5, l2: float = 0.1):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        # The last coordinate is the intercept; it is not regularised.
        self.z = np.zeros(size + 1)
        self.n = np.zeros(size + 1)

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - self.l1, 0.0) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def _intercept(self) -> float:
        return float(-self.z[-1] * self.alpha / (self.beta + np.sqrt(self.n[-1])))

    def learn(self, features: np.ndarray, values: np.ndarray, label: int) -> None:
        """Update with one example whose ``features`` are distinct."""
        z, n = self.z[features], self.n[features]
        weights, intercept = self._weights(z, n), self._intercept()
        error = float(sigmoid(np.dot(weights, values) + intercept)) - label
        gradient = error * values
        grown = n + gradient * gradient
        self.z[features] = z + gradient - (np.sqrt(grown) - np.sqrt(n)) / self.alpha * weights
        self.n[features] = grown
        grown_last = self.n[-1] + error * error
        self.z[-1] += error - (np.sqrt(grown_last) - np.sqrt(self.n[-1])) / self.alpha * intercept
        self.n[-1] = grown_last

    def weights(self) -> np.ndarray:
        """All weights, the intercept last."""
        weights = self._weights(self.z, self.n)
        weights[-1] = self._intercept()
        return weights.astype(np.float32)
