"""Logistic regression on a bounded sample, with a penalty on score changes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Sparse(NamedTuple):
    """A matrix as the rows, columns and values of its entries."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def transposed_times(self, errors: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * errors[self.rows], width)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(
    data: Sparse, labels: np.ndarray, width: int, ridge: float = 1e-4, rounds: int = 300,
    changes: Sparse | None = None, change_penalty: float = 0.0,
) -> tuple[np.ndarray, float]:
    """Weights and intercept. Each row of ``changes`` is a difference between two texts whose scores should agree."""
    weights, bias = np.zeros(width), 0.0
    if not len(labels):
        return weights, bias
    mean, spread = np.zeros(width + 1), np.zeros(width + 1)
    for t in range(1, rounds + 1):
        errors = (sigmoid(data.times(weights) + bias) - labels) / len(labels)
        slope = np.append(data.transposed_times(errors, width) + ridge * weights, errors.sum())
        if changes is not None and changes.height:
            slope[:-1] += change_penalty * changes.transposed_times(changes.times(weights), width) / changes.height
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        step = 0.1 * (mean / (1 - 0.9**t)) / (np.sqrt(spread / (1 - 0.99**t)) + 1e-8)
        weights, bias = weights - step[:-1], bias - step[-1]
    return weights, float(bias)
