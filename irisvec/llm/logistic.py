"""Logistic regression on a bounded set of sparse rows, for models fitted where the job is submitted."""

from __future__ import annotations

import numpy as np


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_logistic(
    row: np.ndarray, column: np.ndarray, value: np.ndarray, label: np.ndarray, columns: int,
    penalty: float = 1e-4, steps: int = 200, rate: float = 0.1,
) -> tuple[np.ndarray, float]:
    """Weights and intercept for rows given as (row, column, value) entries.

    Both classes weigh the same in total. Full-batch gradient descent
    with per-weight step sizes (Adam); the same input gives the same model.
    """
    y = label.astype(np.float64)
    share = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    weights = np.zeros(columns + 1)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        error = (sigmoid(np.bincount(row, weights[column] * value, len(y)) + weights[-1]) - y) * share
        slope = np.append(np.bincount(column, error[row] * value, columns) + penalty * weights[:-1], error.sum())
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def calibrate(score: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that turn scores into probabilities (Platt scaling, by Newton's method).

    Targets are pulled in from 0 and 1 so that separable scores keep a finite slope.
    """
    ones, zeros = label.sum(), (1 - label).sum()
    if not ones or not zeros:
        return 1.0, 0.0
    target = np.where(label == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    x = np.stack([score, np.ones_like(score)], 1)
    fit = np.array([1.0, 0.0])
    ridge = np.eye(2) * 1e-3
    for _ in range(50):
        p = sigmoid(x @ fit)
        change = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (target - p) - ridge @ (fit - [1.0, 0.0]))
        fit += np.clip(change, -2, 2)
        if np.abs(change).max() < 1e-6:
            break
    return float(fit[0]), float(fit[1])
