"""Logistic regression on a matrix that fits into memory."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 300) -> tuple[np.ndarray, float]:
    """Penalised logistic regression by accelerated gradient steps."""
    weights, bias, last = np.zeros(x.shape[1], np.float32), float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))), None
    rate = 4 / (float((x * x).sum(axis=1).max(initial=1)) + 1 + 4 * penalty)
    last = weights, bias
    for step in range(steps):
        push = step / (step + 3)
        ahead, ahead_bias = weights + push * (weights - last[0]), bias + push * (bias - last[1])
        error = (sigmoid(x @ ahead + ahead_bias) - y).astype(np.float32)
        last = weights, bias
        weights = ahead - rate * (error @ x / len(y) + penalty * ahead)
        bias = ahead_bias - rate * float(error.mean())
    return weights, bias
