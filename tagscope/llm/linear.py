"""Linear classifiers for small training samples."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(x / 2)) / 2


def _descend(gradient, size: int, steepest: float, rounds: int) -> np.ndarray:
    """Accelerated gradient descent from zero."""
    steepest = np.float32(steepest)
    w = ahead = np.zeros(size, np.float32)
    for k in range(rounds):
        new = ahead - gradient(ahead) / steepest
        ahead = new + np.float32(k / (k + 3)) * (new - w)
        w = new
    return w


def _prepared(x: np.ndarray, positive: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features with a constant column, classes as -1 and 1, and row weights that balance the classes."""
    x = np.hstack([x, np.ones((len(x), 1))]).astype(np.float32)
    share = np.clip(positive.mean(), 1e-9, 1 - 1e-9)
    weights = np.where(positive, 0.5 / share, 0.5 / (1 - share)) / len(x)
    return x, np.where(positive, 1.0, -1.0).astype(np.float32), weights.astype(np.float32)


def _steepest(x: np.ndarray, weights: np.ndarray) -> float:
    """The largest eigenvalue of the weighted Gram matrix, by power iteration."""
    v = np.ones(x.shape[1], np.float32)
    for _ in range(15):
        v = x.T @ (weights * (x @ v))
        v /= max(np.linalg.norm(v), 1e-12)
    return float(v @ (x.T @ (weights * (x @ v)))) * 1.1 + 1e-9


def support_vector_machine(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, rounds: int = 200) -> np.ndarray:
    """Weights, the last one constant, that minimise the squared hinge loss."""
    x, y, weights = _prepared(x, positive)

    def gradient(w):
        return np.float32(penalty) * w - x.T @ (2 * weights * y * np.maximum(0, 1 - y * (x @ w)))

    return _descend(gradient, x.shape[1], 2 * _steepest(x, weights) + penalty, rounds)


def logistic_regression(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, rounds: int = 200) -> np.ndarray:
    """Weights, the last one constant, that minimise the logistic loss."""
    x, y, weights = _prepared(x, positive)

    def gradient(w):
        return np.float32(penalty) * w - x.T @ (weights * y * sigmoid(-y * (x @ w)))

    return _descend(gradient, x.shape[1], _steepest(x, weights) / 4 + penalty, rounds)
