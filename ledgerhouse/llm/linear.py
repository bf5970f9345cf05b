"""Sparse linear classifiers trained by follow-the-regularised-leader."""

from __future__ import annotations

import numpy as np


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray]],
    targets: np.ndarray,
    size: int,
    rate: float = 0.5,
    l1: float = 0.1,
    l2: float = 0.01,
    passes: int = 4,
    seed: int = 0,
) -> np.ndarray:
    """Weights (``size`` x classes) of multinomial logistic regression with elastic-net penalties.

    ``rows`` are (feature numbers, values), no feature twice in a row; ``targets`` are
    the wanted probabilities of each class. Features whose summed gradient stays within
    ``l1`` keep a weight of exactly 0. The same input gives the same weights.
    """
    z = np.zeros((size, targets.shape[1]))
    n = np.zeros_like(z)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / (l2 + (1 + np.sqrt(n)) / rate)

    random = np.random.default_rng(seed)
    for _ in range(passes):
        for i in random.permutation(len(rows)):
            at, x = rows[i]
            w = weights(z[at], n[at])
            gradient = x[:, None] * (softmax(x @ w) - targets[i])
            grown = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / rate * w
            n[at] = grown
    return weights(z, n)


def fit_temperature(scores: np.ndarray, classes: np.ndarray) -> float:
    """The divisor of ``scores`` under which their softmax fits the known classes best; 1 without rows."""
    if not len(scores):
        return 1.0
    steps = np.geomspace(0.05, 20, 121)
    losses = [-np.log(softmax(scores / t)[np.arange(len(classes)), classes] + 1e-12).mean() for t in steps]
    return float(steps[int(np.argmin(losses))])
