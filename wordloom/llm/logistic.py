"""Logistic regression on a few dense features, used to calibrate the classifiers."""

from __future__ import annotations

import numpy as np

_MAX_NEWTON_STEPS = 50


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def fit_logistic(features: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit weights with Newton's method. Platt's soft targets keep them finite on separable data."""
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + np.eye(len(weights))
        weights -= np.linalg.solve(hessian, features.T @ (probs - targets))
    return weights
