"""Logistic regression on a small, pre-aggregated table."""

import numpy as np

_MAX_STEPS = 100
_CONVERGENCE_TOLERANCE = 1e-9


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit MAP coefficients by Newton's method, under a unit-variance Gaussian centred on `prior`.

    `targets` are probabilities, and `counts` is the number of examples each row represents.
    """

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        log_loss = counts @ (np.logaddexp(0, logits) - targets * logits)
        return log_loss + np.sum((coefficients - prior) ** 2) / 2

    fitted = prior.astype(float)
    for _ in range(_MAX_STEPS):
        predicted = sigmoid(features @ fitted)
        gradient = features.T @ (counts * (predicted - targets)) + fitted - prior
        hessian = (features.T * counts * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(hessian + np.eye(len(prior)), gradient)
        while loss(fitted - step) > loss(fitted):
            step /= 2
        fitted -= step
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            break
    return fitted
