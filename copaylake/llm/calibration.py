"""Probability calibration for classifier margins."""

import numpy as np

_NEWTON_STEPS = 25


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def platt_scaling(
    margins: np.ndarray, labels: np.ndarray, counts: np.ndarray | int = 1
) -> tuple[float, float]:
    """Fit a logistic regression on the margins, weighted by ``counts``, and return its slope and intercept.

    Labels are smoothed following Platt (1999), so the slope is finite even if the classes are separable.
    """
    positives = (counts * labels).sum()
    negatives = (counts * ~labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design = np.stack([margins, np.ones_like(margins)])
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(coefficients @ design)
        hessian = (
            design * counts * predicted * (1 - predicted)
        ) @ design.T + 1e-6 * np.eye(2)
        coefficients -= np.linalg.solve(
            hessian, design @ (counts * (predicted - targets))
        )
    return float(coefficients[0]), float(coefficients[1])
