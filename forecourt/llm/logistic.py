"""Logistic regression on a bounded sample, for calibrating scores as probabilities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_STEPS = 100
TOLERANCE = 1e-9


def logit(probability: Column) -> Column:
    return F.log(probability) - F.log1p(-probability)


def sigmoid(log_odds: Column) -> Column:
    return (1 + F.tanh(log_odds / 2)) / 2


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, float]:
    """Fit weights and an intercept with the damped Newton method. All are zero for empty input."""
    design_matrix = np.column_stack([features, np.ones(len(labels))])
    weights = np.zeros(design_matrix.shape[1])

    def compute_loss(trial_weights: np.ndarray) -> float:
        log_losses = np.logaddexp(0, (1 - 2 * labels) * (design_matrix @ trial_weights))
        return log_losses.sum() + l2_penalty * trial_weights @ trial_weights / 2

    for _ in range(MAX_STEPS):
        probs = (1 + np.tanh(design_matrix @ weights / 2)) / 2
        gradient = design_matrix.T @ (probs - labels) + l2_penalty * weights
        hessian = (
            design_matrix.T * (probs * (1 - probs))
        ) @ design_matrix + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(weights)
        if gradient @ step < TOLERANCE * (1 + current_loss):
            break
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights[:-1], float(weights[-1])
