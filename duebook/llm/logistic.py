"""Fit logistic regression on a bounded sample and score any number of rows with a column expression."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit

_MAX_ITERATIONS = 100


class LogisticModel(NamedTuple):
    intercept: float
    weights: tuple[float, ...]

    def log_odds(self, features: Sequence[Column]) -> Column:
        return sum(
            (feature * weight for feature, weight in zip(features, self.weights)),
            lit(self.intercept),
        )


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior_rate: float, ridge: float = 0.1
) -> LogisticModel:
    """Fit an L2-regularized logistic regression using Newton's method.

    If either class is missing, return an intercept-only model of the positive rate, smoothed toward ``prior_rate``.
    """
    positive_rate = (labels.sum() + prior_rate) / (len(labels) + 1)
    weights = np.r_[
        np.log(positive_rate / (1 - positive_rate)), np.zeros(features.shape[1])
    ]
    if labels.all() or not labels.any():
        return LogisticModel(float(weights[0]), tuple(weights[1:].tolist()))

    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 1e-3)
    design = np.c_[np.ones(len(labels)), (features - mean) / scale]
    penalty = np.r_[1e-9, np.full(features.shape[1], ridge)]

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, np.where(labels, -1, 1) * (design @ candidate)).sum()
            + penalty @ candidate**2 / 2
        )

    for _ in range(_MAX_ITERATIONS):
        probabilities = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (design.T * (probabilities * (1 - probabilities))) @ design + np.diag(
            penalty
        )
        step = np.linalg.solve(
            hessian, design.T @ (labels - probabilities) - penalty * weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-7:
            break
    coefficients = weights[1:] / scale
    return LogisticModel(
        float(weights[0] - coefficients @ mean), tuple(coefficients.tolist())
    )


def probability(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
