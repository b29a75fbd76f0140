"""Weighted logistic regression on small, pre-aggregated datasets."""

import warnings

import numpy as np

_MAX_ITERATIONS = 100


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit coefficients that minimise the mean log loss plus `penalty` times their squared L2 norm.

    Rows of `features` are weighted by `counts`. The first column must be the constant 1 for the
    intercept, which is not penalised. Uses Newton's method with step halving to converge to
    machine precision, and warns if it does not converge.
    """
    weights = counts / counts.sum()
    ridge = np.diag([0.0] + [2 * penalty] * (features.shape[1] - 1))

    def loss(coefficients: np.ndarray) -> float:
        log_odds = features @ coefficients
        log_loss = weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
        return log_loss + coefficients @ ridge @ coefficients / 2

    coefficients = np.zeros(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probabilities = 1 / (1 + np.exp(-features @ coefficients))
        gradient = (
            features.T @ (weights * (probabilities - labels)) + ridge @ coefficients
        )
        hessian = (
            features.T * (weights * probabilities * (1 - probabilities))
        ) @ features + ridge
        step = np.linalg.solve(hessian, gradient)
        while loss(coefficients - step) > loss(coefficients) + 1e-14:
            step /= 2
        coefficients -= step
        if np.abs(step).max() < 1e-12:
            break
    else:
        warnings.warn(
            f"the regression has not settled after {_MAX_ITERATIONS} steps",
            stacklevel=2,
        )
    return coefficients
