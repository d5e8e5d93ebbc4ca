"""Logistic regression on hashed, sparse binary or weighted features."""

from __future__ import annotations

import numpy as np


def fit_logistic(rows: np.ndarray, cols: np.ndarray, values: np.ndarray, target: np.ndarray, weight: np.ndarray,
                 n_features: int, penalty: float = 1e-5, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Weights and intercept that minimise the weighted log loss, by accelerated gradient steps.

    (rows, cols, values) lists the non-zero entries; ``target`` holds probabilities.
    """
    n = len(target)
    share = weight / weight.sum()
    # A bound on the curvature along each feature, so that rare ones take larger steps.
    reach = np.bincount(rows, np.abs(values), n) + 1
    curve = np.append(np.bincount(cols, np.abs(values) * (share * reach)[rows], n_features), share @ reach) / 4 + penalty
    coef, last = np.zeros(n_features + 1), np.zeros(n_features + 1)
    for k in range(rounds):
        ahead = coef + k / (k + 3) * (coef - last)
        score = np.bincount(rows, values * ahead[cols], n) + ahead[-1]
        error = share * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - target)
        slope = np.append(np.bincount(cols, values * error[rows], n_features), error.sum())
        slope[:-1] += penalty * ahead[:-1]
        coef, last = ahead - slope / curve, coef
    return coef[:-1], float(coef[-1])
