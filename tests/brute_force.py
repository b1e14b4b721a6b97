"""Brute-force reference implementations used to verify the distributed and approximate algorithms."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def average_precision(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    """Compute average precision, using each positive's score as an inclusive threshold."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    if not 0 < labels.sum() < len(labels):
        return None
    all_scores = np.sort(scores)
    positive_scores = np.sort(scores[labels == 1])
    n_predicted_pos = len(all_scores) - np.searchsorted(all_scores, positive_scores)
    return float(
        np.mean(
            (len(positive_scores) - np.searchsorted(positive_scores, positive_scores))
            / n_predicted_pos
        )
    )


def fit_isotonic(
    bin_sizes: Sequence[int], positive_counts: Sequence[int]
) -> list[float]:
    """Fit isotonic regression with the max-min formula. Bins must be in ascending score order."""
    cum_n = np.cumsum([0, *bin_sizes])
    cum_pos = np.cumsum([0, *positive_counts])
    return [
        max(
            (
                (cum_pos[i + 1 :] - cum_pos[start]) / (cum_n[i + 1 :] - cum_n[start])
            ).min()
            for start in range(i + 1)
        )
        for i in range(len(bin_sizes))
    ]


def fit_ridge_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit L2-regularized logistic regression with Newton's method. The intercept comes last and is not penalized."""
    design = np.column_stack([features, np.ones(len(features))])
    ridge = np.append(np.full(features.shape[1], 2 * penalty), 0)
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probability = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (probability - labels) / len(labels) + ridge * weights
        hessian = (design.T * (probability * (1 - probability))) @ design / len(
            labels
        ) + np.diag(ridge)
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def is_near_quantile(
    sorted_values: np.ndarray, value: float, q: float, rank_error: float = 0.001
) -> bool:
    """Check that ``value`` occurs in ``sorted_values`` and its rank is within ``rank_error`` of quantile ``q``."""
    tol = 1e-9 * max(abs(value), 1)
    left_rank = np.searchsorted(sorted_values, value - tol)
    right_rank = np.searchsorted(sorted_values, value + tol, "right")
    min_rank = (q - rank_error) * len(sorted_values) - 1
    max_rank = (q + rank_error) * len(sorted_values) + 1
    return left_rank < right_rank and left_rank <= max_rank and right_rank >= min_rank
