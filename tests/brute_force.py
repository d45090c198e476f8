"""Single-machine reference implementations used to verify the distributed ones."""

import numpy as np


def pairwise_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Return the fraction of correctly ranked positive-negative pairs, counting ties as 0.5."""
    return float(
        np.mean((np.sign(scores[labels == 1][:, None] - scores[labels == 0]) + 1) / 2)
    )


def ks_and_wasserstein_distances(
    baseline: np.ndarray, current: np.ndarray
) -> tuple[float, float]:
    """Return the KS statistic, and the Wasserstein distance in baseline standard deviations."""
    points = np.unique(np.concatenate([baseline, current]))
    baseline_cdf, current_cdf = (
        np.searchsorted(np.sort(x), points, "right") / len(x)
        for x in (baseline, current)
    )
    cdf_diffs = np.abs(baseline_cdf - current_cdf)
    return cdf_diffs.max(), cdf_diffs[:-1] @ np.diff(points) / max(
        baseline.std(), 0.001
    )


def l2_regularized_log_loss(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> float:
    """Return the summed log loss plus half the squared L2 norm; the first column is the unpenalized intercept."""
    return (
        np.logaddexp(0, (1 - 2 * y) * (x @ weights)).sum()
        + weights[1:] @ weights[1:] / 2
    )


def fit_logistic_newton(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the weights that minimize :func:`l2_regularized_log_loss`, using Newton's method."""
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    weights = np.zeros(x.shape[1])
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            (x.T * p * (1 - p)) @ x + penalty, x.T @ (p - y) + penalty @ weights
        )
    return weights
