"""NumPy reference implementations of the models and metrics, used to validate the Spark jobs."""

from __future__ import annotations

import numpy as np


def standardised(
    features: np.ndarray, train: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Median-impute and standardise features using ``train`` statistics, dropping columns that are all NaN in ``train``."""
    features = features[:, ~np.isnan(features[train]).all(axis=0)]
    imputed = np.where(
        np.isnan(features), np.nanmedian(features[train], axis=0), features
    )
    has_variance = np.ptp(imputed[train], axis=0) > 0
    return (imputed - imputed[train].mean(axis=0)) / np.where(
        has_variance, imputed[train].std(axis=0), 1
    )


def quadratic_kappa(actual: np.ndarray, predicted: np.ndarray) -> float:
    """Compute quadratic weighted kappa from the observed MSE and the MSE over all actual/predicted pairs."""
    encode_labels = np.vectorize(["short", "medium", "long"].index)
    actual = encode_labels(actual)
    predicted = encode_labels(predicted)
    return 1 - np.mean((actual - predicted) ** 2) / np.mean(
        (actual[:, None] - predicted) ** 2
    )


def ridge_days(features: np.ndarray, days: np.ndarray, train: np.ndarray) -> np.ndarray:
    """Fit ridge regression (L2 penalty of 1) on the ``train`` rows via the normal equations, and predict every row."""
    scaled = standardised(features, train)
    x_train = scaled[train]
    weights = np.linalg.solve(
        x_train.T @ x_train + np.eye(x_train.shape[1]), x_train.T @ days[train]
    )
    return scaled @ weights + days[train].mean()


def logistic_probabilities(
    features: np.ndarray, days: np.ndarray, train: np.ndarray
) -> np.ndarray:
    """Return class probabilities from a multinomial logistic regression fitted with Newton's method.

    The objective is the class-balanced log loss plus half the sum of squared coefficients.
    """
    inputs = np.column_stack([standardised(features, train), np.ones(len(days))])
    x = inputs[train]
    targets = np.eye(3)[np.digitize(days[train], [3, 7], right=True)]
    weights = targets @ (len(targets) / (3 * targets.sum(axis=0)))
    penalty = np.tile(np.append(np.ones(inputs.shape[1] - 1), 1e-9), 3)
    coefficients = np.zeros(len(penalty))
    for _ in range(40):
        exp_logits = np.exp(inputs @ coefficients.reshape(3, -1).T)
        probabilities = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        p_train = probabilities[train]
        gradient = (
            (weights * (p_train - targets).T) @ x
        ).ravel() + penalty * coefficients
        blocks = [
            [
                x.T * weights * p_train[:, i] * ((i == j) - p_train[:, j]) @ x
                for j in range(3)
            ]
            for i in range(3)
        ]
        coefficients -= 0.5 * np.linalg.solve(
            np.block(blocks) + np.diag(penalty), gradient
        )
    return probabilities


def brute_silhouette(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the mean intra-cluster distance (a), nearest-cluster distance (b) and silhouette score over all points."""
    scores = []
    for point, label in zip(points, labels):
        distances = np.linalg.norm(points - point, axis=1)
        n_other_members = np.sum(labels == label) - 1
        a = distances[labels == label].sum() / max(n_other_members, 1)
        b = min(distances[labels == other].mean() for other in set(labels) - {label})
        scores.append((a, b, (b - a) / max(a, b) if n_other_members else 0))
    return np.mean(scores, axis=0)
