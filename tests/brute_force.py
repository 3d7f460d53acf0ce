"""NumPy reference implementations of the library's models, written for clarity rather than scale."""

from __future__ import annotations

import numpy as np


def auc(scores, labels) -> float:
    """Compute the AUC by comparing every positive with every negative."""
    scores = np.asarray(scores, dtype=float)
    labels = np.asarray(labels, dtype=float)
    margins = scores[labels == 1][:, None] - scores[labels == 0]
    return float(np.mean((margins > 0) + 0.5 * (margins == 0)))


def standardize(rows: np.ndarray, train_rows: np.ndarray) -> np.ndarray:
    """Standardize ``rows`` using the means and population standard deviations of ``train_rows``."""
    is_constant = train_rows.min(axis=0) == train_rows.max(axis=0)
    return (rows - train_rows.mean(axis=0)) / np.where(
        is_constant, 1, train_rows.std(axis=0)
    )


def principal_axes(
    train_rows: np.ndarray, num_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all singular values and the sign-normalized leading axes of the standardized rows."""
    _, singular_values, axes = np.linalg.svd(
        standardize(train_rows, train_rows), full_matrices=False
    )
    signs = [
        np.sign(axis[np.abs(axis).round(9).argmax()]) for axis in axes[:num_components]
    ]
    return singular_values, axes[:num_components] * np.array(signs)[:, None]


def project_onto_axes(
    rows: np.ndarray, train_rows: np.ndarray, num_components: int = 8
) -> np.ndarray:
    """Project ``rows`` onto the leading principal axes of ``train_rows``."""
    return (
        standardize(rows, train_rows) @ principal_axes(train_rows, num_components)[1].T
    )


def score(features: np.ndarray, parameters: np.ndarray) -> np.ndarray:
    """Return the sigmoid output of a linear scorer whose first parameter is the bias."""
    return 1 / (1 + np.exp(-parameters[0] - features @ parameters[1:]))


def log_loss(features: np.ndarray, labels: np.ndarray, parameters: np.ndarray) -> float:
    """Compute the mean cross-entropy of a linear scorer."""
    scores = score(features, parameters)
    return -np.mean(np.log(np.where(labels == 1, scores, 1 - scores)))


def penalty(parameters: np.ndarray) -> float:
    """Compute the L2 penalty on the weights, excluding the bias."""
    return 0.1 * np.sum(parameters[1:] ** 2)


def fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the parameters that minimize L2-regularized cross-entropy, using gradient descent."""
    parameters = np.zeros(features.shape[1] + 1)
    learning_rate = 1 / (0.5 + np.sum(features**2) / len(features) / 4)
    for _ in range(20_000):
        errors = score(features, parameters) - labels
        weight_gradient = errors @ features / len(features) + 0.2 * parameters[1:]
        parameters -= learning_rate * np.r_[errors.mean(), weight_gradient]
    return parameters


def pair_margins(
    features: np.ndarray, labels: np.ndarray, parameters: np.ndarray
) -> np.ndarray:
    """Return the lapsed minus active score for each pair formed by cycling through both classes."""
    scores = score(features, parameters)
    lapsed_scores = scores[labels == 0]
    active_scores = scores[labels == 1]
    indices = np.arange(len(lapsed_scores) * len(active_scores))
    return (
        lapsed_scores[indices % len(lapsed_scores)]
        - active_scores[indices % len(active_scores)]
    )


def pair_objective(
    features: np.ndarray, labels: np.ndarray, parameters: np.ndarray
) -> float:
    """Compute the ranker's mean pairwise logistic loss plus the L2 penalty."""
    return np.mean(
        np.log1p(np.exp(-pair_margins(features, labels, parameters)))
    ) + penalty(parameters)


def pair_gradient(
    features: np.ndarray, labels: np.ndarray, parameters: np.ndarray
) -> np.ndarray:
    """Approximate the gradient of ``pair_objective`` by central differences."""
    loss_plus, loss_minus = (
        np.array(
            [pair_objective(features, labels, parameters + step) for step in steps]
        )
        for steps in (1e-5 * np.eye(len(parameters)), -1e-5 * np.eye(len(parameters)))
    )
    return (loss_plus - loss_minus) / 2e-5
