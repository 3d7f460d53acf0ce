"""Pointwise churn scorer: L2-regularised logistic regression.

The model is fitted with Newton's method. With few features the Hessian is cheap to compute, and
training converges in about five passes over the data. Unlike MLlib's estimator, this fits several
models in the same passes and records the parameters of every epoch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from patronage.frames import persisted
from patronage.models.linear import (
    WEIGHT_PENALTY,
    LinearScorer,
    penalty_factors,
    score_with_models,
    sigmoid,
    with_intercept,
)
from patronage.models.training import TrainingDataError, TrainingSet
from patronage.operators import metrics
from patronage.operators.passes import tree_aggregate, arrow_to_matrix, arrow_to_numpy

MAX_EPOCHS = 500
# Training stops when the predicted decrease in the objective falls below this value.
TOLERANCE = 1e-18
# Objective increases below this value are treated as rounding noise rather than overshooting.
LOSS_NOISE_TOLERANCE = 1e-13


class Epoch(NamedTuple):
    """The scorer and its regularised training loss after an epoch."""

    scorer: LinearScorer
    objective: float


@dataclass
class _NewtonState:
    """Solver state for one model: the current parameters (``point``) and the next ``step``."""

    point: np.ndarray
    step: np.ndarray
    penalty: float
    epochs: list[Epoch] = field(default_factory=list)
    done: bool = False

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Accept the candidate step, or halve it if it increased the objective."""
        if not np.isfinite(hessian).all():
            raise TrainingDataError(
                "the inputs are too large to square; scale them first"
            )
        candidate = self.point + self.step
        factors = penalty_factors(len(candidate), self.penalty)
        objective = float(loss + factors @ candidate**2)
        if self.epochs and objective > self.epochs[-1].objective + LOSS_NOISE_TOLERANCE:
            self.step = self.step / 2
            return
        gradient = gradient + 2 * factors * candidate
        self.point = candidate
        self.step = -np.linalg.solve(hessian + np.diag(2 * factors), gradient)
        self.epochs.append(Epoch(LinearScorer.of(candidate), objective))
        self.done = -gradient @ self.step / 2 < TOLERANCE


def _compute_loss_terms(
    df: DataFrame, points: Sequence[np.ndarray], partitions: int
) -> list[list]:
    """Compute the summed loss, gradient and Hessian for each parameter vector in ``points``.

    A vector with k weights uses only the first k features.
    """

    def aggregate_batch(batch: pa.RecordBatch) -> list[list]:
        inputs = with_intercept(arrow_to_matrix(batch["features"]))
        labels = arrow_to_numpy(batch["label_value"])
        terms = []
        for point in points:
            x = inputs[:, : len(point)]
            margin = x @ point
            score = sigmoid(margin)
            loss = np.logaddexp(0, np.where(labels == 1, -margin, margin)).sum()
            terms.append([loss, (score - labels) @ x, x.T * (score * (1 - score)) @ x])
        return terms

    def merge(left: list[list], right: list[list]) -> list[list]:
        return [[a + b for a, b in zip(*pair)] for pair in zip(left, right)]

    return tree_aggregate(df, aggregate_batch, merge, partitions)


def fit_nested(
    train: DataFrame,
    widths: Sequence[int] | None = None,
    penalty: float = WEIGHT_PENALTY,
) -> dict[int, list[Epoch]]:
    """Fit one scorer on the first k features for each k in ``widths``, all in the same passes.

    Returns each model's training history, starting from all-zero parameters. The objective is the
    mean cross-entropy plus ``penalty`` times the sum of squared weights.
    """
    data = TrainingSet.of(train, classes=True)
    states = {
        width: _NewtonState(np.zeros(width + 1), np.zeros(width + 1), penalty)
        for width in widths or [data.width]
    }
    with persisted(data.rows) as df:
        for _ in range(MAX_EPOCHS + 1):
            unconverged = [state for state in states.values() if not state.done]
            if not unconverged:
                break
            points = [state.point + state.step for state in unconverged]
            for state, terms in zip(
                unconverged, _compute_loss_terms(df, points, data.partitions)
            ):
                state.advance(*(term / data.count for term in terms))
    return {width: state.epochs for width, state in states.items()}


def fit_logistic(train: DataFrame, penalty: float = WEIGHT_PENALTY) -> list[Epoch]:
    """Fit a scorer on all features and return its epochs; the last holds the fitted model."""
    (epochs,) = fit_nested(train, penalty=penalty).values()
    return epochs


def evaluate_scorers(
    df: DataFrame,
    scorers: Mapping[int, LinearScorer],
    key: str,
    exact_auc: bool = False,
) -> DataFrame:
    """Compute the unregularised log loss, accuracy and AUC of each scorer on labelled rows.

    AUC is approximated with 200 thresholds for speed unless ``exact_auc`` is set.
    """
    outcomes_df = df.withColumnRenamed("label_value", "outcome")
    scored_df = score_with_models(outcomes_df, scorers, f"{key} int")
    # Computing the loss from the margin avoids clipping probabilities near 0 or 1.
    loss = "greatest(if(outcome = 1, -margin, margin), 0) + log1p(exp(-abs(margin)))"
    means_df = scored_df.groupBy(key).agg(
        expr(f"avg({loss}) AS val_log_loss"),
        metrics.accuracy_expr().alias("val_accuracy"),
    )
    auc_df = (metrics.roc_auc if exact_auc else metrics.binned_auc)(scored_df, [key])
    return means_df.join(auc_df.select(key, col("auc").alias("val_auc")), key)
