"""The linear scorer shared by both churn models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, inline, lit, struct

from patronage.functions.numeric import sql_double

# L2 regularisation coefficient for both training objectives. The bias is not regularised.
WEIGHT_PENALTY = 0.1


@dataclass(frozen=True)
class LinearScorer:
    """Scores rows with the sigmoid of a weighted sum of the ``features`` array."""

    bias: float
    weights: list[float]

    @classmethod
    def of(cls, parameters: Sequence[float]) -> LinearScorer:
        """Build a scorer from a parameter vector whose first element is the bias."""
        bias, *weights = map(float, parameters)
        return cls(bias, weights)

    @property
    def margin(self) -> str:
        """The log odds as a SQL expression."""
        terms = (
            f"{sql_double(weight)} * features[{i}]"
            for i, weight in enumerate(self.weights)
        )
        return " + ".join([sql_double(self.bias), *terms])

    def predict(self) -> Column:
        """Return the score, between 0 and 1."""
        return logistic(expr(self.margin))


def logistic(margin: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-margin))


def score_with_models(
    df: DataFrame, scorers: Mapping[Any, LinearScorer], key_schema: str
) -> DataFrame:
    """Return one row per input row and scorer, with the scorer's key, ``margin`` and ``score``.

    ``key_schema`` is the DDL for the key column, such as ``epoch_no int``, or for several columns
    if the keys are tuples.
    """
    margin_structs = (
        struct(*map(lit, key if isinstance(key, tuple) else [key]), expr(scorer.margin))
        for key, scorer in scorers.items()
    )
    margins = inline(
        array(*margin_structs).cast(f"array<struct<{key_schema}, margin double>>")
    )
    return df.select("*", margins).withColumn("score", logistic(col("margin")))


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Compute ``logistic`` on a NumPy array without overflow."""
    return 0.5 + 0.5 * np.tanh(margin / 2)


def with_intercept(features: np.ndarray) -> np.ndarray:
    """Prepend a column of ones to a feature matrix for the bias term."""
    return np.column_stack([np.ones(len(features)), features])


def penalty_factors(n_parameters: int, penalty: float) -> np.ndarray:
    """Return the L2 penalty coefficient for each parameter, with zero for the bias."""
    return np.array([0.0] + [penalty] * (n_parameters - 1))
