"""Model evaluation metrics.

Every metric takes rows with a ``score`` and an ``outcome`` and returns one result per ``by`` group,
such as a model. Outcome 1 is the positive class. Ranking metrics use a cumulative sum of the row
counts per distinct score, which avoids generating row pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    rint,
    sqrt,
    try_divide,
)

from patronage.functions.numeric import all_finite, cross_entropy
from patronage.operators.ordering import GroupStrategy, SkewedKeys, SingleTaskGroups

DECISION_THRESHOLD = 0.5


def filter_churn_predictions(prediction_log: DataFrame) -> DataFrame:
    """Return logged churn predictions with a valid score and a known outcome."""
    return prediction_log.filter(
        "target_name = 'churn' AND score BETWEEN 0 AND 1 AND outcome IN (0, 1)"
    )


def filter_clv_predictions(prediction_log: DataFrame) -> DataFrame:
    """Return logged CLV predictions with a finite score and outcome."""
    return prediction_log.filter("target_name = 'clv'").filter(
        all_finite("score", "outcome")
    )


def log_loss_expr() -> Column:
    """Return the aggregate expression for mean binary cross-entropy."""
    return avg(cross_entropy(col("score"), col("outcome")))


def accuracy_expr() -> Column:
    """Return the aggregate expression for accuracy at the decision threshold."""
    return avg(
        ((col("score") > DECISION_THRESHOLD) == (col("outcome") == 1)).cast("int")
    )


def compute_log_loss(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the row count and mean binary cross-entropy."""
    return scores.groupBy(*by).agg(
        count("*").alias("row_count"), log_loss_expr().alias("log_loss")
    )


def compute_accuracy(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix and accuracy. A score of exactly 0.5 is classed as negative."""
    predicted = col("score") > DECISION_THRESHOLD
    actual = col("outcome") == 1
    return scores.groupBy(*by).agg(
        count_if(predicted & actual).alias("true_positives"),
        count_if(predicted & ~actual).alias("false_positives"),
        count_if(~predicted & ~actual).alias("true_negatives"),
        count_if(~predicted & actual).alias("false_negatives"),
        accuracy_expr().alias("accuracy"),
    )


def compute_regression_error(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the row count, MSE and RMSE."""
    error = col("outcome") - col("score")
    mse = avg(error * error)
    return scores.groupBy(*by).agg(
        count("*").alias("row_count"), mse.alias("mse"), sqrt(mse).alias("rmse")
    )


def _compute_cumulative_class_counts(
    scores: DataFrame, by: Sequence[str], groups: GroupStrategy
) -> DataFrame:
    """Compute class counts per distinct score, along with cumulative counts and group totals."""
    counts = scores.groupBy(*by, "score").agg(
        expr("count_if(outcome = 1) AS pos"), expr("count_if(outcome = 0) AS neg")
    )
    pos, neg = col("pos"), col("neg")
    totals = {"positives": (F.sum, pos), "negatives": (F.sum, neg)}
    return groups.running(
        counts, by, ["score"], {"pos_upto": pos, "neg_upto": neg}, totals
    )


def _apply_with_skew_handling(
    scores: DataFrame,
    by: Sequence[str],
    transform: Callable[[DataFrame, Sequence[str], GroupStrategy], DataFrame],
) -> DataFrame:
    return SkewedKeys.find(scores, by).apply(
        scores, lambda df, groups: transform(df, by, groups)
    )


def pair_order(
    scores: DataFrame, by: Sequence[str], groups: GroupStrategy
) -> DataFrame:
    """Count rows per class and the concordant (``above``) and ``tied`` positive-negative pairs."""
    return (
        _compute_cumulative_class_counts(scores, by, groups)
        .groupBy(*by)
        .agg(
            expr("sum(pos) AS positives"),
            expr("sum(neg) AS negatives"),
            expr("sum(double(pos) * (neg_upto - neg)) AS above"),
            expr("sum(double(pos) * neg) AS tied"),
        )
    )


def roc_auc(
    scores: DataFrame, by: Sequence[str], groups: GroupStrategy | None = None
) -> DataFrame:
    """Compute the exact area under the ROC curve, or null if either class is absent.

    If the group sizes are known, pass ``groups`` to skip the skew detection scan.
    """
    pair_counts = (
        pair_order(scores, by, groups)
        if groups
        else _apply_with_skew_handling(scores, by, pair_order)
    )
    auc = expr("try_divide(above + tied / 2, double(positives) * negatives) AS auc")
    return pair_counts.select(*by, "positives", "negatives", auc)


def binned_auc(
    scores: DataFrame, by: Sequence[str], thresholds: int = 200
) -> DataFrame:
    """Approximate ROC AUC using evenly spaced thresholds, with the endpoints outside [0, 1]."""
    num_bins = thresholds - 1
    nearest_index = rint(col("score") * num_bins)
    bin_index = nearest_index - (col("score") <= nearest_index / num_bins).cast("int")
    binned_scores = scores.withColumn("score", greatest(bin_index, lit(0)))
    row_count = expr("positives + negatives AS row_count")
    return roc_auc(binned_scores, by, SingleTaskGroups()).select(*by, row_count, "auc")


def compute_roc_curve(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute one ROC point per distinct score, classifying scores at or above it as positive."""
    true_positives = expr("positives - pos_upto + pos")
    false_positives = expr("negatives - neg_upto + neg")
    return _apply_with_skew_handling(
        scores, by, _compute_cumulative_class_counts
    ).select(
        *by,
        col("score").alias("threshold"),
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        try_divide(true_positives, "positives").alias("tpr"),
        try_divide(false_positives, "negatives").alias("fpr"),
    )


def compute_score_deciles(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute predicted and observed rates and the cumulative share of negatives by score decile.

    Tied scores share a decile, so some deciles may be missing.
    """
    decile = expr(
        "int(1 + 10 * (pos_upto + neg_upto - pos - neg) div (positives + negatives))"
    )
    return (
        _apply_with_skew_handling(scores, by, _compute_cumulative_class_counts)
        .groupBy(*by, decile.alias("decile"))
        .agg(
            expr("sum(pos + neg) AS row_count"),
            expr("sum(score * (pos + neg)) / sum(pos + neg) AS mean_score"),
            expr("sum(pos) / sum(pos + neg) AS mean_outcome"),
            expr("try_divide(max(neg_upto), max(negatives)) AS lapsed_captured"),
        )
    )
