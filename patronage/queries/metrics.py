"""Queries that evaluate the models in ``prediction_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.functions.dates import month_start
from patronage.operators import metrics, sketches
from patronage.sources.tables import load_table

MODEL_KEY = ["model_name"]


def _load_churn_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.filter_churn_predictions(
        load_table(spark, data_dir, "prediction_log")
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each churn model."""
    return metrics.roc_auc(_load_churn_predictions(spark, data_dir), MODEL_KEY)


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each churn model's AUC using 200 thresholds, as reported during training."""
    return metrics.binned_auc(_load_churn_predictions(spark, data_dir), MODEL_KEY)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve for each churn model."""
    return metrics.compute_roc_curve(
        _load_churn_predictions(spark, data_dir), MODEL_KEY
    )


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean binary cross-entropy for each churn model."""
    return metrics.compute_log_loss(_load_churn_predictions(spark, data_dir), MODEL_KEY)


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts and accuracy for each churn model."""
    return metrics.compute_accuracy(_load_churn_predictions(spark, data_dir), MODEL_KEY)


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute predicted and observed retention by score decile for each churn model."""
    return metrics.compute_score_deciles(
        _load_churn_predictions(spark, data_dir), MODEL_KEY
    )


def regression_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE and RMSE for each CLV model."""
    predictions = metrics.filter_clv_predictions(
        load_table(spark, data_dir, "prediction_log")
    )
    return metrics.compute_regression_error(predictions, MODEL_KEY)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly AUC for each churn model using quantile sketches."""
    predictions = _load_churn_predictions(spark, data_dir).selectExpr(
        "*", f"{month_start('scored_at')} AS month_start"
    )
    return sketches.approx_auc(predictions, [*MODEL_KEY, "month_start"])
