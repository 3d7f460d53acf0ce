"""Queries that build features and labels from the transaction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.config import DatasetConfig
from patronage.operators import diagnostics, features, labels
from patronage.operators.matrices import TARGETS
from patronage.operators.periods import TimeSpan, TimeWindows
from patronage.queries.inputs import read_transaction_log


def _load_log_and_windows(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, TimeWindows]:
    transactions = read_transaction_log(spark, data_dir)
    return transactions, TimeWindows(TimeSpan.of(transactions))


def basket_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 14 features from each customer's basket totals."""
    return features.build_basket_profile(read_transaction_log(spark, data_dir))


def behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 28 basket and visit-gap features for each returning customer."""
    return features.behaviour_features(read_transaction_log(spark, data_dir))


def train_predict_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 28 features for the train and predict windows, dropping rows with nulls."""
    return features.build_train_predict_features(
        *_load_log_and_windows(spark, data_dir)
    )


def lagged_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute basket count and spend for the last month of the train and predict windows."""
    return features.build_lagged_features(*_load_log_and_windows(spark, data_dir))


def label_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the churn (1 = active) and spend labels for customers seen in the last month."""
    return labels.build_label_table(*_load_log_and_windows(spark, data_dir))


def model_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled train set and the predict set, with 30 features per customer."""
    return features.build_model_sets(read_transaction_log(spark, data_dir))


def model_sets_with_lapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the train and predict sets, keeping inactive customers as lapsed with zero activity."""
    return features.build_model_sets(
        read_transaction_log(spark, data_dir), DatasetConfig(keep_idle=True)
    )


def model_sets_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the train and predict sets with exponential smoothing in the four ``ewma`` features."""
    return features.build_model_sets(
        read_transaction_log(spark, data_dir), DatasetConfig(smooth=True)
    )


def customer_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's eligibility for the train set, with the reason for any exclusion."""
    return features.check_customer_eligibility(*_load_log_and_windows(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each feature between the train and predict sets."""
    return diagnostics.compute_feature_drift(
        model_sets(spark, data_dir), features.get_feature_columns()
    )


def feature_label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute correlation between each feature and each label in the train set."""
    train_df = model_sets(spark, data_dir).filter("set_name = 'train'")
    return diagnostics.compute_label_correlations(
        train_df, features.get_feature_columns(), TARGETS
    )
