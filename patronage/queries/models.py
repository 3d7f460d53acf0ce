"""Queries that train, evaluate and apply models on ``model_datasets``.

Job artifacts are written to a session-scoped scratch directory.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patronage.config import DEEP_CHURN_BOOSTING, SHALLOW_CHURN_BOOSTING, BoostingParams
from patronage.models.linear import LinearScorer
from patronage.operators import pairs
from patronage.operators.matrices import get_labelled_examples
from patronage.plans import scoring, training, tuning
from patronage.queries.inputs import read_dataset_bundle, read_saved_models
from patronage.sources.saved_models import SavedModels, load_scorers, load_trees
from patronage.sources.scratch import scratch_folder
from patronage.sources.tables import table_path


def _load_rankers(spark: SparkSession, data_dir: str) -> dict[date, LinearScorer]:
    scorers = load_scorers(spark, table_path(data_dir, "saved_scorers"))
    return SavedModels(scorers, {}).of_kind("pairwise")


def _compute_boosted_test_scores(
    spark: SparkSession, data_dir: str, parameters: BoostingParams
) -> DataFrame:
    bundle = read_dataset_bundle(spark, data_dir)
    model_path = scratch_folder(spark, "model")
    model = training.train_boosted_churn(bundle, model_path, parameters=parameters)
    return model.score(bundle.read(), "test").drop("split_name")


def train_pointwise_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, validate and save the logistic churn scorer, then score all splits."""
    bundle = read_dataset_bundle(spark, data_dir)
    return training.train_pointwise(bundle, scratch_folder(spark, "model")).score(
        bundle.read()
    )


def train_pairwise_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, validate and save the pairwise ranker, then score all splits."""
    bundle = read_dataset_bundle(spark, data_dir)
    return training.train_pairwise(bundle, scratch_folder(spark, "model")).score(
        bundle.read()
    )


def train_pairwise_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the ranker on all (lapsed, active) customer pairs, then score all splits."""
    bundle = read_dataset_bundle(spark, data_dir)
    model_path = scratch_folder(spark, "model")
    return training.train_pairwise(bundle, model_path, pairing="all").score(
        bundle.read()
    )


def train_clv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, validate and save the CLV regressor, then score all splits."""
    bundle = read_dataset_bundle(spark, data_dir)
    model_path = scratch_folder(spark, "model")
    return training.train_clv(bundle, model_path).score(bundle.read())


def churn_boosted_shallow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a boosted churn classifier with shallow trees and score the test split."""
    return _compute_boosted_test_scores(spark, data_dir, SHALLOW_CHURN_BOOSTING)


def churn_boosted_deep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a boosted churn classifier (deep trees, low learning rate) and score the test split."""
    return _compute_boosted_test_scores(spark, data_dir, DEEP_CHURN_BOOSTING)


def churn_boosting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss per boosting round for the deep-tree churn classifier."""
    matrices = read_dataset_bundle(spark, data_dir).read()
    return tuning.compute_boosting_history(matrices, "churn", DEEP_CHURN_BOOSTING)


def pointwise_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss, accuracy and AUC per training epoch for the logistic scorer."""
    return tuning.compute_pointwise_history(read_dataset_bundle(spark, data_dir).read())


def pairwise_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranker train and validation loss over 100 epochs of its learning rate schedule."""
    return tuning.compute_pairwise_history(read_dataset_bundle(spark, data_dir).read())


def component_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the logistic scorer on the top k principal components, for k from 1 to 8."""
    return tuning.run_component_sweep(
        read_dataset_bundle(spark, data_dir).read(), range(1, 9)
    )


def early_stopping_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved regressor's RMSE per boosting round and its early stopping point."""
    regressors = load_trees(spark, table_path(data_dir, "saved_trees"))
    return tuning.compute_early_stopping_curve(
        read_dataset_bundle(spark, data_dir).read(), regressors
    )


def class_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ranker's training and validation pairs in compact form, one row per customer."""
    examples = get_labelled_examples(
        read_dataset_bundle(spark, data_dir).read(), "churn", "train", "val"
    )
    customers = examples.select("split_name", "customer_no", "label_value")
    return pairs.build_class_pairs(customers, pairs.count_class_sizes(customers))


def class_pairs_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training pairs with feature vectors, up to 20 per majority-class customer."""
    return pairs.build_pairs_within_budget(
        get_labelled_examples(
            read_dataset_bundle(spark, data_dir).read(), "churn", "train"
        )
    )


def pair_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of pairs where each saved ranker scores the lapsed customer higher."""
    return tuning.compute_ranker_accuracy(
        read_dataset_bundle(spark, data_dir).read(), _load_rankers(spark, data_dir)
    )


def pair_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean cross-entropy over all pairs for each saved ranker."""
    return tuning.compute_ranker_loss(
        read_dataset_bundle(spark, data_dir).read(), _load_rankers(spark, data_dir)
    )


def holdout_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report test AUC for the saved churn scorers and test MSE for the saved CLV regressors."""
    models = read_saved_models(spark, data_dir, all_releases=True)
    return scoring.build_holdout_report(read_dataset_bundle(spark, data_dir), models)


def score_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the current customers with the latest saved models and publish the result."""
    bundle = read_dataset_bundle(spark, data_dir)
    models = read_saved_models(spark, data_dir)
    return scoring.publish_scores(bundle, models, scratch_folder(spark, "scores"))


def value_at_risk_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 customers by predicted spend at risk."""
    scores = scoring.score_customers(
        read_dataset_bundle(spark, data_dir).read(), read_saved_models(spark, data_dir)
    )
    return scoring.rank_by_value_at_risk(scores)
