"""Training jobs that fit, validate and save models from stored feature matrices."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from patronage.config import CLV_BOOSTING, SHALLOW_CHURN_BOOSTING, BoostingParams
from patronage.models.boosting import BoostedModel, fit_boosted
from patronage.models.linear import LinearScorer
from patronage.models.logistic import fit_logistic, evaluate_scorers
from patronage.models.ranker import fit_ranker
from patronage.operators import pairs
from patronage.operators.matrices import get_labelled_examples, get_model_inputs
from patronage.sources.bundle import DatasetBundle
from patronage.sources.saved_models import (
    load_boosted,
    load_scorers,
    save_boosted,
    save_scorer,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainedModel:
    """A trained model reloaded from storage, with its saved training report."""

    target: str
    output: str
    model: LinearScorer | BoostedModel
    report: dict[str, Any]

    def score(self, matrices: DataFrame, *splits: str) -> DataFrame:
        """Predict ``output`` for the target's valid rows in the given splits (all by default)."""
        inputs_df = get_model_inputs(matrices, self.target, *splits)
        if isinstance(self.model, BoostedModel):
            # Scan partitions are sized by bytes, but evaluating thousands of trees is CPU-bound.
            inputs_df = inputs_df.repartition(
                2 * inputs_df.sparkSession.sparkContext.defaultParallelism
            )
        prediction = self.model.predict().alias(self.output)
        return inputs_df.select("split_name", "customer_no", "label_value", prediction)


def _publish_scorer(
    bundle: DatasetBundle,
    path: str,
    release: date | None,
    kind: str,
    scorer: LinearScorer,
    report: dict,
) -> TrainedModel:
    release = release or date.today()
    logger.info("%s scorer: %s", kind, report)
    save_scorer(bundle.spark, path, release, kind, scorer, report)
    output_column = "lapse_score" if kind == "pairwise" else "p_active"
    return TrainedModel(
        "churn", output_column, load_scorers(bundle.spark, path)[release, kind], report
    )


def train_pointwise(
    bundle: DatasetBundle, model_path: str, release: date | None = None
) -> TrainedModel:
    """Fit the logistic churn scorer, and report its loss, accuracy and AUC on ``val``."""
    matrices = bundle.read()
    epochs = fit_logistic(get_labelled_examples(matrices, "churn", "train"))
    scorer, objective = epochs[-1]
    last_epoch = {len(epochs) - 1: scorer}
    report = {"train_objective": objective}
    for row in evaluate_scorers(
        get_labelled_examples(matrices, "churn", "val"), last_epoch, "epochs"
    ).collect():
        report |= row.asDict()
    return _publish_scorer(bundle, model_path, release, "pointwise", scorer, report)


def _validate_ranker(
    val: DataFrame, scorer: LinearScorer, pairing: str
) -> dict[str, Any]:
    class_sizes = pairs.count_class_sizes(val, pairing)
    if not class_sizes:
        return {"val_pairs": 0}
    scored_pairs = pairs.build_class_pairs(
        val.withColumn("score", scorer.predict()).drop("features"), class_sizes
    )
    loss_df = pairs.compute_pair_log_loss(scored_pairs, ["split_name"])
    accuracy_df = pairs.compute_pair_accuracy(
        scored_pairs,
        ["split_name"],
        pairs.choose_split_group_strategy(val, class_sizes),
    )
    report = loss_df.join(accuracy_df, ["split_name", "pairs"]).select(
        col("pairs").alias("val_pairs"),
        col("pair_loss").alias("val_pair_loss"),
        col("accuracy").alias("val_pair_accuracy"),
    )
    return report.first().asDict()


def train_pairwise(
    bundle: DatasetBundle,
    model_path: str,
    release: date | None = None,
    pairing: str = "cyclic",
) -> TrainedModel:
    """Fit the ranker, which scores lapsed customers higher, and evaluate it on ``val`` pairs."""
    matrices = bundle.read()
    scorer = fit_ranker(get_labelled_examples(matrices, "churn", "train"), pairing)
    report = _validate_ranker(
        get_labelled_examples(matrices, "churn", "val"), scorer, pairing
    )
    return _publish_scorer(bundle, model_path, release, "pairwise", scorer, report)


def boost(matrices: DataFrame, target: str, parameters: BoostingParams) -> BoostedModel:
    """Fit gradient-boosted trees on a target's ``train`` split, with early stopping on ``val``."""
    train, val = (
        get_labelled_examples(matrices, target, split) for split in ("train", "val")
    )
    model = fit_boosted(train, val, parameters)
    logger.info(
        "%s trees: best round %d of at most %d, train loss %s, validation loss %s",
        target,
        model.best.tree_no,
        parameters.max_rounds,
        model.best.train_loss,
        model.best.val_loss,
    )
    return model


def _publish_boosted(
    bundle: DatasetBundle,
    path: str,
    release: date | None,
    target: str,
    parameters: BoostingParams,
) -> TrainedModel:
    model = boost(bundle.read(), target, parameters)
    save_boosted(bundle.spark, path, release or date.today(), model)
    output_column = "predicted_clv" if target == "clv" else "p_active"
    return TrainedModel(
        target, output_column, load_boosted(bundle.spark, path), model.report()
    )


def train_clv(
    bundle: DatasetBundle,
    model_path: str,
    release: date | None = None,
    parameters: BoostingParams = CLV_BOOSTING,
) -> TrainedModel:
    """Fit the CLV regressor, and report the RMSE per round, the round limit and the best round."""
    return _publish_boosted(bundle, model_path, release, "clv", parameters)


def train_boosted_churn(
    bundle: DatasetBundle,
    model_path: str,
    release: date | None = None,
    parameters: BoostingParams = SHALLOW_CHURN_BOOSTING,
) -> TrainedModel:
    """Fit a gradient-boosted churn classifier.

    The report contains the log loss per round, the round limit and the best round.
    """
    return _publish_boosted(bundle, model_path, release, "churn", parameters)
