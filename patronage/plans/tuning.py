"""Training diagnostics and hyperparameter tuning reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from patronage.config import BoostingParams
from patronage.frames import create_local_df
from patronage.models.linear import LinearScorer, score_with_models
from patronage.models.logistic import fit_logistic, fit_nested, evaluate_scorers
from patronage.models.ranker import run_gradient_descent
from patronage.models.trees import Ensemble, early_stop, loss_curves
from patronage.operators import pairs
from patronage.operators.matrices import get_labelled_examples
from patronage.operators.ordering import GroupStrategy
from patronage.plans.training import boost

PAIR_KEY = ("release_date", "split_name", "pairing")


def compute_pointwise_history(matrices: DataFrame) -> DataFrame:
    """Return the logistic scorer's parameters, objective and validation metrics per epoch."""
    epochs = fit_logistic(get_labelled_examples(matrices, "churn", "train"))
    history_df = create_local_df(
        matrices.sparkSession,
        (
            (epoch_no, scorer.bias, scorer.weights, loss)
            for epoch_no, (scorer, loss) in enumerate(epochs)
        ),
        "epoch_no int, bias double, weights array<double>, train_objective double",
    )
    scorers = {epoch_no: epoch.scorer for epoch_no, epoch in enumerate(epochs)}
    val_metrics = evaluate_scorers(
        get_labelled_examples(matrices, "churn", "val"), scorers, "epoch_no"
    )
    return history_df.join(val_metrics, "epoch_no", "left")


def run_component_sweep(matrices: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Fit and evaluate the logistic scorer on the first k components, for each k in ``widths``."""
    histories = fit_nested(get_labelled_examples(matrices, "churn", "train"), widths)
    objectives = create_local_df(
        matrices.sparkSession,
        ((width, epochs[-1].objective) for width, epochs in histories.items()),
        "components int, train_objective double",
    )
    scorers = {width: epochs[-1].scorer for width, epochs in histories.items()}
    val_metrics = evaluate_scorers(
        get_labelled_examples(matrices, "churn", "val"),
        scorers,
        "components",
        exact_auc=True,
    )
    return objectives.join(val_metrics.drop("val_accuracy"), "components", "left")


def compute_pairwise_history(matrices: DataFrame, epochs: int = 100) -> DataFrame:
    """Return the ranker's learning rate and its train and validation objectives per epoch."""
    history = run_gradient_descent(
        get_labelled_examples(matrices, "churn", "train", "val"), epochs
    )
    return create_local_df(
        matrices.sparkSession,
        (
            (epoch_no, epoch.learning_rate, epoch.train_objective, epoch.val_objective)
            for epoch_no, epoch in enumerate(history)
        ),
        "epoch_no int, learning_rate double, train_objective double, val_objective double",
    )


def compute_boosting_history(
    matrices: DataFrame, target: str, parameters: BoostingParams
) -> DataFrame:
    """Return the train and validation loss per boosting round, with the best round flagged."""
    model = boost(matrices, target, parameters)
    return create_local_df(
        matrices.sparkSession,
        (
            (*entry, entry is model.best, parameters.max_rounds)
            for entry in model.history
        ),
        "round_no int, train_loss double, val_loss double, is_best boolean, round_cap int",
    )


def compute_early_stopping_curve(
    matrices: DataFrame, regressors: Mapping[date, Ensemble], patience: int = 100
) -> DataFrame:
    """Return each saved regressor's RMSE per tree, flagging where early stopping would trigger."""
    curves = loss_curves(
        get_labelled_examples(matrices, "clv", "train", "val"),
        list(regressors.values()),
    )
    rows = []
    for release, curve in zip(regressors, curves):
        stop = early_stop(curve, patience)
        for index, entry in enumerate(curve):
            rows.append((release, *entry, index <= stop.last, index == stop.best))
    return create_local_df(
        matrices.sparkSession,
        rows,
        "release_date date, tree_no bigint, train_rmse double, val_rmse double, "
        "reached boolean, is_best boolean",
    )


def _score_pairs(
    matrices: DataFrame, rankers: Mapping[date, LinearScorer]
) -> tuple[DataFrame, GroupStrategy]:
    examples = get_labelled_examples(matrices, "churn", "train", "val")
    class_sizes = pairs.count_class_sizes(examples)
    scored_pairs = score_with_models(
        pairs.build_class_pairs(examples, class_sizes), rankers, "release_date date"
    )
    return pairs.explode_pairings(scored_pairs), pairs.choose_split_group_strategy(
        examples, class_sizes
    )


def compute_ranker_accuracy(
    matrices: DataFrame, rankers: Mapping[date, LinearScorer]
) -> DataFrame:
    """Return the fraction of train and validation pairs that each saved ranker orders correctly."""
    scored_pairs, group_strategy = _score_pairs(matrices, rankers)
    return pairs.compute_pair_accuracy(scored_pairs, PAIR_KEY, group_strategy)


def compute_ranker_loss(
    matrices: DataFrame, rankers: Mapping[date, LinearScorer]
) -> DataFrame:
    """Return each saved ranker's mean log loss on the train and validation pairs."""
    scored_pairs, _ = _score_pairs(matrices, rankers)
    return pairs.compute_pair_log_loss(scored_pairs, PAIR_KEY)
