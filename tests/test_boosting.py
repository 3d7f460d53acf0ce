"""Boosted trees learn a planted signal, stop when they should, and survive being saved."""

from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest

from patronage.config import (
    CLV_BOOSTING,
    DEEP_CHURN_BOOSTING,
    SHALLOW_CHURN_BOOSTING,
    BoostingParams,
)
from patronage.frames import create_local_df
from patronage.models import boosting
from patronage.models.training import TrainingDataError
from patronage.models.trees import RoundLoss, EarlyStopResult, Tree, early_stop
from patronage.plans import training
from patronage.queries import models
from patronage.queries.inputs import read_dataset_bundle
from patronage.sources.store import Snapshot
from tests import awkward, brute_force, planted

ROWS = planted.generate_matrix_rows({"train": 802, "val": 302, "test": 402, "pred": 20})
FAST_BOOSTING = replace(CLV_BOOSTING, max_depth=3, max_rounds=7, rounds_per_pass=4)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    tables = {"model_datasets": planted.to_arrow_table(ROWS)}
    return awkward.write_tables(tmp_path_factory.mktemp("planted"), tables)


def make_two_group_matrices(spark, target, labels_by_split):
    """Matrices with one input, which is 0 for the first list of a split's labels and else 1."""
    rows = [
        (target, split, 100 * side + number, [float(side)], float(label))
        for split, sides in labels_by_split.items()
        for side, labels in enumerate(sides)
        for number, label in enumerate(labels)
    ]
    return create_local_df(spark, rows, planted.MATRIX_SCHEMA)


def make_stump_config(
    loss: str, max_rounds: int, patience: int = 100
) -> BoostingParams:
    """Textbook boosting of single splits at half steps, on all rows."""
    return BoostingParams(
        loss, 0.5, 1, 1.0, 1.0, max_rounds, patience, rounds_per_pass=1, min_leaf_rows=1
    )


def staged_margins(ensemble, inputs) -> np.ndarray:
    return np.array(list(ensemble.stages(np.array(inputs))))


def test_a_tree_goes_left_on_equality_and_gives_zero_for_an_absent_node():
    tree = Tree.of(0, [(1, 2, 0.5), (2, 0, 10.0), (3, 1, 0.0), (7, 0, 30.0)])
    assert tree.output(np.array([[9, 0.5], [0, 0.6], [0.1, 0.6]])).tolist() == [
        10,
        0,
        30,
    ]


@pytest.mark.parametrize(
    ("losses", "expected"),
    [
        ([3, 2, 2, 2, 1], EarlyStopResult(1, 3, True)),
        ([3, 4, 2, 5], EarlyStopResult(2, 3, False)),
    ],
    ids=["an equal loss is no gain", "a gain renews the patience"],
)
def test_early_stopping(losses, expected):
    curve = [RoundLoss(number, None, loss) for number, loss in enumerate(losses)]
    assert early_stop(curve, patience=2) == expected


def test_each_round_of_squared_loss_takes_its_share_of_the_residual(spark):
    matrices = make_two_group_matrices(spark, "clv", {"train": ([-1, 1], [15, 17])})
    model = training.boost(matrices, "clv", make_stump_config("squared", 3))
    assert staged_margins(model.ensemble, [[0], [1]]).tolist() == [
        [8, 8],
        [4, 12],
        [2, 14],
        [1, 15],
    ]
    assert [entry.train_loss**2 for entry in model.history] == pytest.approx(
        [65, 17, 5, 2]
    )


def test_each_round_of_logistic_loss_takes_its_share_of_the_newton_step(spark):
    matrices = make_two_group_matrices(
        spark, "churn", {"train": ([0, 0, 0, 1], [0, 1, 1, 1])}
    )
    model = training.boost(matrices, "churn", make_stump_config("logistic", 2))
    fitted = 1 / (1 + np.exp(-0.5))
    second = 0.5 + 0.5 * (0.75 - fitted) / (fitted * (1 - fitted))
    assert staged_margins(model.ensemble, [[1]]).ravel() == pytest.approx(
        [0, 0.5, second]
    )


def test_training_ends_when_patience_runs_out_and_keeps_the_best_round(spark):
    matrices = make_two_group_matrices(
        spark, "clv", {"train": ([0, 0], [16, 16]), "val": ([4], [12])}
    )
    model = training.boost(
        matrices, "clv", make_stump_config("squared", 50, patience=2)
    )
    assert [entry.val_loss for entry in model.history] == [4, 0, 2, 3]
    assert model.best.tree_no == 1 and len(model.ensemble.trees) == 2


def test_trees_that_share_a_pass_follow_the_curve_of_one_tree_per_pass(spark):
    matrices = planted.to_dataframe(spark, ROWS)
    shared = replace(CLV_BOOSTING, max_depth=2, max_rounds=20)
    together, one_by_one = (
        [
            entry.val_loss
            for entry in training.boost(matrices, "clv", parameters).history
        ]
        for parameters in (shared, replace(shared, rounds_per_pass=1))
    )
    assert together == pytest.approx(one_by_one, rel=0.025)


@pytest.mark.parametrize(
    ("target", "parameters"), [("clv", CLV_BOOSTING), ("churn", SHALLOW_CHURN_BOOSTING)]
)
def test_leaves_are_those_of_updating_the_residuals_after_every_tree(
    spark, target, parameters
):
    three_passes = replace(parameters, max_rounds=3 * parameters.rounds_per_pass)
    ensemble = training.boost(
        planted.to_dataframe(spark, ROWS), target, three_passes
    ).ensemble
    inputs, labels = planted.get_inputs_and_labels(ROWS, target, "train")
    stages = staged_margins(ensemble, inputs)
    assert len(stages) == three_passes.max_rounds + 1

    expected = stages[0]
    for tree, stage in zip(ensemble.trees[1:], stages[1:]):
        fitted = expected if target == "clv" else 1 / (1 + np.exp(-expected))
        curvature = np.ones(len(labels)) if target == "clv" else fitted * (1 - fitted)
        _, leaf = np.unique(tree.leaves(inputs), return_inverse=True)
        steps = np.bincount(leaf, labels - fitted) / np.bincount(leaf, curvature)
        expected = expected + parameters.learning_rate * steps[leaf]
        assert np.std(stage - expected) < 0.005 * np.std(expected)


def test_a_long_fit_holds_one_stored_copy_of_its_rows_and_leaves_none(
    spark, tmp_path, monkeypatch
):
    # Other applications may be fitting in the session's shared folder.
    monkeypatch.setattr(
        "patronage.sources.scratch.shared_folder", lambda spark: str(tmp_path)
    )

    def copies() -> int:
        return len(list(tmp_path.glob("*margins*")))

    def counting(curve, patience):
        seen.append(copies())
        return early_stop(curve, patience)

    seen = []
    matrices = make_two_group_matrices(spark, "clv", {"train": ([-1, 1], [15, 17])})
    with patch.multiple(boosting, early_stop=counting, PASSES_PER_COPY=2):
        training.boost(matrices, "clv", make_stump_config("squared", 4))
    assert (set(seen), copies()) == ({1}, 0)


def test_the_saved_regressor_has_the_reported_errors(spark, folder, tmp_path):
    trained = training.train_clv(
        read_dataset_bundle(spark, folder), str(tmp_path), parameters=FAST_BOOSTING
    )
    ensemble = trained.model.ensemble
    report = Snapshot(spark, str(tmp_path)).note()
    assert (report["round_cap"], report["best_round"]) == (7, 7)
    assert max(tree.nodes.max() for tree in ensemble.trees) < 2 ** (
        FAST_BOOSTING.max_depth + 1
    )
    for split in ("train", "val"):
        inputs, labels = planted.get_inputs_and_labels(ROWS, "clv", split)
        errors = np.sqrt(
            np.mean((staged_margins(ensemble, inputs) - labels) ** 2, axis=1)
        )
        assert [entry[f"{split}_loss"] for entry in report["rounds"]] == pytest.approx(
            errors
        )


def test_neither_row_order_nor_held_out_rows_change_the_trees(spark):
    others = planted.to_dataframe(
        spark, ROWS[ROWS.split_name.isin(["train", "val"])][::-1]
    )
    several_forests = replace(FAST_BOOSTING, max_rounds=60, rounds_per_pass=40)
    first, second = (
        list(training.boost(matrices, "clv", several_forests).ensemble.node_rows())
        for matrices in (planted.to_dataframe(spark, ROWS), others.repartition(3))
    )
    assert first == second


def test_the_regressor_predicts_held_out_spend(spark, folder):
    scores = models.train_clv_job(spark, folder).toPandas()
    assert len(scores) == 1522 and np.isfinite(scores.predicted_clv).all()
    assert scores.predicted_clv.value_counts().max() >= 12
    test = scores.query("split_name == 'test'").dropna()
    assert (
        np.mean((test.predicted_clv - test.label_value) ** 2)
        < 0.5 * test.label_value.var()
    )


@pytest.mark.parametrize(
    "query", [models.churn_boosted_shallow, models.churn_boosted_deep]
)
def test_the_classifiers_stop_by_patience_and_tell_held_out_customers_apart(
    spark, folder, query
):
    with patch.object(training, "save_boosted", wraps=training.save_boosted) as save:
        scores = query(spark, folder).toPandas()
    report = save.call_args.args[-1].report()
    assert (
        report["rounds_run"]
        == report["best_round"] + 100
        < report["round_cap"]
        == 15000
    )
    assert len(scores) == 401 and scores.p_active.between(0, 1).all()
    assert brute_force.auc(scores.p_active, scores.label_value) > 0.85
    right = (scores.p_active > 0.5) == scores.label_value
    assert right.groupby(scores.label_value).mean().min() > 0.7


def test_the_history_marks_the_round_with_the_lowest_validation_loss(spark, folder):
    with patch.object(
        models, "DEEP_CHURN_BOOSTING", replace(DEEP_CHURN_BOOSTING, max_rounds=120)
    ):
        history = models.churn_boosting_history(spark, folder).toPandas()
    assert history.round_no.tolist() == list(range(121))
    assert history.train_loss.is_monotonic_decreasing
    assert history.index[history.is_best].tolist() == [history.val_loss.idxmin()]


@pytest.mark.parametrize(
    ("target", "parameters", "message"),
    [
        ("churn", SHALLOW_CHURN_BOOSTING, "lack a class"),
        ("clv", FAST_BOOSTING, "no labelled train rows"),
    ],
)
def test_training_needs_rows_to_learn_from(spark, target, parameters, message):
    with pytest.raises(TrainingDataError, match=message):
        training.boost(
            make_two_group_matrices(spark, "churn", {"train": ([1], [1])}),
            target,
            parameters,
        )


@pytest.mark.parametrize("labels", [[5], [4, 6] * 30], ids=["one row", "equal inputs"])
def test_without_anything_to_split_on_the_prediction_stays_at_the_mean(spark, labels):
    model = training.boost(
        make_two_group_matrices(spark, "clv", {"train": (labels, [])}),
        "clv",
        FAST_BOOSTING,
    )
    assert staged_margins(model.ensemble, [[0]]).ravel() == pytest.approx(
        [5] * 8, abs=0.02
    )


def test_a_pass_may_not_overshoot():
    with pytest.raises(ValueError, match="at most 1"):
        replace(CLV_BOOSTING, rounds_per_pass=101)
