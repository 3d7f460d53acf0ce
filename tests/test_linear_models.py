"""Tests that the logistic scorer and ranker match brute-force results and learn a synthetic signal."""

import math

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector

from patronage.frames import create_local_df
from patronage.models.logistic import fit_logistic
from patronage.models.ranker import fit_ranker, pair_objective
from patronage.models.training import ConvergenceError, TrainingDataError
from patronage.operators import pairs
from patronage.operators.matrices import get_labelled_examples
from patronage.plans import training, tuning
from patronage.queries import models
from patronage.queries.inputs import read_dataset_bundle
from patronage.session import session_setting
from patronage.sources.store import Snapshot
from tests import awkward, brute_force, planted

ROWS = planted.generate_matrix_rows({"train": 302, "val": 122, "test": 202, "pred": 20})
TRAIN, VAL = (
    planted.get_inputs_and_labels(ROWS, "churn", split) for split in ("train", "val")
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    tables = {"model_datasets": planted.to_arrow_table(ROWS)}
    return awkward.write_tables(tmp_path_factory.mktemp("planted"), tables)


def get_parameters(scorer) -> np.ndarray:
    return np.array([scorer.bias, *scorer.weights])


def make_two_class_data(spark, lapsed: int, active: int):
    """Generate training data with the given class sizes and return (DataFrame, inputs, labels)."""
    rng = np.random.default_rng(lapsed)
    labels = rng.permutation([0.0] * lapsed + [1.0] * active)
    inputs = 3 * rng.normal(size=(len(labels), 3))
    rows = [("churn", "train", *row) for row in zip(range(len(labels)), inputs, labels)]
    return create_local_df(spark, rows[::-1], planted.MATRIX_SCHEMA), inputs, labels


def test_logistic_job_saves_optimal_model_and_metrics(spark, folder, tmp_path):
    trained = training.train_pointwise(
        read_dataset_bundle(spark, folder), str(tmp_path)
    )
    best_params = brute_force.fit_logistic_regression(*TRAIN)
    np.testing.assert_allclose(get_parameters(trained.model), best_params, atol=1e-7)

    scores = brute_force.score(VAL[0], best_params)
    report = Snapshot(spark, str(tmp_path)).note()
    assert report["val_log_loss"] == pytest.approx(
        brute_force.log_loss(*VAL, best_params)
    )
    assert report["val_accuracy"] == pytest.approx(np.mean((scores > 0.5) == VAL[1]))
    assert report["val_auc"] == pytest.approx(
        brute_force.auc(np.ceil(scores * 199), VAL[1])
    )


def test_logistic_fit_matches_mllib(spark):
    train_df, _, _ = make_two_class_data(spark, 12, 20)
    estimator = LogisticRegression(
        regParam=0.2, standardization=False, labelCol="label_value"
    )
    expected = estimator.setTol(1e-10).fit(
        train_df.withColumn("features", array_to_vector("features"))
    )
    params = get_parameters(fit_logistic(train_df)[-1].scorer)
    np.testing.assert_allclose(
        params, [expected.intercept, *expected.coefficients], atol=1e-6
    )


def test_logistic_fit_converges_with_outliers_and_separable_classes(spark):
    inputs = np.array([[-1e4, 1.0], [-1.0, 1.0], [2.0, 1.0], [3.0, 1.0], [1e6, 1.0]])
    labels = np.array([0.0, 0.0, 1.0, 1.0, 1.0])
    rows = [("churn", "train", *row) for row in zip(range(5), inputs, labels)]
    scorer = fit_logistic(create_local_df(spark, rows, planted.MATRIX_SCHEMA))[
        -1
    ].scorer
    with np.errstate(over="ignore"):
        errors = brute_force.score(inputs, get_parameters(scorer)) - labels
    gradient = [errors.mean(), *(errors @ inputs / 5 + 0.2 * np.array(scorer.weights))]
    np.testing.assert_allclose(gradient, 0, atol=1e-7)


def test_logistic_fit_raises_on_overflow_instead_of_returning_nan(spark):
    rows = [("churn", "train", 1, [1e200], 1.0), ("churn", "train", 2, [0.0], 0.0)]
    with pytest.raises(TrainingDataError, match="too large"):
        fit_logistic(create_local_df(spark, rows, planted.MATRIX_SCHEMA))


def test_epoch_metrics_match_epoch_parameters(spark, folder):
    epochs = models.pointwise_history(spark, folder).orderBy("epoch_no").collect()
    assert [epoch.epoch_no for epoch in epochs] == list(range(len(epochs)))
    assert not get_parameters(epochs[0]).any()
    for epoch in epochs:
        params = get_parameters(epoch)
        scores = brute_force.score(VAL[0], params)
        assert epoch[3:] == pytest.approx(
            (
                brute_force.log_loss(*TRAIN, params) + brute_force.penalty(params),
                brute_force.log_loss(*VAL, params),
                np.mean((scores > 0.5) == VAL[1]),
                brute_force.auc(np.ceil(scores * 199), VAL[1]),
            )
        )
    np.testing.assert_allclose(
        params, brute_force.fit_logistic_regression(*TRAIN), atol=1e-7
    )


def test_sweep_fits_each_component_count_independently(spark, folder):
    sweep = models.component_sweep(spark, folder).orderBy("components").collect()
    assert [row.components for row in sweep] == list(range(1, 9))
    for num_components, *metrics in sweep:
        train, val = (
            (inputs[:, :num_components], labels) for inputs, labels in (TRAIN, VAL)
        )
        best_params = brute_force.fit_logistic_regression(*train)
        assert metrics == pytest.approx(
            [
                brute_force.log_loss(*train, best_params)
                + brute_force.penalty(best_params),
                brute_force.log_loss(*val, best_params),
                brute_force.auc(brute_force.score(val[0], best_params), val[1]),
            ]
        )


@pytest.mark.parametrize(("lapsed", "active"), [(2, 3), (2, 4), (6, 4)])
def test_compact_pairs_expand_to_explicit_pairs(spark, lapsed, active):
    train_df, _, _ = make_two_class_data(spark, lapsed, active)
    compact_pairs = pairs.build_class_pairs(
        train_df, pairs.count_class_sizes(train_df)
    ).collect()
    expanded_pairs = [
        (a.customer_no, b.customer_no)
        for a in compact_pairs
        for b in compact_pairs
        for _ in range(a.weight)
        if (a.label_value, b.label_value, a.pair_group) == (0, 1, b.pair_group)
    ]
    explicit_pairs = (
        pairs.build_pairs_within_budget(train_df).select("key_a", "key_b").collect()
    )
    assert len(explicit_pairs) == lapsed * active and sorted(expanded_pairs) == sorted(
        explicit_pairs
    )


@pytest.mark.parametrize(("lapsed", "active"), [(1, 1), (37, 101), (48, 120), (50, 50)])
def test_pair_objective_covers_all_pairs(spark, monkeypatch, lapsed, active):
    # Force pair groups to span both partition and Arrow batch boundaries.
    monkeypatch.setattr("patronage.models.ranker.partitions_for", lambda rows: 3)
    train_df, inputs, labels = make_two_class_data(spark, lapsed, active)
    params = np.array([0.3, -1.2, 0.5, 2.0])
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 35):
        with pair_objective(train_df) as objective:
            value, gradient = objective(params)["train"]
    assert value == pytest.approx(
        brute_force.pair_objective(inputs, labels, params), abs=1e-12
    )
    assert gradient == pytest.approx(
        brute_force.pair_gradient(inputs, labels, params), abs=1e-8
    )


def test_all_pairing_uses_cartesian_product_of_classes(spark):
    train_df, inputs, labels = make_two_class_data(spark, 6, 6)
    params = np.array([0.3, -1.2, 0.5, 2.0])
    scores = brute_force.score(inputs, params)
    losses = np.log1p(np.exp(scores[labels == 1] - scores[labels == 0][:, None]))
    with pair_objective(train_df, "all", penalty=0) as objective:
        assert objective(params)["train"].value == pytest.approx(
            losses.mean(), abs=1e-12
        )


def test_ranker_job_saves_converged_model_and_metrics(spark, folder, tmp_path):
    trained = training.train_pairwise(read_dataset_bundle(spark, folder), str(tmp_path))
    params = get_parameters(trained.model)
    reference_params = np.zeros(9)
    for _ in range(200):
        reference_params -= 2 * brute_force.pair_gradient(*TRAIN, reference_params)
    reference_objective = brute_force.pair_objective(*TRAIN, reference_params)
    assert brute_force.pair_objective(*TRAIN, params) <= reference_objective + 1e-5

    margins = brute_force.pair_margins(*VAL, params)
    assert Snapshot(spark, str(tmp_path)).note() == pytest.approx(
        {
            "val_pairs": len(margins),
            "val_pair_loss": np.mean(np.log1p(np.exp(-margins))),
            "val_pair_accuracy": np.mean(margins > 0),
        }
    )


def test_ranker_raises_when_not_converged(spark):
    with pytest.raises(ConvergenceError, match="after 1 passes"):
        fit_ranker(make_two_class_data(spark, 12, 20)[0], max_passes=1)


def test_ranker_history_follows_learning_rate_schedule(spark, folder):
    history, params = models.pairwise_history(spark, folder).collect(), np.zeros(9)
    assert len(history) == 100
    for epoch, row in enumerate(history):
        learning_rate = 0.1 if epoch < 50 else 0.1 * math.exp(1 - epoch / 10)
        params -= learning_rate * brute_force.pair_gradient(*TRAIN, params)
        objectives = (
            brute_force.pair_objective(*split, params) for split in (TRAIN, VAL)
        )
        assert tuple(row) == pytest.approx(
            (epoch, learning_rate, *objectives), rel=1e-9
        )


@pytest.mark.parametrize(
    ("query", "lowest", "highest"),
    [
        (models.train_pointwise_job, 0.85, 1),
        (models.train_pairwise_job, 0, 0.15),
        (models.train_pairwise_all_pairs, 0, 0.15),
    ],
)
def test_holdout_auc_is_within_expected_range(spark, folder, query, lowest, highest):
    scores = query(spark, folder).toPandas()
    valid_row_counts = {"train": 301, "val": 121, "test": 201, "pred": 19}
    assert scores.split_name.value_counts().to_dict() == valid_row_counts
    test_scores = scores.query("split_name == 'test'")
    assert (
        lowest
        < brute_force.auc(test_scores.iloc[:, -1], test_scores.label_value)
        < highest
    )


@pytest.mark.parametrize("fit", [fit_logistic, fit_ranker])
def test_fit_is_independent_of_partitioning(spark, fit):
    train_df, _, _ = make_two_class_data(spark, 12, 20)
    assert fit(train_df.repartition(5)) == fit(train_df)


@pytest.mark.parametrize("fit", [fit_logistic, fit_ranker])
@pytest.mark.parametrize("kept", ["label_value = 0", "label_value = 1", "false"])
def test_training_requires_both_classes(spark, fit, kept):
    with pytest.raises(TrainingDataError):
        fit(make_two_class_data(spark, 3, 3)[0].where(kept))


def test_validation_metrics_are_null_without_validation_rows(spark):
    train_df = get_labelled_examples(
        planted.to_dataframe(spark, ROWS), "churn", "train"
    )
    assert {
        row[4:] for row in tuning.compute_pointwise_history(train_df).collect()
    } == {(None,) * 3}
    assert tuning.run_component_sweep(train_df, [2]).first()[2:] == (None, None)
    assert (
        tuning.compute_pairwise_history(train_df, epochs=1).first().val_objective
        is None
    )
