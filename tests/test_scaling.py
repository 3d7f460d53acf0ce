"""Tests that moments, feature scaling and PCA match NumPy reference results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from patronage.config import DatasetConfig
from patronage.frames import create_local_df
from patronage.operators.diagnostics import compute_abs_correlations
from patronage.operators.matrices import assemble_complete_rows, build_model_matrices
from patronage.operators.moments import Moments, compute_feature_moments
from patronage.operators.scaling import Projection
from patronage.queries import features, preparation
from patronage.sources.tables import COMPONENT_COLUMNS, MEASURE_COLUMNS, load_table
from tests import brute_force
from tests.helpers import assert_same_table, collect_by_key

KEY = ["set_name", "customer_no"]
SMALL_ROWS = [
    (1.0, 8.0, 1.0, 5.0),
    (2.0, 6.0, 3.0, 5.0),
    (3.0, 4.0, 2.0, 5.0),
    (4.0, 2.0, 4.0, 5.0),
]


def to_measure_matrix(pdf: pd.DataFrame) -> np.ndarray:
    return pdf[list(MEASURE_COLUMNS)].to_numpy()


@pytest.fixture(scope="module")
def complete(awkward_dir):
    pdf = pd.read_parquet(f"{awkward_dir}/customer_frame.parquet")
    return pdf[np.isfinite(to_measure_matrix(pdf)).all(axis=1)].sort_values(KEY)


@pytest.fixture(scope="module")
def small(spark):
    return create_local_df(spark, SMALL_ROWS, "a double, b double, c double, k double")


def test_merged_moments_give_pairwise_complete_correlations():
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(200, 4)) @ rng.normal(size=(4, 4))
    matrix[rng.random(matrix.shape) < 0.2] = np.nan
    shifted = matrix + [1e8, 0, 0, 0]
    merged = (
        Moments.of(shifted[:1])
        .merge(Moments.of(shifted[1:70]))
        .merge(Moments.of(shifted[70:]))
    )
    np.testing.assert_allclose(
        merged.correlations(), pd.DataFrame(matrix).corr(), atol=1e-7
    )


def test_moments_are_merged_across_many_partitions(spark):
    df = spark.range(0, 1000, numPartitions=70).selectExpr(
        "array(double(id)) AS features"
    )
    moments = compute_feature_moments(df)
    assert (moments.count.item(), moments.mean.item()) == (1000, pytest.approx(499.5))


def test_constant_column_has_null_correlation(small):
    pairs = collect_by_key(
        compute_abs_correlations(small, small.columns), "feature_a", "feature_b"
    )
    assert [pairs["a", other].abs_corr for other in "abck"] == pytest.approx(
        [1, 1, 0.8, None]
    )


def test_projection_matches_hand_computed_values(small):
    projection = Projection.fit(
        assemble_complete_rows(small, small.columns), small.columns, 3
    )
    assert projection.variance_ratios == pytest.approx(
        [0.912311, 0.087689, 0], abs=1e-6
    )
    assert projection.singular_values == pytest.approx(
        [3.308735, 1.025804, 0], abs=1e-6
    )


def test_scaling_can_be_disabled():
    matrix = np.array(SMALL_ROWS)
    identity = Projection.from_moments(
        Moments.of(matrix), list("abck"), None, standardized=False
    )
    np.testing.assert_array_equal(identity.apply(matrix), matrix)
    pca = Projection.from_moments(
        Moments.of(matrix), list("abck"), 2, standardized=False
    )
    expected = np.linalg.svd(matrix - matrix.mean(axis=0), compute_uv=False)[:2]
    np.testing.assert_allclose(pca.singular_values, expected)


def test_rejects_more_components_than_features():
    with pytest.raises(ValueError, match="5 components of 4 features"):
        Projection.from_moments(Moments.of(np.array(SMALL_ROWS)), list("abck"), 5)


def test_variance_and_loadings_match_svd(spark, awkward_dir, complete):
    singular_values, axes = brute_force.principal_axes(
        to_measure_matrix(complete.query("set_name == 'train'")), 8
    )
    variance_pdf = preparation.pca_variance(spark, awkward_dir).toPandas()
    np.testing.assert_allclose(variance_pdf.singular_value, singular_values[:8])
    np.testing.assert_allclose(
        variance_pdf.variance_ratio,
        singular_values[:8] ** 2 / np.sum(singular_values**2),
    )
    np.testing.assert_allclose(
        variance_pdf.cumulative_ratio, variance_pdf.variance_ratio.cumsum()
    )
    loadings_pdf = preparation.pca_loadings(spark, awkward_dir).toPandas()
    loading_matrix = loadings_pdf.pivot(
        index="component_no", columns="feature_name", values="loading"
    )
    np.testing.assert_allclose(loading_matrix, axes, atol=1e-7)


def test_all_rows_are_projected_onto_train_set_components(spark, awkward_dir, complete):
    result_pdf = preparation.pca_project(spark, awkward_dir).toPandas().sort_values(KEY)
    train_matrix = to_measure_matrix(complete.query("set_name == 'train'"))
    np.testing.assert_array_equal(result_pdf[KEY], complete[KEY])
    expected = brute_force.project_onto_axes(to_measure_matrix(complete), train_matrix)
    np.testing.assert_allclose(result_pdf[list(COMPONENT_COLUMNS)], expected, atol=1e-6)


def test_each_target_is_scaled_by_its_own_train_split(spark, awkward_dir, complete):
    matrices_df = preparation.model_matrices(spark, awkward_dir)
    targets_df = preparation.target_frames(spark, awkward_dir).drop("features")
    assert_same_table(matrices_df.select(targets_df.columns), targets_df)
    for _, target_pdf in (
        matrices_df.toPandas().merge(complete, on=KEY).groupby("target_name")
    ):
        assert (
            (target_pdf.set_name == "predict") == (target_pdf.split_name == "pred")
        ).all()
        train_matrix = to_measure_matrix(target_pdf.query("split_name == 'train'"))
        expected = brute_force.standardize(to_measure_matrix(target_pdf), train_matrix)
        np.testing.assert_allclose(np.stack(target_pdf.features), expected, atol=1e-8)


def test_pca_uses_raw_features_when_scaling_is_disabled(spark, awkward_dir, complete):
    matrices_pdf = preparation.model_matrices_unscaled(spark, awkward_dir).toPandas()
    for _, target_pdf in matrices_pdf.merge(complete, on=KEY).groupby("target_name"):
        train_matrix = to_measure_matrix(target_pdf.query("split_name == 'train'"))
        _, _, axes = np.linalg.svd(train_matrix - train_matrix.mean(axis=0))
        expected = (to_measure_matrix(target_pdf) - train_matrix.mean(axis=0)) @ axes[
            :8
        ].T
        np.testing.assert_allclose(
            abs(np.stack(target_pdf.features)), abs(expected), atol=1e-6
        )


def test_holdout_rows_do_not_leak_into_fit(spark, awkward_dir):
    customers_df = load_table(spark, awkward_dir, "customer_frame")
    matrices_df, projections = build_model_matrices(
        assemble_complete_rows(customers_df, MEASURE_COLUMNS),
        MEASURE_COLUMNS,
        DatasetConfig(),
    )
    train_rows = matrices_df.where(
        "target_name = 'churn' AND split_name = 'train'"
    ).collect()
    is_train_customer = col("customer_no").isin([row.customer_no for row in train_rows])
    factor = when(is_train_customer & (col("set_name") == "train"), 1).otherwise(1000)
    perturbed_df = assemble_complete_rows(
        customers_df.withColumn("f09", col("f09") * factor), MEASURE_COLUMNS
    )
    _, refit_projections = build_model_matrices(
        perturbed_df, MEASURE_COLUMNS, DatasetConfig()
    )
    assert (
        refit_projections["churn"] == projections["churn"]
        and refit_projections["clv"] != projections["clv"]
    )


@pytest.mark.parametrize(
    "query",
    [
        preparation.pca_variance,
        preparation.pca_loadings,
        preparation.pca_project,
        preparation.model_matrices,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (features.feature_drift, 30),
        (features.feature_label_correlations, 60),
        (preparation.abs_correlations, 900),
        (preparation.nonredundant_correlations, 435),
        (preparation.top_correlations, 5),
    ],
)
def test_empty_input_lists_features_with_null_values(spark, empty_dir, query, rows):
    assert [row[-1] for row in query(spark, empty_dir).collect()] == [None] * rows
