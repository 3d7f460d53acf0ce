"""Queries for splitting, scaling, PCA and diagnostics on the wide ``customer_frame`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from patronage.config import DatasetConfig
from patronage.functions.numeric import all_finite, unpack_vector
from patronage.operators import diagnostics, matrices, scaling, splits
from patronage.operators.scaling import Projection
from patronage.sources.tables import COMPONENT_COLUMNS, MEASURE_COLUMNS, load_table

IS_TRAIN = "set_name = 'train'"


def _load_customer_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "customer_frame")


def _load_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrices.assemble_complete_rows(
        _load_customer_frame(spark, data_dir), MEASURE_COLUMNS
    )


def _fit_pca(rows: DataFrame) -> Projection | None:
    return Projection.fit(
        rows.filter(IS_TRAIN), MEASURE_COLUMNS, len(COMPONENT_COLUMNS)
    )


def target_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete rows for each target, with separate feature vector and label columns."""
    targets_df = matrices.build_target_frames(_load_complete_rows(spark, data_dir))
    return targets_df.select(
        "target_name", "set_name", "customer_no", "features", "label_value"
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers with a CLV label to random splits of exact size."""
    labelled_df = (
        _load_customer_frame(spark, data_dir).filter(IS_TRAIN).filter(all_finite("clv"))
    )
    split_col = splits.assign_exact_split(labelled_df, "customer_no")
    return labelled_df.select("customer_no", "clv", split_col.alias("split_name"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers with a churn label to random splits of exact size, stratified by label."""
    labelled_df = (
        _load_customer_frame(spark, data_dir).filter(IS_TRAIN).filter("churn IN (0, 1)")
    )
    split_col = splits.assign_exact_split(
        labelled_df, "customer_no", stratify=col("churn")
    )
    return labelled_df.select("customer_no", "churn", split_col.alias("split_name"))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize all rows using each feature's training set mean and standard deviation."""
    features_df = _load_customer_frame(spark, data_dir).select(
        "set_name", "customer_no", *MEASURE_COLUMNS
    )
    return scaling.Scaler.fit(features_df.filter(IS_TRAIN), MEASURE_COLUMNS).transform(
        features_df
    )


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the explained variance of each of the top eight principal components."""
    return scaling.build_variance_report(
        spark, _fit_pca(_load_complete_rows(spark, data_dir))
    )


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feature loadings of each of the top eight principal components."""
    return scaling.build_loadings_report(
        spark, _fit_pca(_load_complete_rows(spark, data_dir))
    )


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the complete rows onto eight principal components fitted on the training set."""
    complete_df = _load_complete_rows(spark, data_dir)
    projection = _fit_pca(complete_df)
    projected_df = (
        projection.transform(complete_df) if projection else complete_df.filter("false")
    )
    return projected_df.select(
        "set_name", "customer_no", *unpack_vector("features", COMPONENT_COLUMNS)
    )


def model_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each target's rows and standardize them on its own training split, without PCA."""
    complete_df = _load_complete_rows(spark, data_dir)
    return matrices.build_model_matrices(
        complete_df, MEASURE_COLUMNS, DatasetConfig(components=None)
    )[0]


def model_matrices_unscaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each target's rows and reduce the unscaled features to eight principal components."""
    complete_df = _load_complete_rows(spark, data_dir)
    return matrices.build_model_matrices(
        complete_df, MEASURE_COLUMNS, DatasetConfig(standardize=False)
    )[0]


def abs_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute correlation of every ordered feature pair in the training set."""
    return diagnostics.compute_abs_correlations(
        _load_customer_frame(spark, data_dir).filter(IS_TRAIN), MEASURE_COLUMNS
    )


def nonredundant_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute correlation of each unordered pair of distinct features."""
    return diagnostics.compute_distinct_correlations(
        _load_customer_frame(spark, data_dir).filter(IS_TRAIN), MEASURE_COLUMNS
    )


def top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most strongly correlated feature pairs."""
    return diagnostics.get_top_correlations(
        _load_customer_frame(spark, data_dir).filter(IS_TRAIN), MEASURE_COLUMNS
    )
