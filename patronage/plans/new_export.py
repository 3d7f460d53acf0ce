"""Batch scoring of a new export using the models saved by a previous run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from patronage.config import DatasetConfig
from patronage.frames import aggregate
from patronage.operators.baskets import deduplicate_baskets
from patronage.operators.features import (
    MIN_VISITS,
    get_feature_columns,
    build_model_sets,
)
from patronage.operators.matrices import assemble_complete_rows
from patronage.operators.periods import TimeSpan, TimeWindows
from patronage.plans.end_to_end import load_stored_bundle, load_stored_models
from patronage.plans.ingest import load_log
from patronage.plans.job_config import JobConfig
from patronage.sources.saved_models import MODEL_TARGETS
from patronage.sources.scratch import materialize, scratch_scope
from patronage.sources.store import Snapshot

MODEL_OUTPUT_COLUMNS = {
    "pointwise": "p_active",
    "pairwise": "lapse_score",
    "clv": "predicted_clv",
}


def _add_predictions(df: DataFrame, run_config: JobConfig) -> DataFrame:
    """Project the raw ``features`` and add a prediction column for each saved model."""
    spark = df.sparkSession
    models = load_stored_models(spark, run_config)
    df = df.withColumn("raw", col("features"))
    for target, projection in (
        load_stored_bundle(spark, run_config).projections().items()
    ):
        kinds = (kind for kind in MODEL_OUTPUT_COLUMNS if MODEL_TARGETS[kind] == target)
        outputs = {
            MODEL_OUTPUT_COLUMNS[kind]: models.latest(kind).predict() for kind in kinds
        }
        df = projection.transform(df).withColumns(outputs | {"features": col("raw")})
    return df


def _count_visits(transactions: DataFrame, dataset_config: DatasetConfig) -> DataFrame:
    """Count ``visits`` per customer in the predict window, including customers with none."""
    window_df = transactions.filter(
        TimeWindows(TimeSpan.of(transactions), dataset_config.months).in_predict
    )
    visits = deduplicate_baskets(window_df).selectExpr("customer_no", "1 AS visits")
    zero_filled_visits = visits.union(transactions.selectExpr("customer_no", "0"))
    return aggregate(zero_filled_visits, ["customer_no"], visits="sum(visits)")


def score_export(
    spark: SparkSession, export_config: JobConfig, saved_run_path: str
) -> DataFrame:
    """Load an export and publish ``export_scores`` for all its customers, without retraining.

    ``saved_run_path`` is the output directory of a completed run. Only its dataset config,
    projections and models are read, not its data. A customer's ``status`` is either ``scored`` or
    the reason their features and scores are missing: ``few_visits`` (too few visits in the predict
    window) or ``idle`` (inactive at the end of that window).
    """
    run_config = JobConfig(export_config.input_path, saved_run_path)
    if export_config.path() == run_config.path():
        raise ValueError(
            "a new export needs an output_path apart from that of the saved run"
        )
    dataset_config = load_stored_bundle(spark, run_config).built_with()
    table = Snapshot(spark, export_config.path("export_scores"))
    status_expr = f"""CASE
        WHEN features IS NOT NULL THEN 'scored'
        WHEN visits < {MIN_VISITS} THEN 'few_visits'
        ELSE 'idle'
    END AS status"""
    with scratch_scope():
        transactions = load_log(spark, export_config)
        predict_df = build_model_sets(transactions, dataset_config).filter(
            "set_name = 'predict'"
        )
        features_df = assemble_complete_rows(
            predict_df, get_feature_columns(dataset_config.lag)
        )
        scored_df = _add_predictions(
            materialize(features_df.select("customer_no", "features")), run_config
        )
        customers = _count_visits(transactions, dataset_config).join(
            scored_df, "customer_no", "left"
        )
        table.replace(
            customers.selectExpr(
                "customer_no", status_expr, "features", *MODEL_OUTPUT_COLUMNS.values()
            )
        )
    return table.read()
