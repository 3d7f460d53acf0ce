"""Batch scoring of current customers and holdout evaluation of saved models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from patronage.frames import create_local_df, top_ranked, union_all
from patronage.models.linear import score_with_models
from patronage.operators import metrics
from patronage.operators.matrices import (
    TARGETS,
    get_labelled_examples,
    get_model_inputs,
)
from patronage.sources.bundle import DatasetBundle
from patronage.sources.saved_models import MODEL_TARGETS, SavedModels
from patronage.sources.store import PartitionedTable

SCORES_SCHEMA = (
    "customer_no {key}, release_date date, p_active double, lapse_score double, "
    "predicted_clv double"
)


def _latest_prediction_expr(models: SavedModels, kind: str) -> Column:
    model = models.latest(kind)
    return model.predict() if model else lit(None).cast("double")


def predict_with_latest_models(matrices: DataFrame, models: SavedModels) -> DataFrame:
    """Return one ``prediction`` per valid row and latest model of its target. Supports streaming."""

    def predict_target(target: str) -> DataFrame:
        prediction_structs = (
            struct(lit(kind), _latest_prediction_expr(models, kind).alias("output"))
            for kind, model_target in MODEL_TARGETS.items()
            if model_target == target
        )
        exploded_predictions = inline(array(*prediction_structs)).alias(
            "model_kind", "prediction"
        )
        return get_model_inputs(matrices, target).select("*", exploded_predictions)

    available_kinds = [kind for kind in MODEL_TARGETS if models.latest(kind)]
    return (
        union_all(map(predict_target, TARGETS))
        .filter(col("model_kind").isin(available_kinds))
        .select("model_kind", "split_name", "customer_no", "label_value", "prediction")
    )


def score_customers(matrices: DataFrame, models: SavedModels) -> DataFrame:
    """Score each ``pred`` customer with the three models of the latest release.

    A score is null if its input row or model is missing.
    """
    churn_scores = get_model_inputs(matrices, "churn", "pred").select(
        "customer_no",
        _latest_prediction_expr(models, "pointwise").alias("p_active"),
        _latest_prediction_expr(models, "pairwise").alias("lapse_score"),
    )
    clv_scores = get_model_inputs(matrices, "clv", "pred").select(
        "customer_no", _latest_prediction_expr(models, "clv").alias("predicted_clv")
    )
    release = lit(models.latest_release).cast("date").alias("release_date")
    return churn_scores.join(clv_scores, "customer_no", "full").select(
        "customer_no", release, "p_active", "lapse_score", "predicted_clv"
    )


def publish_scores(bundle: DatasetBundle, models: SavedModels, path: str) -> DataFrame:
    """Write the output of ``score_customers`` to its release partition and read it back.

    A rerun overwrites only that release's partition.
    """
    scores = score_customers(bundle.read(), models)
    schema = SCORES_SCHEMA.format(
        key=scores.schema["customer_no"].dataType.simpleString()
    )
    release = (models.latest_release or date.max).isoformat()
    table = PartitionedTable(bundle.spark, path, schema, f"'{release}'")
    table.replace_parts([release], scores)
    return table.read([release])


def rank_by_value_at_risk(scores: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` customers ranked by predicted spend times churn probability."""
    at_risk_df = scores.selectExpr(
        "customer_no",
        "p_active",
        "predicted_clv",
        "(1 - p_active) * predicted_clv AS value_at_risk",
    )
    sort_keys = [F.round("value_at_risk", 6).desc_nulls_last(), "customer_no"]
    # Filter after the limit so that Spark does not re-evaluate the trees for the predicate.
    return top_ranked(at_risk_df, sort_keys, top_n).filter("value_at_risk IS NOT NULL")


def _compute_test_auc(matrices: DataFrame, models: SavedModels) -> DataFrame:
    test_df = get_labelled_examples(matrices, "churn", "test").withColumnRenamed(
        "label_value", "outcome"
    )
    scorers = {
        (release, kind): scorer
        for kind in ("pointwise", "pairwise")
        for release, scorer in models.of_kind(kind).items()
    }
    scored_df = score_with_models(
        test_df, scorers, "release_date date, model_kind string"
    )
    return metrics.roc_auc(scored_df, ["release_date", "model_kind"]).selectExpr(
        "release_date",
        "model_kind",
        "auc AS measured",
        "positives + negatives AS test_rows",
    )


def _compute_test_mse(matrices: DataFrame, models: SavedModels) -> DataFrame:
    release_predictions = array(
        *(
            struct(lit(release), ensemble.predict())
            for release, ensemble in models.trees.items()
        )
    ).cast("array<struct<release_date: date, score: double>>")
    scored_df = get_labelled_examples(matrices, "clv", "test").select(
        col("label_value").alias("outcome"), inline(release_predictions)
    )
    return metrics.compute_regression_error(scored_df, ["release_date"]).selectExpr(
        "release_date",
        "'clv' AS model_kind",
        "mse AS measured",
        "row_count AS test_rows",
    )


def build_holdout_report(bundle: DatasetBundle, models: SavedModels) -> DataFrame:
    """Report test AUC for each saved churn scorer and test MSE for each saved CLV regressor.

    AUC treats active customers as the positive class. The ranker scores lapsed customers higher,
    so a good ranker has an AUC below 0.5; ``auc_lapsed`` reports its complement, ``1 - auc``.
    """
    metric_names = {
        "pointwise": ["auc"],
        "pairwise": ["auc", "auc_lapsed"],
        "clv": ["mse"],
    }
    report_keys_df = create_local_df(
        bundle.spark,
        (
            (release, kind, name)
            for kind, names in metric_names.items()
            for release in models.of_kind(kind)
            for name in names
        ),
        "release_date date, model_kind string, metric_name string",
    )
    matrices = bundle.read()
    metrics_df = _compute_test_auc(matrices, models).unionByName(
        _compute_test_mse(matrices, models)
    )
    return report_keys_df.join(
        metrics_df, ["release_date", "model_kind"], "left"
    ).selectExpr(
        *report_keys_df.columns,
        "if(metric_name = 'auc_lapsed', 1 - measured, measured) AS metric_value",
        "coalesce(test_rows, 0) AS test_rows",
    )
