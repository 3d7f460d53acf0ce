"""End-to-end pipeline from the export to the holdout report, run in resumable stages."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from patronage.frames import collect_bounded
from patronage.plans.datasets import build_datasets
from patronage.plans.job_config import JobConfig
from patronage.plans.scoring import build_holdout_report, predict_with_latest_models
from patronage.plans.training import train_clv, train_pairwise, train_pointwise
from patronage.sources import files
from patronage.sources.bundle import SET_NAME_EXPR, DatasetBundle
from patronage.sources.saved_models import MODEL_TARGETS, SavedModels
from patronage.sources.store import VersionedMetadata, Snapshot

logger = logging.getLogger(__name__)


def load_stored_bundle(spark: SparkSession, config: JobConfig) -> DatasetBundle:
    """Return the bundle of matrices written by the dataset stage."""
    return DatasetBundle(spark, config.path("matrices"))


def load_stored_models(spark: SparkSession, config: JobConfig) -> SavedModels:
    """Load the three current models as one release, even if they were trained on different days."""
    scorer_paths = [config.path("models", kind) for kind in ("pointwise", "pairwise")]
    models = SavedModels.load(spark, scorer_paths, config.path("models", "clv"))
    release = max(models.latest_release, *models.trees)
    return SavedModels(
        {(release, kind): scorer for (_, kind), scorer in models.scorers.items()},
        {release: trees for trees in models.trees.values()},
    )


def _run_pointwise_stage(spark: SparkSession, config: JobConfig) -> None:
    path = config.path("models", "pointwise")
    train_pointwise(load_stored_bundle(spark, config), path, config.release)


def _run_pairwise_stage(spark: SparkSession, config: JobConfig) -> None:
    path = config.path("models", "pairwise")
    train_pairwise(
        load_stored_bundle(spark, config), path, config.release, config.pairing
    )


def _run_clv_stage(spark: SparkSession, config: JobConfig) -> None:
    path = config.path("models", "clv")
    train_clv(load_stored_bundle(spark, config), path, config.release, config.boosting)


def _run_report_stage(spark: SparkSession, config: JobConfig) -> None:
    report_df = build_holdout_report(
        load_stored_bundle(spark, config), load_stored_models(spark, config)
    )
    Snapshot(spark, config.path("report")).replace(report_df)


# Stages in execution order. They share state only through their published outputs.
STAGES: dict[str, Callable[[SparkSession, JobConfig], object]] = {
    "datasets": build_datasets,
    "train-pointwise": _run_pointwise_stage,
    "train-pairwise": _run_pairwise_stage,
    "train-clv": _run_clv_stage,
    "report": _run_report_stage,
}


def run_stage(spark: SparkSession, config: JobConfig, name: str) -> None:
    """Run a single stage and reset progress, so the next ``run_all`` reruns every stage."""
    VersionedMetadata(spark, config.path("progress")).append({})
    STAGES[name](spark, config)


def run_all(spark: SparkSession, config: JobConfig) -> list[str]:
    """Run all pending stages and return their names.

    A stage counts as finished only after its output is published, and only for the configuration
    and input files with which it ran. If either has changed, all stages run again.
    """
    progress = VersionedMetadata(spark, config.path("progress"))
    run_signature = {
        "config": repr(config),
        "input": files.fingerprint(spark, config.input_path),
    }
    if progress.latest().get("run") != run_signature:
        progress.append({"run": run_signature, "finished": []})
    finished = progress.latest()["finished"]

    pending = [name for name in STAGES if name not in finished]
    for name in pending:
        logger.info("running stage %s", name)
        STAGES[name](spark, config)
        finished.append(name)
        progress.append({"run": run_signature, "finished": finished})
    return pending


def get_predictions_with_metrics(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Return each saved model's prediction for every stored row, with that model's test metric."""
    models = load_stored_models(spark, config)
    report_df = Snapshot(spark, config.path("report")).read()
    test_metrics_df = report_df.filter("metric_name IN ('auc', 'mse')").filter(
        col("release_date") == models.latest_release
    )
    metric_exprs = (
        when(col("model_kind") == row.model_kind, lit(row.metric_value).cast("double"))
        for row in collect_bounded(test_metrics_df, len(MODEL_TARGETS), "test metrics")
    )
    return predict_with_latest_models(
        load_stored_bundle(spark, config).read(), models
    ).select(
        "model_kind",
        expr(SET_NAME_EXPR),
        "customer_no",
        "split_name",
        "label_value",
        "prediction",
        coalesce(*metric_exprs).alias("test_metric"),
    )
