"""Jobs that build and store model matrices from the transaction log."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, size

from patronage.config import DatasetConfig
from patronage.models.training import TrainingDataError
from patronage.operators.features import (
    get_feature_columns,
    build_model_sets,
    build_model_sets_by_setting,
)
from patronage.operators.matrices import (
    TARGETS,
    assemble_complete_rows,
    build_model_matrices,
    split_targets,
    build_target_frames,
    compute_train_moments,
)
from patronage.operators.scaling import Projection, project_groups
from patronage.plans.ingest import load_log
from patronage.plans.job_config import JobConfig
from patronage.sources.bundle import MATRIX_COLUMNS, DatasetBundle, build_provenance
from patronage.sources.scratch import materialize, scratch_scope
from patronage.sources.store import Snapshot

logger = logging.getLogger(__name__)

MIN_TRAIN_ROWS = 2


def build_datasets(spark: SparkSession, config: JobConfig) -> DatasetBundle:
    """Build the train, validation, test and prediction matrices for both targets from the export.

    They are written to the ``matrices`` output along with each target's fitted scaling and
    projection, and the explained variance of its components.
    """
    setting = config.setting
    feature_cols = get_feature_columns(config.setting.lag)
    bundle = DatasetBundle(spark, config.path("matrices"))
    with scratch_scope():
        model_sets_df = materialize(
            assemble_complete_rows(
                build_model_sets(load_log(spark, config), setting), feature_cols
            )
        )
        matrices_df, projections = build_model_matrices(
            model_sets_df, feature_cols, setting
        )
        if len(projections) < len(TARGETS):
            raise TrainingDataError(
                "too few customers have features and labels for a train split"
            )
        bundle.replace(matrices_df, projections, setting)
    for target, projection in projections.items():
        logger.info(
            "%s: components explain %s of the variance (%.4f in all), singular values %s",
            target,
            [round(ratio, 4) for ratio in projection.variance_ratios],
            sum(projection.variance_ratios),
            [round(value, 2) for value in projection.singular_values],
        )
    return bundle


def build_datasets_by_setting(
    log: DataFrame, settings: Sequence[DatasetConfig], path: str
) -> Snapshot:
    """Publish the matrices of several settings, partitioned by setting, target and split.

    A setting with too few train rows for its components is skipped; the note of the output lists
    it under ``skipped``. ``Bundle(spark, path, name)`` reads one setting back.
    """
    if len({(setting.test_share, setting.seed) for setting in settings}) != 1:
        raise ValueError(
            "expected one or more settings, all with the same test share and seed"
        )
    group_cols = ["setting_name", "target_name"]
    output_table = Snapshot(log.sparkSession, path)
    with scratch_scope():
        model_sets_df = materialize(
            assemble_complete_rows(
                build_model_sets_by_setting(log, settings),
                get_feature_columns(lag=None),
            )
        )
        split_df = split_targets(
            build_target_frames(model_sets_df), settings[0], group_cols[:1]
        )
        train_moments = compute_train_moments(split_df, group_cols[:1])

        projections_by_group = {}
        provenance = {}
        skipped = {}
        for setting in settings:
            setting_moments = [
                train_moments.get((setting.name, target)) for target in TARGETS
            ]
            train_rows = min(
                int(moments.count[0, 0]) if moments else 0
                for moments in setting_moments
            )
            required_rows = max(MIN_TRAIN_ROWS, setting.components or 0)
            if train_rows < required_rows:
                skipped[setting.name] = (
                    f"{train_rows} train rows, but {required_rows} are needed"
                )
                logger.warning(
                    "skipped setting %s: %s", setting.name, skipped[setting.name]
                )
                continue
            for target, moments in zip(TARGETS, setting_moments):
                projections_by_group[setting.name, target] = Projection.from_moments(
                    moments,
                    get_feature_columns(setting.lag),
                    setting.components,
                    setting.standardize,
                )
            projections = {
                target: projections_by_group[setting.name, target] for target in TARGETS
            }
            provenance[setting.name] = build_provenance(projections, setting)

        matrices_df = project_groups(
            split_df.filter(col("setting_name").isin(list(provenance))),
            group_cols,
            projections_by_group,
        )
        partition_cols = [*group_cols, "split_name"]
        output_table.replace(
            # Rebalance to prevent every task from writing a small file to each output partition.
            matrices_df.select("setting_name", *MATRIX_COLUMNS).hint(
                "rebalance", *partition_cols
            ),
            partition_by=partition_cols,
            note={"settings": provenance, "skipped": skipped},
        )
    return output_table


def count_dataset_sizes(matrices_df: DataFrame) -> DataFrame:
    """Count rows and features per dataset, plus active customers in labelled churn splits."""
    is_labelled_churn = "target_name = 'churn' AND split_name != 'pred'"
    return matrices_df.groupBy("setting_name", "target_name", "split_name").agg(
        count("*").alias("row_count"),
        F.max(size("features")).alias("feature_count"),
        expr(
            f"if({is_labelled_churn}, count_if(label_value = 1), NULL) AS active_count"
        ),
    )
