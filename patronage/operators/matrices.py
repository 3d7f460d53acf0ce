"""Convert feature sets into split and scaled model matrices, one per target."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from patronage.config import DatasetConfig
from patronage.functions.numeric import all_finite, as_vector, is_finite
from patronage.operators.moments import Moments, compute_grouped_moments
from patronage.operators.scaling import Projection, project_groups
from patronage.operators.splits import assign_exact_split

TARGETS = ("churn", "clv")
SPLITS = ("train", "val", "test", "pred")

HAS_LABEL = (
    f"if(target_name = 'churn', label_value IN (0, 1), {is_finite('label_value')})"
)


def assemble_complete_rows(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Keep rows whose features are all finite and assemble the values into a ``features`` array."""
    passthrough_cols = [name for name in df.columns if name not in feature_cols]
    return df.filter(all_finite(*feature_cols)).select(
        *passthrough_cols, as_vector(feature_cols).alias("features")
    )


def build_target_frames(model_sets: DataFrame) -> DataFrame:
    """Unpivot each row into one row per target, with that target's label as ``label_value``.

    A ``train`` row without a valid label is dropped for that target only. ``predict`` rows have a
    null label.
    """
    stack_args = ", ".join(
        f"'{name}', double(if(set_name = 'train', {name}, NULL))" for name in TARGETS
    )
    passthrough_cols = [name for name in model_sets.columns if name not in TARGETS]
    return (
        model_sets.selectExpr(
            "*", f"stack({len(TARGETS)}, {stack_args}) AS (target_name, label_value)"
        )
        .filter(f"set_name = 'predict' OR {HAS_LABEL}")
        .select("target_name", *passthrough_cols, "label_value")
    )


def split_targets(
    targets_df: DataFrame, setting: DatasetConfig, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``split_name`` to the per-target rows. Churn splits are stratified by class."""
    is_labelled = col("set_name") == "train"
    strata = when(col("target_name") == "churn", col("label_value")).otherwise(0)
    split_expr = assign_exact_split(
        targets_df.filter(is_labelled),
        "customer_no",
        [*by, "target_name"],
        strata,
        setting.test_share,
        setting.seed,
    )
    return targets_df.withColumn(
        "split_name", when(is_labelled, split_expr).otherwise("pred")
    )


def compute_train_moments(
    split_df: DataFrame, by: Sequence[str] = ()
) -> dict[tuple, Moments]:
    """Compute each target's moments on the ``train`` split only, to avoid leaking held-out data."""
    return compute_grouped_moments(
        split_df.filter("split_name = 'train'"), [*by, "target_name"]
    )


def build_model_matrices(
    model_sets: DataFrame, feature_cols: Sequence[str], setting: DatasetConfig
) -> tuple[DataFrame, dict[str, Projection]]:
    """Split, scale and project the output of ``assemble_complete_rows`` for both targets.

    Returns the matrices and each target's fitted projection. ``model_sets`` is scanned several
    times, mostly for a few columns, so it should be materialized.
    """
    split_df = split_targets(build_target_frames(model_sets), setting)
    projections = {
        key: Projection.from_moments(
            moments, feature_cols, setting.components, setting.standardize
        )
        for key, moments in compute_train_moments(split_df).items()
    }
    matrices = project_groups(split_df, ["target_name"], projections).select(
        "target_name",
        "set_name",
        "customer_no",
        "split_name",
        "features",
        "label_value",
    )
    return matrices, {
        target: projection for (target,), projection in projections.items()
    }


def get_model_inputs(matrices: DataFrame, target: str, *splits: str) -> DataFrame:
    """Return a target's rows whose features are all finite, optionally limited to ``splits``."""
    target_df = matrices.filter(col("target_name") == target)
    if splits:
        target_df = target_df.filter(col("split_name").isin(*splits))
    return target_df.filter(f"forall(features, x -> {is_finite('x')})")


def get_labelled_examples(matrices: DataFrame, target: str, *splits: str) -> DataFrame:
    """Return the rows from ``get_model_inputs`` that also have a valid label."""
    return get_model_inputs(matrices, target, *splits).filter(HAS_LABEL)
