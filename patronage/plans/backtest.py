"""Out-of-time backtests for the churn and CLV models.

Each model uses only the training window, as if the log had ended one horizon earlier. Predictions
are joined to actual outcomes; a customer with no later purchases counts as churned with 0 spend.
"""

from __future__ import annotations

import logging
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, lit

from patronage.config import CLV_BOOSTING, BoostingParams, DatasetConfig
from patronage.models.boosting import fit_boosted
from patronage.models.churn_model import ChurnModel
from patronage.models.training import TrainingDataError
from patronage.operators.features import (
    get_feature_columns,
    join_feature_tables,
    build_model_sets,
)
from patronage.operators.labels import build_label_table
from patronage.operators.matrices import assemble_complete_rows
from patronage.operators.periods import TimeSpan, TimeWindows
from patronage.operators.scaling import Projection
from patronage.operators.splits import assign_exact_split
from patronage.sources.scratch import materialize

logger = logging.getLogger(__name__)

SETTING_WITH_LAPSED = DatasetConfig(keep_idle=True)


class BacktestResult(NamedTuple):
    """Per-customer predictions and actuals, with a JSON-serializable report."""

    customers: DataFrame
    report: dict[str, Any]


def _build_backtest_sets(
    log: DataFrame, setting: DatasetConfig
) -> tuple[DataFrame, DataFrame]:
    """Build the model sets as of one horizon ago and the labels observed since then."""
    windows = TimeWindows(TimeSpan.of(log), setting.months, setting.lag)
    actuals_df = build_label_table(log, windows, setting.churn_days).selectExpr(
        "customer_no", "churn AS actual_churn", "clv AS actual_clv"
    )
    return (
        materialize(build_model_sets(log.filter(windows.in_train), setting)),
        actuals_df,
    )


def run_churn_backtest(
    log: DataFrame, setting: DatasetConfig = SETTING_WITH_LAPSED
) -> DataFrame:
    """Return each customer's ``p_active`` as of one horizon ago, with actual churn and spend."""
    model_sets_df, actuals_df = _build_backtest_sets(log, setting)
    model = ChurnModel.fit(
        model_sets_df.filter("set_name = 'train'"),
        get_feature_columns(setting.lag),
        setting.components,
    )
    scored_df = model.transform(model_sets_df.filter("set_name = 'predict'"))
    predictions_df = scored_df.select("customer_no", "p_active")
    return join_feature_tables(
        [predictions_df, actuals_df], ["customer_no"], keep_unmatched=True
    )


def clv_backtest(
    log: DataFrame,
    setting: DatasetConfig = SETTING_WITH_LAPSED,
    parameters: BoostingParams = CLV_BOOSTING,
) -> BacktestResult:
    """Compare each customer's predicted spend as of one horizon ago with their actual spend.

    The baseline is the training set's mean spend. The report contains the regressor's RMSE per
    round and the out-of-time MSE of both the regressor and the baseline.
    """
    model_sets_df, actuals_df = _build_backtest_sets(log, setting)
    feature_cols = get_feature_columns(setting.lag)
    assembled_df = assemble_complete_rows(
        model_sets_df, feature_cols
    ).withColumnRenamed("clv", "label_value")
    labelled_df = assembled_df.filter("set_name = 'train'")
    split = assign_exact_split(
        labelled_df, "customer_no", test_share=setting.test_share, seed=setting.seed
    )
    train_df = labelled_df.filter(split != "val")
    val_df = labelled_df.filter(split == "val")
    projection = Projection.fit(train_df, feature_cols, setting.components)
    if projection is None or val_df.isEmpty():
        raise TrainingDataError(
            "too few customers have features to fit and validate a regressor"
        )
    model = fit_boosted(
        projection.transform(train_df), projection.transform(val_df), parameters
    )

    report = model.report()
    (baseline,) = labelled_df.agg(avg("label_value")).first()
    predictions_df = projection.transform(
        assembled_df.filter("set_name = 'predict'")
    ).select(
        "customer_no",
        model.predict().alias("predicted_clv"),
        lit(baseline).alias("baseline_clv"),
    )
    tables = [predictions_df, actuals_df.drop("actual_churn")]
    customers_df = materialize(
        join_feature_tables(tables, ["customer_no"], keep_unmatched=True)
    )
    metrics = customers_df.selectExpr(
        "avg(pow(predicted_clv - actual_clv, 2)) AS mse",
        "avg(pow(baseline_clv - actual_clv, 2)) AS baseline_mse",
    ).first()
    logger.info("out-of-time MSE: %s for the regressor, %s for the baseline", *metrics)
    round_cols = {name: lit(report[name]) for name in ("best_round", "rounds_run")}
    return BacktestResult(
        customers_df.withColumns(round_cols), report | metrics.asDict()
    )
