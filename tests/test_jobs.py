"""Integration tests for the batch jobs, from export files to published scores."""

import json
import os
from dataclasses import replace
from datetime import date, datetime
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from patronage import cli
from patronage.config import CLV_BOOSTING, DEEP_CHURN_BOOSTING, DatasetConfig
from patronage.models.churn_model import ChurnModel
from patronage.models.training import TrainingDataError
from patronage.operators.features import get_feature_columns
from patronage.operators.splits import compute_split_sizes
from patronage.plans import backtest, datasets, end_to_end, new_export
from patronage.plans.job_config import JobConfig
from patronage.queries import features_sql, jobs
from patronage.queries.inputs import (
    PARTNER_LAYOUT,
    read_transaction_log,
    read_run_settings,
)
from patronage.sources.bundle import SET_NAME_EXPR, DatasetBundle
from patronage.sources.export import get_rejected_lines
from patronage.sources.saved_models import load_boosted
from patronage.sources.store import Snapshot, read_table
from patronage.sources.tables import COMPONENT_COLUMNS, MEASURE_COLUMNS, load_table
from tests import awkward, brute_force, planted
from tests.helpers import (
    SimulatedFailure,
    assert_same_table,
    collect_by_key,
    make_lines,
    make_log,
    run_sql,
    stopping_before_publishing,
)

LINES = planted.generate_transaction_lines()
FEATURES = get_feature_columns()
KEY = ["set_name", "customer_no"]


def write_data_folder(spark, folder: Path, lines: list[tuple]) -> str:
    """Write transaction lines as a typed table and as a raw export with one malformed line added."""
    raw_lines = [
        planted.HEADER,
        "GUEST,,,",
        *(",".join(map(str, line)) for line in lines[::-1]),
    ]
    export = {
        "file_name": ["till.csv"] * len(raw_lines),
        "line_no": range(1, len(raw_lines) + 1),
    }
    tables = {
        "transaction_lines": make_lines(spark, lines).toArrow(),
        "transaction_export": pa.table(export | {"raw_line": raw_lines}),
    }
    return awkward.write_tables(folder, tables)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_data_folder(spark, tmp_path_factory.mktemp("tables"), LINES)


@pytest.fixture(scope="module")
def config_file(tmp_path_factory):
    root = tmp_path_factory.mktemp("job")
    config_values = {
        "input_path": planted.write_export(root / "export", LINES, files=3),
        "output_path": str(root / "output"),
        "boosting": {"max_rounds": 60},
        "churn_boosting": {"trees": "deep", "max_rounds": 5},
        "release": "2024-06-01",
    }
    (root / "job.json").write_text(json.dumps(config_values))
    return str(root / "job.json")


@pytest.fixture(scope="module")
def config(spark, config_file):
    """Run the pipeline, simulate a failure while saving a model, resume, and return the config."""
    config = JobConfig.from_file(config_file)
    with pytest.raises(SimulatedFailure), stopping_before_publishing("models/pairwise"):
        end_to_end.run_all(spark, config)
    assert end_to_end.run_all(spark, config) == [
        "train-pairwise",
        "train-clv",
        "report",
    ]
    return config


def test_etl_matrices_match_projected_model_sets(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "scratch_folder", lambda spark, label: str(tmp_path))
    sets = run_sql(folder, features_sql.MODEL_SETS_SQL).to_pandas()
    matrices = jobs.etl_job(spark, folder).toPandas()
    rejected_df = get_rejected_lines(read_table(spark, f"{tmp_path}/output/log"))
    assert rejected_df.collect() == [("till.csv", 2, "GUEST,,,", "bad_customer")]
    assert len(matrices) == 2 * len(sets)
    for target, rows in matrices.merge(sets, on=KEY).groupby("target_name"):
        train = rows.query("split_name == 'train'")
        expected = brute_force.project_onto_axes(
            rows[FEATURES].to_numpy(), train[FEATURES].to_numpy()
        )
        assert len(rows) == len(sets)
        np.testing.assert_allclose(rows[list(COMPONENT_COLUMNS)], expected, atol=1e-7)
        np.testing.assert_allclose(rows.label_value, rows[target])


def test_stored_projection_reproduces_model_inputs_from_raw_features(
    spark, folder, config
):
    bundle = end_to_end.load_stored_bundle(spark, config)
    stored = bundle.load("churn", "pred").selectExpr("*", SET_NAME_EXPR).toPandas()
    rows = stored.merge(
        run_sql(folder, features_sql.MODEL_SETS_SQL).to_pandas(), on=KEY
    )
    projection = bundle.projections()["churn"]
    inputs = projection.apply(rows[projection.features].to_numpy())
    np.testing.assert_allclose(inputs, np.stack(rows.features), atol=1e-8)
    assert (
        len(projection.singular_values) == 8
        and 0.5 < sum(projection.variance_ratios) < 1
    )


def test_rejected_lines_are_quarantined(spark, config):
    by_reason = (
        read_table(spark, config.path("log"))
        .where("status = 'rejected'")
        .groupBy("reason")
    )
    assert dict(by_reason.count().collect()) == {"bad_customer": 3, "bad_date": 3}


def test_resumed_run_matches_uninterrupted_run_on_reordered_lines(
    spark, folder, config, monkeypatch
):
    monkeypatch.setattr(jobs, "JobConfig", partial(JobConfig, boosting=config.boosting))
    uninterrupted = jobs.end_to_end_job(spark, folder).toArrow()
    assert_same_table(
        end_to_end.get_predictions_with_metrics(spark, config), uninterrupted, 1e-6
    )

    test_sets = dict(
        list(
            uninterrupted.to_pandas()
            .query("split_name == 'test'")
            .groupby("model_kind")
        )
    )
    metrics = {
        kind: brute_force.auc(test_sets[kind].prediction, test_sets[kind].label_value)
        for kind in ("pointwise", "pairwise")
    }
    metrics["clv"] = np.mean(
        (test_sets["clv"].prediction - test_sets["clv"].label_value) ** 2
    )
    assert {
        kind: rows.test_metric.max() for kind, rows in test_sets.items()
    } == pytest.approx(metrics)
    assert metrics["pairwise"] < 0.4 and metrics["pointwise"] > 0.6
    assert metrics["clv"] < test_sets["clv"].label_value.var()


def test_stages_rerun_only_when_input_or_config_changes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(end_to_end, "STAGES", {"only": lambda spark, config: None})
    config = JobConfig(
        planted.write_export(tmp_path / "export", LINES[:5]), str(tmp_path / "out")
    )
    new_config = replace(config, setting=DatasetConfig(churn_days=7))
    executed_stages = [
        end_to_end.run_all(spark, cfg)
        for cfg in (config, config, new_config, new_config)
    ]
    assert executed_stages == [["only"], [], ["only"], []]
    (tmp_path / "export" / "late.csv").write_text(planted.HEADER)
    assert end_to_end.run_all(spark, new_config) == ["only"]


def test_same_size_edit_in_subfolder_triggers_rerun(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(end_to_end, "STAGES", {"only": lambda spark, config: None})
    folder = planted.write_export(
        tmp_path / "export" / "day=1", [(1, "2024-01-02", 3, "1.50")]
    )
    config = JobConfig(str(tmp_path / "export"), str(tmp_path / "out"))
    os.utime(file := Path(folder) / "till_0.csv", (1, 1))
    assert [end_to_end.run_all(spark, config) for _ in range(2)] == [["only"], []]
    file.write_text(file.read_text().replace("1.50", "9.50"))
    assert end_to_end.run_all(spark, config) == ["only"]


def test_new_export_reproduces_scores_for_existing_customers(spark, config, tmp_path):
    new_customer_lines = [(-1, "2024-03-01", 900_000, 1)]
    new_customer_lines += [
        (-2, f"2024-03-0{day}", 900_000 + day, 1) for day in range(1, 7)
    ]
    path = planted.write_partner_export(tmp_path / "export", LINES + new_customer_lines)
    partner_config = JobConfig(path, str(tmp_path / "output"), layout=PARTNER_LAYOUT)
    scores = collect_by_key(
        new_export.score_export(spark, partner_config, config.output_path),
        "customer_no",
    )
    assert scores.keys() == {f"K{line[0]}" for line in LINES + new_customer_lines}
    assert scores["K-1"][1:] == ("few_visits", None, None, None, None)
    assert scores["K-2"][1:] == ("idle", None, None, None, None)

    previous_df = end_to_end.get_predictions_with_metrics(spark, config).where(
        "split_name = 'pred'"
    )
    expected = {
        (f"K{r.customer_no}", r.model_kind): r.prediction for r in previous_df.collect()
    }
    assert pytest.approx(expected) == {
        (customer_no, kind): row[output_column]
        for customer_no, row in scores.items()
        for kind, output_column in new_export.MODEL_OUTPUT_COLUMNS.items()
        if row.status == "scored" and len(row.features) == len(FEATURES)
    }
    with pytest.raises(ValueError, match="apart"):
        new_export.score_export(spark, config, config.output_path)


def test_build_datasets_handles_quoted_fields_string_ids_and_day_first_dates(
    spark, folder, tmp_path
):
    path = planted.write_partner_export(tmp_path / "export", LINES)
    partner_config = JobConfig(path, str(tmp_path / "output"), layout=PARTNER_LAYOUT)
    clv_df = (
        datasets.build_datasets(spark, partner_config)
        .read()
        .where("target_name = 'clv'")
    )
    sets = run_sql(folder, features_sql.MODEL_SETS_SQL).to_pylist()
    actual = set(
        clv_df.selectExpr(SET_NAME_EXPR, "customer_no", "label_value").collect()
    )
    assert actual == {
        (row["set_name"], f"K{row['customer_no']}", row["clv"]) for row in sets
    }


def test_short_log_raises_training_data_error(spark, tmp_path):
    config = JobConfig(
        planted.write_export(tmp_path / "export", LINES[:5]), str(tmp_path / "out")
    )
    with pytest.raises(TrainingDataError, match="too few customers"):
        datasets.build_datasets(spark, config)


def test_scoring_combines_models_with_different_release_dates(
    spark, config, config_file, monkeypatch
):
    monkeypatch.setattr(cli, "get_session", lambda: spark)
    end_to_end.run_stage(
        spark, replace(config, release=date(2024, 6, 2)), "train-pointwise"
    )
    cli.main(["run", config_file, "report"])
    cli.main(["run", config_file, "score"])
    scores = read_table(spark, config.path("scores")).toPandas()
    assert (
        len(scores)
        == end_to_end.load_stored_bundle(spark, config).load("churn", "pred").count()
    )
    assert scores.notna().all(axis=None) and set(scores.release_date) == {
        date(2024, 6, 2)
    }


def test_boosted_classifier_is_saved_with_training_history(
    spark, config, config_file, monkeypatch
):
    monkeypatch.setattr(cli, "get_session", lambda: spark)
    cli.main(["run", config_file, "train-boosted-churn"])
    model = load_boosted(spark, config.path("models", "boosted"))
    assert model.parameters == replace(DEEP_CHURN_BOOSTING, max_rounds=5)
    assert model.best.val_loss == min(entry.val_loss for entry in model.history)


def test_each_setting_is_built_or_skipped_independently(spark, awkward_dir, tmp_path):
    log = read_transaction_log(spark, awkward_dir)
    settings = read_run_settings(spark, awkward_dir)
    output = datasets.build_datasets_by_setting(log, settings, str(tmp_path))
    assert sorted(output.note()["skipped"]) == ["too long", "too wide"]

    sizes = collect_by_key(
        datasets.count_dataset_sizes(output.read()),
        "setting_name",
        "target_name",
        "split_name",
    )
    feature_counts = {name: row.feature_count for (name, _, _), row in sizes.items()}
    assert feature_counts == {"standard": 3, "two months/ü=1": 30}

    labels = run_sql(awkward_dir, features_sql.MODEL_SETS_SQL)["churn"].to_pylist()
    lapsed_sizes, active_sizes = compute_split_sizes([labels.count(0), labels.count(1)])
    for split, lapsed_count, active_count in zip(
        ("test", "val"), lapsed_sizes, active_sizes
    ):
        assert sizes["standard", "churn", split][3:] == (
            lapsed_count + active_count,
            3,
            active_count,
        )
    assert sizes["standard", "clv", "pred"][3:] == (labels.count(None), 3, None)

    bundle = DatasetBundle(spark, str(tmp_path), "standard")
    assert (
        bundle.read().count() == 2 * len(labels)
        and len(bundle.projections()["clv"].axes) == 3
    )
    with pytest.raises(ValueError, match="several settings"):
        DatasetBundle(spark, str(tmp_path)).read()


def test_empty_input_skips_all_settings(spark, empty_dir):
    assert jobs.datasets_by_setting(spark, empty_dir).collect() == []


def compute_churn_scores(rows: pd.DataFrame, features: list[str]) -> dict:
    """Fit a reference churn model on the labelled train rows and score the predict rows."""
    train = rows.query("set_name == 'train' and churn in (0, 1)")
    predict = rows.query("set_name == 'predict'")
    train_inputs = train[features].to_numpy()
    best_params = brute_force.fit_logistic_regression(
        brute_force.project_onto_axes(train_inputs, train_inputs), train.churn.values
    )
    inputs = brute_force.project_onto_axes(predict[features].to_numpy(), train_inputs)
    return dict(zip(predict.customer_no, brute_force.score(inputs, best_params)))


def test_reloaded_churn_model_scores_raw_feature_rows(spark, awkward_dir):
    customers = pd.read_parquet(f"{awkward_dir}/customer_frame.parquet")
    features = list(MEASURE_COLUMNS)
    expected = compute_churn_scores(
        customers[np.isfinite(customers[features]).all(axis=1)], features
    )
    assert dict(jobs.model_roundtrip(spark, awkward_dir).collect()) == pytest.approx(
        expected
    )


def test_churn_model_round_trips_and_resolves_features_by_name(
    spark, awkward_dir, tmp_path
):
    customers_df = load_table(spark, awkward_dir, "customer_frame")
    with pytest.raises(FileNotFoundError):
        ChurnModel.load(spark, str(tmp_path))
    model = ChurnModel.fit(customers_df, MEASURE_COLUMNS[5:9], components=2)
    model.save(spark, str(tmp_path))
    assert ChurnModel.load(spark, str(tmp_path)) == model
    scored_dfs = (
        model.transform(df)
        for df in (customers_df, customers_df.select(customers_df.columns[::-1]))
    )
    assert_same_table(
        *(scored_df.select(*KEY, "p_active") for scored_df in scored_dfs), 0
    )


def test_churn_backtest_does_not_leak_holdout_month(spark, folder, tmp_path):
    cutoff = pd.Timestamp(max(line[1] for line in LINES)) - pd.DateOffset(months=1)
    history_lines = [
        line for line in LINES if datetime.fromisoformat(line[1]) <= cutoff
    ]
    sets = run_sql(
        write_data_folder(spark, tmp_path, history_lines),
        features_sql.MODEL_SETS_WITH_LAPSED_SQL,
    )
    result = jobs.churn_backtest(spark, folder).toPandas().set_index("customer_no")
    assert result.p_active.to_dict() == pytest.approx(
        compute_churn_scores(sets.to_pandas(), FEATURES)
    )

    labels = (
        run_sql(folder, features_sql.LABEL_TABLE_SQL)
        .to_pandas()
        .set_index("customer_no")
    )
    expected_labels = labels[["churn", "clv"]].reindex(result.index, fill_value=0)
    np.testing.assert_allclose(result[["actual_churn", "actual_clv"]], expected_labels)


def test_clv_backtest_ignores_future_amounts_and_beats_mean_baseline(
    spark, folder, tmp_path, monkeypatch
):
    cutoff = str(pd.Timestamp(max(line[1] for line in LINES)) - pd.DateOffset(months=1))
    altered_lines = [line if line[1] <= cutoff else (*line[:3], 1) for line in LINES]
    fast_backtest = partial(
        backtest.clv_backtest, parameters=replace(CLV_BOOSTING, max_rounds=50)
    )
    monkeypatch.setattr(backtest, "clv_backtest", fast_backtest)
    monkeypatch.setattr(
        jobs, "scratch_folder", lambda spark, label: f"{tmp_path}/output"
    )
    original_df = jobs.clv_backtest(spark, folder)
    altered_df = fast_backtest(make_log(spark, altered_lines)).customers
    report = Snapshot(spark, f"{tmp_path}/output").note()
    assert_same_table(original_df.drop("actual_clv"), altered_df.drop("actual_clv"))

    result = original_df.toPandas().set_index("customer_no")
    labels = (
        run_sql(folder, features_sql.LABEL_TABLE_SQL)
        .to_pandas()
        .set_index("customer_no")
    )
    np.testing.assert_allclose(
        result.actual_clv, labels.clv.reindex(result.index, fill_value=0)
    )
    history_folder = write_data_folder(
        spark, tmp_path, [line for line in LINES if line[1] <= cutoff]
    )
    sets = run_sql(history_folder, features_sql.MODEL_SETS_WITH_LAPSED_SQL).to_pandas()
    assert set(result.index) == set(sets.query("set_name == 'predict'").customer_no)
    np.testing.assert_allclose(result.baseline_clv, sets.clv.mean())
    assert report["mse"] == pytest.approx(
        np.mean((result.predicted_clv - result.actual_clv) ** 2)
    )
    assert report["mse"] < report["baseline_mse"] and len(report["rounds"]) == 51
