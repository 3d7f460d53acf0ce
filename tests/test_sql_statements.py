"""Tests that each query with a reference SQL statement returns the same result as that SQL."""

import pytest

from patronage.queries import (
    baskets,
    baskets_sql,
    features,
    features_sql,
    jobs,
    jobs_sql,
    lifecycle,
    lifecycle_sql,
    metrics,
    metrics_sql,
    models,
    models_sql,
    preparation,
    preparation_sql,
    streams,
    streams_sql,
)
from tests import awkward
from tests.helpers import assert_same_table, run_sql

CASES = [
    (jobs.csv_ingest, jobs_sql.TYPED_LOG_SQL),
    (jobs.csv_rejects, jobs_sql.REJECTED_LINES_SQL),
    (jobs.dataset_store, jobs_sql.STORED_BUNDLE_SQL),
    (jobs.basket_totals_upsert, jobs_sql.STORED_BASKETS_SQL),
    (jobs.profile_refresh, jobs_sql.REFRESHED_PROFILES_SQL),
    (baskets.window_bounds, baskets_sql.WINDOW_BOUNDS_SQL),
    (baskets.window_lines, baskets_sql.WINDOW_LINES_SQL),
    (baskets.basket_totals, baskets_sql.BASKET_TOTALS_SQL),
    (baskets.distinct_baskets, baskets_sql.DISTINCT_BASKETS_SQL),
    (baskets.visit_gaps, baskets_sql.VISIT_GAPS_SQL),
    (baskets.basket_conflicts, baskets_sql.BASKET_CONFLICTS_SQL),
    (baskets.rolling_mean, baskets_sql.ROLLING_MEAN_SQL),
    (baskets.ewma_series, baskets_sql.EWMA_SERIES_SQL),
    (baskets.latest_trends, baskets_sql.LATEST_TRENDS_SQL),
    (baskets.store_amount_stats, baskets_sql.STORE_AMOUNT_STATS_SQL),
    (features.basket_profile, features_sql.BASKET_PROFILE_SQL),
    (features.behaviour_features, features_sql.BEHAVIOUR_FEATURES_SQL),
    (features.train_predict_features, features_sql.TRAIN_PREDICT_FEATURES_SQL),
    (features.lagged_features, features_sql.LAGGED_FEATURES_SQL),
    (features.label_table, features_sql.LABEL_TABLE_SQL),
    (features.model_sets, features_sql.MODEL_SETS_SQL),
    (features.model_sets_with_lapsed, features_sql.MODEL_SETS_WITH_LAPSED_SQL),
    (features.model_sets_smoothed, features_sql.MODEL_SETS_SMOOTHED_SQL),
    (features.customer_eligibility, features_sql.CUSTOMER_ELIGIBILITY_SQL),
    (features.feature_drift, features_sql.FEATURE_DRIFT_SQL),
    (features.feature_label_correlations, features_sql.FEATURE_LABEL_CORRELATIONS_SQL),
    (lifecycle.labels_by_setting, lifecycle_sql.LABELS_BY_SETTING_SQL),
    (lifecycle.rolling_snapshots, lifecycle_sql.ROLLING_SNAPSHOTS_SQL),
    (lifecycle.status_transitions, lifecycle_sql.STATUS_TRANSITIONS_SQL),
    (lifecycle.cohort_value, lifecycle_sql.COHORT_VALUE_SQL),
    (preparation.target_frames, preparation_sql.TARGET_FRAMES_SQL),
    (preparation.standardize, preparation_sql.STANDARDIZE_SQL),
    (preparation.abs_correlations, preparation_sql.ABS_CORRELATIONS_SQL),
    (
        preparation.nonredundant_correlations,
        preparation_sql.NONREDUNDANT_CORRELATIONS_SQL,
    ),
    (preparation.top_correlations, preparation_sql.TOP_CORRELATIONS_SQL),
    (models.early_stopping_curve, models_sql.EARLY_STOPPING_CURVE_SQL),
    (models.class_pairs, models_sql.CLASS_PAIRS_SQL),
    (models.class_pairs_budget, models_sql.CLASS_PAIRS_BUDGET_SQL),
    (models.pair_accuracy, models_sql.PAIR_ACCURACY_SQL),
    (models.pair_log_loss, models_sql.PAIR_LOG_LOSS_SQL),
    (models.holdout_report_job, models_sql.HOLDOUT_REPORT_SQL),
    (models.score_customers_job, models_sql.CUSTOMER_SCORES_SQL),
    (models.value_at_risk_top, models_sql.VALUE_AT_RISK_SQL),
    (metrics.roc_auc, metrics_sql.ROC_AUC_SQL),
    (metrics.roc_auc_binned, metrics_sql.ROC_AUC_BINNED_SQL),
    (metrics.roc_curve, metrics_sql.ROC_CURVE_SQL),
    (metrics.log_loss, metrics_sql.LOG_LOSS_SQL),
    (metrics.accuracy, metrics_sql.ACCURACY_SQL),
    (metrics.score_deciles, metrics_sql.SCORE_DECILES_SQL),
    (metrics.regression_error, metrics_sql.REGRESSION_ERROR_SQL),
    (streams.stream_csv_ingest, streams_sql.FILE_RECEIPTS_SQL),
    (streams.stream_basket_stats, streams_sql.BASKET_STATISTICS_SQL),
    (streams.stream_visit_gaps, baskets_sql.VISIT_GAPS_SQL),
    (streams.stream_labels, streams_sql.CUSTOMER_STATUS_SQL),
    (streams.stream_monthly_activity, streams_sql.MONTHLY_ACTIVITY_SQL),
    (streams.stream_activity_spells, streams_sql.ACTIVITY_SPELLS_SQL),
    (streams.stream_scoring, streams_sql.LATEST_PREDICTIONS_SQL),
    (streams.stream_model_metrics, streams_sql.WEEKLY_METRICS_SQL),
]

# Queries that sort rows within a group and therefore use a separate plan for skewed groups.
ORDERING_QUERIES = {
    baskets.visit_gaps,
    baskets.rolling_mean,
    baskets.ewma_series,
    baskets.latest_trends,
    baskets.store_amount_stats,
    features.behaviour_features,
    features.model_sets,
    features.model_sets_smoothed,
    jobs.profile_refresh,
    metrics.roc_auc,
    metrics.roc_curve,
    metrics.score_deciles,
    models.class_pairs,
    models.class_pairs_budget,
    models.pair_accuracy,
    models.holdout_report_job,
    streams.stream_visit_gaps,
}

# Queries that list every feature even for empty input; their SQL derives the list from the data.
PER_FEATURE_QUERIES = {
    features.feature_drift,
    features.feature_label_correlations,
    preparation.abs_correlations,
    preparation.nonredundant_correlations,
    preparation.top_correlations,
}

# Queries that apply saved models.
SCORING_QUERIES = {
    models.early_stopping_curve,
    models.pair_accuracy,
    models.pair_log_loss,
    models.holdout_report_job,
    models.score_customers_job,
    models.value_at_risk_top,
    streams.stream_scoring,
}


def parametrize_cases(predicate=lambda query: True):
    cases = [
        pytest.param(query, sql, id=query.__name__)
        for query, sql in CASES
        if predicate(query)
    ]
    return pytest.mark.parametrize(("query", "statement"), cases)


def assert_query_matches_sql(spark, folder, query, statement):
    tolerance = 1e-7 if query is models.pair_log_loss else 1e-9
    assert_same_table(query(spark, folder), run_sql(folder, statement), tolerance)


@parametrize_cases()
def test_matches_sql_on_sample_data(spark, data_dir, query, statement):
    assert_query_matches_sql(spark, data_dir, query, statement)


@parametrize_cases()
def test_matches_sql_on_edge_cases(spark, awkward_dir, query, statement):
    assert_query_matches_sql(spark, awkward_dir, query, statement)


@parametrize_cases(ORDERING_QUERIES.__contains__)
def test_matches_sql_when_skewed_groups_are_split(
    spark, sliced, awkward_dir, query, statement
):
    assert_query_matches_sql(spark, awkward_dir, query, statement)


@parametrize_cases(lambda query: query not in PER_FEATURE_QUERIES)
def test_matches_sql_on_empty_input(spark, empty_dir, query, statement):
    assert_query_matches_sql(spark, empty_dir, query, statement)


@parametrize_cases(SCORING_QUERIES.__contains__)
def test_matches_sql_without_saved_models(spark, tmp_path, query, statement):
    tables = awkward.build_tables()
    tables |= {name: tables[name][:0] for name in ("saved_scorers", "saved_trees")}
    assert_query_matches_sql(
        spark, awkward.write_tables(tmp_path, tables), query, statement
    )
