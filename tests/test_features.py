"""Tests for features and labels, using a transaction log small enough to verify by hand."""

import math
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, expr

from patronage.config import ColumnRoles, DatasetConfig
from patronage.frames import create_local_df
from patronage.operators import features
from patronage.operators.baskets import (
    aggregate_basket_totals,
    build_transaction_log,
    compute_visit_gaps,
)
from patronage.operators.labels import build_label_table
from patronage.operators.ordering import MAX_GROUP_ROWS_KEY
from patronage.operators.periods import TimeSpan, TimeWindows, compute_window_bounds
from patronage.queries.inputs import read_transaction_log
from patronage.session import session_setting
from patronage.sources.scratch import materialize
from tests.helpers import assert_same_table, collect_by_key, make_lines, make_log

# Each customer's baskets in 2020, as {timestamp: line amounts}.
HISTORIES = {
    # Two lines in one basket, a tied mode, and baskets exactly on both cutoffs.
    1: {
        "01-01": [4, 6],
        "01-05": [20],
        "01-12": [20],
        "02-01": [40],
        "02-10 18:00": [10],
        "02-29 12:00": [60],
        "03-10": [25],
        "03-20": [15],
        "03-31 12:00": [30],
    },
    # A recurring fixed amount, then idle for exactly 14 days at the end of the log.
    2: dict.fromkeys(
        ["01-06", "01-13", "01-20", "01-27", "02-03", "02-10", "03-17 12:00"], [5]
    ),
    # A refund, no purchases in the last month, and a basket that would land in the wrong window
    # if the cutoff were computed with two successive one-month offsets.
    3: {
        "01-02": [8],
        "01-03": [12],
        "01-10": [-3],
        "01-30": [7],
        "02-05": [9],
        "02-20": [11],
    },
    # One visit below the minimum, and idle for 14 calendar days but only 13 full days.
    4: {
        "01-08": [1],
        "01-15": [2],
        "01-22": [3],
        "02-08": [4],
        "02-15": [5],
        "03-17 18:00": [6],
    },
}
LINES = [
    (customer, f"2020-{time}", 100 * customer + basket_index, amount)
    for customer, baskets in HISTORIES.items()
    for basket_index, (time, amounts) in enumerate(baskets.items())
    for amount in amounts
]

# Expected values of the 14 features in the train window, from the mean to the 5-point moving average.
PROFILES = {
    (1, "basket"): [
        26.666667,
        20,
        19.663842,
        10,
        60,
        160,
        0.851637,
        -0.713436,
        10,
        4,
        60,
        60,
        36.666667,
        30,
    ],
    (1, "visits"): [
        11.6,
        9,
        7.021396,
        4,
        20,
        58,
        0.243015,
        -1.651751,
        4,
        5,
        18,
        18,
        47 / 3,
        11.6,
    ],
    (2, "basket"): [5, 5, 0, 5, 5, 30, 0, -3, 5, 1, 5, 5, 5, 5],
    (3, "basket"): [
        22 / 3,
        8.5,
        5.391351,
        -3,
        12,
        44,
        -1.324746,
        0.427111,
        -3,
        6,
        11,
        11,
        9,
        7.2,
    ],
    (4, "visits"): [
        9.5,
        7,
        5,
        7,
        17,
        38,
        1.154701,
        -0.666667,
        7,
        2,
        7,
        7,
        10.333333,
        None,
    ],
}


@pytest.fixture(scope="module")
def log(spark):
    return make_log(spark, LINES)


@pytest.fixture(scope="module")
def windows(log):
    return TimeWindows(TimeSpan.of(log))


@pytest.fixture(scope="module")
def sets(log):
    return materialize(features.build_model_sets(log))


def test_cutoffs_preserve_time_of_day_and_clamp_to_month_end(log):
    bounds = compute_window_bounds(log, [DatasetConfig()]).first()
    assert str(bounds.label_cutoff) == "2020-02-29 12:00:00"
    assert str(bounds.train_lag_cutoff) == "2020-01-31 12:00:00"
    assert (bounds.train_lines, bounds.label_lines, bounds.predict_lines) == (24, 5, 14)


def test_visit_gaps_count_whole_days(log, windows):
    gaps_df = compute_visit_gaps(log.filter(windows.in_train)).filter("customer_no = 1")
    assert [row.visits for row in gaps_df.orderBy("transaction_date").collect()] == [
        4,
        7,
        20,
        9,
        18,
    ]


def test_customer_is_churned_after_exactly_churn_days(log, windows):
    labels_df = build_label_table(log, windows).select(
        "customer_no", "last_pur", "churn", "clv"
    )
    assert sorted(labels_df.collect()) == [(1, 0, 1, 70), (2, 14, 0, 5), (4, 13, 1, 6)]


def test_behaviour_features_match_expected_profiles(log, windows):
    profiles = collect_by_key(
        features.behaviour_features(log.filter(windows.in_train)), "customer_no"
    )
    for (customer, series), expected in PROFILES.items():
        row = profiles[customer].asDict()
        actual = [value for name, value in row.items() if name.endswith(series)]
        assert actual == pytest.approx(expected, abs=1e-6)


def test_smoothing_replaces_last_values_with_ewma(log, windows):
    smoothed_df = features.build_train_predict_features(log, windows, smooth=True)
    row = collect_by_key(smoothed_df, "set_name", "customer_no")["train", 1]
    means = [row.ewma05_basket, row.ewma09_basket, row.ewma05_visits, row.ewma09_visits]
    assert means == pytest.approx([40.158730, 55.279945, 14.774194, 17.196832])


def test_model_sets_require_complete_features_and_recent_activity(sets):
    actual_df = sets.select(
        "set_name", "customer_no", "events_lag1", "amount_lag1", "churn", "clv"
    )
    assert sorted(actual_df.collect()) == [
        ("predict", 1, 3, 70, None, None),
        ("train", 1, 3, 110, 1, 70),
        ("train", 2, 2, 10, 0, 5),
    ]


def test_keep_idle_includes_idle_customers_as_churned(log, sets):
    added_df = features.build_model_sets(log, DatasetConfig(keep_idle=True)).exceptAll(
        sets
    )
    actual_df = added_df.select(
        "set_name", "customer_no", "events_lag1", "amount_lag1", "churn", "clv"
    )
    assert actual_df.collect() == [("train", 3, 2, 20, 0, 0)]


def test_label_window_does_not_leak_into_train_features(log, windows, sets):
    tripled_amount = expr(f"item_net_amount * if({windows.in_label}, 3, 1)")
    actual_df = features.build_model_sets(
        log.withColumn("item_net_amount", tripled_amount)
    )
    expected_df = sets.withColumn("clv", col("clv") * 3)
    assert_same_table(
        *(df.filter("set_name = 'train'") for df in (actual_df, expected_df))
    )


def test_model_sets_are_independent_of_row_order_and_partitioning(spark, sets):
    assert_same_table(
        features.build_model_sets(make_log(spark, LINES[::-1]).repartition(5)), sets, 0
    )


def test_supports_custom_column_names_and_types(spark, sets):
    lines_df = make_lines(spark, LINES).selectExpr(
        "double(item_net_amount) AS `net.amount`",
        "concat('card ', customer_no) AS `card no`",
        "string(transaction_date) AS time",
        "string(basket_id) AS receipt",
    )
    log = build_transaction_log(
        lines_df, ColumnRoles("card no", "time", "receipt", "net.amount")
    )
    expected_df = sets.withColumn("customer_no", expr("concat('card ', customer_no)"))
    assert_same_table(features.build_model_sets(log), expected_df)


def test_basket_totals_ignore_non_finite_amounts(spark):
    rows = [(1, "2020-01-01", 1, amount) for amount in (2.5, math.nan, math.inf, None)]
    schema = "customer_no int, transaction_date string, basket_id int, item_net_amount double"
    assert (
        aggregate_basket_totals(
            build_transaction_log(create_local_df(spark, rows, schema))
        )
        .first()
        .basket
        == 2.5
    )


def test_multi_setting_build_matches_individual_builds(spark, awkward_dir):
    log = read_transaction_log(spark, awkward_dir)
    long_setting = DatasetConfig("it's ${longer}", months=2, lag=3, churn_days=30)
    settings = [
        DatasetConfig(),
        long_setting,
        replace(long_setting, name="idle", lag=1, keep_idle=True, smooth=True),
    ]
    combined_df = materialize(features.build_model_sets_by_setting(log, settings))
    for setting in settings:
        expected_df = features.build_model_sets(log, setting)
        actual_df = combined_df.filter(col("setting_name") == setting.name).drop(
            "setting_name"
        )
        assert (
            f"events_lag{setting.lag}" in expected_df.columns
            and not actual_df.isEmpty()
        )
        assert_same_table(actual_df.toDF(*expected_df.columns), expected_df)


def test_log_is_scanned_once_for_all_settings(spark):
    rows_read = spark.sparkContext.accumulator(0)
    lines_df = make_lines(spark, LINES)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    log = build_transaction_log(lines_df.mapInArrow(count_rows, lines_df.schema))
    settings = [
        DatasetConfig(),
        DatasetConfig("idle", lag=2, keep_idle=True, smooth=True),
    ]
    assert len(features.build_model_sets_by_setting(log, settings).collect()) == 7
    assert rows_read.value == len(LINES)


def test_null_key_lines_are_ignored_and_duplicates_are_counted(spark, sets):
    edge_cases = [
        (None, "2020-04-20", 900, 1),
        (1, None, 901, 1),
        (1, "2020-04-20", None, 1),
        (1, "2020-03-10", 106, None),
        (1, "2020-03-10", 106, 25),
        (1, "2020-03-10", 106, -25),
    ]
    assert_same_table(
        features.build_model_sets(make_log(spark, LINES + edge_cases)), sets, 0
    )
    doubled_df = features.build_model_sets(make_log(spark, LINES + LINES))
    columns = "set_name", "customer_no", "events_lag1"
    expected_df = sets.selectExpr(
        *columns, "2 * amount_lag1 AS amount_lag1", "2 * clv AS clv"
    )
    assert_same_table(doubled_df.select(*expected_df.columns), expected_df, 0)


@pytest.mark.parametrize("group_rows", [1000, 10], ids=["light", "heavy"])
def test_basket_id_is_counted_once_per_lag_window(spark, group_rows):
    times = ["01-20", "02-02", "02-03", "02-03", "03-02", "03-03"]
    basket_lines = [(1, f"2020-{time}", 900, 1) for time in times]
    edge_cases = [
        (3, "2020-02-06", 900, None),
        (None, "2020-03-04", 900, 1),
        (1, "2020-03-05", None, 1),
    ]
    with session_setting(spark, MAX_GROUP_ROWS_KEY, group_rows):
        sets = features.build_model_sets(
            make_log(spark, LINES + basket_lines + edge_cases),
            DatasetConfig(keep_idle=True),
        )
    actual_df = sets.select(
        "set_name", "customer_no", "events_lag1", "amount_lag1", "churn", "clv"
    )
    assert sorted(actual_df.collect()) == [
        ("predict", 1, 4, 72, None, None),
        ("train", 1, 4, 113, 1, 72),
        ("train", 2, 2, 10, 0, 5),
        ("train", 3, 3, 20, 0, 0),
    ]


def test_feature_join_drops_or_fills_unmatched_keys(spark):
    left_df = create_local_df(spark, [(1, None), (2, 5.0)], "key int, a double")
    right_df = create_local_df(spark, [(2, 7), (3, 9)], "key int, b int")
    assert features.join_feature_tables([left_df, right_df], ["key"]).collect() == [
        (2, 5.0, 7)
    ]
    filled_df = features.join_feature_tables(
        [left_df, right_df], ["key"], keep_unmatched=True
    )
    assert sorted(filled_df.collect()) == [(1, None, 0), (2, 5.0, 7)]


def test_dataset_config_requires_positive_months():
    with pytest.raises(ValueError, match="months must be positive"):
        DatasetConfig(months=0)
