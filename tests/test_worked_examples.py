"""Test queries on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime
from math import inf, log, nan, sqrt

import pyarrow as pa
import pytest

from patronage.frames import create_local_df
from patronage.queries import baskets, features, lifecycle, metrics, models, preparation
from patronage.sources.saved_models import NODE_SCHEMA
from patronage.sources.tables import MEASURE_COLUMNS, SCHEMAS
from tests import awkward
from tests.helpers import collect_by_key, make_lines

# Cutoffs at the end of the transaction log, and one and two months earlier.
MARCH, FEBRUARY, JANUARY = (
    datetime(2024, *day, 12) for day in ((3, 31), (2, 29), (1, 31))
)


def assert_rows(df, expected) -> None:
    actual = sorted(map(tuple, df.collect()))
    assert actual == [pytest.approx(row, abs=1e-9) for row in expected]


@pytest.fixture(scope="module")
def write(tmp_path_factory):
    return lambda **tables: awkward.write_tables(
        tmp_path_factory.mktemp("tables"), tables
    )


@pytest.fixture(scope="module")
def predictions(spark, write):
    valid_pairs = [
        (0, 0),
        (0, 1),
        (0.5, 1),
        (0.5, 0),
        (0.8, 1),
        (0.8, 1),
        (1, 1),
        (1, 0),
    ]
    scores_and_outcomes = {
        ("both", "churn"): [
            *valid_pairs,
            (nan, 1),
            (None, 0),
            (-1, 1),
            (0.3, 9),
            (0.3, None),
        ],
        ("one", "churn"): [(0.25, 1), (0.75, 1)],
        ("spend", "clv"): [(10, 13), (-2, 2), (-2, 2), (1, 1), (inf, 1), (1, nan)],
    }
    rows = [
        (1, *model, MARCH, *pair)
        for model, pairs in scores_and_outcomes.items()
        for pair in pairs
    ]
    return write(
        prediction_log=create_local_df(spark, rows, SCHEMAS["prediction_log"]).toArrow()
    )


EXPECTED_METRICS = {
    metrics.log_loss: [
        ("both", 8, -(log(1e-7) + log(0.5) + log(0.8) + log(1 - 1e-7)) / 4),
        ("one", 2, log(16 / 3) / 2),
    ],
    metrics.accuracy: [("both", 3, 1, 2, 2, 5 / 8), ("one", 1, 0, 0, 1, 1 / 2)],
    metrics.regression_error: [("spend", 4, 41 / 4, sqrt(41) / 2)],
    metrics.roc_auc: [("both", 5, 3, 8.5 / 15), ("one", 2, 0, None)],
    metrics.roc_curve: [
        ("both", 0, 5, 3, 1, 1),
        ("both", 0.5, 4, 2, 4 / 5, 2 / 3),
        ("both", 0.8, 3, 1, 3 / 5, 1 / 3),
        ("both", 1, 1, 1, 1 / 5, 1 / 3),
        ("one", 0.25, 2, 0, 1, None),
        ("one", 0.75, 1, 0, 1 / 2, None),
    ],
    metrics.score_deciles: [
        ("both", 1, 2, 0, 0.5, 1 / 3),
        ("both", 3, 2, 0.5, 0.5, 2 / 3),
        ("both", 6, 2, 0.8, 1, 2 / 3),
        ("both", 8, 2, 1, 0.5, 1),
        ("one", 1, 1, 0.25, 1, None),
        ("one", 6, 1, 0.75, 1, None),
    ],
}


@pytest.mark.parametrize("query", EXPECTED_METRICS)
def test_metrics_handle_boundary_scores_ties_and_single_class(
    spark, predictions, query
):
    assert_rows(query(spark, predictions), EXPECTED_METRICS[query])


def test_value_at_risk_breaks_ties_by_customer_and_keeps_negative_spend(spark, write):
    release = date(2024, 4, 1)
    inputs = {1: (1, 1), 3: (0, 1), 2: (0, 1), 4: (-1, 0), 5: (0, 0)}
    rows = [
        (customer, target, "pred", *values, *[0] * 6, None)
        for customer, values in inputs.items()
        for target in ("churn", "clv")
        if (customer, target) != (5, "clv")
    ]
    scorer = {
        "release_date": release,
        "model_kind": "pointwise",
        "bias": 0.0,
        "w_1": log(3),
    }
    nodes = [(0, 1, 0, 100), (1, 1, 2, 0), (1, 2, 0, -120), (1, 3, 0, 60)]
    data_dir = write(
        model_datasets=create_local_df(
            spark, rows, SCHEMAS["model_datasets"]
        ).toArrow(),
        saved_scorers=pa.Table.from_pylist(
            [scorer | {f"w_{i}": 0.0 for i in range(2, 9)}]
        ),
        saved_trees=create_local_df(
            spark, [(release, *n) for n in nodes], NODE_SCHEMA
        ).toArrow(),
    )
    ranked = [
        (2, 0.5, 160, 80),
        (3, 0.5, 160, 80),
        (1, 0.75, 160, 40),
        (4, 0.25, -20, -15),
    ]
    expected = [(rank, *row) for rank, row in enumerate(ranked, start=1)]
    assert_rows(models.value_at_risk_top(spark, data_dir), expected)


@pytest.fixture(scope="module")
def customers(spark, write):
    """Write four train rows and one predict row. Features from ``f06`` on are constant in train."""
    measures = [
        (1, 0, 9, 1, None, *[7] * 25),
        (1, 4, nan, 2, None, *[7] * 25),
        (3, 0, inf, 3, None, *[7] * 25),
        (3, 4, 1, 4, None, *[7] * 25),
        (6, 2, None, 0, 3, *[8] * 25),
    ]
    rows = [
        (i, "train" if i < 4 else "predict", *row, 1, 0)
        for i, row in enumerate(measures)
    ]
    return write(
        customer_frame=create_local_df(spark, rows, SCHEMAS["customer_frame"]).toArrow()
    )


def test_standardize_uses_finite_training_values(spark, customers):
    scaled_df = preparation.standardize(spark, customers)
    expected = [
        (0, -1, -1, 1, -3 / sqrt(5), None, 0),
        (1, -1, 1, None, -1 / sqrt(5), None, 0),
        (2, 1, -1, None, 1 / sqrt(5), None, 0),
        (3, 1, 1, -1, 3 / sqrt(5), None, 0),
        (4, 4, 0, None, -5 / sqrt(5), None, 1),
    ]
    assert_rows(scaled_df.select("customer_no", *MEASURE_COLUMNS[:6]), expected)


def test_top_correlations_are_pairwise_and_break_ties_by_name(spark, customers):
    expected = [
        (1, "f01", "f03", 1),
        (2, "f02", "f03", 1),
        (3, "f03", "f04", 1),
        (4, "f01", "f04", 2 / sqrt(5)),
        (5, "f02", "f04", 1 / sqrt(5)),
    ]
    assert_rows(preparation.top_correlations(spark, customers), expected)


@pytest.fixture(scope="module")
def month_ends(spark, write):
    """Customer 1 purchases at every cutoff; customer 2 has been inactive for exactly 14 days."""
    lines = [
        (1, "2024-01-31 12:00", 1, 10),
        (1, "2024-02-29 12:00", 2, 20),
        (1, "2024-03-31 12:00", 3, 30),
        (2, "2024-01-31 12:00:01", 4, 5),
        (2, "2024-01-31 12:00:01", 4, 5),
        (2, "2024-03-17 12:00", 5, -1),
        (3, "2024-02-01", 6, None),
        (None, "2024-04-30", 7, 99),
        (4, "2024-03-01", None, 99),
    ]
    settings = [("standard", 1, 1, 14, 8), ("long", 2, 1, 15, 8)]
    return write(
        transaction_lines=make_lines(spark, lines).toArrow(),
        run_settings=create_local_df(
            spark, settings, SCHEMAS["run_settings"]
        ).toArrow(),
    )


EXPECTED_LIFECYCLES = {
    lifecycle.rolling_snapshots: [
        (1, 1, FEBRUARY, 1, 20, 1, 30),
        (1, 2, FEBRUARY, 1, 10, 0, -1),
        (1, 3, FEBRUARY, 1, 0, 0, 0),
        (2, 1, JANUARY, 1, 10, 1, 20),
    ],
    lifecycle.status_transitions: [
        (0, "active", "active", MARCH, 1),
        (0, "lapsed", "lapsed", MARCH, 2),
        (1, "active", "active", FEBRUARY, 1),
        (1, "unseen", "lapsed", FEBRUARY, 2),
        (2, "unseen", "active", JANUARY, 1),
    ],
    lifecycle.cohort_value: [
        (date(2024, 1, 1), 0, 2, 2, 1, 20, 10),
        (date(2024, 1, 1), 1, 2, 1, 0.5, 20, 20),
        (date(2024, 1, 1), 2, 2, 2, 1, 29, 34.5),
        (date(2024, 2, 1), 0, 1, 1, 1, 0, 0),
    ],
    lifecycle.labels_by_setting: [
        ("long", 2, 1, 0, 59, 0),
        ("standard", 1, 1, 1, 30, -1),
    ],
}


@pytest.mark.parametrize("query", EXPECTED_LIFECYCLES)
def test_lifecycle_queries_handle_month_end_cutoffs(spark, month_ends, query):
    assert sorted(query(spark, month_ends).collect()) == EXPECTED_LIFECYCLES[query]


def test_shared_basket_is_assigned_to_earliest_customer_then_lowest_id(spark, write):
    lines = [
        (2, "2024-01-02", 1, 1),
        (0, "2024-01-09", 1, None),
        (None, "2023-01-01", 2, 1),
    ]
    lines += [(1, "2024-01-02", 1, 2), (3, "2024-01-01", 2, 5)] * 2
    data_dir = write(transaction_lines=make_lines(spark, lines).toArrow())
    expected = (1, 3, 3, 4, datetime(2024, 1, 2), datetime(2024, 1, 9), 1, 5)
    assert baskets.basket_conflicts(spark, data_dir).collect() == [expected]


def test_store_amount_stats_for_one_two_and_five_values(spark, write):
    amounts = {
        "a": [2, 1, 9, 1, 2, None],
        "A": [4],
        "b": [2, -1],
        "c": [None],
        None: [5],
    }
    stores, values = zip(
        *((store, value) for store, group in amounts.items() for value in group)
    )
    table = make_lines(spark, [(None, None, None, value) for value in values]).toArrow()
    data_dir = write(
        transaction_lines=table.append_column("store_code", pa.array(stores))
    )
    expected = [
        ("A", 4, 4, None, 4, 4, 4, 0, -3, 4, 1),
        ("a", 3, 2, sqrt(46 / 4), 1, 9, 15, 39.6 / 9.2**1.5, 266 / 9.2**2 - 3, 1, 3),
        ("b", 0.5, 0.5, sqrt(4.5), -1, 2, 1, 0, -2, -1, 2),
    ]
    assert_rows(baskets.store_amount_stats(spark, data_dir), expected)


@pytest.fixture(scope="module")
def regulars(spark, write):
    """Customers 1 to 4 purchase on six days in February, spending ten times their ID per visit."""
    lines = [
        (c, f"2024-02-0{d}", 10 * c + d, 10 * c)
        for c in range(1, 5)
        for d in range(1, 7)
    ]
    lines += [
        (1, str(MARCH), 101, 10),
        (2, "2024-03-01", 102, 20),
        (3, "2024-03-20", 103, 100),
    ]
    lines += [(5, f"2024-01-{day} 12:00", 500 + day, 1) for day in range(26, 32)]
    # Customer 6's sixth basket is attributed to customer 1.
    lines += [(6, f"2023-12-0{d}", 600 + d, 1) for d in range(1, 6)] + [
        (6, "2024-02-01", 11, 1)
    ]
    lines += [(7, "2024-02-29 12:00:01", 700, 1)]
    return write(transaction_lines=make_lines(spark, lines).toArrow())


def test_customer_eligibility_applies_each_rule(spark, regulars):
    excluded = [(4, 6, "no_label"), (5, 6, "idle_in_lag"), (6, 5, "few_visits")]
    expected = [
        (1, 6, "kept"),
        (2, 6, "kept"),
        (3, 6, "kept"),
        *excluded,
        (7, 0, "no_history"),
    ]
    assert_rows(features.customer_eligibility(spark, regulars), expected)


def test_feature_drift_is_measured_in_training_standard_deviations(spark, regulars):
    drift = collect_by_key(features.feature_drift(spark, regulars), "feature_name")
    # sum_basket is 60, 120 and 180 in training, and 70, 140 and 280 at prediction time.
    expected = 120, sqrt(2400), 490 / 3, 70 * sqrt(14) / 3, 130 / 3 / sqrt(2400)
    assert len(drift) == 30 and drift["sum_basket"][1:] == pytest.approx(expected)
    assert drift["events_lag1"][1:] == (6, 0, 1, 0, -5)


def test_feature_label_correlations(spark, regulars):
    result_df = features.feature_label_correlations(spark, regulars)
    expected = [
        ("events_lag1", "churn", 3, None),
        ("events_lag1", "clv", 3, None),
        ("sum_basket", "churn", 3, 0),
        ("sum_basket", "clv", 3, 90 / sqrt(2 * 14600 / 3)),
    ]
    assert_rows(
        result_df.filter("feature_name IN ('events_lag1', 'sum_basket')"), expected
    )
