"""Tests that sketch-based estimates stay within their documented error bounds."""

import numpy as np
import pytest

from patronage.operators import metrics, sketches
from patronage.operators.baskets import aggregate_basket_totals
from patronage.queries import baskets, features, lifecycle
from patronage.queries import metrics as metric_queries
from patronage.queries.inputs import read_transaction_log
from patronage.sources.tables import load_table
from tests import brute_force
from tests.helpers import assert_same_table


@pytest.fixture(params=["awkward_dir", "data_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def check_basket_stats(estimates, totals_df):
    estimates = estimates.toPandas().set_index("customer_no")
    totals_by_customer = totals_df.toPandas().groupby("customer_no").basket
    assert sorted(estimates.index) == sorted(totals_by_customer.groups)
    for customer_no, totals in totals_by_customer:
        row = estimates.loc[customer_no]
        counts = totals.value_counts()
        num_baskets = len(totals)
        assert row.baskets == num_baskets
        assert (totals < row.median_basket).sum() <= 0.51 * num_baskets
        assert (totals > row.median_basket).sum() <= 0.51 * num_baskets
        assert counts[row.mode_basket] >= counts.max() - 0.01 * num_baskets
        assert abs(row.unique_basket - len(counts)) <= max(1, 0.05 * len(counts))


def test_approx_basket_stats(spark, folder):
    totals_df = baskets.basket_totals(spark, folder)
    check_basket_stats(baskets.approx_basket_stats(spark, folder), totals_df)


def test_approx_basket_stats_beyond_sketch_capacity(spark):
    lines_df = spark.range(0, 200_000, numPartitions=6).selectExpr(
        "id % 2 AS customer_no",
        "TIMESTAMP_NTZ '2024-01-01' AS transaction_date",
        "id AS basket_id",
        "cast(if(id % 100 = 0, 7, id) / 100 AS decimal(12,2)) AS item_net_amount",
    )
    check_basket_stats(
        sketches.approx_basket_stats(lines_df), aggregate_basket_totals(lines_df)
    )


def test_approx_monthly_reach(spark, folder):
    lines_pdf = read_transaction_log(spark, folder).toPandas()
    months = lines_pdf.transaction_date.dt.to_period("M").dt.start_time.dt.date
    estimates = lifecycle.approx_monthly_reach(spark, folder).collect()
    assert sorted(row.month_start for row in estimates) == sorted(set(months))
    for row in estimates:
        month_pdf = lines_pdf[months == row.month_start]
        to_date_pdf = lines_pdf[months <= row.month_start]
        assert (row.line_count, row.amount) == (
            len(month_pdf),
            float(month_pdf.item_net_amount.sum()),
        )
        exact = (
            month_pdf.customer_no.nunique(),
            month_pdf.basket_id.nunique(),
            to_date_pdf.customer_no.nunique(),
        )
        estimated = row.customers, row.baskets, row.customers_to_date
        assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def check_bands(pdf):
    num_rows = len(pdf)
    ranks = pdf.clv.rank(method="min") - 1
    rank_tolerance = 0.01 * num_rows + 1
    min_band, max_band = (
        1 + (10 * (ranks + error)) // num_rows
        for error in (-rank_tolerance, rank_tolerance)
    )
    assert pdf.band.between(min_band.clip(lower=1), max_band.clip(upper=10)).all()
    assert pdf.sort_values(
        ["clv", "band"], ascending=[True, False]
    ).band.is_monotonic_increasing


def test_approx_clv_bands(spark, folder):
    bands_df = lifecycle.approx_clv_bands(spark, folder)
    clv_df = features.label_table(spark, folder).select("customer_no", "clv")
    assert_same_table(bands_df.drop("band"), clv_df)
    check_bands(bands_df.toPandas())


def test_approx_clv_bands_with_many_ties(spark):
    clv_df = spark.range(60_000).selectExpr(
        "double(if(id % 3 = 0, 0, hash(id))) AS clv"
    )
    check_bands(sketches.add_approx_quantile_bands(clv_df, "clv").toPandas())


def test_approx_monthly_auc(spark, folder):
    scores_pdf = metrics.filter_churn_predictions(
        load_table(spark, folder, "prediction_log")
    ).toPandas()
    months = scores_pdf.scored_at.dt.to_period("M").dt.start_time.dt.date
    groups = scores_pdf.groupby(["model_name", months])
    estimates = metric_queries.approx_roc_auc(spark, folder).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        group_pdf = groups.get_group((row.model_name, row.month_start))
        assert (row.positives, row.negatives) == (
            group_pdf.outcome.sum(),
            (1 - group_pdf.outcome).sum(),
        )
        exact = (
            brute_force.auc(group_pdf.score, group_pdf.outcome)
            if row.positives * row.negatives
            else None
        )
        assert row.auc == pytest.approx(exact, abs=0.003)


def test_approx_auc_with_many_tied_or_nearly_tied_scores(spark):
    scores_df = (
        spark.range(0, 150_000, numPartitions=6)
        .selectExpr(
            "int(id % 4 > 0) AS outcome", "pmod(hash(id), 100000) / 100000 AS noise"
        )
        .selectExpr("outcome", "(noise + 0.3 * outcome) / 1.3 AS x")
        .selectExpr(
            "outcome",
            "stack(2, 'tied', round(x, 1), 'crowded', 0.7 + x * 1e-9) AS (model, score)",
        )
    )
    estimated, exact = (
        auc_fn(scores_df, ["model"]).orderBy("model").toPandas().auc
        for auc_fn in (sketches.approx_auc, metrics.roc_auc)
    )
    np.testing.assert_allclose(estimated, exact, atol=0.003)


@pytest.mark.parametrize(
    "query",
    [
        baskets.approx_basket_stats,
        lifecycle.approx_monthly_reach,
        lifecycle.approx_clv_bands,
        metric_queries.approx_roc_auc,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
