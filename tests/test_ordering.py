"""Tests that splitting skewed groups across tasks does not change the results."""

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from patronage.operators import ordering
from patronage.operators.features import behaviour_features, latest_trends
from patronage.operators.ordering import (
    SkewedKeys,
    RangePartitionedGroups,
    SingleTaskGroups,
)
from patronage.operators.smoothing import exponential_means, rolling_means
from patronage.queries.baskets_sql import LATEST_TRENDS_SQL
from patronage.queries.features_sql import BEHAVIOUR_FEATURES_SQL
from patronage.queries.inputs import read_transaction_log
from patronage.session import session_setting
from tests.helpers import assert_same_table, collect_by_key, physical_plan, run_sql

PLANS = [SingleTaskGroups(), RangePartitionedGroups(3), RangePartitionedGroups(40)]
PLAN_NAMES = ["whole", "long slices", "slices shorter than the look back"]


@pytest.fixture(scope="module")
def series(spark):
    """Return two 2-row groups and a 2000-row group that would overflow naive exponential weights."""
    return spark.range(2004).selectExpr(
        "if(id < 2000, 1, id % 2 * 2) AS key",
        "id AS time",
        "double(hash(id) % 1000) AS value",
    )


@pytest.mark.parametrize("groups", PLANS, ids=PLAN_NAMES)
def test_moving_averages_match_pandas(series, groups):
    smoothed_df = exponential_means(series, groups, ["key"], ["time"], "value")
    result = rolling_means(smoothed_df, groups, ["key"], ["time"], "value").toPandas()
    values = result.sort_values("time").groupby("key").value
    expected = {
        "ewma05": values.ewm(alpha=0.5),
        "ewma09": values.ewm(alpha=0.9),
        "ma3": values.rolling(3),
        "ma5": values.rolling(5),
    }
    assert len(result) == 2004
    for name, window in expected.items():
        np.testing.assert_allclose(
            result[name], window.mean().droplevel(0).sort_index(), atol=1e-9
        )


@pytest.mark.parametrize("groups", PLANS, ids=PLAN_NAMES)
def test_running_totals_match_pandas(series, groups):
    value = col("value")
    totals_df = groups.running(
        series, ["key"], ["time"], {"upto": value}, {"top": (F.max, value)}
    )
    result = totals_df.toPandas().sort_values("time")
    values = result.groupby("key").value
    pd.testing.assert_series_equal(result.upto, values.cumsum(), check_names=False)
    pd.testing.assert_series_equal(
        result.top, values.transform("max"), check_names=False
    )


def test_skewed_key_is_distributed_across_tasks(spark):
    df = spark.range(90_000).selectExpr("if(id % 3 = 0, -1, id % 5000) AS key", "id")

    def add_row_numbers(subset_df, groups):
        numbered_df = groups.running(subset_df, ["key"], ["id"], {"number": lit(1)})
        return numbered_df.withColumn("task", spark_partition_id())

    with session_setting(spark, ordering.MAX_GROUP_ROWS_KEY, 10_000):
        skewed_keys = SkewedKeys.find(df, ["key"])
        skewed_rows = (
            skewed_keys.apply(df, add_row_numbers).toPandas().query("key == -1")
        )
    assert len(skewed_keys.hashes) == 1 and skewed_keys.rows == pytest.approx(
        30_000, rel=0.2
    )
    assert (
        len(skewed_rows) == 30_000
        and (skewed_rows.number == skewed_rows.id // 3 + 1).all()
    )
    assert skewed_rows.task.value_counts().max() < 10_000


def test_range_partition_count_depends_on_row_count_not_shuffle_partitions(spark):
    assert RangePartitionedGroups.for_rows(
        spark, 1000 * ordering.DEFAULT_MAX_GROUP_ROWS
    ) == RangePartitionedGroups(4000)


def test_find_with_range_bounds_include_unsampled_rows(series):
    skewed_keys, *time_range = SkewedKeys.find_with_range(series, ["key"], col("time"))
    assert (skewed_keys.hashes, time_range) == ((), [0, 2003])
    assert SkewedKeys.find_with_range(series.limit(0), ["key"], col("time"))[1:] == (
        None,
        None,
    )


def test_latest_rows_limit_is_applied_before_shuffle(series):
    latest_df = ordering.newest(series, ["key"], ["time"], 3)
    assert sorted(row.time for row in latest_df.collect()) == list(range(1997, 2004))
    assert "row_number(), 3, Partial" in physical_plan(latest_df)


def test_latest_rows_use_salted_shuffle_for_large_limit(series):
    latest_df = ordering.newest(series, ["key"], ["time"], 1500)
    assert sorted(row.time for row in latest_df.collect()) == list(range(500, 2004))
    salted_shuffle = r"pmod\(hash\(.*? AS (\w+#\d+).*hashpartitioning\(key#\d+L, \1,"
    assert re.search(salted_shuffle, physical_plan(latest_df), re.DOTALL)


def test_skewed_customer_trends_with_custom_windows_and_smoothing_factors(
    sliced, series
):
    log = series.selectExpr(
        "key AS customer_no",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, int(time * 7)) AS transaction_date",
        "time AS basket_id",
        "value AS item_net_amount",
    )
    trends = collect_by_key(
        latest_trends(log, [12], [0.1]), "customer_no", "series_name"
    )
    values = series.where("key = 1").orderBy("time").toPandas().value
    expected = (
        values.iloc[-1],
        values[-12:].mean(),
        values.ewm(alpha=0.1).mean().iloc[-1],
    )
    assert trends[1, "basket"][2:] == pytest.approx((2000, *expected), abs=1e-9)


def test_join_preserves_rows_for_skewed_and_non_skewed_keys(spark, sliced, series):
    skewed_keys = SkewedKeys.find(series, ["key"])
    keys_df = spark.range(1, 3).toDF("key")
    assert_same_table(
        skewed_keys.join(series, keys_df, "left_semi"), series.where("key > 0")
    )


@pytest.mark.parametrize(
    ("operator", "statement"),
    [(behaviour_features, BEHAVIOUR_FEATURES_SQL), (latest_trends, LATEST_TRENDS_SQL)],
    ids=["features", "trends"],
)
def test_all_keys_are_treated_as_skewed_when_key_limit_is_exceeded(
    spark, sliced, awkward_dir, monkeypatch, operator, statement
):
    monkeypatch.setattr(ordering, "MAX_HEAVY_KEYS", 2)
    log = read_transaction_log(spark, awkward_dir)
    assert not SkewedKeys.find(log, ["customer_no"]).complete
    assert_same_table(operator(log), run_sql(awkward_dir, statement))


def test_skew_detection_uses_row_weights(spark):
    df = spark.range(4000).selectExpr(
        "id % 2 AS key", "if(id % 2 = 0, 1000, 1) AS lines"
    )
    skewed_keys, _, _ = SkewedKeys.find_with_range(df, ["key"], df["key"], df["lines"])
    routed_df = skewed_keys.route(
        df, lambda non_skewed_df: non_skewed_df.limit(0), lambda skewed_df: skewed_df
    )
    assert routed_df.select("key").distinct().collect() == [(0,)]
