"""Approximate aggregations using mergeable sketches, whose size is independent of group size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from patronage.frames import aggregate
from patronage.functions.dates import month_start
from patronage.functions.money import Money
from patronage.functions.numeric import sql_double_array
from patronage.operators.baskets import aggregate_basket_totals
from patronage.operators.metrics import roc_auc
from patronage.operators.ordering import SingleTaskGroups

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# 2^14 HyperLogLog registers give a standard error of 0.8% on distinct counts.
HLL_PRECISION_BITS = 14
# Tracking this many values keeps the frequency error within 0.2% of the row count.
MAX_TRACKED_VALUES = 1000
# Number of quantiles per class used to approximate the AUC.
AUC_POINTS = 500


def approx_basket_stats(log: DataFrame) -> DataFrame:
    """Count each customer's baskets and estimate the median, mode and distinct count of totals."""
    median_expr = f"percentile_approx(basket, 0.5, {QUANTILE_ACCURACY})"
    mode_expr = f"get(approx_top_k(basket, 1, {MAX_TRACKED_VALUES}), 0).item"
    return aggregate(
        aggregate_basket_totals(log),
        ["customer_no"],
        baskets="count(*)",
        median_basket=median_expr,
        # Top-k is empty if no frequency exceeds the error bound. Any value is then a valid mode.
        mode_basket=f"coalesce({mode_expr}, {median_expr})",
        unique_basket=f"hll_sketch_estimate(hll_sketch_agg(xxhash64(basket), {HLL_PRECISION_BITS}))",
    )


def approx_monthly_reach(log: DataFrame) -> DataFrame:
    """Return exact monthly lines and spend, plus estimated customers, baskets and customers to date."""
    monthly_df = aggregate(
        log,
        [f"{month_start('transaction_date')} AS month_start"],
        line_count="count(*)",
        amount=Money.of(log).sum(),
        customer_sketch=f"hll_sketch_agg(customer_no, {HLL_PRECISION_BITS})",
        basket_sketch=f"hll_sketch_agg(basket_id, {HLL_PRECISION_BITS})",
    )
    # An unpartitioned window is safe here because there is only one row per month.
    cumulative_sketch = "hll_union_agg(customer_sketch) OVER (ORDER BY month_start)"
    return monthly_df.selectExpr(
        "month_start",
        "line_count",
        "amount",
        "hll_sketch_estimate(customer_sketch) AS customers",
        "hll_sketch_estimate(basket_sketch) AS baskets",
        f"hll_sketch_estimate({cumulative_sketch}) AS customers_to_date",
    )


def add_approx_quantile_bands(
    df: DataFrame, value_col: str, num_bands: int = 10
) -> DataFrame:
    """Add a quantile ``band`` column, starting at 1 for the lowest values. Ties share a band."""
    probabilities = [i / num_bands for i in range(1, num_bands)]
    thresholds = df.approxQuantile(value_col, probabilities, 1 / QUANTILE_ACCURACY)
    above_flags = ((col(value_col) > threshold).cast("int") for threshold in thresholds)
    return df.withColumn("band", sum(above_flags, lit(1)))


def approx_auc(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact class sizes and the AUC to within 0.003 in a single scan.

    Each class is approximated by evenly spaced quantiles of its scores. The CDF error per class is
    at most 1 / (2 * AUC_POINTS) + 1 / QUANTILE_ACCURACY, and the AUC error is at most the sum over
    both classes. Quantiles adapt to the distribution, so this holds for clustered or tied scores.
    """
    probabilities = expr(
        sql_double_array((i + 0.5) / AUC_POINTS for i in range(AUC_POINTS))
    )

    def approx_class_quantiles(outcome: int) -> Column:
        class_scores = when(col("outcome") == outcome, col("score"))
        return percentile_approx(class_scores, probabilities, QUANTILE_ACCURACY)

    quantiles_df = scores.groupBy(*by).agg(
        expr("count_if(outcome = 1) AS positive_rows"),
        expr("count_if(outcome = 0) AS negative_rows"),
        array(approx_class_quantiles(0), approx_class_quantiles(1)).alias("by_outcome"),
    )
    keys = [*by, "positive_rows", "negative_rows"]
    points_df = quantiles_df.select(
        *keys, posexplode("by_outcome").alias("outcome", "scores")
    ).select(*keys, "outcome", explode("scores").alias("score"))
    return roc_auc(points_df, keys, SingleTaskGroups()).selectExpr(
        *by, "positive_rows AS positives", "negative_rows AS negatives", "auc"
    )
