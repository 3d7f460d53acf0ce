"""Transaction log queries: time windows, baskets, visits and their time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import (
    baskets,
    features,
    periods,
    sketches,
    smoothing,
    statistics,
)
from patronage.operators.periods import TimeSpan, TimeWindows
from patronage.queries.inputs import read_transaction_log, read_run_settings
from patronage.sources.tables import load_table


def window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction date range, with window cutoffs and row counts per run setting."""
    return periods.compute_window_bounds(
        read_transaction_log(spark, data_dir), read_run_settings(spark, data_dir)
    )


def window_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each valid line item for the train, label, predict and two lag windows."""
    transactions = read_transaction_log(spark, data_dir)
    return periods.add_window_flags(
        transactions, TimeWindows(TimeSpan.of(transactions))
    )


def basket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line items into basket totals for each customer."""
    return baskets.aggregate_basket_totals(read_transaction_log(spark, data_dir))


def distinct_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the transaction log to one visit per basket ID."""
    return baskets.deduplicate_baskets(read_transaction_log(spark, data_dir))


def visit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of whole days between each customer's consecutive visits."""
    return baskets.compute_visit_gaps(read_transaction_log(spark, data_dir))


def basket_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find basket IDs associated with multiple customers or timestamps."""
    return baskets.find_basket_conflicts(read_transaction_log(spark, data_dir))


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling means over each customer's last three and last five basket totals."""
    return smoothing.smooth_baskets(
        read_transaction_log(spark, data_dir), smoothing.rolling_means
    )


def ewma_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute two exponentially weighted moving averages of each customer's basket totals."""
    return smoothing.smooth_baskets(
        read_transaction_log(spark, data_dir), smoothing.exponential_means
    )


def latest_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest values and moving averages of each customer's spend and visit gaps."""
    return features.latest_trends(read_transaction_log(spark, data_dir))


def store_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten summary statistics of line item amounts per store."""
    lines = load_table(spark, data_dir, "transaction_lines")
    return statistics.compute_summary_statistics(
        lines, ["store_code"], "item_net_amount", "amount"
    )


def approx_basket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, mode and distinct count of basket totals per customer using sketches."""
    return sketches.approx_basket_stats(read_transaction_log(spark, data_dir))
