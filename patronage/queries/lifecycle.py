"""Customer lifecycle queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import labels, lifecycle, sketches, splits
from patronage.queries.features import label_table
from patronage.queries.inputs import read_transaction_log, read_run_settings
from patronage.sources.scratch import materialize


def labels_by_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize class balance and spend for each prediction horizon and churn definition."""
    return labels.summarise_labels_by_setting(
        read_transaction_log(spark, data_dir), read_run_settings(spark, data_dir)
    )


def rolling_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build snapshots of recent activity and next-month labels at each monthly cutoff."""
    return lifecycle.build_rolling_snapshots(read_transaction_log(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, lapsed and reactivated customers per month."""
    return lifecycle.count_status_transitions(read_transaction_log(spark, data_dir))


def cohort_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative spend per customer for each first-purchase cohort."""
    return lifecycle.compute_cohort_value(read_transaction_log(spark, data_dir))


def approx_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly distinct customers and baskets, and cumulative customers, using sketches."""
    return sketches.approx_monthly_reach(read_transaction_log(spark, data_dir))


def approx_clv_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the last month's customers into ten spend bands using approximate deciles."""
    clv_df = materialize(label_table(spark, data_dir).select("customer_no", "clv"))
    return sketches.add_approx_quantile_bands(clv_df, "clv")


def stable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer a deterministic split that stays stable as the transaction log grows."""
    customers = read_transaction_log(spark, data_dir).select("customer_no").distinct()
    return customers.withColumn("split_name", splits.assign_stable_split("customer_no"))
