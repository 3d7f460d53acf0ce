"""Queries that replay a table through a streaming job and return the job's persisted output."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patronage.queries.inputs import EXPORT_LAYOUT, read_saved_models
from patronage.sources.scratch import scratch_folder
from patronage.sources.tables import load_table
from patronage.streaming.activity import ActivitySpells, CustomerStatus
from patronage.streaming.base import StreamJob
from patronage.streaming.baskets import BasketStatistics, MonthlyActivity
from patronage.streaming.ingest import ExportIngest, summarize_ingested_files
from patronage.streaming.landing import replay_export, replay_rows
from patronage.streaming.models import ScoringJob, WeeklyMetrics
from patronage.streaming.visits import VisitGaps


def _run_streaming_job(
    job: Callable[[SparkSession, str], StreamJob],
    source_df: DataFrame,
    replay: Callable[[DataFrame, str], DataFrame] = replay_rows,
) -> DataFrame:
    scratch_dir = scratch_folder(source_df.sparkSession, "stream")
    return job(source_df.sparkSession, f"{scratch_dir}/output").catch_up(
        replay(source_df, f"{scratch_dir}/landing")
    )


def _load_transaction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "transaction_lines").drop(
        "store_code", "item_text"
    )


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export files and summarize accepted, rejected and skipped lines per file."""
    export_df = load_table(spark, data_dir, "transaction_export")
    return summarize_ingested_files(
        _run_streaming_job(
            partial(ExportIngest, layout=EXPORT_LAYOUT), export_df, replay_export
        )
    )


def stream_basket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's basket statistics, kept current from the till stream."""
    return _run_streaming_job(
        BasketStatistics, _load_transaction_lines(spark, data_dir)
    )


def stream_visit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days between visits, updating them for late-arriving baskets."""
    return _run_streaming_job(VisitGaps, _load_transaction_lines(spark, data_dir))


def stream_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, active flag and trailing-month spend when the stream ends."""
    return _run_streaming_job(CustomerStatus, _load_transaction_lines(spark, data_dir))


def stream_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate basket counts and spend per customer and calendar month."""
    return _run_streaming_job(MonthlyActivity, _load_transaction_lines(spark, data_dir))


def stream_activity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's transactions into activity spells and flag the lapsed ones."""
    return _run_streaming_job(ActivitySpells, _load_transaction_lines(spark, data_dir))


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming model matrix rows with the latest models."""
    job = partial(ScoringJob, models=read_saved_models(spark, data_dir))
    return _run_streaming_job(job, load_table(spark, data_dir, "model_datasets"))


def stream_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute weekly accuracy and log loss from each churn model's predictions."""
    return _run_streaming_job(
        WeeklyMetrics, load_table(spark, data_dir, "prediction_log")
    )
