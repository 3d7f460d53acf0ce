"""Streaming jobs that score feature rows and monitor model performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from patronage.frames import persisted
from patronage.functions.dates import month_start, week_start
from patronage.operators.metrics import (
    filter_churn_predictions,
    accuracy_expr,
    log_loss_expr,
)
from patronage.plans.end_to_end import load_stored_models
from patronage.plans.job_config import JobConfig
from patronage.plans.scoring import predict_with_latest_models
from patronage.session import session_setting
from patronage.sources.bundle import as_matrices
from patronage.sources.saved_models import SavedModels
from patronage.sources.store import PartitionedTable
from patronage.streaming.base import AppendJob, MergeJob


class ScoringJob(AppendJob):
    """Scores each feature row with the latest models for its target and appends the predictions."""

    source = "model_datasets"
    schema = (
        "model_kind string, split_name string, customer_no bigint, prediction double"
    )
    partition_by = "model_kind"

    def __init__(self, spark: SparkSession, path: str, models: SavedModels):
        super().__init__(spark, path)
        self.models = models

    @classmethod
    def configured(
        cls, spark: SparkSession, path: str, config: JobConfig
    ) -> ScoringJob:
        return cls(spark, path, load_stored_models(spark, config))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return predict_with_latest_models(as_matrices(stream_df), self.models).drop(
            "label_value"
        )

    def read(self) -> DataFrame:
        return (
            super()
            .read()
            .select("model_kind", "split_name", "customer_no", "prediction")
        )


class WeeklyMetrics(MergeJob):
    """Tracks each churn model's weekly accuracy and log loss.

    The state is only a few sums per model and week, so it lives in Spark's state store and each
    batch emits just the updated weeks.
    """

    source = "prediction_log"
    # Keep this low: every state partition writes files in every batch, regardless of its size.
    state_partitions = 4

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.weeks = PartitionedTable(
            spark,
            f"{path}/weeks",
            "model_name string, week_start date, row_count bigint, accuracy double, "
            "log_loss double",
            month_start("week_start"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            filter_churn_predictions(stream_df)
            .groupBy("model_name", expr(week_start("scored_at")).alias("week_start"))
            .agg(
                count("*").alias("row_count"),
                accuracy_expr().alias("accuracy"),
                log_loss_expr().alias("log_loss"),
            )
        )

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        with session_setting(
            self.spark, "spark.sql.shuffle.partitions", self.state_partitions
        ):
            return super().start(stream_df, interval)

    def revise(self, batch_df: DataFrame, batch_id: int) -> None:
        # Don't skip replays: the upsert is idempotent, and state advances only if the batch is read.
        with persisted(batch_df) as updates_df:
            months = self.weeks.parts_of(updates_df)
            unchanged_df = self.weeks.read(months).join(
                updates_df, ["model_name", "week_start"], "left_anti"
            )
            self.weeks.replace_parts(
                months,
                unchanged_df.unionByName(updates_df).hint("rebalance"),
                {"batch": batch_id},
            )

    def read(self) -> DataFrame:
        return self.weeks.read()
