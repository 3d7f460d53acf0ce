"""Start a streaming job by name, using the same configuration as the batch jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from patronage.plans.job_config import JobConfig
from patronage.sources.tables import SCHEMAS
from patronage.streaming.activity import ActivitySpells, CustomerStatus
from patronage.streaming.base import StreamJob
from patronage.streaming.baskets import BasketStatistics, MonthlyActivity
from patronage.streaming.ingest import ExportIngest
from patronage.streaming.landing import read_export_lines, read_rows
from patronage.streaming.models import ScoringJob, WeeklyMetrics
from patronage.streaming.visits import VisitGaps

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "ingest": ExportIngest,
    "basket-stats": BasketStatistics,
    "visit-gaps": VisitGaps,
    "labels": CustomerStatus,
    "monthly-activity": MonthlyActivity,
    "activity-spells": ActivitySpells,
    "scoring": ScoringJob,
    "model-metrics": WeeklyMetrics,
}


def start_stream(
    spark: SparkSession,
    config: JobConfig,
    job_name: str,
    landing_dir: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start or resume a job on a landing directory, with output under ``streams/<job_name>``."""
    job = STREAM_JOBS[job_name].configured(
        spark, config.path("streams", job_name), config
    )
    if job.source == "transaction_export":
        stream_df = read_export_lines(
            spark, landing_dir, files_per_batch, config.layout.line_break
        )
    else:
        stream_df = read_rows(spark, landing_dir, SCHEMAS[job.source], files_per_batch)
    return job.start(stream_df, interval)
