"""Streaming ingestion of export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.frames import aggregate, create_local_df
from patronage.functions.money import Money
from patronage.plans.job_config import JobConfig
from patronage.sources import files
from patronage.sources.export import ExportLayout, classify_lines
from patronage.sources.lines import add_line_locations
from patronage.streaming.base import MergeJob

ROWS_SCHEMA = (
    "file_name string, line_no bigint, customer_no {id}, transaction_date timestamp_ntz, "
    "basket_id {id}, item_net_amount decimal(12,2), raw_line string, reason string, status string"
)


class ExportIngest(MergeJob):
    """Appends parsed and quarantined lines to separate partitions of one table.

    Lines are numbered, mapped to their file's header and validated just as in a batch load. Each
    batch directory is committed atomically, so a replay cannot write a line to both partitions.
    Read them with ``get_accepted_lines`` and ``get_rejected_lines``.
    """

    source = "transaction_export"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: ExportLayout = ExportLayout(),
        number_lines: bool = True,
    ):
        super().__init__(spark, path)
        self.layout = layout
        self.number_lines = number_lines
        self.rows = f"{path}/rows"

    @classmethod
    def configured(
        cls, spark: SparkSession, path: str, config: JobConfig
    ) -> ExportIngest:
        return cls(spark, path, config.layout, config.number_lines)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def revise(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_dir = f"{self.rows}/batch={batch_id}"
        if files.exists(self.spark, batch_dir):
            return
        staging_dir = files.ManagedDirectory(self.spark, self.rows, "_draft").path
        classified_df = classify_lines(
            add_line_locations(batch_df, self.number_lines), self.layout
        )
        classified_df.write.mode("append").partitionBy("status").parquet(staging_dir)
        files.commit_directory(self.spark, staging_dir, batch_dir)

    def read(self) -> DataFrame:
        schema = ROWS_SCHEMA.format(id="string" if self.layout.text_ids else "bigint")
        if not files.exists(self.spark, self.rows):
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.rows).drop("batch")


def summarize_ingested_files(classified_df: DataFrame) -> DataFrame:
    """Return per-file line counts by status, with the spend and time range of accepted lines."""
    return aggregate(
        classified_df,
        ["file_name"],
        accepted="count_if(status = 'accepted')",
        rejected="count_if(status = 'rejected')",
        skipped="count_if(status = 'skipped')",
        amount=Money.of(classified_df).sum(),
        first_date="min(transaction_date)",
        last_date="max(transaction_date)",
    )
