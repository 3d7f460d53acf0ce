"""Ingest the point-of-sale export into a typed transaction log, quarantining invalid lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.operators.baskets import LOG_ROLES, build_transaction_log
from patronage.plans.job_config import JobConfig
from patronage.sources.export import classify_lines, get_rejected_lines
from patronage.sources.inferred import read_inferred
from patronage.sources.lines import ARCHIVE_SCHEMA, archive_to_lines, read_lines
from patronage.sources.scratch import scratch_scope
from patronage.sources.store import Snapshot, read_table


class UnreadableDateError(ValueError):
    """Raised when a date cannot be parsed in strict mode."""


def _raise_on_invalid_dates(classified: DataFrame) -> None:
    bad_row = get_rejected_lines(classified).filter("reason = 'bad_date'").first()
    if bad_row:
        location = (
            f"{bad_row.file_name}, line {bad_row.line_no}"
            if bad_row.line_no
            else bad_row.file_name
        )
        raise UnreadableDateError(
            f"unreadable date in {location}: {bad_row.raw_line!r}"
        )


def _read_and_classify_lines(spark: SparkSession, config: JobConfig) -> DataFrame:
    layout, path = config.layout, config.input_path
    if config.input_format == "inferred_csv":
        return read_inferred(
            read_lines(spark, path, line_break=layout.line_break), layout.roles
        )
    if config.input_format == "archive":
        lines_df = archive_to_lines(spark.read.schema(ARCHIVE_SCHEMA).parquet(path))
    else:
        lines_df = read_lines(spark, path, config.number_lines, layout.line_break)
    return classify_lines(lines_df, layout)


def ingest_export(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Parse the export once and publish the typed log and the quarantined lines together.

    They form the ``accepted`` and ``rejected`` partitions of the ``log`` output, overwriting any
    previous run. Nothing is published if strict validation fails. Returns the stored rows.
    """
    table = Snapshot(spark, config.path("log"))
    with scratch_scope():
        table.replace(
            _read_and_classify_lines(spark, config),
            partition_by=["status"],
            verify=_raise_on_invalid_dates if config.strict else None,
        )
    return table.read()


def load_log(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Load the configured input as a transaction log. Text is parsed once and stored as Parquet."""
    if config.input_format == "table":
        return build_transaction_log(
            read_table(spark, config.input_path), config.layout.roles
        )
    roles = config.layout.roles if config.input_format == "inferred_csv" else LOG_ROLES
    return build_transaction_log(
        ingest_export(spark, config).filter("status = 'accepted'"), roles
    )
