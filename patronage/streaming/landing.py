"""Read streams from a landing directory and replay stored tables as streams."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from patronage.sources.lines import unpack_archive, add_file_metadata

MAX_FILE_ROWS = 10_000_000


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default Spark ignores files a week older than the newest seen; late files must be read too.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_rows(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from the Parquet files arriving in ``folder``."""
    return _create_stream_reader(spark, files_per_batch).schema(schema).parquet(folder)


def read_export_lines(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    line_sep: str | None = None,
) -> DataFrame:
    """Stream lines from the export files arriving in ``folder``, with source file metadata."""
    return add_file_metadata(
        _create_stream_reader(spark, files_per_batch).text(folder, lineSep=line_sep)
    )


def _rows_per_file(table: DataFrame, batches: int) -> int:
    return min(max(1, math.ceil(table.count() / batches)), MAX_FILE_ROWS)


def _files_per_batch(landing_df: DataFrame, batches: int) -> int:
    return max(1, math.ceil(len(landing_df.inputFiles()) / batches))


def replay_rows(table: DataFrame, folder: str, batches: int = 3) -> DataFrame:
    """Write a table to a new directory and stream it in about ``batches`` batches."""
    spark = table.sparkSession
    table.write.option("maxRecordsPerFile", _rows_per_file(table, batches)).parquet(
        folder
    )
    landing_df = spark.read.schema(table.schema).parquet(folder)
    return read_rows(spark, folder, table.schema, _files_per_batch(landing_df, batches))


def replay_export(archive: DataFrame, folder: str, batches: int = 3) -> DataFrame:
    """Unpack archived exports to a new directory and stream them in about ``batches`` batches."""
    spark = archive.sparkSession
    unpack_archive(archive, folder)
    files_per_batch = _files_per_batch(spark.read.text(folder), batches)
    return read_export_lines(spark, folder, files_per_batch, "\n")
