"""Read input text files as lines, each with its source file and line number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, monotonically_increasing_id

from patronage.frames import aggregate, broadcast_if_small
from patronage.sources.scratch import materialize

LINE_KEY = ("file_name", "line_no")
ARCHIVE_SCHEMA = "file_name string, line_no bigint, raw_line string"


def _url_decode_sql(expr: str) -> str:
    return f"url_decode(replace({expr}, '+', '%2B'))"


# Spark reports paths percent-encoded, so partition values in directory names are encoded twice.
_PARTITION_FILE_NAME = _url_decode_sql(
    _url_decode_sql("regexp_extract(file, '/file_name=([^/]+)/[^/]+$')")
)
_BASE_NAME = _url_decode_sql("substring_index(file, '/', -1)")
_FILE_NAME = f"""CASE {_PARTITION_FILE_NAME}
    WHEN '' THEN {_BASE_NAME} WHEN '__HIVE_DEFAULT_PARTITION__' THEN '' ELSE {_PARTITION_FILE_NAME}
END AS file_name"""


def add_file_metadata(text_df: DataFrame) -> DataFrame:
    """Select ``raw_line``, file path and block offset from a batch or streaming text source."""
    return text_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "value AS raw_line",
    )


def add_line_locations(lines_df: DataFrame, numbered: bool = True) -> DataFrame:
    """Map ``add_file_metadata`` output to ``file``, ``file_name``, ``line_no`` and ``raw_line``.

    Files in a ``file_name=<name>`` partition use that value as their name. Large files are split
    across tasks that do not know their starting line number, so numbering requires materializing
    the lines. If ``numbered`` is false, ``line_no`` is null.
    """
    if not numbered:
        return lines_df.selectExpr(
            "file", _FILE_NAME, "bigint(NULL) AS line_no", "raw_line"
        )
    lines_df = materialize(lines_df.withColumn("serial", monotonically_increasing_id()))
    # IDs are consecutive within a block, so one offset per block converts them to line numbers.
    cumulative_count = F.sum(count("*")).over(
        Window.partitionBy("file").orderBy("block")
    )
    offset = (cumulative_count - F.max("serial")).alias("offset")
    offsets_df = (
        lines_df.groupBy("file", "block").agg(offset).selectExpr("*", _FILE_NAME)
    )
    return lines_df.join(cache_file_metadata(offsets_df), ["file", "block"]).selectExpr(
        "file", "file_name", "serial + offset AS line_no", "raw_line"
    )


def cache_file_metadata(metadata_df: DataFrame) -> DataFrame:
    """Materialize file metadata and add a broadcast hint if it is small enough."""
    materialized_df = materialize(metadata_df)
    return broadcast_if_small(materialized_df, 1024 * materialized_df.count())


def read_lines(
    spark: SparkSession, path: str, numbered: bool = True, line_break: str | None = None
) -> DataFrame:
    """Read the text files under ``path`` into the ``add_line_locations`` output schema."""
    return add_line_locations(
        add_file_metadata(spark.read.text(path, lineSep=line_break)), numbered
    )


def archive_to_lines(archive_df: DataFrame) -> DataFrame:
    """Convert an ``ARCHIVE_SCHEMA`` table to the ``add_line_locations`` output schema."""
    return archive_df.selectExpr("file_name AS file", *LINE_KEY, "raw_line")


def is_valid_archive(archive_df: DataFrame) -> bool:
    """Check that lines can round-trip through files: no gaps, embedded newlines or leading BOMs."""
    file_checks_df = aggregate(
        archive_df,
        ["file_name"],
        gapless="min(line_no) = 1 AND max(line_no) = count(*)",
        altered=r"bool_or(contains(raw_line, '\n') OR startswith(raw_line, '\uFEFF'))",
    )
    return file_checks_df.filter("altered OR NOT gapless").isEmpty()


def unpack_archive(archive_df: DataFrame, folder: str) -> None:
    """Write archived lines in order, as one text file per ``file_name`` partition."""
    sorted_df = archive_df.repartition("file_name").sortWithinPartitions(*LINE_KEY)
    writer = sorted_df.select("file_name", "raw_line").write.option(
        "maxRecordsPerFile", 0
    )
    writer.partitionBy("file_name").text(folder)
