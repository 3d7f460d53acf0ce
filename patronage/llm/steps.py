"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    lit,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronage.frames import broadcast_if_small
from patronage.llm.arrays import slices, rebatch_by_key
from patronage.operators.passes import freeze_imports, ship_package
from patronage.session import session_setting
from patronage.sources.files import ManagedDirectory
from patronage.sources.scratch import (
    materialize,
    create_releasable_folder,
    scratch_folder,
    scratch_scope,
)

# Takes a record batch and yields any number of outputs, each a list of equal-length columns.
BatchTask = Callable[[pa.RecordBatch], Iterable[list]]
# Converts everything a task yields for a partition, in any format, into the final outputs.
Finaliser = Callable[[Iterable], Iterable[list]]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SKEW_SAMPLE_ONE_IN = 64
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20


def materialise(frame: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialise a DataFrame in the shared folder and clean up its shuffle files."""
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with session_setting(frame.sparkSession, cleanup_key, "true"):
        return materialize(frame, folder)


def settled(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialise its result and then release its intermediate tables."""

    @wraps(operator)
    def wrapper(docs: DataFrame, *args, **kwargs) -> DataFrame:
        folder = scratch_folder(docs.sparkSession, "result")
        with scratch_scope():
            return materialise(operator(docs, *args, **kwargs), folder)

    return wrapper


class RollingCheckpoint:
    """Checkpoints for a loop. Each replaces the previous one, so at most two are stored at once."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._last: ManagedDirectory | None = None

    @contextmanager
    def step(self) -> Iterator[str]:
        """Yield a checkpoint folder, then release intermediate tables and the prior checkpoint."""
        folder = create_releasable_folder(self._spark, "step")
        with scratch_scope():
            yield folder.path
        if self._last:
            self._last.release()
        self._last = folder


def with_broadcast_hint(df: DataFrame, row_bytes: int = 64) -> DataFrame:
    """Add a broadcast hint to a materialised DataFrame if its size, estimated by row count, allows.

    A larger one is shuffled, and adaptive query execution (AQE) then splits skewed join keys.
    """
    return broadcast_if_small(df, df.count() * row_bytes)


def uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed and the keys."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(1 << 53)


def text_bytes(text: Column) -> Column:
    """Cast a text to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def text_hash(text: Column) -> Column:
    """Hash a text so that results join back to the right row when rows share a ``doc_id``."""
    return xxhash64(text_bytes(text))


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and binary ``text`` from the rows with a non-null id."""
    return docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), text_bytes(col("text")).alias("text")
    )


def _prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and cap the Arrow batch size unless already set.

    Each batch is copied several times off-heap, and Spark's 64 MB default suits rows that are much
    smaller than documents.
    """
    ship_package(spark.sparkContext)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def make_arrow_udf(
    func: Callable[..., pa.Array], returns: str
) -> Callable[..., Column]:
    """Create a UDF that runs on Arrow arrays in the Python workers."""
    _prepare_workers(SparkSession.active())

    def call(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    return arrow_udf(call, returns)


def map_batches(
    frame: DataFrame,
    task: BatchTask,
    returns: str,
    rebatch: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]] = iter,
    finish: Finaliser = iter,
) -> DataFrame:
    """Run a task on each non-empty record batch and apply the ``returns`` schema to its output."""
    _prepare_workers(frame.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(returns))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        freeze_imports()
        non_empty_batches = (batch for batch in rebatch(batches) if batch.num_rows)
        for output in finish(
            result for batch in non_empty_batches for result in task(batch)
        ):
            if len(output[0]):
                yield pa.record_batch(output, schema=schema)

    return frame.mapInArrow(process_partition, returns)


def map_texts(
    frame: DataFrame,
    task: BatchTask,
    returns: str,
    finish: Finaliser = iter,
    column: str = "text",
) -> DataFrame:
    """Run a task on batches sliced to limit the amount of text in ``column``."""

    def rebatch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch[row_slice] for batch in batches for row_slice in slices(batch[column])
        )

    return map_batches(frame, task, returns, rebatch, finish)


def map_groups(
    frame: DataFrame,
    keys: list[str],
    task: BatchTask,
    returns: str,
    finish: Finaliser = iter,
) -> DataFrame:
    """Run a task on batches of complete, contiguous groups. The caller must limit group sizes."""
    sorted_df = frame.repartition(*keys).sortWithinPartitions(*keys)
    return map_batches(
        sorted_df, task, returns, lambda batches: rebatch_by_key(batches, *keys), finish
    )


def with_salt_counts(
    source: DataFrame,
    expand: Callable[[DataFrame], DataFrame],
    key: str,
    part_rows: int,
) -> DataFrame:
    """Return ``expand(source)`` with ``parts``, the number of salt buckets each row's key needs.

    A bucket holds up to about ``part_rows`` rows. Key frequencies are estimated from a hash-based
    sample of the documents. The estimate only affects load balancing; all rows are returned.
    """
    sample = expand(source.where(uniform(1, "doc_id") < 1 / SKEW_SAMPLE_ONE_IN))
    num_salts = (
        ceil(count("*") * SKEW_SAMPLE_ONE_IN / part_rows).cast("int").alias("parts")
    )
    hot_keys = with_broadcast_hint(
        materialise(sample.groupBy(key).agg(num_salts).where("parts > 1"))
    )
    return expand(source).join(hot_keys, key, "left").fillna({"parts": 1})
