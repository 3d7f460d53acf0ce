"""Aggregations that reduce a DataFrame to a fixed-size summary using NumPy on the executors.

Covariances, gradients and loss curves are sums of outer products, which a matrix library computes
far faster than hundreds of separate SQL aggregates do.
"""

from __future__ import annotations

import gc
import io
import math
import pickle
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache, reduce
from operator import add
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from patronage.sources import files
from patronage.sources.scratch import shared_folder

Summary = TypeVar("Summary")

FAN_IN = 64
MAX_TASK_ROWS = 2_000_000


def partitions_for(num_rows: int) -> int:
    """Return the partition count for ``num_rows`` rows that are scanned repeatedly.

    The count is independent of cluster size, so seeded training is reproducible on any cluster.
    """
    return max(
        1, math.ceil(math.sqrt(num_rows / 4000)), math.ceil(num_rows / MAX_TASK_ROWS)
    )


@cache
def ship_package(context: SparkContext) -> None:
    """Distribute this package to the Python workers once, unless it was loaded from an archive."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    folder = (
        files.ManagedDirectory(spark, shared_folder(spark), "patronage-code")
        .release_on_exit()
        .path
    )
    files.create_file_atomically(spark, folder, "patronage-code.zip", buffer.getvalue())
    context.addPyFile(f"{folder}/patronage-code.zip")


@cache
def freeze_imports() -> None:
    """Exclude a Python worker's loaded objects from the garbage collection after every task."""
    gc.collect()
    gc.freeze()


def arrow_to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix, with NaN for nulls."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def arrow_to_numpy(column: pa.Array) -> np.ndarray:
    """Convert an Arrow column to a NumPy array."""
    return column.to_numpy(zero_copy_only=False)


def tree_aggregate(
    df: DataFrame,
    summarise: Callable[[pa.RecordBatch], Summary],
    merge: Callable[[Summary, Summary], Summary] = add,
    partitions: int | None = None,
) -> Summary | None:
    """Summarise each record batch and merge the results. Return ``None`` for an empty DataFrame.

    At most ``FAN_IN`` summaries are collected to the driver. If ``partitions`` is unknown or
    exceeds that limit, the executors first merge the summaries in a second stage.
    """
    context = df.sparkSession.sparkContext
    ship_package(context)

    def merge_and_pickle(summaries: Iterable[Summary]) -> Iterator[pa.RecordBatch]:
        freeze_imports()
        acc = None
        for summary in summaries:
            acc = summary if acc is None else merge(acc, summary)
        if acc is not None:
            yield pa.record_batch([[pickle.dumps(acc)]], ["summary"])

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return merge_and_pickle(summarise(batch) for batch in batches if batch.num_rows)

    def merge_partials(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge_and_pickle(
            pickle.loads(blob) for batch in batches for blob in batch[0].to_pylist()
        )

    partial_df = df.mapInArrow(aggregate_partition, "summary binary")
    if partitions is None or partitions > FAN_IN:
        num_reducers = min(FAN_IN, math.isqrt(context.defaultParallelism))
        partial_df = partial_df.repartition(num_reducers).mapInArrow(
            merge_partials, "summary binary"
        )
    summaries = [pickle.loads(row.summary) for row in partial_df.collect()]
    return reduce(merge, summaries) if summaries else None
