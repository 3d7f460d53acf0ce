"""Shared scratch storage for intermediate data that must survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from patronage.sources.files import ManagedDirectory

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[ManagedDirectory] | None] = ContextVar(
    "scratch_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="patronage-"))
    return sc.getCheckpointDir()


def create_releasable_folder(spark: SparkSession, label: str) -> ManagedDirectory:
    """Create a ``scratch_folder`` and return a handle that lets the caller delete it early."""
    folder = ManagedDirectory(
        spark, shared_folder(spark), f"patronage-{label}"
    ).release_on_exit()
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return folder


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory, kept until the application or enclosing ``scratch_scope`` ends."""
    return create_releasable_folder(spark, label).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete a block's scratch directories on exit so long-running streams do not leak them."""
    scoped_folders: list[ManagedDirectory] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.release()


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield the path of a new empty directory and delete it on exit."""
    folder = ManagedDirectory(
        spark, shared_folder(spark), f"patronage-{label}"
    ).release_on_exit()
    try:
        yield folder.path
    finally:
        folder.release()


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, enabling column pruning and predicate pushdown."""
    spark = df.sparkSession
    path = f"{folder or scratch_folder(spark, 'pinned')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
