"""Parquet output tables with atomic commits.

A job writes to a new directory and then adds a numbered JSON commit that points to it. Readers use
the latest commit, so they never see partial output, and a failed job leaves the previous version
readable. Spark's overwrite mode deletes existing data first and provides neither guarantee.

Each table supports one writer at a time. A long-running writer, such as a stream, deletes its own
data directories once they are several versions old. Directories from earlier runs are retained.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from patronage.frames import aggregate, collect_bounded, create_local_df
from patronage.sources import files

MAX_PARTITIONS = 200_000
# Number of versions to retain, so that in-flight reads of an older version can finish.
KEPT_VERSIONS = 10
LAYERS_MERGED_AT_ONCE = 4


class VersionedMetadata:
    """A small JSON document stored as an append-only version log. The latest version is current."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = f"{path}/commits"
        self._number = 0
        self._text = b"{}"

    def _catch_up(self) -> None:
        # Versions are contiguous, so exponential search finds the latest without listing files.
        version, step = self._number, 1
        while step:
            if files.exists(self.spark, f"{self.folder}/{version + step:010d}.json"):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > self._number:
            self._text = files.read_bytes(
                self.spark, f"{self.folder}/{version:010d}.json"
            )
            self._number = version

    def latest(self) -> dict[str, Any]:
        """Return the latest version, or an empty dict if there is none."""
        self._catch_up()
        return json.loads(self._text)

    def append(self, document: Mapping[str, Any]) -> None:
        """Commit ``document`` as the next version."""
        self._catch_up()
        payload = json.dumps(document).encode()
        files.create_file_atomically(
            self.spark, self.folder, f"{self._number + 1:010d}.json", payload
        )
        self._number, self._text = self._number + 1, payload


class Rollup(NamedTuple):
    """A SQL aggregation: grouping keys, named aggregate expressions and a HAVING predicate."""

    keys: Sequence[str]
    aggregates: Mapping[str, str]
    having: str = "true"

    @classmethod
    def newest(cls, keys: Sequence[str], columns: Sequence[str]) -> Rollup:
        """Build a rollup that keeps the row from the latest layer for each key."""
        return cls(
            keys,
            {name: f"max_by({name}, layer)" for name in columns if name not in keys},
        )

    def of(self, rows: DataFrame) -> DataFrame:
        """Aggregate ``rows`` and apply the ``having`` filter."""
        return aggregate(rows, self.keys, **self.aggregates).filter(self.having)


class OutputTable:
    """A versioned table. If a schema is declared, it reads as empty before the first commit."""

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._journal = VersionedMetadata(spark, path)
        self._written: dict[str, files.ManagedDirectory] = {}
        self._versions: deque[set[str]] = deque(maxlen=KEPT_VERSIONS)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._journal.latest())

    def note(self) -> dict[str, Any]:
        """Return the metadata that the writer attached to the latest commit."""
        return self._journal.latest().get("note", {})

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally only ``parts``. Supports partition pruning."""
        commit = self._journal.latest()
        if commit:
            df = self._rows(commit, parts)
            return Rollup(*commit["view"]).of(df) if "view" in commit else df
        if self.schema:
            return create_local_df(self.spark, [], self.schema)
        raise FileNotFoundError(f"nothing has been published at {self.path}")

    def superseded(self) -> list[str]:
        """List the directories the current version does not reference, for cleanup between runs."""
        referenced = self._needed_by(self._journal.latest())
        names = files.list_names(self.spark, f"{self.path}/data")
        return [f"{self.path}/data/{name}" for name in names if name not in referenced]

    def _rows(
        self, commit: Mapping[str, Any], parts: Collection[str] | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(commit["schema"])
        paths = [
            f"{self.path}/data/{folder}"
            for part, folder in commit["folders"].items()
            if parts is None or part in parts
        ]
        if not paths:
            return create_local_df(self.spark, [], schema)
        df = self.spark.read.schema(schema).parquet(*paths)
        return df if df.columns == schema.names else df.select(*schema.names)

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.to(StructType.fromDDL(self.schema)) if self.schema else df

    def _write(self, df: DataFrame, partition_by: Sequence[str]) -> str:
        folder = files.ManagedDirectory(self.spark, f"{self.path}/data", "rows")
        self._written[folder.name] = folder
        df.write.mode("append").partitionBy(*partition_by).parquet(folder.path)
        return folder.name

    @staticmethod
    def _needed_by(commit: Mapping[str, Any]) -> set[str]:
        return {folder.split("/")[0] for folder in commit.get("folders", {}).values()}

    def _publish(self, commit: Mapping[str, Any]) -> None:
        self._journal.append(commit)
        self._versions.append(self._needed_by(commit))
        for name in set(self._written).difference(*self._versions):
            self._written.pop(name).release()


class Snapshot(OutputTable):
    """A table that is fully overwritten on every run."""

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        note: Mapping[str, Any] | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Commit ``df``. ``verify`` runs on the written rows first and can raise to abort."""
        df = self._conform(df)
        commit = {
            "folders": {"all": self._write(df, partition_by)},
            "schema": df.schema.jsonValue(),
            "note": note or {},
        }
        if verify:
            verify(self._rows(commit))
        self._publish(commit)


class PartitionedTable(OutputTable):
    """A date-partitioned table whose updates rewrite only the affected partitions."""

    def __init__(self, spark: SparkSession, path: str, schema: str, part: str):
        super().__init__(spark, path, schema)
        self._part = expr(f"string({part})")

    def parts(self) -> list[str]:
        """Return the stored partition dates as ISO strings in ascending order."""
        return sorted(self._folders())

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the sorted distinct partition values in ``df``."""
        rows = collect_bounded(
            df.select(self._part).distinct(), MAX_PARTITIONS, "table parts"
        )
        return sorted(row[0] for row in rows)

    def replace_parts(
        self,
        parts: Collection[str],
        df: DataFrame,
        note: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite ``parts``, and any other partitions present in ``df``, with its rows."""
        conformed_df = self._conform(df)
        # Without the rebalance, every task would write a small file to each partition.
        rebalanced_df = conformed_df.withColumn("part", self._part).hint(
            "rebalance", "part"
        )
        new_folder = self._write(rebalanced_df, ["part"])
        folders = {
            part: folder
            for part, folder in self._folders().items()
            if part not in parts
        }
        for name in files.list_names(self.spark, f"{self.path}/data/{new_folder}"):
            folders[name.removeprefix("part=")] = f"{new_folder}/{name}"
        self._publish(
            {
                "folders": folders,
                "schema": conformed_df.schema.jsonValue(),
                "note": note or {},
            }
        )

    def _folders(self) -> dict[str, str]:
        return self._journal.latest().get("folders", {})


class LayeredTable(OutputTable):
    """A merge-on-read table in which each update appends its rows as a numbered ``layer``.

    Readers merge the layers using the ``Rollup`` stored in the commit. Similarly sized layers are
    compacted a few at a time, so the layer count and write amplification grow only logarithmically
    with table size.
    """

    @property
    def next_layer(self) -> int:
        """The layer number for the next update."""
        return self._journal.latest().get("layer", -1) + 1

    def add(
        self,
        df: DataFrame,
        merge: Rollup,
        view: Rollup | None = None,
        note: Mapping[str, Any] | None = None,
        afresh: bool = False,
        condensed: bool = False,
    ) -> None:
        """Append ``df`` as a new layer, or overwrite the table if ``afresh`` is set.

        ``merge`` compacts rows, preserving the storage schema. Readers apply ``view``, which
        defaults to ``merge``. Set ``condensed`` if ``df`` already has one row per key, to skip
        aggregation unless layers are being compacted.
        """
        commit = self._journal.latest()
        layer = self.next_layer
        sizes = {} if afresh else commit.get("sizes", {})
        layer_df = self._conform(df).withColumn("layer", lit(layer))
        if layers_to_compact := _select_layers_to_compact(sizes):
            layer_df = layer_df.unionByName(self._rows(commit, layers_to_compact))
        layer_rollup = merge._replace(
            aggregates={**merge.aggregates, "layer": "max(layer)"}
        )
        merged_df = (
            layer_df
            if condensed and not layers_to_compact
            else layer_rollup.of(layer_df)
        )
        merged_df = merged_df.select(
            *(col(name).cast(dtype) for name, dtype in layer_df.dtypes)
        )
        # Sorted files let point lookups skip most row groups and pages. An initial or compacted
        # layer may be large, so it is sorted globally to give its files non-overlapping key ranges.
        sort_fn = (
            merged_df.orderBy
            if layers_to_compact or not sizes
            else merged_df.sortWithinPartitions
        )
        first_col, *other_cols = merged_df.columns
        new_folder = self._write(
            sort_fn(first_col, *(key for key in other_cols if key in merge.keys)), ()
        )
        sizes = {
            name: size for name, size in sizes.items() if name not in layers_to_compact
        }
        sizes[new_folder] = files.get_size_in_bytes(
            self.spark, f"{self.path}/data/{new_folder}"
        )
        self._publish(
            {
                "folders": {name: name for name in sizes},
                "sizes": sizes,
                "layer": layer,
                "schema": merged_df.schema.jsonValue(),
                "view": view or merge,
                "note": note or {},
            }
        )

    def lookup(self, key_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return the current rows for selected keys, applying ``key_filter`` before the merge."""
        commit = self._journal.latest()
        return (
            Rollup(*commit["view"]).of(key_filter(self._rows(commit)))
            if commit
            else self.read()
        )


def _select_layers_to_compact(sizes: Mapping[str, int]) -> list[str]:
    """Select the oldest layer no larger than all newer layers combined, plus those newer layers.

    Return an empty list if fewer than ``LAYERS_MERGED_AT_ONCE`` layers qualify.
    """
    names = list(sizes)
    remaining_size = sum(sizes.values())
    for position, name in enumerate(names[: 1 - LAYERS_MERGED_AT_ONCE]):
        remaining_size -= sizes[name]
        if sizes[name] <= remaining_size:
            return names[position:]
    return []


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read ``path`` as an ``OutputTable`` if it has commits, otherwise as plain Parquet."""
    table = OutputTable(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)
