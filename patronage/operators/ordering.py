"""Order-dependent operations on groups of any size, with skew handling.

A window partitioned by customer sends all of a customer's rows to one task, and a store's house
card can account for a third of the log. Operators therefore compute running totals and trailing
windows through a ``GroupStrategy`` instead of using a window directly:

* ``SingleTaskGroups`` uses plain windows, so a chain of steps can reuse one shuffle.
* ``RangePartitionedGroups`` splits each group into ranges that are processed in parallel, and
  passes only subtotals or a few boundary rows from one range to the next.

Both give the same results. ``SkewedKeys`` detects the few keys that need range partitioning, so all
other rows keep the cheaper plan. Keys must not be null, and ``order_by`` must be unique per group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    expr,
    grouping,
    lit,
    pmod,
    rand,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from patronage.frames import aggregate
from patronage.functions.numeric import quoted
from patronage.sources.scratch import materialize

MAX_GROUP_ROWS_KEY = "spark.patronage.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 1_000_000
MAX_HEAVY_KEYS = 10_000
# Expected sample size for a key at the row limit during skew detection: a standard error of 5%.
SKEW_SAMPLE_ROWS = 400

MergeFn = Callable[[Column], Column]
AggregateSpecs = Mapping[str, tuple[MergeFn, Column]]
TransformFn = Callable[[DataFrame], DataFrame]
TrailingWindowFn = Callable[[DataFrame, list[str]], DataFrame]


def _build_cumulative_window(
    keys: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def newest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], rows: int
) -> DataFrame:
    """Return the latest ``rows`` rows of each group, regardless of group size.

    Spark applies a small ``row_number`` limit in every task before the shuffle, so only that many
    rows per group and task are shuffled. A larger limit is first applied to salted subgroups.
    """
    spark = df.sparkSession

    def take_latest(input_df: DataFrame, *partition_by: Column | str) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*partition_by).orderBy(*map(desc, order_by))
        )
        return input_df.withColumn("_age", rank).filter(f"_age <= {rows}").drop("_age")

    if rows > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = pmod(F.hash(*order_by), spark.sparkContext.defaultParallelism)
        df = take_latest(df, *keys, salt)
    return take_latest(df, *keys)


class SingleTaskGroups:
    """Window operations for groups that each fit in a single task."""

    def running(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        sums: Mapping[str, Column],
        totals: AggregateSpecs | None = None,
    ) -> DataFrame:
        """Add inclusive cumulative ``sums`` and per-group ``totals`` (sum, min or max)."""
        cumulative = _build_cumulative_window(keys, order_by)
        unbounded = cumulative.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumns(
            {name: F.sum(value).over(cumulative) for name, value in sums.items()}
            | {
                name: merge(value).over(unbounded)
                for name, (merge, value) in (totals or {}).items()
            }
        )

    def trailing(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        lookback: int,
        window_fn: TrailingWindowFn,
    ) -> DataFrame:
        """Apply ``window_fn(df, partition_columns)``, which reads ``lookback`` preceding rows."""
        return window_fn(df, list(keys))


@dataclass(frozen=True)
class RangePartitionedGroups:
    """The ``SingleTaskGroups`` operations for large groups, over ``slices`` range partitions."""

    slices: int

    @classmethod
    def for_rows(cls, spark: SparkSession, rows: int) -> RangePartitionedGroups:
        """Choose enough partitions to keep each one well below the group row limit."""
        return cls(max(1, math.ceil(4 * rows / get_max_group_rows(spark))))

    def running(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        sums: Mapping[str, Column],
        totals: AggregateSpecs | None = None,
    ) -> DataFrame:
        """Compute cumulative sums per partition and add the subtotals of preceding partitions."""
        totals = totals or {}
        partitioned_df, partition_keys = self._cut(df, keys, order_by)
        subtotals_df = partitioned_df.groupBy(*partition_keys).agg(
            *(F.sum(value).alias(name) for name, value in sums.items()),
            *(merge(value).alias(name) for name, (merge, value) in totals.items()),
        )
        group_window = Window.partitionBy(*keys)
        preceding = group_window.orderBy("_slice").rowsBetween(
            Window.unboundedPreceding, -1
        )
        offsets_df = subtotals_df.withColumns(
            {name: coalesce(F.sum(name).over(preceding), lit(0)) for name in sums}
            | {
                name: merge(col(name)).over(group_window)
                for name, (merge, _) in totals.items()
            }
        )
        cumulative = _build_cumulative_window(partition_keys, order_by)
        return (
            self._by_slice(partitioned_df)
            .join(self._by_slice(offsets_df).hint("shuffle_hash"), partition_keys)
            .withColumns(
                {
                    name: col(name) + F.sum(value).over(cumulative)
                    for name, value in sums.items()
                }
            )
            .select(*df.columns, *sums, *totals)
        )

    def trailing(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        lookback: int,
        window_fn: TrailingWindowFn,
    ) -> DataFrame:
        """Apply ``window_fn`` to each partition, padded with its ``lookback`` preceding rows.

        The overlap rows may come from any number of earlier partitions.
        """
        partitioned_df, partition_keys = self._cut(df, keys, order_by)
        boundary_df = newest(partitioned_df, partition_keys, order_by, lookback)
        lookahead = (
            Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(0, lookback)
        )
        target_partitions = array_remove(
            collect_set("_slice").over(lookahead), col("_slice")
        )
        overlap_df = boundary_df.withColumn("_borrowers", target_partitions).select(
            *df.columns, explode("_borrowers").alias("_slice"), lit(True).alias("_lent")
        )
        padded_df = partitioned_df.withColumn("_lent", lit(False)).unionByName(
            overlap_df
        )
        result_df = window_fn(self._by_slice(padded_df), partition_keys)
        return result_df.filter(~col("_lent")).drop("_slice", "_lent")

    def _cut(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> tuple[DataFrame, list[str]]:
        # Range bounds come from a sample, so materialize the result before two steps rely on them.
        range_df = df.repartitionByRange(self.slices, *keys, *order_by)
        return materialize(range_df.withColumn("_slice", spark_partition_id())), [
            *keys,
            "_slice",
        ]

    def _by_slice(self, rows: DataFrame) -> DataFrame:
        # Hash partitioning would put several ranges in one task and leave other tasks idle.
        return rows.repartitionById(self.slices, "_slice")


GroupStrategy = SingleTaskGroups | RangePartitionedGroups


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of a single group that one task should process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, str(DEFAULT_MAX_GROUP_ROWS)))


def choose_group_strategy(spark: SparkSession, sizes: Sequence[int]) -> GroupStrategy:
    """Choose the strategy for groups with known row counts."""
    if max(sizes, default=0) <= get_max_group_rows(spark):
        return SingleTaskGroups()
    return RangePartitionedGroups.for_rows(spark, sum(sizes))


@dataclass(frozen=True)
class SkewedKeys:
    """The keys with more rows than one task should process.

    They only affect the execution plan, never the result, so they are estimated and stored as
    hashes, which works for any key type. If there are more than ``MAX_HEAVY_KEYS``, ``complete``
    is false and every key is routed to the skew-tolerant plan.
    """

    columns: tuple[str, ...]
    hashes: tuple[int, ...]
    rows: int
    complete: bool = True

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> SkewedKeys:
        """Detect skewed keys in one scan of the key columns, with minimal shuffling."""
        return cls.find_with_range(df, keys, lit(0))[0]

    @classmethod
    def find_with_range(
        cls, df: DataFrame, keys: Sequence[str], value: Column, weight: Column | int = 1
    ) -> tuple[SkewedKeys, Any, Any]:
        """Detect skewed keys and compute the overall min and max of ``value`` in the same scan.

        A row that represents ``weight`` rows is that many times as likely to be sampled.
        """
        max_rows = get_max_group_rows(df.sparkSession)
        fraction = min(1.0, SKEW_SAMPLE_ROWS / max_rows)
        sampled_key = when(rand(1) < fraction * weight, xxhash64(*keys)).alias("key")
        key_stats_df = aggregate(
            df.select(sampled_key, value.alias("value")),
            ["key"],
            rows="count(*)",
            low="min(value)",
            high="max(value)",
        )
        rollup_exprs = F.sum("rows").alias("size"), F.min("low"), F.max("high")
        rollup_rows = (
            key_stats_df.rollup("key")
            .agg(grouping("key").alias("overall"), *rollup_exprs)
            .filter(f"overall = 1 OR key IS NOT NULL AND size > {max_rows * fraction}")
            .orderBy(desc("overall"), desc("size"))
            .take(MAX_HEAVY_KEYS + 2)
        )
        if not rollup_rows:
            return cls(tuple(keys), (), 0), None, None
        (*_, total_rows, min_value, max_value), *skewed = rollup_rows
        hashes = tuple(sorted(row["key"] for row in skewed[:MAX_HEAVY_KEYS]))
        complete = len(skewed) <= MAX_HEAVY_KEYS
        row_count = (
            round(sum(row["size"] for row in skewed) / fraction)
            if complete
            else total_rows
        )
        return cls(tuple(keys), hashes, row_count, complete), min_value, max_value

    def route(
        self, df: DataFrame, regular: TransformFn, heavy: TransformFn
    ) -> DataFrame:
        """Apply ``heavy`` to rows with skewed keys and ``regular`` to all other rows."""
        if not self.complete:
            return heavy(df)
        if not self.hashes:
            return regular(df)
        is_skewed = self._is_listed()
        return regular(df.filter(~is_skewed)).unionByName(heavy(df.filter(is_skewed)))

    def apply(
        self, df: DataFrame, job: Callable[[DataFrame, GroupStrategy], DataFrame]
    ) -> DataFrame:
        """Run a per-key ``job``, range partitioning only the skewed groups."""
        return self.route(
            df,
            lambda rows: job(rows, SingleTaskGroups()),
            lambda rows: job(
                rows, RangePartitionedGroups.for_rows(rows.sparkSession, self.rows)
            ),
        )

    def join(self, df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        """Join a lookup table with one row per key, without shuffling rows with skewed keys.

        The broadcast side has one row per skewed key, so it is bounded by ``MAX_HEAVY_KEYS``.
        """
        keys = list(self.columns)
        if not self.hashes:
            return df.join(lookup_df, keys, how)
        is_skewed = self._is_listed()
        skewed_df = df.filter(is_skewed).join(
            broadcast(lookup_df.filter(is_skewed)), keys, how
        )
        return df.filter(~is_skewed).join(lookup_df, keys, how).unionByName(skewed_df)

    def _is_listed(self) -> Column:
        key_sql = ", ".join(map(quoted, self.columns))
        return expr(
            f"xxhash64({key_sql}) IN ({', '.join(f'{value}L' for value in self.hashes)})"
        )
