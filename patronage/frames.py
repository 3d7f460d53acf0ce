"""DataFrame utilities, including size-checked collect and broadcast helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import count, takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import broadcast, col, expr, row_number
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronage.session import session_setting

BROADCAST_BYTES = 32 << 20
MAX_PUSHDOWN_KEYS = 200
# For IN lists longer than this threshold, Parquet skips pages using only the min and max keys.
IN_FILTER_THRESHOLD_CONF = "spark.sql.parquet.pushdown.inFilterThreshold"


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame (e.g. model parameters) that is readable without a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_bounded(frame: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising ``ValueError`` if there are over ``max_rows``."""
    rows = frame.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} {description}")
    return rows


def broadcast_if_small(frame: DataFrame, size_in_bytes: int) -> DataFrame:
    """Add a broadcast hint if the size is within the limit; otherwise leave the join to shuffle."""
    return broadcast(frame) if size_in_bytes <= BROADCAST_BYTES else frame


def get_numbered_columns(frame: DataFrame, prefix: str) -> list[str]:
    """Return column names ``<prefix>1``, ``<prefix>2``, ..., stopping at the first missing one."""
    return list(
        takewhile(frame.columns.__contains__, (f"{prefix}{i}" for i in count(1)))
    )


def aggregate(frame: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by columns or SQL expressions, and compute the named SQL aggregates."""
    agg_exprs = (expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    return frame.groupBy(*map(expr, keys)).agg(*agg_exprs)


def pushdown_barrier(*columns: str) -> str:
    """Wrap aliased SQL expressions in a generator to block predicate pushdown.

    A pushed-down filter re-evaluates a column's expensive expressions at every reference to it.
    """
    return f"inline(array(struct({', '.join(columns)})))"


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, frames)


def top_ranked(frame: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows sorted by ``order_by``, with a 1-based ``rank_no`` column."""
    rank = row_number().over(Window.orderBy(*order_by))
    return frame.orderBy(*order_by).limit(n).select(rank.alias("rank_no"), "*")


@contextmanager
def persisted(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context. Lineage is kept, so lost blocks can be recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def key_filter(keys: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that filters a DataFrame with a left semi join on ``keys``.

    Small key sets also push an IN filter on the first key column down to the scan. The keys are
    only evaluated when the function is called, so a lookup in a still-empty table costs nothing.
    """
    with (
        session_setting(keys.sparkSession, IN_FILTER_THRESHOLD_CONF, MAX_PUSHDOWN_KEYS),
        persisted(keys.distinct()) as distinct_keys,
    ):

        def filter_by_keys(frame: DataFrame) -> DataFrame:
            num_keys = distinct_keys.count()
            first_col = distinct_keys.columns[0]
            if num_keys <= MAX_PUSHDOWN_KEYS:
                frame = frame.where(
                    col(first_col).isin([row[0] for row in distinct_keys.collect()])
                )
            lookup_df = broadcast_if_small(
                distinct_keys, 32 * len(distinct_keys.columns) * num_keys
            )
            return frame.join(lookup_df, distinct_keys.columns, "left_semi")

        yield filter_by_keys
