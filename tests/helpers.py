"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from decimal import Decimal
from itertools import count
from operator import itemgetter
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from patronage.frames import create_local_df
from patronage.operators.baskets import build_transaction_log
from patronage.sources.store import VersionedMetadata

LINE_SCHEMA = (
    "customer_no bigint, transaction_date timestamp_ntz, basket_id bigint, "
    "item_net_amount decimal(12,2)"
)


def make_lines(spark, rows) -> DataFrame:
    """Build line items from (customer, ISO time, basket, amount) rows. Any field may be None."""
    typed_rows = (
        (
            customer,
            time and datetime.fromisoformat(time),
            basket,
            None if amount is None else Decimal(str(amount)),
        )
        for customer, time, basket, amount in rows
    )
    return create_local_df(spark, typed_rows, LINE_SCHEMA)


def make_log(spark, rows) -> DataFrame:
    return build_transaction_log(make_lines(spark, rows))


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def _sort_key(value):
    if isinstance(value, list):
        return 1, [_sort_key(item) for item in value]
    if value is None:
        return 0, 0
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, value)
    return 1, value


def _close(left, right, tolerance: float) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return all(_close(*pair, tolerance) for pair in zip(left, right, strict=True))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance / 100, abs_tol=tolerance
        )
    return left == right


def assert_same_table(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        types = [
            getattr(f.type, "value_type", f.type)
            for f in (actual_field, expected_field)
        ]
        assert types[0] == types[1], f"{actual_field} is not {expected_field}"
    assert actual.num_rows == expected.num_rows

    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    names = [field.name for field in sort_fields]
    sorted_rows = (
        sorted(
            map(list, zip(*(table[name].to_pylist() for name in names))), key=_sort_key
        )
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_rows):
        mismatches = {
            name: pair
            for name, *pair in zip(names, actual_row, expected_row)
            if not _close(*pair, tolerance)
        }
        assert not mismatches, f"in row {actual_row[:4]}: {mismatches}"


def collect_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect rows into a dict keyed by one or more columns, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {itemgetter(*key_cols)(row): row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key_cols} is not a key"
    return rows_by_key


def physical_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` output as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_rows_on_disk(folder: Path) -> int:
    """Count the rows in all Parquet files under ``folder``, including superseded files."""
    return sum(
        pq.read_metadata(path).num_rows for path in folder.rglob("part-*.parquet")
    )


class SimulatedFailure(Exception):
    """Raised to simulate a job failing mid-run."""


@contextmanager
def stopping_before_publishing(table: str, after: int = 0) -> Iterator[None]:
    """Inject a failure after a table's data files are written but before they are committed.

    The first ``after`` commits to the table succeed.
    """
    original_append = VersionedMetadata.append
    attempts = count()

    def failing_append(metadata: VersionedMetadata, document: dict) -> None:
        if metadata.folder.endswith(f"{table}/commits") and next(attempts) >= after:
            raise SimulatedFailure(table)
        original_append(metadata, document)

    with patch.object(VersionedMetadata, "append", failing_append):
        yield
