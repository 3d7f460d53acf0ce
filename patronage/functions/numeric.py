"""Numeric expressions."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest, least, lit, log, when

PROBABILITY_CLIP = 1e-7


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_double(value: float) -> str:
    """Format a number as a SQL double that round-trips exactly."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def sql_double_array(values: Iterable[float]) -> str:
    """Format numbers as a SQL array of doubles."""
    return f"array({', '.join(map(sql_double, values))})"


def is_finite(value: str) -> str:
    """Return a SQL predicate excluding null, NaN and infinity. Spark sorts NaN above infinity."""
    return f"abs({value}) < double('inf')"


def finite_or_null(name: str) -> str:
    """Return SQL that casts a column to double, replacing NaN and infinity with null."""
    return f"if({is_finite(quoted(name))}, double({quoted(name)}), NULL)"


def all_finite(*names: str) -> Column:
    """Check whether all of the named columns are finite."""
    return expr(" AND ".join(is_finite(quoted(name)) for name in names))


def as_vector(names: Sequence[str]) -> Column:
    """Assemble the named columns into an array of doubles."""
    return expr(f"array({', '.join(f'double({quoted(name)})' for name in names)})")


def unpack_vector(vector_col: str, names: Sequence[str]) -> list[Column]:
    """Unpack the leading elements of an array column into one column per name."""
    return [
        expr(f"{quoted(vector_col)}[{i}] AS {quoted(name)}")
        for i, name in enumerate(names)
    ]


def cross_entropy(probability: Column, label: Column) -> Column:
    """Compute the per-row log loss, clipping the probability to keep the loss finite."""
    clipped = least(
        greatest(probability, lit(PROBABILITY_CLIP)), lit(1 - PROBABILITY_CLIP)
    )
    return -log(when(label == 1, clipped).otherwise(1 - clipped))
