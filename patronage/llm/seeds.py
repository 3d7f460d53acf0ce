"""Seed matching across all documents without enumerating document pairs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, last, pmod, when

from patronage.llm.steps import with_salt_counts

PART_ROWS = 4096


def find_shared_seeds(
    texts: DataFrame,
    extract_seeds: Callable[[DataFrame], DataFrame],
    part_rows: int = PART_ROWS,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the occurrences (``seed``, ``doc_id``, ``start``) of seeds that documents may share.

    Each row gets its seed's first occurrence, ``first_id`` and ``first_start``, in a single
    shuffle. A seed with more than about ``part_rows`` rows is salted and flagged as ``split``: all
    its rows are returned, each with the first occurrence in its own salt bucket. The first
    occurrence's values for ``extra_cols`` are added as ``first_<name>``.
    """
    salt = pmod(F.hash("doc_id", "start"), col("parts"))
    window = (
        Window.partitionBy("seed", "salt")
        .orderBy("doc_id", "start")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        with_salt_counts(texts, extract_seeds, "seed", part_rows)
        .withColumn("salt", when(col("parts") > 1, salt + 1).otherwise(0))
        .withColumns(
            {
                "first_id": first("doc_id").over(window),
                "first_start": first("start").over(window),
                **{f"first_{name}": first(name).over(window) for name in extra_cols},
                "last_id": last("doc_id").over(window),
                "split": col("salt") > 0,
            }
        )
        .filter("first_id < last_id OR split")
        .drop("parts", "salt", "last_id")
    )
