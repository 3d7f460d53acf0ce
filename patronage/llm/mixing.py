"""Mix sources to target weights by upsampling and downsampling their documents.

Only DataFrame operations are used. Documents are never grouped by source: sizes are partially
aggregated within each task, and the sampling rates are joined back to the documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    try_divide,
    when,
)

from patronage.llm.steps import WORD_PATTERN, with_broadcast_hint, materialise, uniform
from patronage.operators.ordering import choose_group_strategy


def word_count(text: Column | str = "text") -> Column:
    """Count words separated by ASCII whitespace. Return 0 for a null text."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def source_sizes(docs: DataFrame, size: Column) -> DataFrame:
    """Sum document sizes per ``source`` as ``source_size``. Null is treated as its own source."""
    total = coalesce(F.sum(size), lit(0)).alias("source_size")
    return materialise(docs.groupBy("source").agg(total))


def add_cyclic_weights(sources: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign a ``weight`` round-robin from ``cycle`` to sources in code point order, nulls last."""
    keyed = sources.withColumns({"all": lit(0), "unnamed": col("source").isNull()})
    numbered = choose_group_strategy(sources.sparkSession, [sources.count()]).running(
        keyed, ["all"], ["unnamed", "source"], {"number": lit(1)}
    )
    weight = lit(list(cycle))[((col("number") - 1) % len(cycle)).cast("int")]
    return numbered.select(*sources.columns, weight.alias("weight"))


def compute_source_targets(
    sources: DataFrame, scale: float, max_rate: float
) -> DataFrame:
    """Allocate ``scale`` times the total size across (``source``, ``source_size``, ``weight``) rows.

    Each ``target`` is capped at ``max_rate`` times its source's size. The excess is redistributed
    by weight, or left unused if every source is capped. A null or non-positive weight gets a target
    of 0. ``rate`` is the target divided by the source size, or 0 for an empty source.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0)).alias("weight")
    sources = materialise(sources.select("source", "source_size", weight))
    total_size, weight_sum = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    budget = scale * (total_size or 0)
    cap = col("source_size") * float(max_rate)

    # Water-filling: the size per unit of weight only rises, until no more sources reach their cap.
    size_per_weight = budget / weight_sum if weight_sum else 0.0
    prev_num_capped = 0
    while True:
        is_capped = cap <= col("weight") * size_per_weight
        num_capped, capped_size, weight_sum = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not weight_sum:
            break
        size_per_weight = max(size_per_weight, (budget - capped_size) / weight_sum)
        prev_num_capped = num_capped

    target = least(cap, col("weight") * size_per_weight)
    rate = coalesce(try_divide(target, col("source_size")), lit(0.0))
    return sources.withColumns({"target": target, "rate": rate})


def mix_sources(docs: DataFrame, targets: DataFrame, seed: int = 42) -> DataFrame:
    """Emit each document ``floor(rate)`` times, plus once with probability ``rate - floor(rate)``.

    All columns are preserved, and ``copy_no`` (added or replaced) numbers the copies from 1. The
    extra copy depends on a hash of the seed and ``doc_id``, so it is deterministic across reruns
    and task retries, and rows with equal or null ids get the same draw. Sources missing from
    ``targets`` are dropped.
    """
    rates = with_broadcast_hint(targets.select("source", "rate"), row_bytes=256).alias(
        "rates"
    )
    rate = col("rates.rate")
    has_extra_copy = uniform(seed, "docs.doc_id") < rate - floor(rate)
    num_copies = (floor(rate) + has_extra_copy.cast("int")).cast("int")
    return (
        docs.drop("copy_no")
        .alias("docs")
        .join(rates, col("docs.source").eqNullSafe(col("rates.source")))
        .filter(num_copies > 0)
        .select("docs.*", explode(sequence(lit(1), num_copies)).alias("copy_no"))
    )
