"""Ten exact summary statistics for grouped values.

Spark's built-in ``median`` and ``mode`` buffer a whole group in the memory of one task. Here a group
is represented either as an array, if it is known to be small, or as value counts, which scale to
groups of any size. Both forms give the same results.

``std`` is the sample standard deviation. ``skew`` and excess ``kurtosis`` are population statistics,
defined as 0 and -3 for constant groups. ``mode`` is the smallest of the most frequent values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from patronage.frames import aggregate
from patronage.functions.money import Money
from patronage.functions.numeric import quoted
from patronage.operators.ordering import GroupStrategy, SkewedKeys
from patronage.sources.scratch import materialize

# SQL for each statistic over the output columns of ``summarise_arrays`` and ``summarise_counts``.
STATISTICS = {
    "mean": "total / size",
    "median": "(low_middle + high_middle) / 2",
    "std": "sqrt(try_divide(if(kinds = 1, 0, moment2), size - 1))",
    "min": "lowest",
    "max": "highest",
    "sum": "total",
    "skew": "if(kinds = 1, 0, moment3 / size / pow(moment2 / size, 1.5))",
    "kurtosis": "if(kinds = 1, 0, moment4 / size / pow(moment2 / size, 2)) - 3",
    "mode": "commonest",
    "unique": "bigint(kinds)",
}
_SCALE_INVARIANT_STATS = ("skew", "kurtosis", "unique")

# Subtract before dividing to avoid losing precision in the deviations of integer values.
_DEVIATION = "(value * size - total) / size"
_MOMENT_TERMS = {
    f"moment{power}": " * ".join(["deviation"] * power) for power in (2, 3, 4)
}


def summarise_arrays(rows: DataFrame) -> DataFrame:
    """Add the columns required by ``STATISTICS``, computed from a non-empty ``values`` array."""
    totals_df = rows.selectExpr(
        "*",
        "size(values) AS size",
        "aggregate(values, 0D, (sum, value) -> sum + value) AS total",
        "sort_array(values) AS sorted",
    )
    run_ends_df = totals_df.selectExpr(
        "*",
        f"transform(values, value -> {_DEVIATION}) AS deviations",
        "filter(sequence(1, size), i -> i = size OR sorted[i] != sorted[i - 1]) AS run_ends",
    )
    run_lengths_df = run_ends_df.selectExpr(
        "*",
        "transform(run_ends, (upto, i) -> upto - coalesce(get(run_ends, i - 1), 0)) AS runs",
    )
    return run_lengths_df.selectExpr(
        *rows.columns,
        "size",
        "total",
        *(
            f"aggregate(deviations, 0D, (sum, deviation) -> sum + {term}) AS {name}"
            for name, term in _MOMENT_TERMS.items()
        ),
        "sorted[0] AS lowest",
        "sorted[size - 1] AS highest",
        "sorted[(size - 1) div 2] AS low_middle",
        "sorted[size div 2] AS high_middle",
        "sorted[run_ends[array_position(runs, array_max(runs)) - 1] - 1] AS commonest",
        "size(runs) AS kinds",
    )


def count_values(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the occurrences of each distinct ``value`` per group as ``copies``."""
    return rows.groupBy(*keys, "value").agg(count("*").alias("copies"))


def summarise_counts(
    counts_df: DataFrame, keys: Sequence[str], strategy: GroupStrategy | None = None
) -> DataFrame:
    """Aggregate the output of ``count_values`` into the columns required by ``STATISTICS``.

    Without a ``strategy``, the counts are first materialized and checked for skew, so that groups
    with too many distinct values for one task can be split across tasks.
    """

    def summarise(df: DataFrame, strategy: GroupStrategy) -> DataFrame:
        frequency = col("copies")
        group_aggs = {
            "size": (F.sum, frequency),
            "total": (F.sum, F.expr("value * copies")),
            "most_copies": (F.max, frequency),
        }
        cumulative_df = strategy.running(
            df, keys, ["value"], {"upto": frequency}, group_aggs
        )
        return aggregate(
            cumulative_df.selectExpr("*", f"{_DEVIATION} AS deviation"),
            list(map(quoted, keys)),
            size="max(size)",
            total="max(total)",
            **{name: f"sum(copies * {term})" for name, term in _MOMENT_TERMS.items()},
            lowest="min(value)",
            highest="max(value)",
            low_middle="min(if(upto > (size - 1) div 2, value, NULL))",
            high_middle="min(if(upto > size div 2, value, NULL))",
            commonest="min(if(copies = most_copies, value, NULL))",
            kinds="count(*)",
        )

    if strategy:
        return summarise(counts_df, strategy)
    counts_df = materialize(counts_df)
    return SkewedKeys.find(counts_df, keys).apply(counts_df, summarise)


def unscale_exprs(
    exprs: Mapping[str, str], scale_factor: int, suffix: str = ""
) -> list[str]:
    """Return aliased SQL expressions, dividing scale-dependent statistics by ``scale_factor``."""
    return [
        f"({expr}){'' if name in _SCALE_INVARIANT_STATS else f' / {scale_factor}D'} AS {name}{suffix}"
        for name, expr in exprs.items()
    ]


def compute_summary_statistics(
    rows: DataFrame, keys: Sequence[str], value_col: str, suffix: str
) -> DataFrame:
    """Compute the ten statistics of ``value_col`` per key, as ``<statistic>_<suffix>`` columns.

    Rows with a missing key or value are ignored. The input is scanned once.
    """
    money = Money.of(rows, value_col)
    quoted_keys = list(map(quoted, keys))
    non_null_df = (
        rows.select(*keys, value_col)
        .dropna()
        .selectExpr(*quoted_keys, f"{money.units} AS value")
    )
    summary_df = summarise_counts(count_values(non_null_df, keys), keys)
    return summary_df.selectExpr(
        *quoted_keys, *unscale_exprs(STATISTICS, money.factor, f"_{suffix}")
    )
