"""Simple and exponentially weighted moving averages for every row of a series."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from patronage.functions.money import Money
from patronage.functions.numeric import quoted, sql_double
from patronage.operators.baskets import (
    BASKET_KEY,
    TIME_ORDER,
    aggregate_basket_minor_units,
    find_skewed_customers,
)
from patronage.operators.ordering import GroupStrategy

# Moving-average window sizes and smoothing factors for the standard features.
PERIODS = (3, 5)
ALPHAS = (0.5, 0.9)

# At this weight, even a total of 1e12 changes a mean by no more than 1e-12.
NEGLIGIBLE_WEIGHT = 1e-24
# The smallest weight by which a value can be divided without overflow.
MIN_SCALE = 1e-280


def format_alpha(alpha: float) -> str:
    """Format a smoothing factor for use in column names: 0.5 becomes ``05``."""
    return str(alpha).replace(".", "")


def memory(alpha: float) -> int:
    """Return the number of rows after which an exponential weight becomes negligible."""
    if not 0 < alpha < 1:
        raise ValueError(
            f"a smoothing factor lies strictly between 0 and 1, not at {alpha}"
        )
    return math.ceil(math.log(NEGLIGIBLE_WEIGHT) / math.log(1 - alpha))


def _format_column_list(names: Sequence[str]) -> str:
    return ", ".join(map(quoted, names))


def rolling_means(
    series: DataFrame,
    groups: GroupStrategy,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    periods: Sequence[int] = PERIODS,
) -> DataFrame:
    """Add ``ma<period>``, the mean of the last ``period`` rows, null until the window is full."""

    def add_means(df: DataFrame, partition_cols: list[str]) -> DataFrame:
        window = f"(PARTITION BY {_format_column_list(partition_cols)} ORDER BY {_format_column_list(order)})"
        lags = [
            f"lag({quoted(value)}, {offset}) OVER {window}"
            for offset in range(max(periods))
        ]
        mean_exprs = (
            f"({' + '.join(lags[:period])}) / {period} AS ma{period}"
            for period in periods
        )
        return df.selectExpr("*", *mean_exprs)

    return groups.trailing(series, keys, order, max(periods) - 1, add_means)


def exponential_means(
    series: DataFrame,
    groups: GroupStrategy,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    alphas: Sequence[float] = ALPHAS,
) -> DataFrame:
    """Add ``ewma<alpha>``, a running mean that weights the row at lag i by (1 - alpha)^i.

    Scaling row i by (1 - alpha)^-i turns the weighted sum into a plain running sum, but overflows
    on a long series. The scaling therefore restarts in every block of ``memory`` rows, and each row
    adds the decayed final sum of the previous block. Older blocks have negligible weight.
    """
    block_size = max(map(memory, alphas))
    if (1 - max(alphas)) ** block_size < MIN_SCALE:
        raise ValueError(
            f"the smoothing factors {alphas} are too far apart for one call"
        )
    decays = {f"ewma{format_alpha(alpha)}": sql_double(1 - alpha) for alpha in alphas}

    def add_means(df: DataFrame, partition_cols: list[str]) -> DataFrame:
        partition_clause = f"PARTITION BY {_format_column_list(partition_cols)}"
        block_window = (
            f"({partition_clause}, _block ORDER BY _offset ROWS UNBOUNDED PRECEDING)"
        )
        preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        preceding_window = (
            f"({partition_clause} ORDER BY _block, _offset {preceding_frame})"
        )

        def build_block_sum_expr(name: str) -> str:
            scaled_sum = f"sum({quoted(value)} / _fade_{name}) OVER {block_window}"
            return f"{scaled_sum} * _fade_{name} AS _sum_{name}"

        def build_mean_expr(name: str) -> str:
            prev_block_sum = f"last(if(_offset = {block_size - 1}, _sum_{name}, NULL), true) OVER {preceding_window}"
            prev_block_weight = f"(_fade_{name} * {decays[name]})"
            total_weight = (
                f"(1 - if(_block = 0, {prev_block_weight}, 0)) / (1 - {decays[name]})"
            )
            return f"(_sum_{name} + coalesce({prev_block_sum}, 0) * {prev_block_weight}) / ({total_weight}) AS {name}"

        position_expr = f"row_number() OVER ({partition_clause} ORDER BY {_format_column_list(order)}) - 1"
        decay_exprs = (
            f"pow({decay}, _offset) AS _fade_{name}" for name, decay in decays.items()
        )
        return (
            df.selectExpr("*", f"{position_expr} AS _position")
            .selectExpr(
                "*",
                f"_position div {block_size} AS _block",
                f"_position % {block_size} AS _offset",
            )
            .selectExpr("*", *decay_exprs)
            .selectExpr("*", *map(build_block_sum_expr, decays))
            .selectExpr(*map(quoted, df.columns), *map(build_mean_expr, decays))
        )

    return groups.trailing(series, keys, order, block_size, add_means)


def smooth_baskets(log: DataFrame, smoothing_fn: Callable[..., DataFrame]) -> DataFrame:
    """Smooth each customer's basket totals with ``rolling_means`` or ``exponential_means``."""
    smoothed_df = find_skewed_customers(log).apply(
        aggregate_basket_minor_units(log),
        lambda df, groups: smoothing_fn(
            df, groups, ["customer_no"], TIME_ORDER, "basket"
        ),
    )
    money = Money.of(log)
    minor_unit_cols = smoothed_df.columns[len(BASKET_KEY) :]
    amount_exprs = (f"{money.amount(name)} AS {name}" for name in minor_unit_cols)
    return smoothed_df.selectExpr(*BASKET_KEY, *amount_exprs)
