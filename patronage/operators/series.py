"""Features of two per-customer time series: basket totals and days between visits.

A regular customer's series is collected into one array, and every feature is an expression on that
array. A skewed customer's rows are never collected in one task: statistics come from value counts,
and the final moving averages from the latest few values, the only ones that affect them.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from patronage.frames import aggregate, pushdown_barrier
from patronage.functions.dates import elapsed_days
from patronage.functions.money import Money
from patronage.functions.numeric import sql_double
from patronage.operators.baskets import (
    TIME_ORDER,
    aggregate_basket_minor_units,
    deduplicate_baskets_by_window,
)
from patronage.operators.ordering import (
    GroupStrategy,
    SkewedKeys,
    TransformFn,
    SingleTaskGroups,
    newest,
)
from patronage.operators.periods import explode_windows
from patronage.operators.smoothing import ALPHAS, PERIODS, format_alpha, memory
from patronage.operators.statistics import (
    STATISTICS,
    count_values,
    unscale_exprs,
    summarise_arrays,
    summarise_counts,
)
from patronage.sources.scratch import materialize

SERIES_KEY = ("customer_no", "window_name")

_LATEST_VALUE = "element_at(values, -1)"


def _moving_averages_sql(periods: Sequence[int]) -> dict[str, str]:
    lag_exprs = [f"try_element_at(values, -{lag + 1})" for lag in range(max(periods))]
    return {
        f"ma{period}": f"({' + '.join(lag_exprs[:period])}) / {period}"
        for period in periods
    }


def _ewma_sql(alpha: float) -> str:
    decay = sql_double(1 - alpha)
    weighted_sum = f"aggregate(values, 0D, (sum, value) -> sum * {decay} + value)"
    return f"{weighted_sum} / ((1 - pow({decay}, size(values))) / (1 - {decay}))"


def _compute_lookback(periods: Sequence[int], alphas: Sequence[float]) -> int:
    """Return the number of trailing values that can affect a series' final moving averages."""
    return max([*periods, *map(memory, alphas)])


def _build_feature_exprs(smooth: bool) -> dict[str, str]:
    ewma_exprs = {
        f"ewma{format_alpha(alpha)}": _ewma_sql(alpha) if smooth else _LATEST_VALUE
        for alpha in ALPHAS
    }
    return STATISTICS | ewma_exprs | _moving_averages_sql(PERIODS)


def _collect_histories(
    rows: DataFrame, agg_sql: str, exprs: Mapping[str, str], min_size: int
) -> DataFrame:
    """Collect each customer's ``history`` per window, keeping those of at least ``min_size`` items.

    ``agg_sql`` produces the ``gathered`` column, from which ``exprs`` select one array per window.
    The input must not contain skewed customers.
    """
    # Partial aggregation into lists would not reduce the shuffle size, so repartition first.
    customers_df = aggregate(
        rows.repartition("customer_no"), ["customer_no"], gathered=agg_sql
    )
    structs = (
        f"struct('{name}' AS window_name, {sql} AS history)"
        for name, sql in exprs.items()
    )
    filtered_sql = (
        f"filter(array({', '.join(structs)}), own -> size(own.history) >= {min_size})"
    )
    return customers_df.selectExpr("customer_no", f"inline({filtered_sql})")


class Series(ABC):
    """A numeric time series per customer, computed separately for each time window.

    ``windows`` maps identifiers to predicates on ``rows``. Values are in units of 1 / ``factor``.
    """

    name: str
    # The strategy for ordering a skewed customer's distinct values, if their count is bounded.
    value_groups: GroupStrategy | None = None

    def __init__(
        self,
        rows: DataFrame,
        windows: Mapping[str, str],
        heavy: SkewedKeys,
        factor: int = 1,
    ):
        self.rows = rows
        self.windows = windows
        self.heavy = heavy
        self.factor = factor

    @classmethod
    def profile_columns(cls) -> list[str]:
        """Return the feature column names of ``profile``, in order."""
        return [
            f"{feature}_{cls.name}" for feature in _build_feature_exprs(smooth=False)
        ]

    def profile(self, smooth: bool = False, min_points: int = 1) -> DataFrame:
        """Compute ten statistics and four moving averages per series of ``min_points`` or more.

        In the standard feature set both ``ewma`` columns hold the unsmoothed last value. ``smooth``
        makes them true exponentially weighted moving averages.
        """
        summary_df = self._summarise(
            summarise_arrays,
            lambda counts_df: summarise_counts(
                counts_df, SERIES_KEY, self.value_groups
            ),
            _compute_lookback(PERIODS, ALPHAS if smooth else ()),
            min_points,
        )
        feature_exprs = unscale_exprs(
            _build_feature_exprs(smooth), self.factor, f"_{self.name}"
        )
        return summary_df.selectExpr(*SERIES_KEY, pushdown_barrier(*feature_exprs))

    def trend(self, periods: Sequence[int], alphas: Sequence[float]) -> DataFrame:
        """Return each series' length, last value, and final simple and exponential averages."""
        ewma_exprs = {
            f"smoothed{format_alpha(alpha)}": _ewma_sql(alpha) for alpha in alphas
        }
        trend_exprs = (
            {"latest": _LATEST_VALUE} | _moving_averages_sql(periods) | ewma_exprs
        )
        summary_df = self._summarise(
            lambda arrays_df: arrays_df.selectExpr(
                "*", "bigint(size(values)) AS points"
            ),
            lambda counts_df: aggregate(counts_df, SERIES_KEY, points="sum(copies)"),
            _compute_lookback(periods, alphas),
        )
        return summary_df.selectExpr(
            *SERIES_KEY,
            f"'{self.name}' AS series_name",
            "points",
            pushdown_barrier(*unscale_exprs(trend_exprs, self.factor)),
        )

    def _summarise(
        self,
        arrays_fn: TransformFn,
        counts_fn: TransformFn,
        lookback: int,
        min_points: int = 1,
    ) -> DataFrame:
        """Summarise each full series, keeping at least its last ``lookback`` ``values``."""

        def summarise_regular(rows: DataFrame) -> DataFrame:
            return arrays_fn(self._arrays(rows, self.windows, min_points))

        def summarise_skewed(rows: DataFrame) -> DataFrame:
            counts_df, latest_df = self._condense(rows, lookback)
            predicates = {name: f"window_name = '{name}'" for name in self.windows}
            arrays_df = self._arrays(latest_df, predicates, min_points)
            return counts_fn(counts_df).join(arrays_df, list(SERIES_KEY))

        return self.heavy.route(self.rows, summarise_regular, summarise_skewed)

    @abstractmethod
    def _arrays(
        self, rows: DataFrame, windows: Mapping[str, str], min_points: int
    ) -> DataFrame:
        """Collect series with at least ``min_points`` items as time-ordered ``values`` arrays."""

    @abstractmethod
    def _condense(self, rows: DataFrame, lookback: int) -> tuple[DataFrame, DataFrame]:
        """Return value counts and the rows for the last ``lookback`` values per ``window_name``."""


class BasketSeries(Series):
    """A customer's basket totals.

    ``precomputed_df`` may hold the result of ``aggregate_basket_minor_units(transactions)``.
    """

    name = "basket"

    def __init__(
        self,
        transactions: DataFrame,
        windows: Mapping[str, str],
        heavy: SkewedKeys,
        precomputed_df: DataFrame | None = None,
    ):
        baskets = (
            precomputed_df or aggregate_basket_minor_units(transactions)
        ).withColumnRenamed("basket", "value")
        super().__init__(baskets, windows, heavy, Money.of(transactions).factor)

    def _arrays(
        self, rows: DataFrame, windows: Mapping[str, str], min_points: int
    ) -> DataFrame:
        flags = (f"{predicate} AS in_{name}" for name, predicate in windows.items())
        agg_sql = f"sort_array(collect_list(struct({', '.join([*TIME_ORDER, 'value', *flags])})))"
        exprs = {
            name: f"filter(gathered, basket -> basket.in_{name}).value"
            for name in windows
        }
        return _collect_histories(rows, agg_sql, exprs, min_points).withColumnRenamed(
            "history", "values"
        )

    def _condense(self, rows: DataFrame, lookback: int) -> tuple[DataFrame, DataFrame]:
        baskets = explode_windows(materialize(rows), self.windows, "window_name")
        return count_values(baskets, SERIES_KEY), newest(
            baskets, SERIES_KEY, TIME_ORDER, lookback
        )


class GapSeries(Series):
    """The number of whole days between a customer's consecutive visits."""

    name = "visits"
    # Distinct gaps sum to at most the log's span in days, so their cardinality is low.
    value_groups = SingleTaskGroups()

    def __init__(
        self, transactions: DataFrame, windows: Mapping[str, str], heavy: SkewedKeys
    ):
        super().__init__(*deduplicate_baskets_by_window(transactions, windows), heavy)

    def _arrays(
        self, rows: DataFrame, windows: Mapping[str, str], min_points: int
    ) -> DataFrame:
        timestamps_sql = ", ".join(
            f"sort_array(collect_list(transaction_date) FILTER (WHERE {predicate}))"
            for predicate in windows.values()
        )
        exprs = {name: f"gathered[{index}]" for index, name in enumerate(windows)}
        histories_df = _collect_histories(
            rows, f"array({timestamps_sql})", exprs, min_points + 1
        )
        gap_sql = f"(later, i) -> double({elapsed_days('history[i]', 'later')})"
        return histories_df.selectExpr(
            *SERIES_KEY,
            f"transform(slice(history, 2, size(history)), {gap_sql}) AS values",
        )

    def _condense(self, rows: DataFrame, lookback: int) -> tuple[DataFrame, DataFrame]:
        # Same-day gaps are all 0, so each day's first visit, last visit and visit count suffice.
        daily_df = aggregate(
            explode_windows(rows, self.windows, "window_name"),
            [*SERIES_KEY, "date(transaction_date) AS day"],
            opening="min(transaction_date)",
            closing="max(transaction_date)",
            zeros="count(*) - 1",
        )
        previous_visit_sql = (
            f"lag(closing) OVER (PARTITION BY {', '.join(SERIES_KEY)} ORDER BY day)"
        )
        gap_counts_df = (
            daily_df.selectExpr(
                "*", f"double({elapsed_days(previous_visit_sql, 'opening')}) AS gap"
            )
            .selectExpr(*SERIES_KEY, "stack(2, gap, 1L, 0D, zeros) AS (value, copies)")
            .filter("value IS NOT NULL AND copies > 0")
        )
        timestamps_sql = f"array_append(array_repeat(opening, int(least(zeros, {lookback}))), closing)"
        latest_df = newest(daily_df, SERIES_KEY, ["day"], lookback + 1)
        return (
            aggregate(gap_counts_df, [*SERIES_KEY, "value"], copies="sum(copies)"),
            latest_df.selectExpr(
                *SERIES_KEY, f"explode({timestamps_sql}) AS transaction_date"
            ),
        )
