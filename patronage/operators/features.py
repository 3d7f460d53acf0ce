"""The 30 features per customer, and the train and predict sets that are made of them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from patronage.config import DatasetConfig
from patronage.frames import aggregate, union_all
from patronage.functions.money import Money
from patronage.operators.baskets import (
    aggregate_basket_minor_units,
    deduplicate_baskets,
    find_skewed_customers,
)
from patronage.operators.labels import is_active_sql
from patronage.operators.ordering import SkewedKeys
from patronage.operators.periods import (
    TimeSpan,
    TimeWindows,
    explode_windows,
    with_setting_names,
)
from patronage.operators.series import SERIES_KEY, BasketSeries, GapSeries
from patronage.operators.smoothing import ALPHAS, PERIODS
from patronage.sources.scratch import materialize

BEHAVIOUR_COLUMNS = (*BasketSeries.profile_columns(), *GapSeries.profile_columns())

# Every feature has a value once the longest moving average has; that many gaps take one visit more.
MIN_POINTS = max(PERIODS)
MIN_VISITS = MIN_POINTS + 1

_FULL_LOG_WINDOW = {"all": "true"}


def get_lagged_columns(lag: int | None) -> tuple[str, str]:
    """The names of the basket count and the spend of the last ``lag`` months, or of any lag."""
    return f"events_lag{lag or ''}", f"amount_lag{lag or ''}"


def get_feature_columns(lag: int | None = 1) -> list[str]:
    """The 30 feature columns of ``model_sets``, in order."""
    return [*BEHAVIOUR_COLUMNS, *get_lagged_columns(lag)]


def join_feature_tables(
    tables: Sequence[DataFrame], keys: Sequence[str], keep_unmatched: bool = False
) -> DataFrame:
    """Join tables that have one row per key.

    A key must be in all of them, unless ``keep_unmatched`` is set: then every key of the first
    table stays, with 0 in the columns of the tables that lack it.
    """
    how = "left" if keep_unmatched else "inner"
    merged = reduce(lambda left, right: left.join(right, list(keys), how), tables)
    added = [name for name in merged.columns if name not in tables[0].columns]
    return merged.fillna(0, added) if keep_unmatched else merged


def build_basket_profile(
    log: DataFrame, smooth: bool = False, heavy: SkewedKeys | None = None
) -> DataFrame:
    """The 14 features of each customer's basket totals."""
    series = BasketSeries(log, _FULL_LOG_WINDOW, heavy or find_skewed_customers(log))
    return series.profile(smooth).drop("window_name")


def _build_behaviour_features(
    log: DataFrame,
    windows: Mapping[str, str],
    heavy: SkewedKeys,
    smooth: bool,
    min_points: int,
    baskets: DataFrame | None = None,
) -> DataFrame:
    """The features of both series, from the log's stored ``baskets`` if there are any."""
    spend = BasketSeries(log, windows, heavy, baskets).profile(smooth, min_points)
    gaps = GapSeries(baskets or log, windows, heavy).profile(smooth, min_points)
    # Both sides grow with the customers, and neither should wait for a broadcast of the other.
    return join_feature_tables([spend, gaps.hint("merge")], SERIES_KEY)


def behaviour_features(log: DataFrame, smooth: bool = False) -> DataFrame:
    """The 14 basket and 14 visit-gap features of every customer who came more than once."""
    return _build_behaviour_features(
        log, _FULL_LOG_WINDOW, find_skewed_customers(log), smooth, 1
    ).drop("window_name")


def build_train_predict_features(
    log: DataFrame, windows: TimeWindows, smooth: bool = False
) -> DataFrame:
    """The behaviour features within the train and predict windows, for complete customers only."""
    features = _build_behaviour_features(
        log, windows.history, find_skewed_customers(log), smooth, MIN_POINTS
    )
    return features.selectExpr(
        "window_name AS set_name", "customer_no", *BEHAVIOUR_COLUMNS
    )


def build_lagged_features(log: DataFrame, windows: TimeWindows) -> DataFrame:
    """Distinct baskets and spend per customer in each lag window. Idle customers have no row."""
    events, amount = get_lagged_columns(windows.lag)
    return aggregate(
        explode_windows(log, windows.recent, "set_name"),
        ["set_name", "customer_no"],
        **{events: "count(DISTINCT basket_id)", amount: Money.of(log).sum()},
    )


def _get_window_name(setting: DatasetConfig, set_name: str) -> str:
    """Settings whose behaviour features are the same get the same name for a set's window."""
    return f"{set_name}{setting.months}{'s' if setting.smooth else ''}"


def _aggregate_recent_activity(
    baskets: DataFrame,
    money: Money,
    heavy: SkewedKeys,
    settings: Sequence[DatasetConfig],
    span: TimeSpan,
) -> DataFrame:
    """Each customer's last purchase, baskets per lag window, and spend per lag and label window."""
    lags, labels = {}, {}
    for setting in settings:
        windows = TimeWindows(span, setting.months, setting.lag)
        labels[f"label{setting.months}"] = windows.in_label
        for set_name, inside in windows.recent.items():
            lags[f"{set_name}{setting.months}_{setting.lag}"] = inside
    if not any(setting.keep_idle for setting in settings):
        baskets = baskets.filter(" OR ".join((lags | labels).values()))

    def of_light(rows: DataFrame) -> DataFrame:
        # Partial sums would grow with customers times tasks, so the rows are shuffled first.
        return aggregate(
            rows.repartition("customer_no"),
            ["customer_no"],
            last_day="max(transaction_date)",
            **{
                f"baskets_{name}": f"bigint(size(collect_set(basket_id) FILTER (WHERE {inside})))"
                for name, inside in lags.items()
            },
            **{
                f"spend_{name}": money.sum(inside)
                for name, inside in (lags | labels).items()
            },
        )

    def of_heavy(rows: DataFrame) -> DataFrame:
        by_id = aggregate(
            rows,
            [
                "customer_no",
                f"if({' OR '.join(lags.values())}, basket_id, NULL) AS counted_basket",
            ],
            last_day="max(transaction_date)",
            **{f"in_{name}": f"bool_or({inside})" for name, inside in lags.items()},
            **{
                name: money.sum_units(inside)
                for name, inside in (lags | labels).items()
            },
        )
        return aggregate(
            by_id,
            ["customer_no"],
            last_day="max(last_day)",
            **{f"baskets_{name}": f"count_if(in_{name})" for name in lags},
            **{f"spend_{name}": money.amount(f"sum({name})") for name in lags | labels},
        )

    return heavy.route(baskets, of_light, of_heavy)


def _build_lags_and_labels(
    baskets: DataFrame,
    money: Money,
    heavy: SkewedKeys,
    settings: Sequence[DatasetConfig],
    span: TimeSpan,
) -> DataFrame:
    """The lagged features and labels of each setting and set, for the customers that it admits."""

    def describe(number: int, setting: DatasetConfig, set_name: str) -> str:
        lag = f"{set_name}{setting.months}_{setting.lag}"
        labelled = set_name == "train"
        active = is_active_sql("last_day", span.end, setting.churn_days)
        unlabelled = f"{labelled} AND last_day <= {span.before_end(setting.months)}"
        return f"""struct(
            {number} AS setting_no,
            '{set_name}' AS set_name,
            '{_get_window_name(setting, set_name)}' AS window_name,
            baskets_{lag} AS events_lag,
            spend_{lag} AS amount_lag,
            if({labelled}, int({active}), NULL) AS churn,
            if({labelled}, spend_label{setting.months}, NULL) AS clv,
            {setting.keep_idle} OR NOT (baskets_{lag} = 0 OR {unlabelled}) AS admitted
        )"""

    rows = ", ".join(
        describe(number, setting, set_name)
        for number, setting in enumerate(settings)
        for set_name in ("train", "predict")
    )
    customers = _aggregate_recent_activity(baskets, money, heavy, settings, span)
    return customers.selectExpr("customer_no", f"inline(array({rows}))").filter(
        "admitted"
    )


def build_model_sets_by_setting(
    log: DataFrame, settings: Sequence[DatasetConfig]
) -> DataFrame:
    """The ``model_sets`` of several settings, all from the same scans and shuffles.

    Rows start with their ``setting_name``. The names of the lagged features have no number. The
    log is read once: every step works on its baskets, which are stored in a scratch folder.
    """
    baskets = materialize(aggregate_basket_minor_units(log, lines="count(*)"))
    heavy, first, last = SkewedKeys.find_with_range(
        baskets, ["customer_no"], baskets["transaction_date"], weight=baskets["lines"]
    )
    span = TimeSpan(first, last)

    def behaviour(smooth: bool) -> DataFrame:
        histories = {
            _get_window_name(setting, set_name): inside
            for setting in settings
            for set_name, inside in TimeWindows(span, setting.months).history.items()
            if setting.smooth == smooth
        }
        return _build_behaviour_features(
            log, histories, heavy, smooth, MIN_POINTS, baskets
        )

    features = union_all(map(behaviour, {setting.smooth for setting in settings}))
    # Named as in ``BasketSeries``, the totals can share its shuffle by customer.
    totals = baskets.withColumnRenamed("basket", "value")
    money = Money("value", Money.of(log).factor)
    activity = _build_lags_and_labels(totals, money, heavy, settings, span).hint(
        "merge"
    )
    sets = features.join(activity, list(SERIES_KEY)).selectExpr(
        "setting_no",
        "set_name",
        "customer_no",
        *get_feature_columns(lag=None),
        "churn",
        "clv",
    )
    return with_setting_names(sets, settings)


def build_model_sets(
    log: DataFrame, setting: DatasetConfig = DatasetConfig()
) -> DataFrame:
    """The labelled ``train`` set and the unlabelled ``predict`` set, with 30 features each.

    A customer needs ``MIN_VISITS`` visits in the set's window. Unless the setting keeps idle
    customers, they also need a purchase in its lag window and, for ``train``, in the label window.
    """
    sets = build_model_sets_by_setting(log, [setting]).drop("setting_name")
    return sets.toDF(
        "set_name", "customer_no", *get_feature_columns(setting.lag), "churn", "clv"
    )


def check_customer_eligibility(log: DataFrame, windows: TimeWindows) -> DataFrame:
    """For every customer, ``kept`` or the first rule that keeps them out of the train set."""
    presence = aggregate(
        log,
        ["customer_no"],
        has_history=f"bool_or({windows.in_train})",
        has_recent=f"bool_or({windows.in_train_lag})",
        has_label=f"bool_or({windows.in_label})",
    )
    visits = deduplicate_baskets(log.filter(windows.in_train))
    counts = aggregate(visits, ["customer_no"], train_visits="count(*)")
    status = f"""CASE
        WHEN NOT has_history THEN 'no_history'
        WHEN train_visits < {MIN_VISITS} THEN 'few_visits'
        WHEN NOT has_recent THEN 'idle_in_lag'
        WHEN NOT has_label THEN 'no_label'
        ELSE 'kept'
    END"""
    customers = join_feature_tables(
        [presence, counts], ["customer_no"], keep_unmatched=True
    )
    return customers.selectExpr("customer_no", "train_visits", f"{status} AS status")


def latest_trends(
    log: DataFrame, periods: Sequence[int] = PERIODS, alphas: Sequence[float] = ALPHAS
) -> DataFrame:
    """The level at which each customer's ``basket`` and ``visits`` series currently stand."""
    heavy = find_skewed_customers(log)
    both = BasketSeries(log, _FULL_LOG_WINDOW, heavy), GapSeries(
        log, _FULL_LOG_WINDOW, heavy
    )
    return union_all(series.trend(periods, alphas) for series in both).drop(
        "window_name"
    )
