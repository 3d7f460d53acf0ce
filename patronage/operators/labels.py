"""Target labels for the churn and customer spend (CLV) models.

``churn`` is 1 for a customer who is **still active** and 0 for one who has lapsed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from patronage.config import DatasetConfig
from patronage.frames import aggregate
from patronage.functions.dates import elapsed_days
from patronage.functions.money import Money
from patronage.operators.periods import TimeSpan, TimeWindows, aggregate_by_setting


def is_active_sql(last_purchase: str, as_of: str, churn_days: int) -> str:
    """Return a SQL predicate for fewer than ``churn_days`` whole idle days at ``as_of``."""
    return f"({elapsed_days(last_purchase, as_of)} < {churn_days})"


def build_status_aggregates(
    log: DataFrame, windows: TimeWindows, churn_days: int
) -> dict[str, str]:
    """Build SQL aggregates for last purchase, idle days, active flag and label-window spend."""
    last_purchase = "max(transaction_date)"
    end_date = windows.span.end
    return {
        "last_day": last_purchase,
        "last_pur": elapsed_days(last_purchase, end_date),
        "churn": f"int({is_active_sql(last_purchase, end_date, churn_days)})",
        "clv": Money.of(log).sum(where=windows.in_label),
    }


def build_label_table(
    log: DataFrame, windows: TimeWindows, churn_days: int = 14
) -> DataFrame:
    """Compute the status of each customer with a purchase in the label window."""
    status_aggs = build_status_aggregates(log, windows, churn_days)
    return aggregate(log.filter(windows.in_label), ["customer_no"], **status_aggs)


def summarise_labels_by_setting(
    log: DataFrame, settings: Sequence[DatasetConfig]
) -> DataFrame:
    """Summarise class counts and spend per setting from one shared per-customer aggregation."""
    span, money = TimeSpan.of(log), Money.of(log)
    horizons = sorted({setting.months for setting in settings or [DatasetConfig()]})
    customers = aggregate(
        log,
        ["customer_no"],
        last_day="max(transaction_date)",
        **{
            f"clv_{months}": money.sum_units(TimeWindows(span, months).in_label)
            for months in horizons
        },
    )

    def build_summary_exprs(setting: DatasetConfig) -> list[str]:
        in_label_window = f"last_day > {span.before_end(setting.months)}"
        is_recent = is_active_sql("last_day", span.end, setting.churn_days)
        is_active = f"{in_label_window} AND {is_recent}"
        is_lapsed = f"{in_label_window} AND NOT {is_recent}"
        spend = Money(f"clv_{setting.months}", money.factor)
        return [
            f"count_if({is_active}) AS active_count",
            f"count_if({is_lapsed}) AS lapsed_count",
            f"count_if(NOT {in_label_window}) AS absent_count",
            f"{spend.sum(is_active)} AS active_clv",
            f"{spend.sum(is_lapsed)} AS lapsed_clv",
        ]

    return aggregate_by_setting(customers, settings, build_summary_exprs)
