"""Monthly customer lifecycle: backtest snapshots, status transitions, cohorts and sessions.

Each step first aggregates line items to one row per customer and period. Downstream window
partitions are therefore bounded by the number of periods, regardless of a customer's row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from patronage.frames import aggregate
from patronage.functions.dates import calendar_months, month_start, months_back
from patronage.functions.money import Money
from patronage.operators.labels import is_active_sql
from patronage.operators.periods import TimeSpan

# Orders each customer's periods from oldest to newest; period 0 is the newest.
_PERIOD_WINDOW = "(PARTITION BY customer_no ORDER BY period DESC)"


def _get_period_group_keys(span: TimeSpan) -> list[str]:
    return ["customer_no", f"{months_back('transaction_date', span.end)} AS period"]


def build_rolling_snapshots(log: DataFrame, churn_days: int = 14) -> DataFrame:
    """Build monthly activity and next-month labels at each cutoff, counting back from the end."""
    span = TimeSpan.of(log)
    monthly_activity = aggregate(
        log,
        _get_period_group_keys(span),
        events_lag1="count(DISTINCT basket_id)",
        amount_lag1=Money.of(log).sum(),
        last_day="max(transaction_date)",
    )
    purchased_next_month = f"lead(period) OVER {_PERIOD_WINDOW} = period - 1"
    next_cutoff = span.before_end("period - 1")
    active_at_next_cutoff = is_active_sql(
        f"lead(last_day) OVER {_PERIOD_WINDOW}", next_cutoff, churn_days
    )
    return monthly_activity.selectExpr(
        "period AS months_back",
        "customer_no",
        f"{span.before_end('period')} AS cutoff",
        "events_lag1",
        "amount_lag1",
        f"if({purchased_next_month} AND {active_at_next_cutoff}, 1, 0) AS churn",
        f"if({purchased_next_month}, lead(amount_lag1) OVER {_PERIOD_WINDOW}, 0) AS clv",
    ).filter("months_back >= 1")


def count_status_transitions(log: DataFrame, churn_days: int = 14) -> DataFrame:
    """Count customer transitions between unseen, active and lapsed across consecutive cutoffs."""
    span = TimeSpan.of(log)
    monthly_activity = aggregate(
        log, _get_period_group_keys(span), last_day="max(transaction_date)"
    ).selectExpr(
        "*",
        f"lag(last_day) OVER {_PERIOD_WINDOW} AS earlier_day",
        f"lead(period, 1, -1) OVER {_PERIOD_WINDOW} AS next_period",
    )
    # Forward-fill each period's last purchase to every cutoff until the customer buys again.
    snapshots = monthly_activity.selectExpr(
        "*", "explode(sequence(period, next_period + 1)) AS months_back"
    )

    def build_status_expr(last_purchase: str, month_offset: str) -> str:
        is_active = is_active_sql(
            last_purchase, span.before_end(month_offset), churn_days
        )
        return f"CASE WHEN {is_active} THEN 'active' WHEN NOT {is_active} THEN 'lapsed' ELSE 'unseen' END"

    previous_purchase = "if(months_back = period, earlier_day, last_day)"
    transition_keys = [
        "months_back",
        f"{build_status_expr(previous_purchase, 'months_back + 1')} AS from_status",
        f"{build_status_expr('last_day', 'months_back')} AS to_status",
        f"{span.before_end('months_back')} AS checked_at",
    ]
    return aggregate(snapshots, transition_keys, customers="count(*)")


def compute_cohort_value(log: DataFrame) -> DataFrame:
    """Compute retention and cumulative spend per customer by calendar month of first purchase."""
    money = Money.of(log)
    group_keys = ["customer_no", f"{month_start('transaction_date')} AS month"]
    customer_months = aggregate(log, group_keys, spend=money.sum_units()).selectExpr(
        "*", "min(month) OVER (PARTITION BY customer_no) AS cohort_month"
    )
    cohorts = aggregate(
        customer_months,
        ["cohort_month", "month"],
        buyers="count(*)",
        spend="sum(spend)",
    )
    cumulative_window = "(PARTITION BY cohort_month ORDER BY month)"
    cohort_size = f"first(buyers) OVER {cumulative_window}"
    return cohorts.selectExpr(
        "cohort_month",
        f"{calendar_months('cohort_month', 'month')} AS months_since",
        f"{cohort_size} AS cohort_size",
        "buyers",
        f"buyers / {cohort_size} AS retention",
        f"{money.amount('spend')} AS amount",
        f"{money.amount(f'sum(spend) OVER {cumulative_window}')} / {cohort_size} AS value_per_customer",
    )


def aggregate_monthly_activity(log: DataFrame) -> DataFrame:
    """Aggregate distinct baskets and spend by customer and calendar month."""
    group_keys = ["customer_no", f"{month_start('transaction_date')} AS month_start"]
    return aggregate(
        log, group_keys, baskets="count(DISTINCT basket_id)", amount=Money.of(log).sum()
    )


def build_partial_sessions(log: DataFrame, idle_days: int = 14) -> DataFrame:
    """Aggregate each customer's rows into ``idle_days``-day buckets, too short to span a lapse."""
    bucket_expr = f"floor(unix_date(date(transaction_date)) / {idle_days}) AS stretch"
    return aggregate(
        log,
        ["customer_no", bucket_expr],
        spell_start="min(transaction_date)",
        spell_end="max(transaction_date)",
        line_count="count(*)",
        amount="coalesce(sum(item_net_amount), 0)",
    ).drop("stretch")


def merge_sessions(
    sessions: DataFrame, span: TimeSpan, idle_days: int = 14
) -> DataFrame:
    """Merge partial or existing sessions less than ``idle_days`` apart and flag lapsed sessions."""
    window_spec = "PARTITION BY customer_no ORDER BY spell_start, spell_end"
    max_previous_end = f"max(spell_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    numbered_sessions = sessions.selectExpr(
        "*", f"NOT {is_active_sql(max_previous_end, 'spell_start', idle_days)} AS opens"
    ).selectExpr("*", f"count_if(opens) OVER ({window_spec}) AS spell")
    return aggregate(
        numbered_sessions,
        ["customer_no", "spell"],
        spell_start="min(spell_start)",
        spell_end="max(spell_end)",
        line_count="sum(line_count)",
        amount="sum(amount)",
        lapsed=f"NOT {is_active_sql('max(spell_end)', span.end, idle_days)}",
    ).drop("spell")
