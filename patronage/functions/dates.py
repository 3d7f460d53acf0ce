"""Date arithmetic on local timestamps, independent of the session time zone.

The functions take column names or SQL expressions and return SQL for ``selectExpr`` and ``where``.
"""

from __future__ import annotations

from datetime import datetime


def timestamp_ntz_literal(timestamp: datetime | None) -> str:
    """Return a ``TIMESTAMP_NTZ`` literal; ``lit`` would attach the session time zone."""
    return (
        f"TIMESTAMP_NTZ '{timestamp.isoformat()}'"
        if timestamp
        else "cast(NULL AS timestamp_ntz)"
    )


def shift_months(timestamp: str, months: int | str) -> str:
    """Add calendar months, keeping the time of day and clamping to the end of the month."""
    return f"({timestamp} + make_ym_interval(0, {months}))"


def elapsed_days(start: str, end: str) -> str:
    """Count full 24-hour periods from ``start`` to ``end``; ``datediff`` counts date boundaries."""
    return f"bigint(extract(DAY FROM ({end}) - ({start})))"


def month_start(timestamp: str) -> str:
    """Truncate a timestamp to the first day of its month."""
    return f"trunc(date({timestamp}), 'month')"


def week_start(timestamp: str) -> str:
    """Truncate a timestamp to the Monday of its week."""
    return f"trunc(date({timestamp}), 'week')"


def calendar_months(start: str, end: str) -> str:
    """Count the month boundaries crossed from ``start`` to ``end``."""
    return f"((year({end}) - year({start})) * 12 + month({end}) - month({start}))"


def months_back(timestamp: str, as_of: str) -> str:
    """Compute k such that ``as_of - (k + 1) months < timestamp <= as_of - k months``."""
    month_diff = calendar_months(timestamp, as_of)
    return (
        f"({month_diff} - int({timestamp} > {shift_months(as_of, f'-{month_diff}')}))"
    )
