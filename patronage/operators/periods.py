"""The training, label and prediction time windows of a transaction log.

Cutoffs and predicates are SQL strings built from constants, so filters are pushed down to the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import get, lit

from patronage.config import DatasetConfig
from patronage.functions.dates import shift_months, timestamp_ntz_literal


@dataclass(frozen=True)
class TimeSpan:
    """The earliest and latest timestamps of a transaction log, both ``None`` if it is empty."""

    first: datetime | None
    last: datetime | None

    @classmethod
    def of(cls, transactions: DataFrame) -> TimeSpan:
        """Compute the time span of a transaction log."""
        return cls(
            *transactions.selectExpr(
                "min(transaction_date)", "max(transaction_date)"
            ).first()
        )

    @property
    def start(self) -> str:
        """The earliest timestamp as a SQL literal."""
        return timestamp_ntz_literal(self.first)

    @property
    def end(self) -> str:
        """The latest timestamp as a SQL literal."""
        return timestamp_ntz_literal(self.last)

    def before_end(self, months: int | str) -> str:
        """Return SQL for the latest timestamp minus ``months`` months.

        Dates are clamped to the end of the month, so shifts must not be chained.
        """
        return shift_months(self.end, f"-({months})")


class TimeWindows:
    """The cutoffs and per-window filter predicates of a log, for a given horizon and lag.

    The *label* window is the last ``months`` months and the *train* window is everything before it.
    The *predict* window is as long as the train window but ends with the log. The two *lag* windows
    are the last ``lag`` months of the train and predict windows.

    Attributes:
        history: the window predicate for each dataset's behaviour features.
        recent: the window predicate for each dataset's lagged features.
    """

    def __init__(self, span: TimeSpan, months: int = 1, lag: int = 1):
        self.span = span
        self.lag = lag
        self.label_cutoff = span.before_end(months)
        self.predict_start = shift_months(span.start, months)
        self.train_lag_cutoff = span.before_end(months + lag)
        self.predict_lag_cutoff = span.before_end(lag)

        time_col = "transaction_date"
        self.in_train = f"{time_col} <= {self.label_cutoff}"
        self.in_label = f"{time_col} > {self.label_cutoff}"
        self.in_predict = f"{time_col} >= {self.predict_start}"
        self.in_train_lag = (
            f"({self.in_train} AND {time_col} > {self.train_lag_cutoff})"
        )
        self.in_predict_lag = (
            f"({self.in_predict} AND {time_col} > {self.predict_lag_cutoff})"
        )

        self.history = {"train": self.in_train, "predict": self.in_predict}
        self.recent = {"train": self.in_train_lag, "predict": self.in_predict_lag}


def add_window_flags(transactions: DataFrame, windows: TimeWindows) -> DataFrame:
    """Add a boolean membership column for each window."""
    return transactions.selectExpr(
        "*",
        f"{windows.in_train} AS in_train",
        f"{windows.in_label} AS in_label",
        f"{windows.in_predict} AS in_predict",
        f"{windows.in_train_lag} AS in_train_lag",
        f"{windows.in_predict_lag} AS in_predict_lag",
    )


def explode_windows(
    df: DataFrame, windows: Mapping[str, str], output_col: str
) -> DataFrame:
    """Emit each row once per matching window, named in ``output_col``, using a single scan."""
    names = ", ".join(
        f"if({predicate}, '{name}', NULL)" for name, predicate in windows.items()
    )
    return (
        df.filter(" OR ".join(windows.values()))
        .selectExpr(f"explode(array({names})) AS {output_col}", "*")
        .filter(f"{output_col} IS NOT NULL")
    )


def with_setting_names(df: DataFrame, settings: Sequence[DatasetConfig]) -> DataFrame:
    """Replace the ``setting_no`` index with a leading ``setting_name`` column."""
    names = lit([setting.name for setting in settings]).cast("array<string>")
    return df.select(get(names, "setting_no").alias("setting_name"), "*").drop(
        "setting_no"
    )


def aggregate_by_setting(
    df: DataFrame,
    settings: Sequence[DatasetConfig],
    build_exprs: Callable[[DatasetConfig], Sequence[str]],
) -> DataFrame:
    """Return one row of named aggregates per setting, all computed in a single scan."""
    # With no settings, a placeholder config provides the schema of the empty result.
    structs = ", ".join(
        f"struct({index} AS setting_no, {', '.join(build_exprs(setting))})"
        for index, setting in enumerate(settings or [DatasetConfig()])
    )
    aggregated_df = df.selectExpr(
        f"slice(array({structs}), 1, {len(settings)}) AS described"
    )
    return with_setting_names(aggregated_df.selectExpr("inline(described)"), settings)


def compute_window_bounds(
    transactions: DataFrame, settings: Sequence[DatasetConfig]
) -> DataFrame:
    """Return each setting's time span, cutoffs and window row counts, counted in one scan."""
    span = TimeSpan.of(transactions)

    def build_exprs(setting: DatasetConfig) -> list[str]:
        windows = TimeWindows(span, setting.months, setting.lag)
        return [
            f"{span.end} AS max_date",
            f"{span.start} AS min_date",
            f"{windows.label_cutoff} AS label_cutoff",
            f"{windows.predict_start} AS predict_start",
            f"{windows.train_lag_cutoff} AS train_lag_cutoff",
            f"{windows.predict_lag_cutoff} AS predict_lag_cutoff",
            f"count_if({windows.in_train}) AS train_lines",
            f"count_if({windows.in_label}) AS label_lines",
            f"count_if({windows.in_predict}) AS predict_lines",
        ]

    return aggregate_by_setting(transactions, settings, build_exprs)
