"""Aggregate line items into baskets and visits.

A *basket* is the total of the line items with the same customer, timestamp and basket ID. A *visit*
is a distinct basket ID, attributed to the customer on its earliest line item. The two differ only
when a basket ID spans multiple customers or timestamps.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lag
from pyspark.sql.types import DoubleType, FloatType

from patronage.config import ColumnRoles
from patronage.frames import aggregate
from patronage.functions.dates import elapsed_days
from patronage.functions.money import Money
from patronage.functions.numeric import finite_or_null, quoted
from patronage.operators.ordering import GroupStrategy, SkewedKeys
from patronage.sources.scratch import materialize

LOG_ROLES = ColumnRoles(
    "customer_no", "transaction_date", "basket_id", "item_net_amount"
)
BASKET_KEY = ("customer_no", "transaction_date", "basket_id")
TIME_ORDER = ("transaction_date", "basket_id")

# For each basket ID, the line item with the lowest sort key defines the visit.
VISIT_SORT_KEY = "struct(transaction_date, customer_no)"


def build_transaction_log(
    line_items: DataFrame, roles: ColumnRoles = LOG_ROLES, carry: Sequence[str] = ()
) -> DataFrame:
    """Build the log used by all operators, dropping rows with no customer, timestamp or basket ID.

    The four role columns get their standard names, and ``carry`` lists extra columns to keep.
    IDs may be of any type. Decimal amounts sum exactly; NaN and infinite amounts become null.
    """
    amount_expr = quoted(roles.amount)
    if isinstance(
        line_items.select(amount_expr).schema[0].dataType, (DoubleType, FloatType)
    ):
        amount_expr = finite_or_null(roles.amount)
    return line_items.selectExpr(
        f"{quoted(roles.customer)} AS customer_no",
        f"cast({quoted(roles.date)} AS timestamp_ntz) AS transaction_date",
        f"{quoted(roles.basket)} AS basket_id",
        f"{amount_expr} AS item_net_amount",
        *map(quoted, carry),
    ).filter(" AND ".join(f"{name} IS NOT NULL" for name in BASKET_KEY))


def find_skewed_customers(log: DataFrame) -> SkewedKeys:
    """Find customers with too many rows for a single task, such as shared store cards."""
    return SkewedKeys.find(log, ["customer_no"])


def aggregate_basket_minor_units(log: DataFrame, **extra_aggs: str) -> DataFrame:
    """Compute ``aggregate_basket_totals`` in the log's minor units, for exact arithmetic.

    ``extra_aggs`` maps output columns to additional SQL aggregates over a basket's line items.
    """
    return aggregate(log, BASKET_KEY, basket=Money.of(log).sum_units(), **extra_aggs)


def aggregate_basket_totals(log: DataFrame) -> DataFrame:
    """Sum line item amounts into ``basket`` by customer, timestamp and basket ID."""
    return aggregate(log, BASKET_KEY, basket=Money.of(log).sum())


def deduplicate_baskets(log: DataFrame) -> DataFrame:
    """Return the earliest visit per basket ID, breaking ties by lowest customer number."""
    visits = aggregate(log, ["basket_id"], visit=f"min({VISIT_SORT_KEY})")
    return visits.select("basket_id", "visit.customer_no", "visit.transaction_date")


def deduplicate_baskets_by_window(
    log: DataFrame, windows: Mapping[str, str]
) -> tuple[DataFrame, dict[str, str]]:
    """Deduplicate baskets independently within each overlapping window, using a single shuffle.

    Returns the visits and, for each window, a predicate that selects its visits. A visit shared by
    multiple windows appears only once.
    """
    earliest_visits_sql = ", ".join(
        f"min(if({predicate}, {VISIT_SORT_KEY}, NULL))"
        for predicate in windows.values()
    )
    window_flags = (
        f"visit <=> visits[{i}] AS in_{name}" for i, name in enumerate(windows)
    )
    visits = (
        aggregate(log, ["basket_id"], visits=f"array({earliest_visits_sql})")
        .selectExpr("visits", "explode(array_distinct(visits)) AS visit")
        .filter("visit IS NOT NULL")
        .selectExpr("visit.*", *window_flags)
    )
    return visits, {name: f"in_{name}" for name in windows}


def with_previous_visit(visits: DataFrame, groups: GroupStrategy) -> DataFrame:
    """Add ``previous_visit`` and ``visits`` (whole days since it), both null for a first visit."""

    def add_lag_column(df: DataFrame, partition_cols: list[str]) -> DataFrame:
        window_spec = Window.partitionBy(*partition_cols).orderBy(*TIME_ORDER)
        return df.withColumn(
            "previous_visit", lag("transaction_date").over(window_spec)
        )

    lagged_df = groups.trailing(visits, ["customer_no"], TIME_ORDER, 1, add_lag_column)
    return lagged_df.withColumn(
        "visits", expr(elapsed_days("previous_visit", "transaction_date"))
    )


def compute_visit_gaps(log: DataFrame) -> DataFrame:
    """Compute whole days since the previous visit, excluding each customer's first visit."""
    skewed_keys = find_skewed_customers(log)
    visits = deduplicate_baskets(log)
    if skewed_keys.hashes:
        # A visit's customer is only known after the shuffle, so materialize to avoid repeating
        # that shuffle in the skewed and non-skewed plans.
        visits = materialize(visits)
    return skewed_keys.apply(visits, with_previous_visit).filter(
        "previous_visit IS NOT NULL"
    )


def find_basket_conflicts(log: DataFrame) -> DataFrame:
    """Find basket IDs spanning multiple customers or timestamps, and their attributed customer."""
    money = Money.of(log)
    per_customer = aggregate(
        log,
        ["basket_id", "customer_no"],
        times="count(DISTINCT transaction_date)",
        line_count="count(*)",
        first_date="min(transaction_date)",
        last_date="max(transaction_date)",
        units=money.sum_units(),
    )
    return aggregate(
        per_customer,
        ["basket_id"],
        combinations="sum(times)",
        customers="count(*)",
        line_count="sum(line_count)",
        first_date="min(first_date)",
        last_date="max(last_date)",
        owner_no="min(struct(first_date, customer_no)).customer_no",
        amount=money.amount("sum(units)"),
    ).filter("combinations > 1")
