"""Per-customer basket statistics, updated incrementally as basket lines arrive.

A late line changes a total that was already aggregated, and min, max and distinct counts do not
support retraction. Basket totals are therefore stored, and only the customer-months affected by a
batch are recomputed and written.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession

from patronage.frames import aggregate, key_filter
from patronage.functions.dates import month_start
from patronage.functions.money import Money
from patronage.operators.baskets import BASKET_KEY, TIME_ORDER, build_transaction_log
from patronage.operators.lifecycle import aggregate_monthly_activity
from patronage.sources.store import LayeredTable, Rollup
from patronage.streaming.base import MergeJob

MONTH_KEY = ("customer_no", "month_start")
BASKETS_SCHEMA = (
    "customer_no bigint, month_start date, transaction_date timestamp_ntz, basket_id bigint, "
    "basket decimal(22,2)"
)
_BASKET_TOTALS = Rollup(
    [*MONTH_KEY, *TIME_ORDER], {"basket": "coalesce(sum(basket), 0)"}
)


class _MonthlySummary(MergeJob):
    """Maintains basket totals and their summary per customer and month."""

    summary_schema: str

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.baskets = LayeredTable(spark, f"{path}/baskets", BASKETS_SCHEMA)
        self.months = LayeredTable(spark, f"{path}/months", self.summary_schema)

    @abstractmethod
    def summarise(self, baskets_df: DataFrame) -> DataFrame:
        """Aggregate by customer and month, given all baskets of each customer-month included."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        month_expr = f"{month_start('transaction_date')} AS month_start"
        return build_transaction_log(stream_df).selectExpr(
            *BASKET_KEY, month_expr, "item_net_amount AS basket"
        )

    def revise(self, batch_df: DataFrame, batch_id: int) -> None:
        metadata = {"batch": batch_id}
        if self.is_behind(self.baskets, batch_id):
            self.baskets.add(batch_df, _BASKET_TOTALS, note=metadata)
        if self.is_behind(self.months, batch_id):
            with key_filter(batch_df.select(*MONTH_KEY)) as affected_keys:
                summary_df = self.summarise(
                    self.baskets.lookup(affected_keys).drop("month_start")
                )
                self.months.add(
                    summary_df,
                    Rollup.newest(MONTH_KEY, summary_df.columns),
                    note=metadata,
                )


class MonthlyActivity(_MonthlySummary):
    """Tracks each customer's distinct basket count and spend per calendar month."""

    summary_schema = (
        "customer_no bigint, month_start date, baskets bigint, amount double"
    )

    def summarise(self, baskets_df: DataFrame) -> DataFrame:
        return aggregate_monthly_activity(
            baskets_df.withColumnRenamed("basket", "item_net_amount")
        )

    def read(self) -> DataFrame:
        return self.months.read()


class BasketStatistics(_MonthlySummary):
    """Tracks count, sum, mean, min, max and sample stddev of each customer's basket totals."""

    summary_schema = (
        "customer_no bigint, month_start date, baskets bigint, total decimal(26,2), "
        "low double, high double, squares double"
    )

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.customers = LayeredTable(
            spark,
            f"{path}/customers",
            "customer_no bigint, baskets bigint, sum_basket double, mean_basket double, "
            "min_basket double, max_basket double, std_basket double",
        )

    def summarise(self, baskets_df: DataFrame) -> DataFrame:
        money = Money.of(baskets_df, "basket")
        return aggregate(
            baskets_df.selectExpr("*", "double(basket) AS value"),
            ["customer_no", f"{month_start('transaction_date')} AS month_start"],
            baskets="count(*)",
            total=f"cast({money.sum()} AS decimal(26,2))",
            low="min(value)",
            high="max(value)",
            squares="var_pop(value) * count(*)",
        )

    def revise(self, batch_df: DataFrame, batch_id: int) -> None:
        super().revise(batch_df, batch_id)
        if self.is_behind(self.customers, batch_id):
            with key_filter(batch_df.select("customer_no")) as affected_keys:
                stats_df = self._across(self.months.lookup(affected_keys))
                latest_per_customer = Rollup.newest(["customer_no"], stats_df.columns)
                self.customers.add(
                    stats_df, latest_per_customer, note={"batch": batch_id}
                )

    @staticmethod
    def _across(monthly_df: DataFrame) -> DataFrame:
        """Merge monthly statistics per customer, combining within- and between-month variance."""
        window = "(PARTITION BY customer_no)"
        mean = f"double(sum(total) OVER {window}) / sum(baskets) OVER {window}"
        sum_of_squares = (
            "if(min(low) = max(high), 0, sum(squares + baskets * shift * shift))"
        )
        return aggregate(
            monthly_df.selectExpr("*", f"double(total) / baskets - {mean} AS shift"),
            ["customer_no"],
            baskets="sum(baskets)",
            sum_basket="double(sum(total))",
            mean_basket="double(sum(total)) / sum(baskets)",
            min_basket="min(low)",
            max_basket="max(high)",
            std_basket=f"sqrt(try_divide({sum_of_squares}, sum(baskets) - 1))",
        )

    def read(self) -> DataFrame:
        return self.customers.read()
