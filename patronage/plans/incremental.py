"""Tables updated incrementally with each load of the transaction log, avoiding a full rebuild."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.frames import aggregate
from patronage.functions.dates import month_start
from patronage.operators.baskets import (
    BASKET_KEY,
    find_skewed_customers,
    build_transaction_log,
)
from patronage.operators.features import build_basket_profile
from patronage.sources import files
from patronage.sources.scratch import scratch_scope
from patronage.sources.store import LayeredTable, PartitionedTable, Rollup

BASKETS_SCHEMA = (
    "customer_no bigint, transaction_date timestamp_ntz, basket_id bigint, basket decimal(22,2), "
    "line_count bigint, last_loaded_at timestamp_ntz"
)


class BasketStore(PartitionedTable):
    """Basket totals partitioned by purchase month. Updates rewrite only the affected partitions."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, BASKETS_SCHEMA, month_start("transaction_date"))

    def add(self, log: DataFrame, note: Mapping[str, Any]) -> None:
        """Merge transaction lines into the basket totals. ``log`` must include ``loaded_at``."""
        affected_months = self.parts_of(log)
        new_lines_df = log.selectExpr(*BASKET_KEY, "item_net_amount", "1L", "loaded_at")
        merged_df = aggregate(
            self.read(affected_months).union(new_lines_df),
            BASKET_KEY,
            basket="coalesce(sum(basket), 0)",
            line_count="sum(line_count)",
            last_loaded_at="max(last_loaded_at)",
        )
        self.replace_parts(affected_months, merged_df, note)

    def apply_loads(self, loads: Mapping[str, DataFrame]) -> list[str]:
        """Merge the loads that have not been applied yet, in order, and return their names.

        A load's name is committed together with its data, so replays and restarts are idempotent.
        """
        applied = self.note().get("loads", [])
        pending = [name for name in loads if name not in applied]
        for name in pending:
            applied.append(name)
            self.add(
                build_transaction_log(loads[name], carry=["loaded_at"]),
                {"loads": applied},
            )
        return pending


def partition_by_load_month(lines_df: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write transaction lines partitioned by load month, so each load scans only one partition."""
    spark = lines_df.sparkSession
    selected_df = lines_df.select(*BASKET_KEY, "item_net_amount", "loaded_at")
    loads_df = selected_df.selectExpr("*", f"{month_start('loaded_at')} AS load")
    loads_df.write.partitionBy("load").parquet(folder)
    return {
        name.removeprefix("load="): spark.read.schema(selected_df.schema).parquet(
            f"{folder}/{name}"
        )
        for name in files.list_names(spark, folder)
    }


class ProfileStore(LayeredTable):
    """Customer basket profiles. ``refreshed`` flags those recomputed by the latest update."""

    def build(self, log: DataFrame) -> None:
        """Build and publish all profiles from the full transaction log."""
        with scratch_scope():
            self._put(build_basket_profile(log), refreshed="false", afresh=True)

    def refresh(self, history_df: DataFrame, new_lines_df: DataFrame) -> None:
        """Recompute and upsert the profiles of the customers in ``new_lines_df``.

        Medians and modes cannot be updated incrementally, so ``history_df`` must hold the full log,
        including the new lines. Only recomputed profiles are written; existing ones are not read.
        """
        if not self.exists():
            raise FileNotFoundError(f"there are no profiles to refresh at {self.path}")
        affected_customers_df = new_lines_df.select("customer_no").distinct()
        skewed_keys = find_skewed_customers(history_df)
        with scratch_scope():
            profiles_df = build_basket_profile(
                skewed_keys.join(history_df, affected_customers_df, "left_semi"),
                heavy=skewed_keys,
            )
            self._put(profiles_df, refreshed=f"max(layer) = {self.next_layer}")

    def _put(
        self, profiles_df: DataFrame, refreshed: str, afresh: bool = False
    ) -> None:
        latest_rollup = Rollup.newest(["customer_no"], profiles_df.columns)
        view_rollup = latest_rollup._replace(
            aggregates={**latest_rollup.aggregates, "refreshed": refreshed}
        )
        self.add(profiles_df, latest_rollup, view_rollup, afresh=afresh)
