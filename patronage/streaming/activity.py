"""Streaming jobs that track active and lapsed customers as of the stream's latest purchase time."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from patronage.config import DatasetConfig
from patronage.frames import create_local_df
from patronage.functions.dates import month_start
from patronage.operators.baskets import build_transaction_log
from patronage.operators.labels import build_status_aggregates
from patronage.operators.lifecycle import merge_sessions, build_partial_sessions
from patronage.operators.periods import TimeSpan, TimeWindows
from patronage.plans.job_config import JobConfig
from patronage.sources.store import LayeredTable, OutputTable, PartitionedTable, Rollup
from patronage.streaming.base import MergeJob


def _get_latest_purchase_time(table: OutputTable, default: datetime) -> datetime:
    """Return the latest purchase time in the table's metadata, or ``default`` if there is none."""
    timestamp = table.note().get("clock")
    return datetime.fromisoformat(timestamp) if timestamp else default


class CustomerStatus(MergeJob):
    """Tracks each customer's last purchase, idle days, active flag and trailing-window spend.

    Purchases must expire from the window as event time advances, so recent ones are stored per
    timestamp and older ones are compacted to one row per customer. A batch only appends its
    purchases and advances the as-of time; statuses are computed on read.
    """

    def __init__(
        self, spark: SparkSession, path: str, setting: DatasetConfig = DatasetConfig()
    ):
        super().__init__(spark, path)
        self.setting = setting
        self.status = LayeredTable(
            spark,
            f"{path}/status",
            "customer_no bigint, transaction_date timestamp_ntz, item_net_amount decimal(26,2)",
        )

    @classmethod
    def configured(
        cls, spark: SparkSession, path: str, config: JobConfig
    ) -> CustomerStatus:
        return cls(spark, path, config.setting)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return build_transaction_log(stream_df).drop("basket_id")

    def revise(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.is_behind(self.status, batch_id):
            return
        if (batch_max_time := TimeSpan.of(batch_df).last) is None:
            return
        as_of = max(
            batch_max_time, _get_latest_purchase_time(self.status, batch_max_time)
        )
        windows = TimeWindows(TimeSpan(None, as_of), self.setting.months)
        # At month end the cutoff can move backward within its day, so retain that whole day.
        is_recent = f"date(transaction_date) >= date({windows.label_cutoff})"
        compaction = Rollup(
            ["customer_no", f"if({is_recent}, transaction_date, NULL) AS recent"],
            dict(
                transaction_date="max(transaction_date)",
                item_net_amount="sum(item_net_amount)",
            ),
        )
        metadata = {"batch": batch_id, "clock": as_of.isoformat()}
        self.status.add(batch_df, compaction, self._status_at(windows), metadata)

    def _status_at(self, windows: TimeWindows) -> Rollup:
        aggregates = build_status_aggregates(
            self._no_purchases(), windows, self.setting.churn_days
        )
        return Rollup(["customer_no"], aggregates)

    def _no_purchases(self) -> DataFrame:
        return create_local_df(self.spark, [], self.status.schema)

    def read(self) -> DataFrame:
        if self.status.exists():
            return self.status.read()
        return self._status_at(TimeWindows(TimeSpan(None, None))).of(
            self._no_purchases()
        )


class ActivitySpells(MergeJob):
    """Sessionizes each customer's purchases into spells that end after ``idle_days`` of inactivity.

    The spells are the only state needed, because a new line can only extend or merge existing ones.
    They are partitioned by end month. Spells that ended well before both the batch's earliest line
    and the previous as-of time cannot change, so their partitions are not rewritten.
    """

    def __init__(self, spark: SparkSession, path: str, idle_days: int = 14):
        super().__init__(spark, path)
        self.idle_days = idle_days
        self.spells = PartitionedTable(
            spark,
            f"{path}/spells",
            "customer_no bigint, spell_start timestamp_ntz, spell_end timestamp_ntz, "
            "line_count bigint, amount decimal(26,2), lapsed boolean",
            month_start("spell_end"),
        )

    @classmethod
    def configured(
        cls, spark: SparkSession, path: str, config: JobConfig
    ) -> ActivitySpells:
        return cls(spark, path, config.setting.churn_days)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return build_transaction_log(stream_df)

    def revise(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.is_behind(self.spells, batch_id):
            return
        batch_span = TimeSpan.of(batch_df)
        if batch_span.last is None:
            return
        previous_as_of = _get_latest_purchase_time(self.spells, batch_span.last)
        as_of = max(previous_as_of, batch_span.last)
        session_gap = timedelta(days=self.idle_days)
        since = (
            max(min(batch_span.first, previous_as_of), datetime.min + session_gap)
            - session_gap
        )
        first_month = since.date().replace(day=1).isoformat()
        affected_months = [
            month for month in self.spells.parts() if month >= first_month
        ]

        partial_df = self.spells.read(affected_months).drop("lapsed")
        partial_df = partial_df.unionByName(
            build_partial_sessions(batch_df, self.idle_days)
        )
        spells_df = merge_sessions(partial_df, TimeSpan(None, as_of), self.idle_days)
        self.spells.replace_parts(
            affected_months, spells_df, {"batch": batch_id, "clock": as_of.isoformat()}
        )

    def read(self) -> DataFrame:
        return self.spells.read().withColumn("amount", col("amount").cast("double"))
