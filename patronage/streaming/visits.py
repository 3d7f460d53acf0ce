"""Track the gaps between customer visits, correcting them for late-arriving baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.frames import aggregate, broadcast_if_small, key_filter, persisted
from patronage.operators.baskets import (
    BASKET_KEY,
    VISIT_SORT_KEY,
    find_skewed_customers,
    build_transaction_log,
    with_previous_visit,
)
from patronage.sources.scratch import materialize
from patronage.sources.store import LayeredTable, Rollup
from patronage.streaming.base import MergeJob

OWNERS_SCHEMA = "basket_id bigint, customer_no bigint, transaction_date timestamp_ntz"
VISITS_SCHEMA = (
    "customer_no bigint, basket_id bigint, transaction_date timestamp_ntz, "
    "previous_visit timestamp_ntz, visits bigint"
)

_EARLIEST_PER_BASKET = Rollup(
    ["basket_id"],
    {
        name: f"min({VISIT_SORT_KEY}).{name}"
        for name in ("customer_no", "transaction_date")
    },
)
_LATEST_PER_VISIT = Rollup.newest(
    ["basket_id", "customer_no"], ["transaction_date", "previous_visit", "visits"]
)
# A row with a null timestamp is a tombstone for a visit reassigned to another customer.
_CURRENT_VISITS = _LATEST_PER_VISIT._replace(having="transaction_date IS NOT NULL")


class VisitGaps(MergeJob):
    """Stores each visit with the timestamp of the customer's previous visit.

    A batch can insert a visit, backdate it or reassign it to another customer. ``owners`` indexes
    visits by basket ID to detect these updates. Previous visits are recomputed only for affected
    customers, from each one's earliest change onward, and only changed rows are written.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.owners = LayeredTable(spark, f"{path}/owners", OWNERS_SCHEMA)
        self.visits = LayeredTable(spark, f"{path}/visits", VISITS_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return build_transaction_log(stream_df).select(*BASKET_KEY)

    def revise(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.is_behind(self.owners, batch_id):
            return
        changes_df = self._changes(batch_df)
        metadata = {"batch": batch_id}
        # Commit visits first, because changes are detected against the pre-batch owners table.
        if self.is_behind(self.visits, batch_id):
            self._relink(changes_df, metadata)
        self.owners.add(
            changes_df.select("basket_id", "new.*"),
            _EARLIEST_PER_BASKET,
            note=metadata,
            condensed=True,
        )

    def _changes(self, batch_df: DataFrame) -> DataFrame:
        """Return the ``old`` and ``new`` time and customer of each inserted or updated visit."""
        with key_filter(batch_df.select("basket_id")) as affected_keys:
            existing_df = self.owners.lookup(affected_keys).selectExpr(
                "*", "true AS known"
            )
            visits_df = aggregate(
                existing_df.unionByName(batch_df, allowMissingColumns=True),
                ["basket_id"],
                old=f"min(if(known, {VISIT_SORT_KEY}, NULL))",
                new=f"min({VISIT_SORT_KEY})",
            )
            return materialize(visits_df.filter("NOT old <=> new"))

    def _relink(self, changes_df: DataFrame, metadata: dict) -> None:
        # The tombstone for a visit's former customer has a null timestamp, so it sorts first and
        # does not affect any gap.
        upsert_exprs = "new.customer_no, new.transaction_date"
        tombstone_exprs = "nullif(old.customer_no, new.customer_no), NULL"
        visits_df = changes_df.selectExpr(
            "basket_id",
            f"stack(2, {upsert_exprs}, {tombstone_exprs}) AS (customer_no, transaction_date)",
            "cast(NULL AS struct<previous_visit: timestamp_ntz>) AS linked_to",
        ).filter("customer_no IS NOT NULL")
        if self.visits.exists():
            visits_df = self._with_history(visits_df, changes_df)
        linked_df = find_skewed_customers(visits_df).apply(
            visits_df, with_previous_visit
        )
        updates_df = linked_df.filter(
            "basket_id IS NOT NULL AND NOT linked_to <=> struct(previous_visit)"
        )
        self.visits.add(
            updates_df, _LATEST_PER_VISIT, _CURRENT_VISITS, metadata, condensed=True
        )

    def _with_history(self, visits_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Add stored visits that are not in ``changes_df`` but whose previous visit may change."""
        versions_df = changes_df.selectExpr("inline(array_compact(array(old, new)))")
        earliest_change_df = aggregate(
            versions_df, ["customer_no"], since="min(transaction_date)"
        )
        with (
            persisted(earliest_change_df) as cutoffs_df,
            persisted(
                changes_df.filter("old IS NOT NULL").select("basket_id")
            ) as moved_df,
            key_filter(cutoffs_df.select("customer_no")) as affected_keys,
        ):
            history_df = self.visits.lookup(affected_keys).join(
                cutoffs_df, "customer_no"
            )
            # For visits before a customer's earliest change, only the latest timestamp is needed.
            stored_df = aggregate(
                history_df,
                [
                    "customer_no",
                    "if(transaction_date >= since, basket_id, NULL) AS basket_id",
                ],
                transaction_date="max(transaction_date)",
                linked_to="struct(max(previous_visit) AS previous_visit)",
            )
            unchanged_df = stored_df.join(
                broadcast_if_small(moved_df, 32 * moved_df.count()), "basket_id", "anti"
            )
            return materialize(unchanged_df.unionByName(visits_df))

    def read(self) -> DataFrame:
        gaps_df = self.visits.read().filter("previous_visit IS NOT NULL")
        return gaps_df.select(*_LATEST_PER_VISIT.keys, *_LATEST_PER_VISIT.aggregates)
