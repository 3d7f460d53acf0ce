"""Tests that per-pass overhead stays low enough for thousands of consecutive aggregation passes."""

import gc

from patronage.operators.passes import tree_aggregate


def test_workers_freeze_imported_objects_to_reduce_gc_overhead(spark):
    assert (
        tree_aggregate(
            spark.range(100, numPartitions=4), lambda _: gc.get_freeze_count(), min
        )
        > 10_000
    )
