"""Tests that incremental loads are applied exactly once across failures and retries."""

from datetime import datetime

import pytest

from patronage.operators.baskets import aggregate_basket_totals, build_transaction_log
from patronage.operators.features import build_basket_profile
from patronage.plans.incremental import BasketStore, ProfileStore
from tests.helpers import (
    SimulatedFailure,
    assert_same_table,
    make_lines,
    make_log,
    count_rows_on_disk,
    stopping_before_publishing,
)

LOADS = {
    "2024-01-31": [
        (1, "2024-01-05", 10, 2),
        (2, "2024-01-06", 11, None),
        (None, None, None, 9),
    ],
    "2024-02-29": [(1, "2024-02-01", 12, 5), (1, "2024-02-01", 12, 5)],
    "2024-03-15": [],
    "2024-03-31": [(1, "2024-01-05", 10, -0.5), (3, "2024-03-02", 13, 7)],
}
ALL_LINES = [line for lines in LOADS.values() for line in lines]


def test_loads_are_merged_exactly_once_after_failure_and_replay(spark, tmp_path):
    path = str(tmp_path / "baskets")
    loads = {
        load_date: make_lines(spark, lines).selectExpr(
            "*", f"TIMESTAMP_NTZ '{load_date}' AS loaded_at"
        )
        for load_date, lines in LOADS.items()
    }
    with pytest.raises(SimulatedFailure), stopping_before_publishing(
        "baskets", after=3
    ):
        BasketStore(spark, path).apply_loads(loads)
    store = BasketStore(spark, path)
    february_files = store.read(["2024-02-01"]).inputFiles()
    assert store.apply_loads(loads) == ["2024-03-31"]
    assert store.apply_loads(loads) == []
    assert store.read(["2024-02-01"]).inputFiles() == february_files

    expected_df = aggregate_basket_totals(make_log(spark, ALL_LINES))
    assert_same_table(store.read().to(expected_df.schema), expected_df)
    assert store.read().filter("basket_id = 10").first()[-2:] == (
        2,
        datetime(2024, 3, 31),
    )


def test_profile_refresh_is_atomic_and_safe_to_retry(spark, tmp_path):
    store = ProfileStore(spark, str(tmp_path / "profiles"))
    history_df = make_log(spark, ALL_LINES)
    new_lines_df = build_transaction_log(make_lines(spark, ALL_LINES[-2:]))
    store.build(make_log(spark, ALL_LINES[:-2]))
    initial_profiles = store.read().toArrow()
    with pytest.raises(SimulatedFailure), stopping_before_publishing("profiles"):
        store.refresh(history_df, new_lines_df)
    assert_same_table(store.read(), initial_profiles)

    expected = (
        build_basket_profile(history_df)
        .selectExpr("*", "customer_no != 2 AS refreshed")
        .toArrow()
    )
    for refresh_count in (1, 2):
        store.refresh(history_df, new_lines_df)
        assert_same_table(store.read(), expected)
        assert count_rows_on_disk(tmp_path) == len(initial_profiles) + 2 * refresh_count
