"""Tests that point lookups on a layered table read few Parquet pages, regardless of table size."""

import pytest

from patronage.frames import key_filter
from patronage.session import session_setting
from patronage.sources.store import LayeredTable, Rollup

CUSTOMERS, PAGE_ROWS = 400_000, 1000
TOTALS = Rollup(["customer_no"], {"amount": "sum(amount)"})


def count_scanned_rows(df) -> int:
    """Count the rows output by the Parquet scans of an already executed DataFrame."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    scans = (node for node in nodes if node.nodeName().startswith("Scan parquet"))
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    layered_table = LayeredTable(spark, str(tmp_path_factory.mktemp("totals")))
    with (
        session_setting(spark, "parquet.page.row.count.limit", PAGE_ROWS),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        layered_table.add(
            spark.range(CUSTOMERS).selectExpr("id AS customer_no", "id AS amount"),
            TOTALS,
        )
    layered_table.add(
        spark.range(1).selectExpr("id AS customer_no", "5L AS amount"), TOTALS
    )
    return layered_table


@pytest.mark.parametrize("count", [4, 40, 200])
def test_sparse_lookup_scans_at_most_one_page_per_key(spark, table, count):
    step = CUSTOMERS // count
    with (
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
        key_filter(
            spark.range(0, CUSTOMERS, step).toDF("customer_no")
        ) as lookup_filter,
    ):
        result_df = table.lookup(lookup_filter)
        assert dict(result_df.collect()) == {
            key: key or 5 for key in range(0, CUSTOMERS, step)
        }
    assert count <= count_scanned_rows(result_df) <= count * PAGE_ROWS + 1
