"""Tests that streaming jobs match batch results despite late data and failures between writes."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from patronage.operators.ordering import MAX_GROUP_ROWS_KEY
from patronage.plans.scoring import predict_with_latest_models
from patronage.queries import baskets_sql, streams_sql
from patronage.queries.inputs import read_dataset_bundle, read_saved_models
from patronage.session import session_setting
from patronage.sources import store
from patronage.sources.export import get_accepted_lines, get_rejected_lines
from patronage.sources.tables import SCHEMAS
from patronage.streaming.activity import ActivitySpells, CustomerStatus
from patronage.streaming.baskets import BasketStatistics, MonthlyActivity
from patronage.streaming.ingest import ExportIngest, summarize_ingested_files
from patronage.streaming.landing import read_export_lines, read_rows
from patronage.streaming.models import ScoringJob, WeeklyMetrics
from patronage.streaming.visits import VisitGaps
from tests import awkward
from tests.helpers import (
    assert_same_table,
    make_lines,
    count_rows_on_disk,
    run_sql,
    stopping_before_publishing,
)
from tests.planted import HEADER, generate_transaction_lines

BATCHES = [
    [
        (1, "2024-01-01", 10, 900),
        (1, "2024-01-21", 11, 5),
        (1, "2024-03-02", 12, 7),
        (1, "2024-03-30 20:00", 13, None),
        (2, "2024-02-29 12:00", 14, 3),
        (2, "2024-03-17 06:00", 15, 4),
    ],
    [
        # A refund reduces the maximum basket total.
        (1, "2024-01-01", 10, -899),
        # A late-arriving basket splits a visit gap and merges two activity spells.
        (1, "2024-01-10", 16, 2),
        (1, "2024-01-10", 16, 2),
    ],
    [(None, "2024-05-01", 17, 1), (3, None, 18, 1)],
    # A line with an earlier timestamp reassigns a visit to another customer and month.
    [(2, "2024-02-05", 12, 6)],
    # Event time advances: customer 2 lapses, and the monthly cutoff moves earlier on the same day.
    [(3, "2024-03-31 08:00", 19, 1)],
]


def write_landing_file(table, folder, batch_id: int) -> None:
    folder.mkdir(exist_ok=True)
    pq.write_table(table, folder / f"{batch_id}.parquet")


def catch_up(spark, job_factory, folder):
    """Process the available landing files with a new job instance, simulating a restart."""
    job = job_factory(spark, str(folder / "output"))
    return job.catch_up(read_rows(spark, str(folder / "landing"), SCHEMAS[job.source]))


@pytest.mark.parametrize(
    ("job", "last_table", "statement"),
    [
        (BasketStatistics, "customers", streams_sql.BASKET_STATISTICS_SQL),
        (MonthlyActivity, "months", streams_sql.MONTHLY_ACTIVITY_SQL),
        (CustomerStatus, "status", streams_sql.CUSTOMER_STATUS_SQL),
        (ActivitySpells, "spells", streams_sql.ACTIVITY_SPELLS_SQL),
        (VisitGaps, "owners", baskets_sql.VISIT_GAPS_SQL),
    ],
    ids=["basket statistics", "monthly activity", "status", "spells", "visit gaps"],
)
def test_transaction_streams_match_batch_results(
    spark, tmp_path, job, last_table, statement
):
    for batch_id, lines in enumerate(BATCHES):
        write_landing_file(
            make_lines(spark, lines).toArrow(), tmp_path / "landing", batch_id
        )
        if batch_id == 1:
            with pytest.raises(StreamingQueryException), stopping_before_publishing(
                last_table
            ):
                catch_up(spark, job, tmp_path)
        cumulative_lines = make_lines(spark, sum(BATCHES[: batch_id + 1], [])).toArrow()
        expected = run_sql(
            awkward.write_tables(tmp_path, {"transaction_lines": cumulative_lines}),
            statement,
        )
        assert_same_table(catch_up(spark, job, tmp_path), expected)


@pytest.mark.parametrize(
    ("job", "most_rows", "statement"),
    [
        (BasketStatistics, 3, streams_sql.BASKET_STATISTICS_SQL),
        (CustomerStatus, 1, streams_sql.CUSTOMER_STATUS_SQL),
        (VisitGaps, 3, baskets_sql.VISIT_GAPS_SQL),
    ],
    ids=["basket statistics", "status", "visit gaps"],
)
def test_late_line_writes_only_changed_rows(spark, tmp_path, job, most_rows, statement):
    history = generate_transaction_lines()
    late_lines = [(5, "2024-02-10 10:00", -1, 3)]
    row_counts = []
    for batch_id, lines in enumerate([history, late_lines]):
        write_landing_file(
            make_lines(spark, lines).toArrow(), tmp_path / "landing", batch_id
        )
        result_df = catch_up(spark, job, tmp_path)
        row_counts.append(count_rows_on_disk(tmp_path / "output"))
    assert 1000 < row_counts[0] < row_counts[1] <= row_counts[0] + most_rows
    tables = {"transaction_lines": make_lines(spark, history + late_lines).toArrow()}
    assert_same_table(
        result_df, run_sql(awkward.write_tables(tmp_path, tables), statement)
    )


def test_visit_gaps_rescans_batch_only_for_id_lookup(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    job = VisitGaps(spark, str(tmp_path / "output"))
    scan_counts = []
    for batch_id, lines in enumerate(BATCHES[:2]):
        write_landing_file(make_lines(spark, lines).toArrow(), landing_dir, batch_id)
        query = job.start(read_rows(spark, str(landing_dir), SCHEMAS[job.source]))
        query.awaitTermination()
        scan_counts.append(
            sum(progress.numInputRows for progress in query.recentProgress) / len(lines)
        )
    assert scan_counts == [1, 2]


@pytest.mark.parametrize("group_rows", [1000, 2], ids=["whole", "sliced"])
def test_visit_can_be_reassigned_to_another_customer_and_back(
    spark, tmp_path, monkeypatch, group_rows
):
    monkeypatch.setattr(store, "LAYERS_MERGED_AT_ONCE", 2)
    batches = [
        [(None, "2024-01-01", 3, 1), (1, None, 3, 1), (1, "2024-01-01", None, 1)],
        [(1, f"2024-02-0{day}", day, None) for day in (1, 3, 3, 5, 9)]
        + [(2, "2024-01-02", 7, 1)],
        # Basket 3 moves to customer 2, basket 9 is backdated, and basket 5's later line is a no-op.
        [(2, "2024-02-02", 3, 1), (1, "2024-02-04", 9, 1), (2, "2024-02-08", 5, 1)] * 2,
        # Basket 3 returns to customer 1 on a tie-break; customer 2's other visit is reassigned too.
        [(1, "2024-02-02", 3, 1), (1, "2024-01-01", 7, 1)],
    ]
    with session_setting(spark, MAX_GROUP_ROWS_KEY, group_rows):
        for batch_id, lines in enumerate(batches):
            write_landing_file(
                make_lines(spark, lines).toArrow(), tmp_path / "landing", batch_id
            )
            cumulative_lines = make_lines(
                spark, sum(batches[: batch_id + 1], [])
            ).toArrow()
            tables_dir = awkward.write_tables(
                tmp_path, {"transaction_lines": cumulative_lines}
            )
            expected = run_sql(tables_dir, baskets_sql.VISIT_GAPS_SQL)
            assert_same_table(catch_up(spark, VisitGaps, tmp_path), expected)


def test_running_stream_cleans_up_superseded_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "KEPT_VERSIONS", 1)
    monkeypatch.setattr(store, "LAYERS_MERGED_AT_ONCE", 2)
    landing_dir = tmp_path / "landing"
    job = CustomerStatus(spark, str(tmp_path / "output"))
    landing_dir.mkdir()
    query = job.start(
        read_rows(spark, str(landing_dir), SCHEMAS[job.source]), "100 milliseconds"
    )
    try:
        for lines in BATCHES:
            make_lines(spark, lines).coalesce(1).write.mode("append").parquet(
                str(landing_dir)
            )
            query.processAllAvailable()
        # The call above may return early if a file listing started before the last file arrived.
        query.processAllAvailable()
    finally:
        query.stop()
    assert dict(job.read().select("customer_no", "churn").collect()) == {
        1: 1,
        2: 0,
        3: 1,
    }
    assert job.status.superseded() == []
    assert (
        len(list((tmp_path / "output" / "status" / "data").iterdir()))
        < job.status.next_layer
    )


def test_weekly_metrics_match_batch_results_after_failure(spark, awkward_dir, tmp_path):
    prediction_log = pq.read_table(f"{awkward_dir}/prediction_log.parquet")
    write_landing_file(prediction_log[:200], tmp_path / "landing", 0)
    catch_up(spark, WeeklyMetrics, tmp_path)
    write_landing_file(prediction_log[200:], tmp_path / "landing", 1)
    with pytest.raises(StreamingQueryException), stopping_before_publishing("weeks"):
        catch_up(spark, WeeklyMetrics, tmp_path)
    expected = run_sql(awkward_dir, streams_sql.WEEKLY_METRICS_SQL)
    assert_same_table(catch_up(spark, WeeklyMetrics, tmp_path), expected)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_rows_are_scored_exactly_once_and_match_batch_results(
    spark, awkward_dir, tmp_path
):
    datasets = pq.read_table(f"{awkward_dir}/model_datasets.parquet")
    models = read_saved_models(spark, awkward_dir)
    for batch_id, batch in enumerate([datasets[:100], datasets[100:]]):
        write_landing_file(batch, tmp_path / "landing", batch_id)
        scored_df = catch_up(spark, partial(ScoringJob, models=models), tmp_path)
    expected_df = predict_with_latest_models(
        read_dataset_bundle(spark, awkward_dir).read(), models
    ).drop("label_value")
    assert_same_table(scored_df, expected_df, 0)


def test_export_files_are_ingested_exactly_once(spark, tmp_path):
    # The second line of the first file is deliberately corrupted.
    files = {
        "a 1.csv": "7,2024-01-25,9,1.5\n7,25/01/2024,9,1",
        "b.csv": "7,2020-01-01,8,2",
        "c.csv": "",
    }
    (tmp_path / "landing").mkdir()
    for name, text in files.items():
        (tmp_path / "landing" / name).write_text(f"{HEADER}\n{text}")
        stream_df = read_export_lines(spark, str(tmp_path / "landing"))
        ingested_df = ExportIngest(spark, str(tmp_path / "output")).catch_up(stream_df)
    assert get_accepted_lines(ingested_df).count() == 2
    assert [row.reason for row in get_rejected_lines(ingested_df).collect()] == [
        "bad_date"
    ]
    assert sorted(
        row[:5] for row in summarize_ingested_files(ingested_df).collect()
    ) == [
        ("a 1.csv", 1, 1, 1, 1.5),
        ("b.csv", 1, 0, 1, 2),
        ("c.csv", 0, 0, 1, 0),
    ]
