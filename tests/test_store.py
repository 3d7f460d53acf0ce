"""Tests that writes commit atomically and that the library only deletes files it created."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from patronage.frames import (
    broadcast_if_small,
    collect_bounded,
    key_filter,
    create_local_df,
)
from patronage.plans.scoring import publish_scores
from patronage.queries.inputs import read_dataset_bundle, read_saved_models
from patronage.sources import scratch, store
from patronage.sources.bundle import DatasetBundle
from patronage.sources.saved_models import SavedModels
from patronage.sources.store import (
    VersionedMetadata,
    LayeredTable,
    PartitionedTable,
    Rollup,
    Snapshot,
    read_table,
)
from tests import planted
from tests.awkward import RELEASES
from tests.helpers import SimulatedFailure, physical_plan, stopping_before_publishing


def test_all_readers_see_latest_metadata_version(spark, tmp_path):
    writer = VersionedMetadata(spark, str(tmp_path))
    reader = VersionedMetadata(spark, str(tmp_path))
    assert reader.latest() == {}
    for version in range(12):
        writer.append({"number": version})
        assert VersionedMetadata(spark, str(tmp_path)).latest() == {"number": version}
    assert reader.latest() == {"number": 11}


def test_failed_write_leaves_previous_snapshot_readable(spark, tmp_path):
    path = str(tmp_path / "table")
    Snapshot(spark, path).replace(spark.range(3), note={"run": 1})
    with pytest.raises(SimulatedFailure), stopping_before_publishing("table"):
        Snapshot(spark, path).replace(spark.range(5), note={"run": 2})
    assert (read_table(spark, path).count(), Snapshot(spark, path).note()) == (
        3,
        {"run": 1},
    )


def test_reading_unwritten_table_requires_schema(spark, tmp_path):
    assert Snapshot(spark, str(tmp_path), "id bigint").read().collect() == []
    with pytest.raises(FileNotFoundError):
        Snapshot(spark, str(tmp_path)).read()


def test_writer_deletes_only_its_own_superseded_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "KEPT_VERSIONS", 2)
    Snapshot(spark, str(tmp_path)).replace(spark.range(1))
    table = Snapshot(spark, str(tmp_path))
    for num_rows in (2, 3, 4):
        table.replace(spark.range(num_rows))
    assert table.read().count() == 4
    assert sorted(spark.read.parquet(path).count() for path in table.superseded()) == [
        1,
        3,
    ]


def test_update_rewrites_only_affected_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "KEPT_VERSIONS", 1)
    schema = "day date, value int"
    days = [date(2024, 1, day) for day in (1, 2, 3)]
    table = PartitionedTable(spark, str(tmp_path), schema, "day")
    table.replace_parts([], create_local_df(spark, [(day, 0) for day in days], schema))
    unaffected_files = table.read(["2024-01-01"]).inputFiles()

    table.replace_parts(
        ["2024-01-02", "2024-01-03"], create_local_df(spark, [(days[1], 7)], schema)
    )
    assert table.read(["2024-01-01"]).inputFiles() == unaffected_files
    assert sorted(read_table(spark, str(tmp_path)).collect()) == [
        (days[0], 0),
        (days[1], 7),
    ]


def test_compaction_merges_small_layers_without_rewriting_large_layer(spark, tmp_path):
    table = LayeredTable(spark, str(tmp_path))
    latest_per_key = Rollup.newest(["id"], ["value"])
    table.add(spark.range(50_000).selectExpr("id", "0 AS value"), latest_per_key)
    large_layer_files = set(table.read().inputFiles())
    for value in range(1, 10):
        table.add(
            create_local_df(spark, [(value % 3, value)], "id bigint, value int"),
            latest_per_key,
        )
    current_files = set(table.read().inputFiles())
    assert (
        large_layer_files < current_files
        and len({Path(file).parent for file in current_files}) <= 6
    )
    updated_df = read_table(spark, str(tmp_path)).filter("value > 0")
    assert dict(updated_df.collect()) == {0: 9, 1: 7, 2: 8}

    with key_filter(spark.range(2, 4)) as id_filter:
        matched_df = table.lookup(id_filter)
        assert dict(matched_df.collect()) == {2: 8, 3: 0}
        assert "In(id, [2,3])" in physical_plan(matched_df)


def test_loads_trees_only_for_scored_release_by_default(spark, awkward_dir):
    assert list(read_saved_models(spark, awkward_dir).trees) == [RELEASES[1]]
    assert list(read_saved_models(spark, awkward_dir, all_releases=True).trees) == list(
        RELEASES
    )


def test_replacing_bundle_leaves_no_stale_splits(spark, tmp_path):
    matrices_df = planted.to_dataframe(
        spark, planted.generate_matrix_rows({"train": 6, "val": 5, "spare": 5})
    )
    bundle = DatasetBundle(spark, str(tmp_path))
    bundle.replace(matrices_df)
    assert bundle.read().count() == 22
    bundle.replace(matrices_df.filter("split_name = 'train'"))
    assert [bundle.load("clv", split).count() for split in ("train", "val")] == [6, 0]


def test_rescoring_overwrites_only_the_scored_release(spark, awkward_dir, tmp_path):
    bundle = read_dataset_bundle(spark, awkward_dir)
    latest_models = read_saved_models(spark, awkward_dir)
    first_release_scorers = {
        key: scorer
        for key, scorer in latest_models.scorers.items()
        if key[0] == RELEASES[0]
    }
    for models in (
        SavedModels(first_release_scorers, latest_models.trees),
        latest_models,
        latest_models,
    ):
        num_customers = publish_scores(bundle, models, str(tmp_path)).count()
    counts_df = read_table(spark, str(tmp_path)).groupBy("release_date").count()
    assert dict(counts_df.collect()) == {
        RELEASES[0]: num_customers,
        RELEASES[1]: num_customers,
    }


def test_scratch_dir_is_under_shared_dir_and_deleted_on_scope_exit(spark):
    with scratch.scratch_scope():
        scratch_dir = scratch.scratch_folder(spark, "test")
        assert scratch_dir.startswith(scratch.shared_folder(spark))
        assert Path(scratch_dir.removeprefix("file:")).is_dir()
    assert not Path(scratch_dir.removeprefix("file:")).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    sc = Mock(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(Mock(sparkContext=sc, conf={}))
    configured_spark = Mock(
        sparkContext=sc, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.shared_folder(configured_spark) == "hdfs:///shared"


def test_collect_and_broadcast_enforce_size_limits(spark):
    df = spark.range(4)
    assert len(collect_bounded(df, 4, "rows")) == 4
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_bounded(df, 3, "rows")
    assert broadcast_if_small(df, 1 << 40) is df
