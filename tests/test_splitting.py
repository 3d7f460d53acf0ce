"""Tests that histogram-based split finding is optimal regardless of how rows are partitioned."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import expr

from patronage.config import CLV_BOOSTING, DEEP_CHURN_BOOSTING, SHALLOW_CHURN_BOOSTING
from patronage.models import binning, splitting
from patronage.models.training import TrainingSet, repartition_deterministically
from patronage.operators.matrices import get_labelled_examples
from patronage.plans import training
from tests import planted

ROWS = planted.generate_matrix_rows({"train": 802, "val": 302})


def find_best_split(inputs, labels, least):
    """Return the feature index and left-child mask of the split that minimises squared error.

    Only splits with `least` or more rows in each child are considered.
    """
    candidates = (
        (index, column <= threshold)
        for index, column in enumerate(inputs.T)
        for threshold in set(column)
    )
    return min(
        (
            split
            for split in candidates
            if least <= split[1].sum() <= len(labels) - least
        ),
        key=lambda split: sum(
            mask.sum() * labels[mask].var() for mask in (split[1], ~split[1])
        ),
    )


def test_splits_match_exhaustive_search(spark):
    parameters = replace(
        CLV_BOOSTING, row_share=1.0, max_depth=3, max_rounds=1, max_bins=1024
    )
    tree = training.boost(
        planted.to_dataframe(spark, ROWS), "clv", parameters
    ).ensemble.trees[1]
    inputs, labels = planted.get_inputs_and_labels(ROWS, "clv", "train")
    rows_by_node = {1: np.arange(len(labels))}
    for node, feature, value in zip(tree.nodes, tree.features, tree.values):
        rows = rows_by_node[node]
        assert bool(feature) == (node < 8 and len(rows) >= 2 * parameters.min_leaf_rows)
        if feature:
            best_feature, left_mask = find_best_split(
                inputs[rows], labels[rows], parameters.min_leaf_rows
            )
            assert feature == best_feature + 1 and np.array_equal(
                inputs[rows, best_feature] <= value, left_mask
            )
            rows_by_node[2 * node], rows_by_node[2 * node + 1] = (
                rows[left_mask],
                rows[~left_mask],
            )


@pytest.mark.parametrize(
    "parameters", [CLV_BOOSTING, SHALLOW_CHURN_BOOSTING, DEEP_CHURN_BOOSTING]
)
def test_multi_partition_trees_match_single_partition_trees(
    spark, monkeypatch, parameters
):
    def grow_trees():
        splitter = splitting.Splitter(
            replace(parameters, max_depth=4), train_set.width, train_set.count, 3
        )
        trees = splitter.grow(blocks, range(1, 11))
        return np.hstack([(tree.nodes, tree.features, tree.values) for tree in trees])

    # Make every label distinct so that no two splits tie on gain.
    train_df = get_labelled_examples(
        planted.to_dataframe(spark, ROWS), "churn", "train"
    )
    train_df = train_df.withColumn(
        "label_value", expr("0.1 + 0.8 * label_value + sin(customer_no) / 10")
    )
    train_set = TrainingSet.of(train_df, classes=False)
    thresholds = binning.candidate_thresholds(train_set, parameters)
    blocks = binning.build_blocks(
        repartition_deterministically(train_df, 3), thresholds
    )
    expected = grow_trees()
    monkeypatch.setattr(splitting.Splitter, "_layout", lambda self: (4, 2))
    assert grow_trees() == pytest.approx(expected, abs=1e-6)


def test_shared_nodes_are_evaluated_once_without_row_subsampling():
    rng = np.random.default_rng(0)
    bins = rng.integers(64, size=(8, 5000), dtype=np.uint8)
    gradient_stats = (np.arange(8) @ (bins - 31.5))[None]
    block = splitting.TrainingBlock(
        bins, gradient_stats, np.full((1, 5000), 128, np.uint8)
    )
    request_sizes = []

    def evaluate_splits(requested_nodes):
        request_sizes.append(len(requested_nodes))
        return {
            node: splitting.find_best_splits(histograms, 20)
            for node, histograms in block.sums(requested_nodes, 64)
        }

    splitter = splitting.Splitter(DEEP_CHURN_BOOSTING, 8, 5000, 2)
    trees = splitter._trees(range(1, 101), 1, evaluate_splits)
    assert request_sizes[0] == 1 and request_sizes[1] <= 8 and len(request_sizes) == 6
    assert {7, 8} <= {tree.features[0] for tree in trees} <= {5, 6, 7, 8}


def test_leaf_indices_do_not_overflow_beyond_256_leaves():
    splits = [(node, node.bit_length(), 0) for node in range(1, 512)]
    tree = binning.BinnedTree.of(
        0, splits + [(512 + leaf, 0, leaf) for leaf in range(512)]
    )
    path_bits = np.arange(512)[:, None] >> np.arange(8, -1, -1) & 1
    assert tree.output(path_bits.astype(np.uint8)).tolist() == list(range(512))


def test_job_count_does_not_grow_with_tree_depth_on_small_input(spark):
    def count_jobs(depth):
        job_group = f"depth {depth}"
        sc = spark.sparkContext
        parameters = replace(CLV_BOOSTING, max_depth=depth, max_rounds=1)
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            training.boost(planted.to_dataframe(spark, ROWS), "clv", parameters)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert count_jobs(8) <= count_jobs(1) + 1


def test_small_node_histograms_pack_to_under_two_bytes_per_bin():
    rng = np.random.default_rng(0)
    bins = rng.integers(512, size=(8, 100), dtype=np.uint16)
    gradient_stats = rng.normal(size=(1, 100))
    block = splitting.TrainingBlock(
        bins, gradient_stats, np.full((1, 100), 128, np.uint8)
    )
    ((_, histograms),) = block.sums({splitting.Node(0): list(range(8))}, 512)
    packed = splitting._pack_histograms(histograms)
    assert sum(array.nbytes for array in packed) < 2 * 8 * 512
    assert splitting._merge_histograms([packed, packed]) == pytest.approx(
        2 * histograms
    )


@pytest.mark.parametrize("depth", [0, 3, 9, 20])
def test_router_leaves_match_tree_traversal(depth):
    rng = np.random.default_rng(depth)

    def build_random_subtree(node):
        is_leftmost = node.bit_count() == 1
        if node.bit_length() > depth or not (is_leftmost or rng.random() < 0.55):
            return [(node, 0, 0.0)]
        return [
            (node, *rng.integers(1, (9, 300))),
            *build_random_subtree(2 * node),
            *build_random_subtree(2 * node + 1),
        ]

    trees = [
        binning.BinnedTree.of(tree_no, build_random_subtree(1)) for tree_no in range(5)
    ]
    bins = rng.integers(300, size=(8, 1001), dtype=np.uint16)
    router = binning.TreeRouter(trees)
    for tree, slots, leaf_indices in zip(
        trees, router.slots, router.exits(bins), strict=True
    ):
        assert np.array_equal(slots[leaf_indices], tree.leaves(bins.T))


def test_histogram_subtraction_and_pairing_give_same_trees_with_fewer_additions(
    monkeypatch,
):
    def tables_spy(block, row_stats, columns, rows, size):
        addition_counts[-1] += len(columns) * len(rows)
        return original_tables(block, row_stats, columns, rows, size)

    def grow_trees():
        addition_counts.append(0)
        splitter = splitting.Splitter(DEEP_CHURN_BOOSTING, 7, 100_000, 1)
        trees = splitter._grow_in_place(
            range(1, 4),
            1,
            0,
            [splitting.TrainingBlock(bins, gradient_stats, sample_mask)],
        )
        return np.hstack([(tree.nodes, tree.features, tree.values) for tree in trees])

    rng = np.random.default_rng(0)
    original_tables = splitting.TrainingBlock._tables
    addition_counts = []
    bins = rng.integers(64, size=(7, 100_000), dtype=np.uint8)
    gradient_stats = np.array(
        [rng.normal(np.arange(7) @ (bins - 31.5)), rng.uniform(0.1, 0.2, 100_000)]
    )
    sample_mask = np.full((1, 100_000), 128, np.uint8)
    monkeypatch.setattr(splitting.TrainingBlock, "_tables", tables_spy)
    optimised_trees = grow_trees()
    for name in ("MIN_SUBTRACTED_ROWS", "MIN_PAIRED_ROWS"):
        monkeypatch.setattr(splitting, name, np.inf)
    assert optimised_trees == pytest.approx(grow_trees(), rel=1e-9)
    assert addition_counts[0] < 0.55 * addition_counts[1]


@pytest.mark.parametrize("rows", [600_000, 4_000_000, 9_000_000, 20_000_000, 10**9])
def test_layout_keeps_partition_sizes_within_bounds(rows):
    num_partitions, num_replicas = splitting.Splitter(
        CLV_BOOSTING, 8, rows, 12
    )._layout()
    assert (
        rows / num_partitions <= splitting.MAX_TASK_ROWS
        and num_partitions * num_replicas % splitting.TASKS_PER_WAVE == 0
    )
    assert num_partitions == 1 or rows / num_partitions >= splitting.MAX_TASK_ROWS / 2


def test_histograms_are_shuffled_for_only_one_sibling(spark, monkeypatch):
    train_df = get_labelled_examples(planted.to_dataframe(spark, ROWS), "clv", "train")
    train_set = TrainingSet.of(train_df, classes=False)
    parameters = replace(CLV_BOOSTING, max_depth=3)
    thresholds = binning.candidate_thresholds(train_set, parameters)
    blocks = binning.build_blocks(
        repartition_deterministically(train_df, 2), thresholds
    )
    original_sums = splitting._HistogramAggregator._sums
    node_counts = []

    def sums_spy(aggregator):
        node_counts.append(
            {len(counts) for _, (_, (counts, _)) in original_sums(aggregator).collect()}
        )
        return original_sums(aggregator)

    monkeypatch.setattr(splitting._HistogramAggregator, "_sums", sums_spy)
    monkeypatch.setattr(splitting.Splitter, "_layout", lambda self: (2, 1))
    (tree,) = splitting.Splitter(parameters, train_set.width, train_set.count, 2).grow(
        blocks, range(1, 2)
    )
    assert node_counts == [{1}, {1}, {2}] and len(tree.nodes) > 11
