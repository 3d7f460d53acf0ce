"""Histogram-based split finding for many trees at once, using residual sums per feature and bin.

Binned training rows are partitioned into slabs (one ``TrainingBlock`` each). Each task builds
histograms from one slab for a subset of the nodes. Spark then groups the histograms by row sample
and feature to evaluate thresholds. Shuffle size grows with the number of slabs, so there are few
slabs and several tasks per slab. Trees with the same row sample and split path share that node's
histogram. Only the smaller of two siblings is scanned; the other's histogram is derived by
subtraction from the parent's.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr

from patronage.config import BoostingParams
from patronage.models.binning import BinnedTree, iter_blocks
from patronage.models.trees import residuals
from patronage.operators.passes import MAX_TASK_ROWS, arrow_to_numpy

# Large scans use a multiple of this task count, which divides evenly across common core counts.
TASKS_PER_WAVE = 12
COPIES_PER_PARTITION = 4
# Gains below this fraction of the unsplit node's score are treated as rounding error.
MIN_GAIN = 1e-12
# Row sampling uses about STREAMS random number streams per pass, across all partitions.
STREAMS = 8
MAX_PARTITION_STREAMS = 4
MIN_STREAM_TREES = 12
# Node sizes at which histogram subtraction and feature pairing pay off, and the pairing bin limit.
MIN_SUBTRACTED_ROWS = 2048
MIN_PAIRED_ROWS = 8192
MAX_PAIRED_BINS = 64
# Nodes with less than 1 / SPARSITY_FACTOR of the rows use an index array instead of a bitset.
SPARSITY_FACTOR = 32
ROWS_AT_ONCE, SPLITS_KEPT = 1 << 15, 256


class Node(NamedTuple):
    """A tree node: its row sample, path of (feature, threshold bin, is_right), and row count."""

    sample: int
    path: tuple[tuple[int, int, bool], ...] = ()
    rows: float = 1


# Candidate features per node, and the ``find_best_splits`` result for each of those features.
FeaturesByNode = dict[Node, list[int]]
SplitsByNode = dict[Node, list[list[float]]]


def _to_bitset(flags: np.ndarray) -> np.ndarray:
    """Pack flags into 64-bit words, setting a bit for each nonzero value."""
    words = np.zeros((len(flags) + 63) // 64, np.uint64)
    words.view(np.uint8)[: (len(flags) + 7) // 8] = np.packbits(flags)
    return words


def _to_row_indices(rows: np.ndarray) -> np.ndarray:
    """Convert a ``_to_bitset`` result to row indices. Index arrays are returned unchanged."""
    if rows.dtype != np.uint64:
        return rows
    byte_view = rows.view(np.uint8)
    if 2 * np.count_nonzero(byte_view) > len(byte_view):
        return np.flatnonzero(np.unpackbits(byte_view).view(bool))
    byte_indices = np.flatnonzero(byte_view > 0)
    bit_indices = np.flatnonzero(np.unpackbits(byte_view.take(byte_indices)).view(bool))
    return bit_indices + (8 * (byte_indices - np.arange(len(byte_indices)))).take(
        bit_indices >> 3
    )


@dataclass(frozen=True)
class TrainingBlock:
    """Binned training data, with one array column per training row.

    ``terms`` holds the residuals and, unless they are all 1, the Hessians. ``drawn`` holds one
    membership bit per row sample.
    """

    bins: np.ndarray
    terms: np.ndarray
    drawn: np.ndarray

    def sums(
        self, node_features: FeaturesByNode, num_bins: int
    ) -> Iterator[tuple[Node, np.ndarray]]:
        """Yield each node's histogram: row counts and sums of ``terms`` by feature and bin."""
        half = (len(self.bins) + 1) // 2
        max_bins = MAX_PAIRED_BINS
        for node, rows in self._members(sorted(node_features)):
            if num_bins > max_bins or len(rows) < MIN_PAIRED_ROWS:
                yield node, self._tables(
                    self._by_row, node_features[node], rows, num_bins
                )
                continue
            joint_hist = self._tables(self._paired, range(half), rows, max_bins**2)
            joint_hist = joint_hist.reshape(-1, half, max_bins, max_bins)[
                ..., :num_bins, :num_bins
            ]
            hist = np.empty((len(joint_hist), len(self.bins), num_bins))
            hist[:, :half], hist[:, -half:] = joint_hist.sum(axis=3), joint_hist.sum(
                axis=2
            )
            yield node, hist.take(node_features[node], axis=1)

    @cached_property
    def _paired(self) -> np.ndarray:
        """Row-major joint bin indices, pairing the first half of the features with the second."""
        half = (len(self.bins) + 1) // 2
        pairs = zip(self.bins[:half], self.bins[-half:])
        return np.stack(
            [high * np.uint16(MAX_PAIRED_BINS) + low for high, low in pairs], axis=1
        )

    @cached_property
    def _by_row(self) -> np.ndarray:
        return self.bins.T.copy()

    @cached_property
    def _weights(self) -> np.ndarray:
        """Residuals and Hessians packed as complex numbers, so one addition accumulates both."""
        weights = self.terms[0].astype(complex)
        weights.imag = self.terms[1] if len(self.terms) > 1 else 1
        return weights

    def _tables(
        self, row_bins: np.ndarray, columns: Sequence[int], rows: np.ndarray, size: int
    ) -> np.ndarray:
        """Accumulate counts and sums over the given rows, by column and bin."""
        has_hessian = len(self.terms) > 1
        shape = (len(columns), size)
        counts = np.zeros(shape, int)
        sums = np.zeros(shape, complex)
        for start in range(0, len(rows), ROWS_AT_ONCE):
            chunk = rows[start : start + ROWS_AT_ONCE]
            chunk_bins = row_bins.take(chunk, axis=0)
            weights = self._weights.take(chunk)
            for i, column in enumerate(columns):
                bin_indices = chunk_bins[:, column].astype(np.intp)
                np.add.at(sums[i], bin_indices, weights)
                if has_hessian:
                    counts[i] += np.bincount(bin_indices, minlength=size)
        return np.array(
            [counts, sums.real, sums.imag] if has_hessian else [sums.imag, sums.real]
        )

    def _members(self, nodes: Iterable[Node]) -> Iterator[tuple[Node, np.ndarray]]:
        """Yield each node's row indices, reusing the path prefix shared with the previous node."""

        @lru_cache(SPLITS_KEPT)
        def get_right_mask(feature: int, threshold: int) -> np.ndarray:
            return _to_bitset(self.bins[feature] > threshold)

        def filter_rows(
            rows: np.ndarray, feature: int, threshold: int, is_right: bool
        ) -> np.ndarray:
            if rows.dtype != np.uint64:
                compare = np.greater if is_right else np.less_equal
                return rows.compress(compare(self.bins[feature].take(rows), threshold))
            rows = rows & (
                get_right_mask(feature, threshold)
                if is_right
                else ~get_right_mask(feature, threshold)
            )
            return (
                _to_row_indices(rows)
                if np.bitwise_count(rows).sum() * SPARSITY_FACTOR < 64 * len(rows)
                else rows
            )

        stack: list[np.ndarray] = []
        previous = Node(-1)
        for node in nodes:
            if node.sample != previous.sample:
                byte, bit = divmod(node.sample, 8)
                stack = [_to_bitset(self.drawn[byte] & (128 >> bit))]
            while node.path[: len(stack) - 1] != previous.path[: len(stack) - 1]:
                stack.pop()
            for split in node.path[len(stack) - 1 :]:
                stack.append(filter_rows(stack[-1], *split))
            previous = node
            yield node, _to_row_indices(stack[-1])


class Level(NamedTuple):
    """The ``nodes`` of one row sample at one tree depth.

    The first ``summed`` nodes are scanned directly. The others use histogram subtraction, with
    ``parents`` indexing into the previous level and ``siblings`` into this one.
    """

    nodes: list[Node]
    summed: int
    parents: list[int]
    siblings: list[int]

    @classmethod
    def of(cls, nodes: Iterable[Node], previous: Level | None, min_rows: int) -> Level:
        """Build a level, using subtraction for each larger sibling with at least ``min_rows``."""
        by_path = {node.path: node for node in nodes}
        parents = (
            {node.path: i for i, node in enumerate(previous.nodes)} if previous else {}
        )
        derived_to_sibling = {}
        for path, node in by_path.items():
            if path and node.rows >= min_rows:
                sibling_path = (*path[:-1], (*path[-1][:2], not path[-1][2]))
                sibling = by_path.get(sibling_path, Node(node.sample, sibling_path))
                if (node.rows, path) > (sibling.rows, sibling_path):
                    derived_to_sibling[node] = sibling
        scanned = sorted(
            {*by_path.values(), *derived_to_sibling.values()}
            - derived_to_sibling.keys()
        )
        index_by_node = {node: i for i, node in enumerate(scanned)}
        return cls(
            [*scanned, *derived_to_sibling],
            len(scanned),
            [parents[node.path[:-1]] for node in derived_to_sibling],
            [index_by_node[sibling] for sibling in derived_to_sibling.values()],
        )


def _derive_sibling_histograms(
    hist: np.ndarray,
    parent_hist: np.ndarray | None,
    parents: list[int],
    siblings: list[int],
) -> np.ndarray:
    """Append a ``Level``'s remaining histograms along axis 1, computed as parent minus sibling."""
    if not parents:
        return hist
    derived = parent_hist.take(parents, axis=1)
    derived -= hist.take(siblings, axis=1)
    # Zero out empty bins so that rounding errors cannot break ties between equivalent thresholds.
    derived[1:] *= derived[0] > 0
    return np.concatenate([hist, derived], axis=1)


def find_best_splits(hist: np.ndarray, min_leaf_rows: int) -> list[list[float]]:
    """Find the best split for each feature.

    Each result holds the gain and threshold bin, followed by the row count, residual sum and
    Hessian sum of the left child and then of the right child.
    """
    left = hist.cumsum(axis=2)
    total = left[:, :, -1:]
    min_rows = max(min_leaf_rows, 1)
    hess_idx = 2 if len(hist) > 2 else 0
    valid = (left[0] >= min_rows) & (left[0] <= total[0] - min_rows)
    with np.errstate(divide="ignore", invalid="ignore"):
        excess = left[1] - left[hess_idx] * (total[1] / total[hess_idx])
        gains = np.where(
            valid, excess**2 / (left[hess_idx] * (total[hess_idx] - left[hess_idx])), 0
        )
    features = np.arange(len(gains))
    best_bins = gains.argmax(axis=1)
    left = left[:, features, best_bins][[0, 1, hess_idx]]
    total = total[[0, 1, hess_idx], :, 0]
    return np.vstack(
        [gains[features, best_bins] * total[2], best_bins, left, total - left]
    ).T.tolist()


def _pack_histograms(hist: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compress histograms for the shuffle: downcast the counts and drop the sums of empty bins."""
    counts = hist[0].astype(np.min_scalar_type(int(hist[0].max())))
    nonempty = np.flatnonzero(counts > 0)
    terms = hist[1:].reshape(len(hist) - 1, -1).take(nonempty, axis=1)
    # Hessians span orders of magnitude, so subtracting them requires double precision.
    return counts, terms if len(terms) > 1 else terms.astype(np.float32)


def _merge_histograms(parts: Sequence[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    hist = np.zeros((1 + len(parts[0][1]), *parts[0][0].shape))
    for counts, terms in parts:
        hist[0] += counts
        nonempty = np.flatnonzero(counts > 0)
        for term_hist, term in zip(hist[1:], terms):
            term_hist.ravel()[nonempty] += term
    return hist


class _HistogramAggregator:
    """Aggregates histograms across slabs level by level, using ``copies`` tasks per slab.

    Each level's histograms stay cached in their partitions for subtraction at the next level.
    """

    def __init__(
        self,
        slabs: RDD[TrainingBlock],
        copies: int,
        parameters: BoostingParams,
        width: int,
    ):
        self._slabs = slabs.persist()
        self._copies = copies
        self._parameters, self._width = parameters, width
        self._levels: dict[int, Level] = {}
        self._totals: list[RDD] = []

    def weigh(self, node_features: FeaturesByNode) -> SplitsByNode:
        """Find the best splits for the next level's nodes in a single scan."""
        self._levels = levels = {
            sample: Level.of(nodes, self._levels.get(sample), 0)
            for sample, nodes in groupby(
                sorted(node_features), lambda node: node.sample
            )
        }
        subtractions = {
            sample: (level.parents, level.siblings) for sample, level in levels.items()
        }
        width = self._width
        min_rows = self._parameters.min_leaf_rows
        has_next_level = (
            len(next(iter(node_features)).path) + 1 < self._parameters.max_depth
        )

        def evaluate_partition(records: Iterable[tuple]) -> Iterator[tuple]:
            parts_by_key, parent_hists = defaultdict(list), {}
            for key, (source, *payload) in records:
                if source is None:
                    parent_hists[key] = payload[0]
                else:
                    parts_by_key[key].append((*source, *payload))
            for key, parts in parts_by_key.items():
                by_replica = groupby(sorted(parts), lambda part: part[0])
                merged = np.hstack(
                    [
                        _merge_histograms([part[-1] for part in group])
                        for _, group in by_replica
                    ]
                )
                hist = _derive_sibling_histograms(
                    merged, parent_hists.pop(key, None), *subtractions[key // width]
                )
                yield key, (
                    None,
                    hist if has_next_level else None,
                    find_best_splits(hist, min_rows),
                )

        records = self._sums().partitionBy(self._slabs.getNumPartitions(), int)
        if self._totals:
            records = records.union(self._totals[-1]).partitionBy(
                records.getNumPartitions(), int
            )
        self._totals.append(
            records.mapPartitions(
                evaluate_partition, preservesPartitioning=True
            ).persist()
        )
        splits = self._totals[-1].mapValues(lambda result: result[-1]).collectAsMap()
        return {
            node: [
                splits[sample * width + feature][i] for feature in node_features[node]
            ]
            for sample, level in levels.items()
            for i, node in enumerate(level.nodes)
            if node in node_features
        }

    def close(self) -> None:
        for rdd in (self._slabs, *self._totals):
            rdd.unpersist()

    def _sums(self) -> RDD[tuple]:
        """Build partial histograms for each task's nodes, keyed by row sample and feature."""
        num_bins = self._parameters.max_bins
        width = self._width
        copies = self._copies
        nodes = [
            node
            for level in self._levels.values()
            for node in level.nodes[: level.summed]
        ]
        sizes = np.array([node.rows for node in nodes])
        owners = ((sizes.cumsum() - sizes / 2) * copies // sizes.sum()).tolist()

        def build_histograms(
            task: int, slabs: Iterable[TrainingBlock]
        ) -> Iterator[tuple]:
            replica = task % copies
            assigned = {
                node: list(range(width))
                for node, owner in zip(nodes, owners)
                if owner == replica
            }
            for slab in slabs:
                for sample, group in groupby(
                    slab.sums(assigned, num_bins), lambda item: item[0].sample
                ):
                    by_feature = np.stack(
                        [hist.swapaxes(0, 1) for _, hist in group], axis=2
                    )
                    for key, hist in enumerate(by_feature, sample * width):
                        yield key, ((replica, task), _pack_histograms(hist))

        return self._slabs.mapPartitionsWithIndex(build_histograms)


def round_to_full_waves(tasks: int) -> int:
    """Round task counts above one wave to whole waves, avoiding idle cores in the final wave."""
    return (
        tasks
        if tasks < TASKS_PER_WAVE
        else TASKS_PER_WAVE * round(tasks / TASKS_PER_WAVE)
    )


@dataclass(frozen=True)
class Splitter:
    """Grows trees on ``rows`` training rows, ordered deterministically within ``partitions``."""

    parameters: BoostingParams
    width: int
    rows: int
    partitions: int

    def grow(self, blocks_df: DataFrame, tree_ids: range) -> list[BinnedTree]:
        """Fit trees to the blocks' residuals. Leaf values are Newton steps on the sampled rows."""
        num_slabs, copies = self._layout()
        slabs_rdd = self._slabs(blocks_df, tree_ids, num_slabs, copies)
        if num_slabs == 1:
            trees_rdd = slabs_rdd.mapPartitionsWithIndex(
                partial(self._grow_in_place, tree_ids, copies)
            )
            return sorted(trees_rdd.collect(), key=lambda tree: tree.number)
        with closing(
            _HistogramAggregator(slabs_rdd, copies, self.parameters, self.width)
        ) as aggregator:
            return self._trees(tree_ids, tree_ids.start, aggregator.weigh)

    def _layout(self) -> tuple[int, int]:
        """Return the slab count, kept as low as the task row limit allows, and tasks per slab."""
        min_slabs = math.ceil(self.rows / MAX_TASK_ROWS)
        copies = max(1, TASKS_PER_WAVE // min_slabs)
        tasks = TASKS_PER_WAVE * math.ceil(min_slabs / TASKS_PER_WAVE)
        return tasks // copies, min(copies, COPIES_PER_PARTITION * self.partitions)

    def _draws(self, tree_ids: range) -> Column:
        """Build sampling masks by stream, row and tree. Without subsampling, trees share a mask."""
        fraction = self.parameters.row_share
        num_trees = len(tree_ids)
        if fraction >= 1:
            return expr("array(array_repeat(true, int(train_rows)))")
        num_streams = min(
            STREAMS // self.partitions,
            num_trees // MIN_STREAM_TREES,
            MAX_PARTITION_STREAMS,
        )
        num_streams = max(1, num_streams)

        def build_mask(stream: int) -> Column:
            seed = self.parameters.seed * 1_000_003 + tree_ids[stream] * 100_003 + 1
            array_sql = f"array_repeat(true, int(train_rows) * {len(tree_ids[stream::num_streams])})"
            return expr(f"transform({array_sql}, cell -> rand({seed}) < {fraction}D)")

        return array(*map(build_mask, range(num_streams)))

    def _slabs(
        self, blocks_df: DataFrame, tree_ids: range, num_slabs: int, copies: int
    ) -> RDD[TrainingBlock]:
        """Build an RDD with one slab per partition. Replicas are adjacent and share one shuffle."""

        def serialise_blocks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (
                batch[i : i + 1] for batch in batches for i in range(len(batch))
            ):
                bins, labels, margin, size = next(iter_blocks(row)).train
                masks = [
                    arrow_to_numpy(stream.values).reshape(size, -1)
                    for stream in row["drawn"][0]
                ]
                terms = np.array(residuals(self.parameters.loss, margin, labels))
                chunk = bins, terms, np.packbits(np.hstack(masks), axis=1).T.copy()
                slab_id = pa.array([row["part"][0].as_py() % num_slabs], pa.int32())
                columns = [slab_id, row["place"], pa.array([pickle.dumps(chunk)])]
                yield pa.record_batch(columns, ["slab", "place", "piece"])

        def assemble_slab(records: Iterable[tuple]) -> Iterator[TrainingBlock]:
            if chunks := [
                pickle.loads(chunk) for (_, (_, chunk)), _ in sorted(records)
            ]:
                yield TrainingBlock(*map(np.hstack, zip(*chunks)))

        sampled_df = blocks_df.filter("train_rows > 0").withColumn(
            "drawn", self._draws(tree_ids)
        )
        chunks_df = sampled_df.mapInArrow(
            serialise_blocks, "slab int, place long, piece binary"
        )
        shuffled = chunks_df.rdd.map(lambda row: (row.slab, row[1:])).partitionBy(
            num_slabs, int
        )
        replicas = shuffled.context.parallelize(list(range(copies)), copies)
        return shuffled.cartesian(replicas).mapPartitions(assemble_slab)

    def _grow_in_place(
        self, tree_ids: range, copies: int, task: int, slabs: Iterable[TrainingBlock]
    ) -> list[BinnedTree]:
        """Grow this task's trees locally. One slab holds all rows, so no histogram is shuffled."""
        (slab,), num_bins, min_rows = (
            slabs,
            self.parameters.max_bins,
            self.parameters.min_leaf_rows,
        )
        features = list(range(self.width))
        previous_by_sample = {}

        def find_splits(node_features: FeaturesByNode) -> SplitsByNode:
            splits = {}
            for sample, nodes in groupby(
                sorted(node_features), lambda node: node.sample
            ):
                parent_level, parent_hist = previous_by_sample.get(sample, (None, None))
                level = Level.of(nodes, parent_level, MIN_SUBTRACTED_ROWS)
                scanned = slab.sums(
                    dict.fromkeys(level.nodes[: level.summed], features), num_bins
                )
                hist = np.stack([node_hist for _, node_hist in scanned], axis=1)
                hist = _derive_sibling_histograms(
                    hist, parent_hist, level.parents, level.siblings
                )
                previous_by_sample[sample] = level, hist
                for node, node_hist in zip(level.nodes, hist.swapaxes(0, 1)):
                    if node in node_features:
                        splits[node] = find_best_splits(
                            node_hist.take(node_features[node], axis=1), min_rows
                        )
            return splits

        return self._trees(tree_ids[task::copies], tree_ids.start, find_splits)

    def _trees(
        self,
        tree_ids: range,
        first: int,
        find_splits: Callable[[FeaturesByNode], SplitsByNode],
    ) -> list[BinnedTree]:
        """Grow trees level by level, splitting each node on the best of its sampled features."""
        parameters, width = self.parameters, self.width
        subset_size = math.ceil(parameters.feature_share * width)
        rngs = {
            tree: np.random.default_rng([parameters.seed % 2**64, tree])
            for tree in tree_ids
        }
        tree_nodes: dict[int, list[tuple]] = {tree: [] for tree in tree_ids}
        level = [
            (tree, 1, Node((tree - first) * (parameters.row_share < 1)))
            for tree in tree_ids
        ]
        while level:
            subsets = [
                rngs[tree].permutation(width)[:subset_size].tolist()
                for tree, *_ in level
            ]
            feature_sets = defaultdict(set)
            for (*_, node), features in zip(level, subsets):
                feature_sets[node].update(features)
            node_features = {
                node: sorted(features) for node, features in feature_sets.items()
            }
            splits = find_splits(node_features)
            next_level = []
            for (tree, node_id, node), features in zip(level, subsets):
                split_by_feature = dict(zip(node_features[node], splits[node]))
                feature = max(
                    sorted(features), key=lambda feature: split_by_feature[feature][0]
                )
                gain, threshold, *child_stats = split_by_feature[feature]
                residual = child_stats[1] + child_stats[4]
                hessian = child_stats[2] + child_stats[5]
                leaf_value = residual / hessian if hessian else 0.0
                if gain <= MIN_GAIN * leaf_value * residual or not parameters.max_depth:
                    tree_nodes[tree].append((node_id, 0, leaf_value))
                    continue
                tree_nodes[tree].append((node_id, feature + 1, threshold))
                for is_right, (rows, residual, hessian) in (
                    (False, child_stats[:3]),
                    (True, child_stats[3:]),
                ):
                    path = (*node.path, (feature, int(threshold), is_right))
                    if (
                        len(path) < parameters.max_depth
                        and rows >= 2 * parameters.min_leaf_rows
                    ):
                        next_level.append(
                            (
                                tree,
                                2 * node_id + is_right,
                                Node(node.sample, path, rows),
                            )
                        )
                    else:
                        tree_nodes[tree].append(
                            (2 * node_id + is_right, 0, residual / hessian)
                        )
            level = next_level
        return [BinnedTree.of(tree, nodes) for tree, nodes in tree_nodes.items()]
