"""Bin features once and store the rows in blocks for gradient boosting.

Each block is a single Spark row, so scans need no conversion, and its feature columns take only one
or two bytes per value.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from patronage.config import BoostingParams
from patronage.models.training import TrainingSet
from patronage.models.trees import Tree, loss_totals
from patronage.operators.passes import arrow_to_matrix, ship_package, arrow_to_numpy

BLOCK_SCHEMA = "part int, place long, train_rows long, block binary"
MIN_THRESHOLD_ROWS = 10_000
# For deeper trees, a lookup table of all paths would be larger than a block.
MAX_CODED_DEPTH = 16


class Block(NamedTuple):
    """``train_rows`` training rows followed by validation rows, along each array's last axis."""

    bins: np.ndarray
    labels: np.ndarray
    margin: np.ndarray
    train_rows: int

    @property
    def train(self) -> Block:
        return Block(
            *(array[..., : self.train_rows] for array in self[:3]), self.train_rows
        )


class BinnedTree(Tree):
    """A tree with no missing nodes whose inputs and thresholds are bin indices."""

    def on_features(self, thresholds: list[np.ndarray]) -> Tree:
        """Return the equivalent tree for unbinned features."""
        values = self.values.copy()
        for feature, bin_edges in enumerate(thresholds, 1):
            uses_feature = self.features == feature
            values[uses_feature] = bin_edges[values[uses_feature].astype(int)]
        return Tree(self.number, self.nodes, self.features, values)


class TreeRouter:
    """Routes a block of rows through trees, evaluating a whole level at a time.

    Row sets are stored as bitmaps, and a split shared by several nodes is evaluated once. A row's
    left/right decisions, read as a binary number, form its path code. ``slots`` maps each path code
    to a leaf index.
    """

    def __init__(self, trees: Sequence[BinnedTree]):
        self._splits: dict[tuple[int, int], int] = {}
        self._ways, self.slots = zip(*map(self._laid_out, trees))

    def exits(self, bins: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the path code of every row, one array per tree."""
        n_rows = bins.shape[1]
        split_masks = np.empty((len(self._splits), (n_rows + 7) // 8), np.uint8)
        for (feature, threshold), split_id in self._splits.items():
            split_masks[split_id] = np.packbits(bins[feature - 1] > threshold)
        for layout, leaf_indices in zip(self._ways, self.slots):
            if isinstance(layout, Tree):
                yield layout.leaves(bins.T)
                continue
            path_codes = np.zeros(n_rows, np.min_scalar_type(len(leaf_indices) - 1))
            branch_masks = [np.full((1, split_masks.shape[1]), 255, np.uint8)]
            for parent_branches, split_ids in layout:
                node_masks = np.concatenate(branch_masks).take(parent_branches, axis=0)
                right_masks = node_masks & split_masks.take(split_ids, axis=0)
                path_codes += path_codes
                path_codes += np.unpackbits(
                    np.bitwise_or.reduce(right_masks), count=n_rows
                )
                branch_masks = [
                    np.bitwise_xor(node_masks, right_masks, out=node_masks),
                    right_masks,
                ]
            yield path_codes.astype(np.intp)

    def _laid_out(self, tree: BinnedTree) -> tuple[Tree | list[np.ndarray], np.ndarray]:
        """Return each level's parent branches and split IDs, and each path code's leaf index."""
        is_internal = tree.features > 0
        depths = np.frexp(tree.nodes)[1] - 1
        if (depth := int(depths[-1])) > MAX_CODED_DEPTH:
            return tree, np.arange(len(tree.nodes))
        levels, parent_nodes = [], tree.nodes[:0]
        for level_mask in (is_internal & (depths == level) for level in range(depth)):
            nodes = tree.nodes[level_mask]
            splits = zip(
                tree.features[level_mask].tolist(),
                tree.values[level_mask].astype(int).tolist(),
            )
            split_ids = [
                self._splits.setdefault(split, len(self._splits)) for split in splits
            ]
            parent_branches = parent_nodes.searchsorted(nodes // 2) + nodes % 2 * len(
                parent_nodes
            )
            levels.append(np.array([parent_branches, split_ids], np.int32))
            parent_nodes = nodes
        leaf_indices = np.zeros(1 << depth, np.int32)
        leaf_indices[
            (tree.nodes << depth - depths)[~is_internal] - len(leaf_indices)
        ] = np.flatnonzero(~is_internal)
        return levels, leaf_indices


def _equal_frequency_thresholds(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoints between adjacent distinct values that give bins of roughly equal size."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= max_bins:
        return midpoints
    midranks = (counts.cumsum() - counts / 2)[1:]
    nearest = midranks.searchsorted(
        np.full(max_bins - 1, len(values) / max_bins).cumsum(), "right"
    )
    offsets = np.arange(max_bins - 1)
    indices = np.maximum.accumulate(nearest - offsets) + offsets
    return midpoints[indices[indices < len(midpoints)]]


def candidate_thresholds(
    train: TrainingSet, parameters: BoostingParams
) -> list[np.ndarray]:
    """Estimate quantile thresholds per feature from a sample of about ``max_bins`` rows per bin."""
    ship_package(train.rows.sparkSession.sparkContext)
    max_bins = parameters.max_bins

    def compute_thresholds(group: pa.Table) -> pa.Table:
        bin_edges = _equal_frequency_thresholds(group["value"].to_numpy(), max_bins)
        return pa.table([group["feature"][:1], [bin_edges]], ["feature", "cuts"])

    fraction = min(1.0, max(max_bins**2, MIN_THRESHOLD_ROWS) / train.count)
    values = posexplode(col("features").cast("array<double>")).alias("feature", "value")
    by_feature = (
        train.rows.sample(fraction, parameters.seed).select(values).groupBy("feature")
    )
    threshold_rows = by_feature.applyInArrow(
        compute_thresholds, "feature int, cuts array<double>"
    ).collect()
    return [np.array(row.cuts) for row in sorted(threshold_rows)]


def build_blocks(df: DataFrame, thresholds: list[np.ndarray]) -> DataFrame:
    """Bin each Arrow batch into one ``BLOCK_SCHEMA`` row with zero margins.

    Each block records its partition ID in ``part`` and its position in ``place``.
    """

    def bin_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            held_out = arrow_to_numpy(batch["held_out"])
            sorted_batch = batch.take(np.argsort(held_out, kind="stable"))
            columns = arrow_to_matrix(sorted_batch["features"]).T
            bins = [
                bin_edges.searchsorted(column)
                for bin_edges, column in zip(thresholds, columns)
            ]
            block = Block(
                np.array(bins, np.min_scalar_type(max(map(len, thresholds)))),
                arrow_to_numpy(sorted_batch["label_value"]),
                np.zeros(len(batch)),
                int((~held_out).sum()),
            )
            metadata = batch[:1].select(["part", "place"])
            yield metadata.append_column(
                "train_rows", [block.train_rows]
            ).append_column("block", [pickle.dumps(block)])

    return df.selectExpr(
        "features",
        "label_value",
        "split_name != 'train' AS held_out",
        "spark_partition_id() AS part",
        "monotonically_increasing_id() AS place",
    ).mapInArrow(bin_batches, BLOCK_SCHEMA)


def iter_blocks(batch: pa.RecordBatch) -> Iterator[Block]:
    """Deserialise the blocks in a ``BLOCK_SCHEMA`` batch."""
    return (pickle.loads(cell.as_buffer()) for cell in batch["block"])


def add_trees_to_margins(
    blocks: DataFrame, trees: list[BinnedTree], router: TreeRouter, loss: str
) -> DataFrame:
    """Add tree outputs to the block margins, recording the loss after each tree in ``totals``."""
    leaf_values = [
        tree.values[leaf_indices] for tree, leaf_indices in zip(trees, router.slots)
    ]

    def update_block(block: Block) -> tuple[bytes, bytes]:
        margin = block.margin.copy()
        margin_delta = np.zeros(len(block.margin))

        def iter_staged_margins() -> Iterator[np.ndarray]:
            for output in map(np.take, leaf_values, router.exits(block.bins)):
                np.add(margin_delta, output, out=margin_delta)
                yield np.add(margin, output, out=margin)

        split_slices = [slice(block.train_rows), slice(block.train_rows, None)]
        totals = loss_totals(loss, iter_staged_margins(), block.labels, split_slices)
        return pickle.dumps(
            block._replace(margin=block.margin + margin_delta)
        ), pickle.dumps(totals)

    def update_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            pickled_blocks, totals = map(
                pa.array, zip(*map(update_block, iter_blocks(batch)))
            )
            metadata = batch.drop_columns("block")
            yield metadata.append_column("block", pickled_blocks).append_column(
                "totals", totals
            )

    return blocks.drop("totals").mapInArrow(
        update_batches, f"{BLOCK_SCHEMA}, totals binary"
    )


def totals_in(batch: pa.RecordBatch) -> np.ndarray:
    """Sum the ``loss_totals`` that ``add_trees_to_margins`` stored in a batch."""
    return sum(pickle.loads(cell.as_buffer()) for cell in batch["totals"])
