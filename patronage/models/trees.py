"""Tree ensembles stored as node tables, with vectorised scoring.

A ``CASE`` expression over thousands of nodes is too large to compile, and a join per tree level
multiplies the row count by the number of trees. Each tree is therefore evaluated on whole Arrow
batches.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from patronage.operators.passes import (
    tree_aggregate,
    arrow_to_matrix,
    ship_package,
    arrow_to_numpy,
)

CURVE_SPLITS = ("train", "val")
# Lower bound on the Hessian, keeping the Newton step finite for probabilities near 0 or 1.
MIN_CURVATURE = 1e-6


@dataclass(frozen=True)
class Tree:
    """A decision tree stored as parallel arrays, sorted by node number.

    Node 1 is the root. If node n has a valid 1-based feature number, rows go to node 2n when that
    feature is at most the node's value, and to 2n + 1 otherwise. Any other node is a leaf that
    outputs its value. Missing nodes output 0.
    """

    number: int
    nodes: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, number: int, nodes: Sequence[tuple[int, int, float]]) -> Tree:
        """Build a tree from (node number, feature number, value) tuples in any order."""
        return cls(number, *map(np.array, zip(*sorted(nodes))))

    def _slots(self, node_ids: np.ndarray) -> np.ndarray:
        """Map node numbers to array indices. Missing nodes map to ``len(self.nodes)``."""
        idx = np.minimum(self.nodes.searchsorted(node_ids), len(self.nodes) - 1)
        return np.where(self.nodes[idx] == node_ids, idx, len(self.nodes))

    @cached_property
    def _children(self) -> np.ndarray:
        return self._slots(2 * self.nodes[:, None] + np.arange(2))

    def output(self, inputs: np.ndarray) -> np.ndarray:
        """Return the tree's prediction for each row of a feature matrix."""
        return np.append(self.values, 0.0)[self.leaves(inputs)]

    def leaves(self, inputs: np.ndarray) -> np.ndarray:
        """Return the array index of the leaf reached by each row of a feature matrix."""
        num_rows, width = inputs.shape
        is_split = np.append((self.features >= 1) & (self.features <= width), False)
        values = np.append(self.values, 0.0)
        columns = np.where(is_split, np.append(self.features, 0) - 1, 0)
        transitions = np.repeat(np.arange(len(values)), 2).reshape(-1, 2)
        transitions[is_split] = self._children[is_split[:-1]]

        flat = inputs.ravel()
        offsets = np.arange(num_rows) * width
        idx = np.full(num_rows, self._slots(np.array(1)))
        for _ in range(int(self.nodes[is_split[:-1]].max(initial=0)).bit_length()):
            idx = transitions.take(
                2 * idx + (flat.take(offsets + columns.take(idx)) > values.take(idx))
            )
        return idx


@dataclass(frozen=True)
class Ensemble:
    """Trees in training order. The prediction is the sum of their outputs."""

    trees: Sequence[Tree]

    def stages(
        self, inputs: np.ndarray, margin: np.ndarray | float = 0.0
    ) -> Iterator[np.ndarray]:
        """Yield the cumulative predictions after each tree, starting from ``margin``."""
        for tree in self.trees:
            margin = margin + tree.output(inputs)
            yield margin

    def predict(self) -> Column:
        """Return a prediction column computed from the ``features`` array column."""
        ship_package(SparkSession.active().sparkContext)

        @arrow_udf("double")
        def sum_of_trees(features: pa.Array) -> pa.Array:
            inputs = arrow_to_matrix(features)
            outputs = (tree.output(inputs) for tree in self.trees)
            return pa.array(sum(outputs, np.zeros(len(inputs))))

        return sum_of_trees("features")

    def node_rows(self) -> Iterator[tuple[int, int, int, float]]:
        """Yield (tree number, node number, feature number, value) for every node."""
        for tree in self.trees:
            for node in zip(
                tree.nodes.tolist(), tree.features.tolist(), tree.values.tolist()
            ):
                yield tree.number, *node


class RoundLoss(NamedTuple):
    """Loss after a tree: RMSE for regression, log loss for classification, ``None`` if no rows."""

    tree_no: int
    train_loss: float | None
    val_loss: float | None


def residuals(loss: str, margin: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Return residuals and Hessians. Hessians are omitted for squared loss, where they are 1."""
    if loss == "squared":
        return [labels - margin]
    probs = np.negative(margin)
    with np.errstate(over="ignore"):
        np.exp(probs, out=probs)
    probs += 1
    hessian = 1 - np.reciprocal(probs, out=probs)
    hessian *= probs
    return [
        np.subtract(labels, probs, out=probs),
        hessian.clip(MIN_CURVATURE, 1, hessian),
    ]


def loss_totals(
    loss: str,
    margins: Iterable[np.ndarray],
    labels: np.ndarray,
    selectors: Sequence[np.ndarray | slice],
) -> np.ndarray:
    """Return the row count of each split in ``selectors``, then its total loss at each margin."""
    sums = [[len(labels[selector]) for selector in selectors]]
    signs = 1 - 2.0 * (labels == 1)
    for margin in margins:
        if loss == "squared":
            losses = (labels - margin) ** 2
        else:
            losses, signed_margin = np.abs(margin), margin * signs
            for ufunc in (np.negative, np.exp, np.log1p):
                ufunc(losses, out=losses)
            losses += signed_margin.clip(0, np.inf, out=signed_margin)
        sums.append([losses[selector].sum() for selector in selectors])
    return np.array(sums, dtype=float)


def loss_curves(
    df: DataFrame,
    ensembles: Sequence[Ensemble],
    loss: str = "squared",
    partitions: int | None = None,
) -> list[list[RoundLoss]]:
    """Compute the training and validation loss after every tree of every ensemble in one pass.

    If ``df`` has a ``margin`` column, it is used as the base margin.
    """

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        inputs = arrow_to_matrix(batch["features"])
        base_margin = (
            arrow_to_numpy(batch["margin"]) if "margin" in batch.schema.names else 0.0
        )
        split_masks = [
            arrow_to_numpy(batch["split_name"]) == split for split in CURVE_SPLITS
        ]
        margins = (
            margin
            for ensemble in ensembles
            for margin in ensemble.stages(inputs, base_margin)
        )
        return loss_totals(
            loss, margins, arrow_to_numpy(batch["label_value"]), split_masks
        )

    input_columns = ("split_name", "features", "label_value", "margin")
    selected_df = df.select(*(name for name in input_columns if name in df.columns))
    return aggregate_loss_curves(
        selected_df, aggregate_batch, ensembles, loss, partitions
    )


def aggregate_loss_curves(
    df: DataFrame,
    aggregate_batch: Callable[[pa.RecordBatch], np.ndarray],
    ensembles: Sequence[Ensemble],
    loss: str,
    partitions: int | None,
) -> list[list[RoundLoss]]:
    """Compute ``loss_curves`` for a DataFrame of any schema from per-batch ``loss_totals``."""

    def finalise_loss(total: float, count: float) -> float | None:
        if not count:
            return None
        return math.sqrt(total / count) if loss == "squared" else total / count

    sums = tree_aggregate(df, aggregate_batch, partitions=partitions)
    if sums is None:
        sums = np.zeros((1 + sum(len(ensemble.trees) for ensemble in ensembles), 2))
    totals = iter(sums.tolist())
    counts = next(totals)
    return [
        [
            RoundLoss(tree.number, *map(finalise_loss, next(totals), counts))
            for tree in ensemble.trees
        ]
        for ensemble in ensembles
    ]


class EarlyStopResult(NamedTuple):
    """Curve indices of the best and last rounds, and whether early stopping was triggered."""

    best: int
    last: int
    stopped: bool


def early_stop(curve: Sequence[RoundLoss], patience: int) -> EarlyStopResult:
    """Scan a curve until validation loss has not improved for ``patience`` consecutive rounds."""
    best = 0
    for i, entry in enumerate(curve):
        if entry.val_loss is not None and entry.val_loss < curve[best].val_loss:
            best = i
        if i - best >= patience:
            return EarlyStopResult(best, i, True)
    return EarlyStopResult(best, len(curve) - 1, False)
