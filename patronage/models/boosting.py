"""Gradient boosting with early stopping.

MLlib's boosters do not apply shrinkage to the first tree, have no early-stopping patience, and scan
the data once per level of every tree. This implementation separates the two phases of a round:

- The *splits* of ``rounds_per_pass`` trees are chosen in shared scans, each on its own sample of
  the residuals at the start of the pass. At a low learning rate, they remain good for the pass.
- The *leaf values* of each tree are the Newton step on the residuals after all earlier trees
  (Friedman, Hastie and Tibshirani, 2000), including those in the same pass.

Loss is tracked per tree, and the model can be truncated after any tree. With ``rounds_per_pass=1``,
splits are also chosen from the residuals after every tree.
"""

from __future__ import annotations

import math
from contextlib import ExitStack, closing
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg

from patronage.config import BoostingParams
from patronage.frames import union_all
from patronage.models.binning import (
    BinnedTree,
    Block,
    TreeRouter,
    build_blocks,
    iter_blocks,
    candidate_thresholds,
    totals_in,
    add_trees_to_margins,
)
from patronage.models.linear import logistic
from patronage.models.splitting import Splitter, round_to_full_waves
from patronage.models.training import TrainingSet, repartition_deterministically
from patronage.models.trees import (
    Ensemble,
    RoundLoss,
    aggregate_loss_curves,
    early_stop,
    residuals,
)
from patronage.operators.passes import tree_aggregate
from patronage.session import session_setting
from patronage.sources.scratch import materialize, temporary_folder

# Leaf values have converged once their relative change in a scan is within this tolerance.
LEAF_TOLERANCE = 0.02
PASSES_PER_COPY = 5
# Tree traversal takes several array operations per node; large blocks amortise that overhead.
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
BLOCK_ROWS = 50_000


@dataclass(frozen=True)
class BoostedModel:
    """An ensemble truncated at the best round, with the loss history of all rounds run.

    Tree 0 is a single leaf holding the initial prediction.
    """

    ensemble: Ensemble
    history: list[RoundLoss]
    parameters: BoostingParams

    @property
    def best(self) -> RoundLoss:
        """The round at which the model was truncated."""
        return self.history[len(self.ensemble.trees) - 1]

    def predict(self) -> Column:
        """Return the predicted value, or the probability of label 1 for logistic loss."""
        margin = self.ensemble.predict()
        return logistic(margin) if self.parameters.loss == "logistic" else margin

    def report(self) -> dict:
        """Return a JSON-serialisable report of the round limit, best round and per-round losses."""
        return {
            "metric": "rmse" if self.parameters.loss == "squared" else "log_loss",
            "round_cap": self.parameters.max_rounds,
            "rounds_run": self.history[-1].tree_no,
            "best_round": self.best.tree_no,
            "step_per_pass": self.parameters.learning_rate
            * self.parameters.rounds_per_pass,
            "train_loss": self.best.train_loss,
            "val_loss": self.best.val_loss,
            "rounds": [entry._asdict() for entry in self.history],
            "parameters": asdict(self.parameters),
        }

    @classmethod
    def from_report(cls, ensemble: Ensemble, report: dict) -> BoostedModel:
        """Rebuild a model from its ensemble and ``report``."""
        history = [RoundLoss(**entry) for entry in report["rounds"]]
        return cls(ensemble, history, BoostingParams(**report["parameters"]))


class _MarginCache:
    """Cached ``blocks`` of training and validation rows with the model's current margins.

    Blocks are cached after every pass. Every few passes they are also checkpointed, which bounds
    the cost of recomputing lost blocks, and the previous checkpoint is deleted.
    """

    def __init__(self, rows: DataFrame, thresholds: list[np.ndarray], partitions: int):
        self.partitions = partitions
        self._passes, self._copy = 0, ExitStack()
        with session_setting(rows.sparkSession, BATCH_SETTING, BLOCK_ROWS):
            blocks = self._stored(
                build_blocks(
                    repartition_deterministically(rows, partitions), thresholds
                )
            )
        self.blocks = blocks.persist()

    def add(
        self, trees: list[BinnedTree], router: TreeRouter, loss: str
    ) -> list[RoundLoss]:
        """Add trees to the margins in order and return the losses after each, in a single scan."""
        self._passes += 1
        blocks = add_trees_to_margins(self.blocks, trees, router, loss)
        blocks = (
            blocks if self._passes % PASSES_PER_COPY else self._stored(blocks)
        ).persist()
        previous_blocks, self.blocks = self.blocks, blocks
        try:
            totals = blocks.select("totals")
            return aggregate_loss_curves(
                totals, totals_in, [Ensemble(trees)], loss, self.partitions
            )[0]
        finally:
            previous_blocks.unpersist()

    def close(self) -> None:
        self.blocks.unpersist()
        self._copy.close()

    def _stored(self, blocks: DataFrame) -> DataFrame:
        with self._copy.pop_all():
            folder = self._copy.enter_context(
                temporary_folder(blocks.sparkSession, "margins")
            )
            checkpoint = materialize(blocks, folder)
            return checkpoint.repartitionById(
                self.partitions, "part"
            ).sortWithinPartitions("place")


def fit_boosted(
    train: DataFrame, val: DataFrame, parameters: BoostingParams
) -> BoostedModel:
    """Boost on ``train`` until ``max_rounds``, or ``patience`` rounds without improving on ``val``.

    The best round is selected from round 1 onwards. Without validation rows, all rounds are run
    and kept.
    """
    training_set = TrainingSet.of(train, classes=parameters.loss == "logistic")
    partitions = round_to_full_waves(training_set.partitions)
    thresholds = candidate_thresholds(training_set, parameters)
    splitter = Splitter(parameters, training_set.width, training_set.count, partitions)
    train_val_df = union_all(
        split.selectExpr(
            "customer_no", "features", "label_value", f"'{name}' AS split_name"
        )
        for name, split in (("train", train), ("val", val))
    )
    with closing(_MarginCache(train_val_df, thresholds, partitions)) as margins:
        new_trees = [_fit_initial_tree(training_set.rows, parameters.loss)]
        trees, history = list(new_trees), margins.add(
            new_trees, TreeRouter(new_trees), parameters.loss
        )
        has_validation = history[0].val_loss is not None
        stop_state = early_stop([], parameters.patience)
        while len(trees) <= parameters.max_rounds and not (
            has_validation and stop_state.stopped
        ):
            new_trees = _grow_trees(margins, splitter, first=len(trees))
            router = TreeRouter(new_trees)
            new_trees = _fit_leaves(margins, new_trees, router, parameters)
            trees += new_trees
            history += margins.add(new_trees, router, parameters.loss)
            stop_state = early_stop(history[1:], parameters.patience)

    if has_validation:
        trees, history = trees[: stop_state.best + 2], history[: stop_state.last + 2]
    ensemble = Ensemble([tree.on_features(thresholds) for tree in trees])
    return BoostedModel(ensemble, history, parameters)


def _fit_initial_tree(train: DataFrame, loss: str) -> BinnedTree:
    """Fit a single leaf with the optimal constant: the label mean, or the log odds of label 1."""
    (mean,) = train.agg(avg("label_value")).first()
    return BinnedTree.of(
        0, [(1, 0, mean if loss == "squared" else math.log(mean / (1 - mean)))]
    )


def _grow_trees(
    margins: _MarginCache, splitter: Splitter, first: int
) -> list[BinnedTree]:
    """Grow the trees for one pass, numbered from ``first``, with initial leaf value estimates."""
    parameters = splitter.parameters
    rate = splitter.parameters.learning_rate
    tree_numbers = range(
        first, min(first + parameters.rounds_per_pass, parameters.max_rounds + 1)
    )

    def apply_shrinkage(tree: BinnedTree) -> BinnedTree:
        # If all trees were identical, each would scale the remaining residuals by ``1 - rate``.
        scale = rate * (1 - rate) ** (tree.number - first)
        return replace(
            tree, values=np.where(tree.features, tree.values, scale * tree.values)
        )

    return [
        apply_shrinkage(tree) for tree in splitter.grow(margins.blocks, tree_numbers)
    ]


def _fit_leaves(
    margins: _MarginCache,
    trees: list[BinnedTree],
    router: TreeRouter,
    parameters: BoostingParams,
) -> list[BinnedTree]:
    """Set each tree's leaf values to the Newton step on the residuals after the preceding trees.

    Each scan updates all trees from the previous scan's values. The k-th scan makes the k-th tree
    exact and scales the error of the others by the pass's step size over k, so a few scans suffice.
    """
    for _ in trees[1:]:
        sums = _compute_leaf_sums(margins, trees, router, parameters.loss)
        old_values = np.concatenate([tree.values for tree in trees])
        new_values = np.divide(
            parameters.learning_rate * sums[0],
            sums[1],
            old_values.copy(),
            where=sums[1] > 0,
        )
        end_offsets = np.cumsum([len(tree.values) for tree in trees])
        trees = [
            replace(tree, values=values)
            for tree, values in zip(trees, np.split(new_values, end_offsets))
        ]
        if sums[1] @ (new_values - old_values) ** 2 <= LEAF_TOLERANCE**2 * (
            sums[1] @ new_values**2
        ):
            break
    return trees


def _compute_leaf_sums(
    margins: _MarginCache, trees: list[BinnedTree], router: TreeRouter, loss: str
) -> np.ndarray:
    """Sum the residuals and Hessians per node, updating the margin after each tree."""
    leaf_tables = [
        (tree.values[indices], indices, len(tree.values))
        for tree, indices in zip(trees, router.slots)
    ]

    def aggregate_block(block: Block) -> np.ndarray:
        margin, sums = block.margin.copy(), []
        for (leaf_values, leaf_indices, n_nodes), path_codes in zip(
            leaf_tables, router.exits(block.bins)
        ):
            derivatives = [*residuals(loss, margin, block.labels), None][:2]
            path_sums = (
                np.bincount(path_codes, weights, len(leaf_indices))
                for weights in derivatives
            )
            sums.append(
                [np.bincount(leaf_indices, weights, n_nodes) for weights in path_sums]
            )
            margin += leaf_values.take(path_codes)
        return np.hstack(sums).astype(float)

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        return sum(aggregate_block(block.train) for block in iter_blocks(batch))

    return tree_aggregate(
        margins.blocks, aggregate_batch, partitions=margins.partitions
    )
