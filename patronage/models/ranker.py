"""Pairwise ranker: a single scorer s trained to rank lapsed customers above active ones.

The objective is the mean of ln(1 + exp(s(active) - s(lapsed))) over pairs, plus an L2 penalty.
Because s is itself a sigmoid, this is not logistic regression on feature differences. The loss and
gradient cover every pair in a single pass over the customers; see ``compute_loss_coefficients``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, floor, lit

from patronage.frames import persisted
from patronage.models.linear import (
    WEIGHT_PENALTY,
    LinearScorer,
    penalty_factors,
    sigmoid,
    with_intercept,
)
from patronage.models.training import ConvergenceError, TrainingDataError
from patronage.operators.pairs import (
    ClassSizes,
    build_class_pairs,
    count_class_sizes,
    compute_loss_coefficients,
)
from patronage.operators.passes import (
    tree_aggregate,
    arrow_to_matrix,
    partitions_for,
    arrow_to_numpy,
)

DEGREE = 14
EXPANSION = compute_loss_coefficients(DEGREE)
# Mean run length at which one matrix product per run becomes faster than a vectorised reduction.
LONG_RUN = 32


class _ObjectiveSums(NamedTuple):
    """Partial aggregate of the objective over a subset of rows.

    ``closed`` holds the summed loss and gradient of complete pair groups, per split. ``partial``
    holds the power sums of incomplete groups, keyed by (split, group). Rows are sorted by group,
    so only groups that cross a partition boundary remain incomplete.
    """

    closed: np.ndarray
    partial: dict[tuple[int, int], np.ndarray]


def _sum_outer_products(
    left: np.ndarray, right: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Sum the outer products of matching columns within each run, given the run start offsets."""
    if left.shape[1] >= LONG_RUN * len(starts):
        runs = zip(
            np.split(left, starts[1:], axis=1), np.split(right, starts[1:], axis=1)
        )
        return np.stack([left_run @ right_run.T for left_run, right_run in runs])
    return np.stack(
        [np.add.reduceat(left * row, starts, axis=1).T for row in right], axis=-1
    )


def _compute_power_sums(
    batch: pa.RecordBatch, parameters: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's (split, group) keys and power sums, indexed by key, class, power and entry.

    Entry 0 is the sum of a power of the centred score; the others are its partial derivatives.
    """
    inputs = with_intercept(arrow_to_matrix(batch["features"]))
    score = sigmoid(inputs @ parameters)
    powers = np.ones((DEGREE + 1, len(score)))
    for power in range(DEGREE):
        np.multiply(powers[power], score - 0.5, out=powers[power + 1])
    factors = np.vstack([np.ones(len(score)), inputs.T * (score * (1 - score))])

    row_keys = np.column_stack(
        [arrow_to_numpy(batch[name]) for name in ("split", "pair_group", "label")]
    )
    starts = np.flatnonzero(np.r_[True, (row_keys[1:] != row_keys[:-1]).any(axis=1)])
    run_sums = _sum_outer_products(powers, factors, starts)
    # Chain rule for the centred score u: d(u^j) = j * u^(j - 1) * du.
    run_sums[:, :, 1:] = (
        np.roll(run_sums[:, :, 1:], 1, axis=1) * np.arange(DEGREE + 1)[:, None]
    )

    keys, key_indices = np.unique(row_keys[starts, :2], axis=0, return_inverse=True)
    sums = np.zeros((len(keys), 2, *run_sums.shape[1:]))
    np.add.at(sums, (key_indices, row_keys[starts, 2]), run_sums)
    return keys, sums


def _finalise_groups(
    keys: np.ndarray, sums: np.ndarray, group_sizes: np.ndarray
) -> _ObjectiveSums:
    """Reduce complete groups to loss and gradient, keeping the power sums of incomplete groups."""
    complete = sums[:, :, 0, 0].sum(axis=1) == group_sizes[keys[:, 0]]
    lapsed = sums[complete, 0]
    active = sums[complete, 1]
    totals = np.einsum("gje,gj->ge", lapsed, active[:, :, 0] @ EXPANSION.T)
    totals[:, 1:] += np.einsum(
        "gke,gk->ge", active[:, :, 1:], lapsed[:, :, 0] @ EXPANSION
    )
    split_totals = np.zeros((len(group_sizes), sums.shape[-1]))
    np.add.at(split_totals, keys[complete, 0], totals)
    return _ObjectiveSums(
        split_totals, dict(zip(map(tuple, keys[~complete].tolist()), sums[~complete]))
    )


def _merge_sums(
    left: _ObjectiveSums, right: _ObjectiveSums, group_sizes: np.ndarray
) -> _ObjectiveSums:
    split_totals = left.closed + right.closed
    partial = left.partial | right.partial
    shared_keys = [key for key in right.partial if key in left.partial]
    if not shared_keys:
        return _ObjectiveSums(split_totals, partial)
    sums = np.stack([left.partial[key] + partial.pop(key) for key in shared_keys])
    merged = _finalise_groups(np.array(shared_keys), sums, group_sizes)
    return _ObjectiveSums(split_totals + merged.closed, partial | merged.partial)


class Objective(NamedTuple):
    """The regularised mean pairwise loss of a split and its gradient."""

    value: float
    gradient: np.ndarray


@dataclass(frozen=True)
class PairObjective:
    """Ranking objective over cached customer rows. Each call evaluates all splits in one pass."""

    rows: DataFrame
    sizes: Mapping[str, ClassSizes]
    partitions: int
    width: int
    penalty: float

    def __call__(self, parameters: np.ndarray) -> dict[str, Objective]:
        group_sizes = np.array(
            [size.customers // size.groups for size in self.sizes.values()]
        )
        sums = tree_aggregate(
            self.rows,
            lambda batch: _finalise_groups(
                *_compute_power_sums(batch, parameters), group_sizes
            ),
            lambda left, right: _merge_sums(left, right, group_sizes),
            self.partitions,
        )
        factors = penalty_factors(len(parameters), self.penalty)
        objectives = {}
        for (split, size), totals in zip(self.sizes.items(), sums.closed):
            means = totals / (size.lapsed * size.active / size.groups)
            value = float(means[0] + factors @ parameters**2)
            objectives[split] = Objective(value, means[1:] + 2 * factors * parameters)
        return objectives


def _partition_examples(
    examples: DataFrame, sizes: Mapping[str, ClassSizes], partitions: int
) -> DataFrame:
    """Partition each split into equal contiguous ranges, sorted by pair group."""
    split_index = array_position(lit(list(sizes)), col("split_name")).cast("int") - 1

    def lookup_by_split(values: Sequence[int]) -> Column:
        return lit(list(values)).cast("array<bigint>")[split_index]

    num_lapsed = lookup_by_split([size.lapsed for size in sizes.values()])
    num_rows = lookup_by_split([size.customers for size in sizes.values()])
    position_in_group = (
        col("label_value") * num_lapsed + col("class_position")
    ) / num_rows
    position_in_split = (col("pair_group") + position_in_group) / col("weight")
    return (
        build_class_pairs(examples, sizes)
        .withColumns({"split": split_index, "label": col("label_value").cast("int")})
        .repartitionById(partitions, floor(position_in_split * partitions).cast("int"))
        .sortWithinPartitions("split", "pair_group", "label", "class_position")
        .select("split", "pair_group", "label", "features")
    )


@contextmanager
def pair_objective(
    examples: DataFrame, pairing: str = "cyclic", penalty: float = WEIGHT_PENALTY
) -> Iterator[PairObjective]:
    """Cache labelled rows of ``train`` and any other splits, and yield their objective."""
    sizes = count_class_sizes(examples, pairing)
    if "train" not in sizes:
        raise TrainingDataError(
            "the train rows lack a class, so there are no pairs to rank"
        )
    partitions = partitions_for(sum(size.customers for size in sizes.values()))
    with persisted(_partition_examples(examples, sizes, partitions)) as df:
        yield PairObjective(df, sizes, partitions, len(df.first().features), penalty)


def fit_ranker(
    train: DataFrame,
    pairing: str = "cyclic",
    penalty: float = WEIGHT_PENALTY,
    max_passes: int = 500,
    tolerance: float = 1e-4,
) -> LinearScorer:
    """Run BFGS from all-zero parameters until the gradient's max norm is at most ``tolerance``.

    Raises ``ConvergenceError`` if it does not converge within ``max_passes``.
    """
    with pair_objective(train, pairing, penalty) as objective:
        point = np.zeros(objective.width + 1)
        inverse_hessian = np.eye(len(point))
        current, step_size = objective(point)["train"], 1.0
        for _ in range(max_passes):
            if np.abs(current.gradient).max() <= tolerance:
                break
            step = -step_size * inverse_hessian @ current.gradient
            trial = objective(point + step)["train"]
            if trial.value > current.value + 1e-4 * current.gradient @ step:
                step_size /= 2
                continue
            inverse_hessian = _bfgs_update(
                inverse_hessian, step, trial.gradient - current.gradient
            )
            point, current, step_size = point + step, trial, 1.0
    if (max_grad := np.abs(current.gradient).max()) > tolerance:
        raise ConvergenceError(
            f"the ranker's gradient is {max_grad:.2g} after {max_passes} passes"
        )
    return LinearScorer.of(point)


def _bfgs_update(
    inverse_hessian: np.ndarray, step: np.ndarray, grad_delta: np.ndarray
) -> np.ndarray:
    curvature = step @ grad_delta
    if curvature <= 0:
        return inverse_hessian
    projection = np.eye(len(step)) - np.outer(step, grad_delta) / curvature
    return (
        projection @ inverse_hessian @ projection.T + np.outer(step, step) / curvature
    )


def decaying_rate(epoch: int) -> float:
    """Return the default learning rate: 0.1 for 50 epochs, then a drop and exponential decay."""
    return 0.1 if epoch < 50 else 0.1 * math.exp(0.1 * (10 - epoch))


class RankerEpoch(NamedTuple):
    """The learning rate, resulting scorer and objective values of one gradient descent step."""

    learning_rate: float
    scorer: LinearScorer
    train_objective: float
    val_objective: float | None


def run_gradient_descent(
    examples: DataFrame,
    epochs: int = 100,
    schedule: Callable[[int], float] = decaying_rate,
    pairing: str = "cyclic",
    penalty: float = WEIGHT_PENALTY,
) -> list[RankerEpoch]:
    """Run full-batch gradient descent on the ``train`` split, tracking the ``val`` objective."""
    history = []
    with pair_objective(examples, pairing, penalty) as objective:
        point = np.zeros(objective.width + 1)
        results = objective(point)
        for lr in map(schedule, range(epochs)):
            point = point - lr * results["train"].gradient
            results = objective(point)
            val_loss = results["val"].value if "val" in results else None
            history.append(
                RankerEpoch(
                    lr, LinearScorer.of(point), results["train"].value, val_loss
                )
            )
    return history
