"""Training data validation and partitioning for iterative trainers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from patronage.operators.passes import partitions_for


class TrainingDataError(ValueError):
    """The training data is unsuitable for fitting the model."""


class ConvergenceError(RuntimeError):
    """A solver did not converge within the maximum number of passes."""


def repartition_deterministically(df: DataFrame, partitions: int) -> DataFrame:
    """Hash-partition and sort by customer so that the layout depends only on the data.

    This keeps summation order and random sampling reproducible across runs, and when a lost
    partition is recomputed.
    """
    return df.repartition(partitions, "customer_no").sortWithinPartitions("customer_no")


@dataclass(frozen=True)
class TrainingSet:
    """Deterministically ordered ``features`` and ``label_value`` rows, with their dimensions."""

    rows: DataFrame
    count: int
    width: int
    partitions: int

    @classmethod
    def of(cls, train: DataFrame, classes: bool) -> TrainingSet:
        """Validate and repartition training rows. With ``classes``, require both labels 0 and 1."""
        count, active_count, width = train.selectExpr(
            "count(*)", "count_if(label_value = 1)", "max(size(features))"
        ).first()
        if not count:
            raise TrainingDataError("there are no labelled train rows")
        if classes and active_count in (0, count):
            missing_class = "lapsed (label 0)" if active_count else "active (label 1)"
            raise TrainingDataError(
                f"the train rows lack a class: no customer is {missing_class}"
            )
        partitions = partitions_for(count)
        df = repartition_deterministically(train, partitions).select(
            "features", "label_value"
        )
        return cls(df, count, width, partitions)
