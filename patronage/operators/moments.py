"""Single-pass means, variances and covariances of a feature vector."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from patronage.operators.passes import tree_aggregate, arrow_to_matrix


@dataclass(frozen=True)
class Moments:
    """Pairwise feature statistics, stored as square matrices.

    Entry (i, j) describes feature i over the rows where both i and j are finite, so the diagonal
    holds univariate statistics. Sums are mean-centred to avoid precision loss from large offsets,
    and the minimum and maximum allow exact detection of constant features.
    """

    count: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Moments:
        """Return the moments of an empty dataset with ``width`` features."""
        return cls(
            *(
                np.full((width, width), fill_value)
                for fill_value in (0, 0.0, 0.0, 0.0, np.inf, -np.inf)
            )
        )

    @classmethod
    def of(cls, matrix: np.ndarray) -> Moments:
        """Compute the moments of a matrix, treating NaN and infinity as missing values."""
        is_complete = np.isfinite(matrix).all(axis=1)
        return cls._of_complete(matrix[is_complete]).merge(
            cls._of_incomplete(matrix[~is_complete])
        )

    @classmethod
    def _of_complete(cls, matrix: np.ndarray) -> Moments:
        moments = cls.empty(matrix.shape[1])
        if len(matrix):
            mean = matrix.mean(axis=0)
            centred = matrix - mean
            moments.count[:] = len(matrix)
            moments.mean[:] = mean[:, None]
            moments.products[:] = centred.T @ centred
            moments.squares[:] = moments.products.diagonal()[:, None]
            moments.low[:] = matrix.min(axis=0)[:, None]
            moments.high[:] = matrix.max(axis=0)[:, None]
        return moments

    @classmethod
    def _of_incomplete(cls, matrix: np.ndarray) -> Moments:
        moments = cls.empty(matrix.shape[1])
        finite_mask = np.isfinite(matrix)
        filled = np.where(finite_mask, matrix, 0.0)
        for j in np.flatnonzero(finite_mask.any(axis=0)):
            pair_mask = finite_mask[finite_mask[:, j]]
            values = filled[finite_mask[:, j]]
            values_j = values[:, [j]] * pair_mask
            count = pair_mask.sum(axis=0)
            mean = values.sum(axis=0) / np.maximum(count, 1)
            mean_j = values_j.sum(axis=0) / np.maximum(count, 1)
            centred = (values - mean) * pair_mask
            moments.count[:, j] = count
            moments.mean[:, j] = mean
            moments.squares[:, j] = (centred**2).sum(axis=0)
            moments.products[:, j] = (centred * (values_j - mean_j)).sum(axis=0)
            moments.low[:, j] = values.min(axis=0, where=pair_mask, initial=np.inf)
            moments.high[:, j] = values.max(axis=0, where=pair_mask, initial=-np.inf)
        return moments

    def merge(self, other: Moments) -> Moments:
        """Merge two sets of moments using the update formula of Chan, Golub and LeVeque (1979)."""
        count = self.count + other.count
        weight = other.count / np.maximum(count, 1)
        delta = other.mean - self.mean
        return Moments(
            count,
            self.mean + delta * weight,
            self.squares + other.squares + delta * delta * self.count * weight,
            self.products + other.products + delta * delta.T * self.count * weight,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )

    @property
    def varies(self) -> np.ndarray:
        """Whether feature i is non-constant over the rows where both i and j are finite."""
        return self.low < self.high

    def correlations(self) -> np.ndarray:
        """Return Pearson correlations, NaN where either feature is constant on the shared rows."""
        norms = np.sqrt(np.where(self.varies, self.squares, np.nan))
        raw_correlations = self.products / (norms * norms.T)
        correlations = np.clip((raw_correlations + raw_correlations.T) / 2, -1, 1)
        np.fill_diagonal(correlations, np.where(self.varies.diagonal(), 1, np.nan))
        return correlations


def compute_feature_moments(df: DataFrame) -> Moments | None:
    """Compute the moments of the ``features`` array column, or ``None`` if ``df`` is empty."""
    return tree_aggregate(
        df.select("features"),
        lambda batch: Moments.of(arrow_to_matrix(batch[0])),
        Moments.merge,
    )


def compute_grouped_moments(df: DataFrame, by: Sequence[str]) -> dict[tuple, Moments]:
    """Compute ``features`` moments per group in one pass, for low-cardinality keys like targets."""
    by = list(by)

    def summarise_batch(batch: pa.RecordBatch) -> dict[tuple, Moments]:
        features = arrow_to_matrix(batch["features"])
        groups = batch.select(by).to_pandas().groupby(by)
        return {key: Moments.of(features[group.index]) for key, group in groups}

    def merge(
        left: dict[tuple, Moments], right: dict[tuple, Moments]
    ) -> dict[tuple, Moments]:
        return (
            left
            | right
            | {key: left[key].merge(right[key]) for key in left if key in right}
        )

    return tree_aggregate(df.select(*by, "features"), summarise_batch, merge) or {}
