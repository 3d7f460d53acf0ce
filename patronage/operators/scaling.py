"""Standardization and PCA, fitted on a subset of rows and applied to all rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import and_, eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit, when

from patronage.frames import aggregate, collect_bounded, create_local_df
from patronage.functions.numeric import finite_or_null, quoted, sql_double
from patronage.operators.moments import Moments, compute_feature_moments
from patronage.operators.passes import arrow_to_matrix, ship_package, arrow_to_numpy

# Loadings within this tolerance are treated as tied when normalising the sign of an axis.
LOADING_TOLERANCE = 1e-9


def unpivot_finite_values(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    name_col: str = "feature_name",
    value_col: str = "value",
) -> DataFrame:
    """Unpivot ``columns`` into name and value rows, replacing non-finite values with null."""
    finite_exprs = (
        f"{finite_or_null(column)} AS {quoted(column)}" for column in columns
    )
    return df.selectExpr(*keep, *finite_exprs).unpivot(
        list(keep), None, name_col, value_col
    )


@dataclass(frozen=True)
class Scaler:
    """Per-column mean and population standard deviation, ignoring missing values.

    A constant column has a scale of 1, and a column with no finite values has ``None`` for both.
    """

    levels: dict[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Fit the scaler on the finite values of ``columns`` in one scan."""
        stats_df = aggregate(
            unpivot_finite_values(df, columns),
            ["feature_name"],
            centre="if(min(value) < max(value), avg(value), min(value))",
            scale="if(min(value) = max(value), 1, stddev_pop(value))",
        )
        stats = {
            row[0]: row[1:]
            for row in collect_bounded(stats_df, len(columns), "columns")
        }
        return cls({name: stats.get(name, (None, None)) for name in columns})

    def transform(self, df: DataFrame) -> DataFrame:
        """Standardize the columns. Non-finite values and columns without statistics become null."""

        def z_score(name: str, centre: float | None, scale: float | None) -> Column:
            if centre is None:
                return lit(None).cast("double")
            return expr(
                f"({finite_or_null(name)} - {sql_double(centre)}) / {sql_double(scale)}"
            )

        return df.withColumns(
            {name: z_score(name, *stats) for name, stats in self.levels.items()}
        )


def _compute_scales(moments: Moments) -> np.ndarray:
    """Return population standard deviations, using 1 for constant features."""
    variance = moments.squares.diagonal() / np.maximum(moments.count.diagonal(), 1)
    return np.where(moments.varies.diagonal(), np.sqrt(variance), 1.0)


def _compute_means(moments: Moments) -> np.ndarray:
    """Return feature means, using a constant feature's own value so it centres to exactly 0."""
    return np.where(moments.varies, moments.mean, moments.low).diagonal()


@dataclass(frozen=True)
class Projection:
    """A fitted scaling of named features and, optionally, their leading principal axes.

    MLlib's scaler divides by the sample standard deviation, its PCA does not centre, and together
    they scan the data three times. Here both steps are fitted from one set of ``Moments``.
    """

    features: list[str]
    centre: list[float]
    scale: list[float]
    axes: list[list[float]] | None
    singular_values: list[float]
    variance_ratios: list[float]

    @classmethod
    def from_moments(
        cls,
        moments: Moments,
        features: Sequence[str],
        components: int | None,
        standardized: bool = True,
    ) -> Projection:
        """Fit the scaling and PCA from the moments of rows with no missing values."""
        num_features = len(features)
        scale = _compute_scales(moments) if standardized else np.ones(num_features)
        centre = (
            _compute_means(moments)
            if standardized or components
            else np.zeros(num_features)
        )
        if components is None:
            return cls(list(features), centre.tolist(), scale.tolist(), None, [], [])
        if not 1 <= components <= num_features:
            raise ValueError(
                f"cannot take {components} components of {num_features} features"
            )

        non_constant = moments.varies & moments.varies.T
        scatter = np.where(non_constant, moments.products / np.outer(scale, scale), 0.0)
        eigenvalues, eigenvectors = np.linalg.eigh(scatter)
        tolerance = eigenvalues[-1] * num_features * np.finfo(float).eps
        top_eigenvalues = np.where(eigenvalues > tolerance, eigenvalues, 0.0)[::-1][
            :components
        ]
        axes = [
            _normalise_axis_sign(axis).tolist()
            for axis in eigenvectors.T[::-1][:components]
        ]
        trace = scatter.trace()
        stats = (
            (np.sqrt(top_eigenvalues).tolist(), (top_eigenvalues / trace).tolist())
            if trace
            else ([], [])
        )
        return cls(list(features), centre.tolist(), scale.tolist(), axes, *stats)

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], components: int | None
    ) -> Projection | None:
        """Fit on the finite ``features`` array column. Return ``None`` if ``df`` is empty."""
        moments = compute_feature_moments(df)
        return moments and cls.from_moments(moments, features, components)

    @property
    def outputs(self) -> list[str]:
        """The output feature names."""
        return (
            self.features if self.axes is None else get_component_names(len(self.axes))
        )

    def apply(self, inputs: np.ndarray) -> np.ndarray:
        """Scale the rows of a matrix and project them onto the principal axes, if any."""
        scaled = (inputs - self.centre) / self.scale
        # Unlike a blocked matrix product, einsum gives bitwise-identical results for equal rows.
        return (
            scaled
            if self.axes is None
            else np.einsum("rf,af->ra", scaled, np.array(self.axes))
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the ``features`` array with its scaled and projected values."""
        return project_groups(df, [], {(): self})


def _normalise_axis_sign(axis: np.ndarray) -> np.ndarray:
    """Orient an axis so that its first loading of maximum magnitude is positive."""
    magnitudes = np.abs(axis)
    return axis * np.sign(
        axis[np.argmax(magnitudes >= magnitudes.max() - LOADING_TOLERANCE)]
    )


def get_component_names(count: int) -> list[str]:
    """Return the names ``pc_1`` to ``pc_<count>``."""
    return [f"pc_{number}" for number in range(1, count + 1)]


def project_groups(
    df: DataFrame, keys: Sequence[str], projections: Mapping[tuple, Projection]
) -> DataFrame:
    """Transform each ``keys`` group with its own projection. A group without one gets null.

    The matrix product runs on Arrow batches: as SQL it is too long to compile, and as nested array
    functions it is interpreted and ten times slower.
    """
    ship_package(df.sparkSession.sparkContext)
    models = list(projections.values())
    model_id_exprs = (
        when(reduce(and_, map(eq, map(col, keys), key_values), lit(True)), model_id)
        for model_id, key_values in enumerate(projections)
    )

    @arrow_udf("array<double>")
    def project(features: pa.Array, model_id_col: pa.Array) -> pa.Array:
        inputs = arrow_to_matrix(features)
        model_ids = arrow_to_numpy(model_id_col)
        output_dims = np.array([*(len(model.outputs) for model in models), 0])
        offsets = np.concatenate([[0], output_dims[model_ids].cumsum()]).astype(
            np.int32
        )
        values = np.empty(offsets[-1])
        for model_id in np.unique(model_ids[model_ids >= 0]):
            row_mask = model_ids == model_id
            indices = offsets[:-1][row_mask, None] + np.arange(output_dims[model_id])
            values[indices] = models[model_id].apply(inputs[row_mask])
        return pa.ListArray.from_arrays(offsets, values, mask=pa.array(model_ids < 0))

    return df.withColumn(
        "features", project("features", coalesce(*model_id_exprs, lit(-1)))
    )


def build_variance_report(
    spark: SparkSession, projection: Projection | None
) -> DataFrame:
    """Report explained variance per component. Empty if there is no projection or no variance."""
    singular_values = projection.singular_values if projection else []
    ratios = projection.variance_ratios if projection else []
    return create_local_df(
        spark,
        zip(range(1, len(ratios) + 1), singular_values, ratios, accumulate(ratios)),
        "component_no int, singular_value double, variance_ratio double, cumulative_ratio double",
    )


def build_loadings_report(
    spark: SparkSession, projection: Projection | None
) -> DataFrame:
    """Report the loading of each feature on each component."""
    axes = projection.axes if projection and projection.axes else []
    return create_local_df(
        spark,
        (
            (component_no, feature, loading)
            for component_no, axis in enumerate(axes, start=1)
            for feature, loading in zip(projection.features, axis)
        ),
        "component_no int, feature_name string, loading double",
    )
