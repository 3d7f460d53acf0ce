"""Feature diagnostics: pairwise correlation, label correlation and drift.

Each report takes a single pass over the data. Output size depends only on the number of features.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.frames import aggregate, create_local_df, top_ranked
from patronage.functions.numeric import as_vector
from patronage.operators.moments import Moments, compute_feature_moments
from patronage.operators.scaling import unpivot_finite_values


def _correlate_pairs(
    df: DataFrame, columns: Sequence[str], pairs: Iterable[tuple[str, str]]
) -> DataFrame:
    moments = compute_feature_moments(df.select(as_vector(columns).alias("features")))
    moments = moments or Moments.empty(len(columns))
    correlations = moments.correlations()

    def build_pair_row(a: str, b: str) -> tuple:
        index = columns.index(a), columns.index(b)
        abs_corr = abs(float(correlations[index]))
        return (
            a,
            b,
            int(moments.count[index]),
            None if math.isnan(abs_corr) else abs_corr,
        )

    return create_local_df(
        df.sparkSession,
        (build_pair_row(a, b) for a, b in pairs),
        "feature_a string, feature_b string, pair_rows bigint, abs_corr double",
    )


def compute_abs_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the absolute correlation of each ordered column pair on rows where both are finite.

    The correlation is null if either column is constant on those rows.
    """
    return _correlate_pairs(df, columns, product(columns, columns))


def compute_distinct_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the upper triangle of ``compute_abs_correlations``, excluding the diagonal."""
    return _correlate_pairs(df, columns, combinations(columns, 2))


def get_top_correlations(
    df: DataFrame, columns: Sequence[str], top_n: int = 5
) -> DataFrame:
    """Return the most strongly correlated pairs, breaking ties at nine decimal places by name."""
    sort_cols = [F.round("abs_corr", 9).desc_nulls_last(), "feature_a", "feature_b"]
    return top_ranked(
        compute_distinct_correlations(df, columns).drop("pair_rows"), sort_cols, top_n
    )


def _append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row, which aggregates ignore, so empty input still lists every feature."""
    null_row = create_local_df(df.sparkSession, [[None]], "blank int").select()
    return df.unionByName(null_row, allowMissingColumns=True)


def compute_label_correlations(
    df: DataFrame, feature_cols: Sequence[str], label_cols: Sequence[str]
) -> DataFrame:
    """Compute the absolute correlation of each feature-label pair on rows where both are finite."""
    feature_values = unpivot_finite_values(
        _append_null_row(df), feature_cols, keep=label_cols
    )
    pairs = unpivot_finite_values(
        feature_values, label_cols, ["feature_name", "value"], "target_name", "label"
    )
    # Unlike corr, this returns null instead of raising an error for a constant column.
    denominator = "sqrt(regr_sxx(label, value)) * sqrt(regr_syy(label, value))"
    return aggregate(
        pairs,
        ["feature_name", "target_name"],
        customers="regr_count(label, value)",
        abs_corr=f"if({denominator} > 0, least(abs(regr_sxy(label, value)) / ({denominator}), 1), NULL)",
    )


def compute_feature_drift(
    model_sets: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Compute feature mean shifts from ``train`` to ``predict``, in train standard deviations."""
    feature_stats = aggregate(
        unpivot_finite_values(
            _append_null_row(model_sets), feature_cols, keep=["set_name"]
        ),
        ["feature_name"],
        train_mean="avg(value) FILTER (WHERE set_name = 'train')",
        train_std="stddev_pop(value) FILTER (WHERE set_name = 'train')",
        predict_mean="avg(value) FILTER (WHERE set_name = 'predict')",
        predict_std="stddev_pop(value) FILTER (WHERE set_name = 'predict')",
    )
    return feature_stats.selectExpr(
        "*",
        "(predict_mean - train_mean) / if(train_std = 0, 1, train_std) AS mean_shift",
    )
