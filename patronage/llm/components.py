"""Connected components, computed within a task in NumPy or over an edge DataFrame in Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, when

from patronage.llm.steps import RollingCheckpoint, materialise


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge components along new edges and return the minimum node ID of each node's component."""
    roots = roots.copy()
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _with_parent(edges_df: DataFrame, join_key: str) -> DataFrame:
    """Add ``parent``, the minimum lower-ID neighbour of each edge's ``join_key`` endpoint."""
    parents_df = edges_df.groupBy(col("node").alias(join_key)).agg(
        F.min("root").alias("parent")
    )
    # AQE can only split a skewed join key when the join has its own shuffle on both sides.
    return edges_df.join(parents_df.hint("rebalance"), join_key, "left")


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    """Apply one large-star and one small-star step, flagging changed edges in ``moved``."""
    node = col("node")
    root = col("root")
    parent = col("parent")
    large_star_df = _with_parent(edges_df, "root").select(
        node, coalesce(parent, root).alias("root"), parent.isNotNull().alias("moved")
    )
    needs_relink = root != parent
    return (
        _with_parent(large_star_df, "node")
        .groupBy(
            when(needs_relink, root).otherwise(node).alias("node"), parent.alias("root")
        )
        .agg(bool_or(col("moved") | needs_relink).alias("moved"))
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's minimum node ID, given edges to a smaller ``root``.

    The minimum node itself has no output row. Alternating large-star and small-star steps (Kiveris
    et al., 2014) converge in few rounds on long chains. Each round's checkpoint replaces the last.
    """
    checkpoint = RollingCheckpoint(edges_df.sparkSession)
    with checkpoint.step() as checkpoint_dir:
        edges_df = materialise(
            edges_df.select("node", "root").distinct(), checkpoint_dir
        )
    while True:
        with checkpoint.step() as checkpoint_dir:
            contracted_df = materialise(_contract_edges(edges_df), checkpoint_dir)
        edges_df = contracted_df.drop("moved")
        if not contracted_df.filter("moved").count():
            return edges_df
