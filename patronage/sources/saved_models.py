"""Persist fitted models as small tables, with one row per linear scorer or tree node.

Training jobs write these tables and scoring jobs read them, so externally trained models can be
used by supplying tables with the same schemas. Loading enforces a fixed size limit, because a
model is sent to every task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from patronage.frames import collect_bounded, create_local_df, get_numbered_columns
from patronage.models.boosting import BoostedModel
from patronage.models.linear import LinearScorer
from patronage.models.trees import Ensemble, Tree
from patronage.session import session_setting
from patronage.sources.store import Snapshot, read_table

MAX_SCORERS = 2000
MAX_TREE_NODES = 5_000_000
NODE_FILES = 8

# The target that each kind of model predicts.
MODEL_TARGETS = {"pointwise": "churn", "pairwise": "churn", "clv": "clv"}

NODE_SCHEMA = "release_date date, tree_no bigint, node_no bigint, feature_no int, node_value double"


def save_scorer(
    spark: SparkSession,
    path: str,
    release: date,
    kind: str,
    scorer: LinearScorer,
    report: Mapping[str, Any],
) -> None:
    """Save a scorer and its training report, replacing the table at ``path``."""
    weights_ddl = "".join(f", w_{i} double" for i in range(1, len(scorer.weights) + 1))
    scorer_df = create_local_df(
        spark,
        [(release, kind, scorer.bias, *scorer.weights)],
        f"release_date date, model_kind string, bias double{weights_ddl}",
    )
    Snapshot(spark, path).replace(scorer_df, note=report)


def save_boosted(
    spark: SparkSession, path: str, release: date, model: BoostedModel
) -> None:
    """Save boosted trees and their training report, replacing the table at ``path``."""
    trees = model.ensemble.trees
    tree_numbers = np.repeat(
        [tree.number for tree in trees], [len(tree.nodes) for tree in trees]
    )
    columns = map(
        np.hstack, zip(*((tree.nodes, tree.features, tree.values) for tree in trees))
    )
    schema = StructType.fromDDL(NODE_SCHEMA)
    arrow_table = pa.table(
        [pa.repeat(release, len(tree_numbers)), tree_numbers, *columns], schema.names
    )
    # Avoid a local relation: the query plan would hold several objects for each of millions of nodes.
    with session_setting(
        spark, "spark.sql.execution.arrow.localRelationThreshold", 1 << 20
    ):
        nodes_df = spark.createDataFrame(arrow_table, schema)
    Snapshot(spark, path).replace(nodes_df.coalesce(NODE_FILES), note=model.report())


def load_scorers(
    spark: SparkSession, path: str
) -> dict[tuple[date, str], LinearScorer]:
    """Load the scorers in a table, keyed by release date and model kind."""
    scorers_df = read_table(spark, path)
    scorers_df = scorers_df.select(
        "release_date", "model_kind", "bias", *get_numbered_columns(scorers_df, "w_")
    )
    return {
        (release, kind): LinearScorer.of(parameters)
        for release, kind, *parameters in collect_bounded(
            scorers_df, MAX_SCORERS, "saved scorers"
        )
    }


def load_trees(
    spark: SparkSession, path: str, release_filter: date | None = None
) -> dict[date, Ensemble]:
    """Load tree ensembles keyed by release date, optionally filtered to a single release."""
    nodes_df = read_table(spark, path)
    if release_filter:
        nodes_df = nodes_df.where(nodes_df.release_date == release_filter)
    nodes_pdf = nodes_df.limit(MAX_TREE_NODES + 1).toArrow().to_pandas()
    if len(nodes_pdf) > MAX_TREE_NODES:
        raise ValueError(f"expected at most {MAX_TREE_NODES} saved tree nodes")
    trees_by_release: dict[date, list[Tree]] = {}
    nodes_by_tree = nodes_pdf.sort_values("node_no").groupby(
        ["release_date", "tree_no"]
    )
    for (release, tree_no), tree_pdf in nodes_by_tree:
        columns = (
            tree_pdf[name].to_numpy()
            for name in ("node_no", "feature_no", "node_value")
        )
        trees_by_release.setdefault(release, []).append(Tree(int(tree_no), *columns))
    return {release: Ensemble(trees) for release, trees in trees_by_release.items()}


def load_boosted(spark: SparkSession, path: str) -> BoostedModel:
    """Load the model most recently written by ``save_boosted``."""
    (ensemble,) = load_trees(spark, path).values()
    return BoostedModel.from_report(ensemble, Snapshot(spark, path).note())


@dataclass(frozen=True)
class SavedModels:
    """The churn scorers and spend regressors of one or more releases."""

    scorers: Mapping[tuple[date, str], LinearScorer]
    trees: Mapping[date, Ensemble]

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        scorer_paths: Sequence[str],
        trees_path: str,
        all_releases: bool = True,
    ) -> SavedModels:
        """Load the scorers, and the trees for all releases or only the latest, without training."""
        scorers = {}
        for path in scorer_paths:
            scorers |= load_scorers(spark, path)
        release_filter = None if all_releases else cls(scorers, {}).latest_release
        return cls(scorers, load_trees(spark, trees_path, release_filter))

    @property
    def latest_release(self) -> date | None:
        """The latest release that has a scorer."""
        return max((release for release, _ in self.scorers), default=None)

    def of_kind(self, kind: str) -> dict[date, LinearScorer | Ensemble]:
        """Return the models of the given kind, keyed by release date."""
        if kind == "clv":
            return dict(self.trees)
        return {
            release: scorer
            for (release, scorer_kind), scorer in self.scorers.items()
            if scorer_kind == kind
        }

    def latest(self, kind: str) -> LinearScorer | Ensemble | None:
        """Return the latest release's model of the given kind, or None if it has none."""
        return self.of_kind(kind).get(self.latest_release)
