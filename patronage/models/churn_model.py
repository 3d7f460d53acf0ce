"""A churn model pipeline that scales, projects and scores raw feature rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from patronage.models.linear import LinearScorer
from patronage.models.logistic import fit_logistic
from patronage.models.training import TrainingDataError
from patronage.operators.matrices import assemble_complete_rows
from patronage.operators.scaling import Projection
from patronage.sources.store import VersionedMetadata


@dataclass(frozen=True)
class ChurnModel:
    """The fitted pipeline stages, saved and loaded together with the feature order."""

    projection: Projection
    scorer: LinearScorer

    @classmethod
    def fit(
        cls, train: DataFrame, features: Sequence[str], components: int | None = 8
    ) -> ChurnModel:
        """Fit all stages on the rows with finite features and a ``churn`` label of 0 or 1."""
        labelled_df = assemble_complete_rows(
            train.filter("churn IN (0, 1)"), features
        ).selectExpr("customer_no", "features", "double(churn) AS label_value")
        projection = Projection.fit(labelled_df, features, components)
        if projection is None:
            raise TrainingDataError(
                "there are no labelled train rows, so both classes are missing"
            )
        return cls(
            projection, fit_logistic(projection.transform(labelled_df))[-1].scorer
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Return the rows with finite features, replacing those features with ``p_active``."""
        projected_df = self.projection.transform(
            assemble_complete_rows(df, self.projection.features)
        )
        return projected_df.withColumn("p_active", self.scorer.predict()).drop(
            "features"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path``, superseding any earlier version."""
        VersionedMetadata(spark, path).append(asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ChurnModel:
        """Load the latest model saved at ``path``."""
        metadata = VersionedMetadata(spark, path).latest()
        if not metadata:
            raise FileNotFoundError(f"no model has been saved at {path}")
        return cls(
            Projection(**metadata["projection"]), LinearScorer(**metadata["scorer"])
        )
