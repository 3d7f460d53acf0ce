"""Storage for the model matrices, written by the dataset job and read by all other jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from patronage.config import DatasetConfig
from patronage.frames import get_numbered_columns
from patronage.functions.numeric import as_vector
from patronage.operators.matrices import SPLITS, TARGETS
from patronage.operators.scaling import Projection
from patronage.sources.store import Snapshot, read_table

MATRIX_COLUMNS = ("target_name", "split_name", "customer_no", "features", "label_value")

SET_NAME_EXPR = "if(split_name = 'pred', 'predict', 'train') AS set_name"


def as_matrices(df: DataFrame) -> DataFrame:
    """Select the matrix columns, assembling ``features`` from ``pc_`` columns if it is missing."""
    if "features" not in df.columns:
        df = df.withColumn("features", as_vector(get_numbered_columns(df, "pc_")))
    return df.select(*MATRIX_COLUMNS)


def build_provenance(
    projections: Mapping[str, Projection], setting: DatasetConfig | None
) -> dict:
    """Build the metadata needed to derive the same features from another transaction log."""
    projection_params = {
        target: asdict(projection) for target, projection in projections.items()
    }
    return {"projections": projection_params, "setting": setting and asdict(setting)}


class DatasetBundle:
    """Model matrices partitioned by target and split, stored with their fitted projections.

    For reads, ``path`` may also point to a plain Parquet table with the same columns. ``setting``
    selects one setting from the output of ``build_datasets_by_setting``.
    """

    def __init__(self, spark: SparkSession, path: str, setting: str | None = None):
        self.spark = spark
        self.path = path
        self.setting = setting

    def replace(
        self,
        matrices: DataFrame,
        projections: Mapping[str, Projection] | None = None,
        config: DatasetConfig | None = None,
    ) -> None:
        """Publish the matrices with their provenance, fully replacing any previous bundle."""
        is_valid_partition = col("target_name").isin(*TARGETS) & col("split_name").isin(
            *SPLITS
        )
        Snapshot(self.spark, self.path).replace(
            as_matrices(matrices).filter(is_valid_partition),
            ["target_name", "split_name"],
            build_provenance(projections or {}, config),
        )

    def read(self) -> DataFrame:
        """Read the matrices for all targets and splits."""
        df = read_table(self.spark, self.path)
        if self.setting is not None:
            df = df.filter(col("setting_name") == self.setting)
        elif "setting_name" in df.columns:
            raise ValueError(
                f"{self.path} holds the matrices of several settings; name one"
            )
        return as_matrices(df)

    def load(self, target: str, split: str) -> DataFrame:
        """Read one target and split using partition pruning. A missing partition yields no rows."""
        return self.read().filter(
            (col("target_name") == target) & (col("split_name") == split)
        )

    def projections(self) -> dict[str, Projection]:
        """Return the fitted scaling and projection applied to each target's raw features."""
        projection_params = self._provenance().get("projections", {})
        return {
            target: Projection(**params) for target, params in projection_params.items()
        }

    def built_with(self) -> DatasetConfig:
        """Return the dataset config used to derive the raw features."""
        if not (config := self._provenance().get("setting")):
            raise FileNotFoundError(
                f"the dataset job has published nothing at {self.path}"
            )
        return DatasetConfig(**config)

    def _provenance(self) -> dict:
        metadata = Snapshot(self.spark, self.path).note()
        return metadata if self.setting is None else metadata["settings"][self.setting]
