"""Readers that load the standard tables of a data directory as operator inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.config import DatasetConfig
from patronage.operators.baskets import build_transaction_log
from patronage.sources.bundle import DatasetBundle
from patronage.sources.export import ExportLayout
from patronage.sources.saved_models import SavedModels
from patronage.sources.tables import load_table, read_settings, table_path

# Source file layouts for ``transaction_export`` and ``partner_export``.
EXPORT_LAYOUT = ExportLayout(
    columns=(
        "Customer_no",
        "Transaction_date",
        "Basket_id",
        "item_net_amount",
        "item_text",
    ),
    line_break="\n",
)
PARTNER_LAYOUT = ExportLayout(
    line_break="\n", quoted=True, text_ids=True, date_format="dd/MM/yyyy"
)


def read_transaction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid line items from ``transaction_lines``."""
    return build_transaction_log(load_table(spark, data_dir, "transaction_lines"))


def read_run_settings(spark: SparkSession, data_dir: str) -> list[DatasetConfig]:
    """Read the dataset configurations from ``run_settings``."""
    return read_settings(load_table(spark, data_dir, "run_settings"))


def read_dataset_bundle(spark: SparkSession, data_dir: str) -> DatasetBundle:
    """Return the bundle of feature matrices stored in ``model_datasets``."""
    return DatasetBundle(spark, table_path(data_dir, "model_datasets"))


def read_saved_models(
    spark: SparkSession, data_dir: str, all_releases: bool = False
) -> SavedModels:
    """Load the models from ``saved_scorers`` and ``saved_trees``."""
    scorers_path, trees_path = (
        table_path(data_dir, name) for name in ("saved_scorers", "saved_trees")
    )
    return SavedModels.load(spark, [scorers_path], trees_path, all_releases)
