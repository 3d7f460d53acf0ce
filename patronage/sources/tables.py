"""The standard input tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.config import DatasetConfig
from patronage.frames import collect_bounded
from patronage.sources.lines import ARCHIVE_SCHEMA

MAX_SETTINGS = 500

MEASURE_COLUMNS = tuple(f"f{i:02d}" for i in range(1, 31))
COMPONENT_COLUMNS = tuple(f"pc_{i}" for i in range(1, 9))


def _double_columns_ddl(names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} double" for name in names)


SCHEMAS = {
    "transaction_lines": (
        "customer_no bigint, transaction_date timestamp_ntz, basket_id bigint, "
        "item_net_amount decimal(12,2), store_code string, item_text string, "
        "loaded_at timestamp_ntz"
    ),
    "transaction_export": ARCHIVE_SCHEMA,
    "partner_export": ARCHIVE_SCHEMA,
    "customer_frame": (
        f"customer_no bigint, set_name string, {_double_columns_ddl(MEASURE_COLUMNS)}, churn int, clv double"
    ),
    "model_datasets": (
        "customer_no bigint, target_name string, split_name string, "
        f"{_double_columns_ddl(COMPONENT_COLUMNS)}, label_value double"
    ),
    "prediction_log": (
        "customer_no bigint, model_name string, target_name string, scored_at timestamp_ntz, "
        "score double, outcome double"
    ),
    "run_settings": (
        "setting_name string, months_to_predict int, lag_months int, churn_days int, "
        "pca_components int"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_settings(settings_df: DataFrame) -> list[DatasetConfig]:
    """Return the dataset configurations in a ``run_settings`` table, sorted by name."""
    configs = (
        DatasetConfig(
            name=row.setting_name,
            months=row.months_to_predict,
            lag=row.lag_months,
            churn_days=row.churn_days,
            components=row.pca_components,
        )
        for row in collect_bounded(settings_df, MAX_SETTINGS, "settings")
    )
    return sorted(configs, key=lambda config: config.name)
