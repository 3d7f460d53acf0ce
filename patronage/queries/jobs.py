"""Queries that run an ingestion or dataset job and return its stored output.

The jobs write to a session-scoped scratch directory.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from patronage.frames import union_all
from patronage.functions.dates import timestamp_ntz_literal
from patronage.functions.numeric import unpack_vector
from patronage.models.churn_model import ChurnModel
from patronage.operators.baskets import build_transaction_log
from patronage.operators.matrices import SPLITS, TARGETS
from patronage.plans import (
    backtest,
    datasets,
    end_to_end,
    incremental,
    ingest,
    new_export,
)
from patronage.plans.job_config import JobConfig
from patronage.queries.inputs import (
    EXPORT_LAYOUT,
    PARTNER_LAYOUT,
    read_transaction_log,
    read_run_settings,
)
from patronage.sources import export, inferred
from patronage.sources.bundle import SET_NAME_EXPR, DatasetBundle
from patronage.sources.lines import archive_to_lines, is_valid_archive, unpack_archive
from patronage.sources.scratch import scratch_folder
from patronage.sources.store import Snapshot
from patronage.sources.tables import (
    COMPONENT_COLUMNS,
    MEASURE_COLUMNS,
    load_table,
    table_path,
)

REFRESH_INTERVAL = timedelta(days=7)


def _prepare_export_config(
    spark: SparkSession,
    data_dir: str,
    table: str = "transaction_export",
    layout: export.ExportLayout = EXPORT_LAYOUT,
) -> JobConfig:
    """Unpack an archived export into its source files and return a default job config for them.

    An archive with missing lines is read in place, as unpacking would lose its line numbers.
    """
    archive = load_table(spark, data_dir, table)
    job_dir = scratch_folder(spark, "job")
    if not is_valid_archive(archive):
        return JobConfig(
            table_path(data_dir, table), f"{job_dir}/output", "archive", layout
        )
    unpack_archive(archive, f"{job_dir}/export")
    return JobConfig(f"{job_dir}/export", f"{job_dir}/output", layout=layout)


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export as a typed, validated transaction log."""
    return export.get_accepted_lines(
        ingest.ingest_export(spark, _prepare_export_config(spark, data_dir))
    )


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected export lines with their rejection reasons."""
    return export.get_rejected_lines(
        ingest.ingest_export(spark, _prepare_export_config(spark, data_dir))
    )


def csv_layout_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the partner export, returning typed values or a rejection reason per data line."""
    config = _prepare_export_config(spark, data_dir, "partner_export", PARTNER_LAYOUT)
    parsed_df = ingest.ingest_export(spark, config).filter("status != 'skipped'")
    return parsed_df.drop("raw_line", "status")


def csv_inferred_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the export using schema inference."""
    return inferred.read_inferred(
        archive_to_lines(load_table(spark, data_dir, "transaction_export"))
    )


def etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dataset job on the export and return the stored churn and CLV feature matrices."""
    bundle = datasets.build_datasets(spark, _prepare_export_config(spark, data_dir))
    return bundle.read().select(
        "target_name",
        expr(SET_NAME_EXPR),
        "customer_no",
        "split_name",
        *unpack_vector("features", COMPONENT_COLUMNS),
        "label_value",
    )


def end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the export and return each prediction with its model's test metric."""
    config = _prepare_export_config(spark, data_dir)
    end_to_end.run_all(spark, config)
    return end_to_end.get_predictions_with_metrics(spark, config)


def score_new_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the export, then score the partner's customers with the saved models."""
    training_config = _prepare_export_config(spark, data_dir)
    end_to_end.run_all(spark, training_config)
    partner_config = _prepare_export_config(
        spark, data_dir, "partner_export", PARTNER_LAYOUT
    )
    return new_export.score_export(spark, partner_config, training_config.output_path)


def datasets_by_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the feature matrices for every run setting, and return the dataset sizes."""
    stored_datasets = datasets.build_datasets_by_setting(
        read_transaction_log(spark, data_dir),
        read_run_settings(spark, data_dir),
        scratch_folder(spark, "matrices"),
    )
    return datasets.count_dataset_sizes(stored_datasets.read())


def dataset_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``model_datasets`` as a bundle and read it back by target and split."""
    bundle = DatasetBundle(spark, scratch_folder(spark, "matrices"))
    bundle.replace(load_table(spark, data_dir, "model_datasets"))
    reloaded_df = union_all(
        bundle.load(target, split) for target in TARGETS for split in SPLITS
    )
    feature_columns = unpack_vector("features", COMPONENT_COLUMNS)
    return reloaded_df.select(
        "target_name", "split_name", "customer_no", *feature_columns, "label_value"
    )


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a churn model, then score the predict set of ``customer_frame``."""
    customers = load_table(spark, data_dir, "customer_frame")
    path = scratch_folder(spark, "model")
    ChurnModel.fit(customers.filter("set_name = 'train'"), MEASURE_COLUMNS).save(
        spark, path
    )
    scored_df = ChurnModel.load(spark, path).transform(
        customers.filter("set_name = 'predict'")
    )
    return scored_df.select("customer_no", "p_active")


def churn_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest churn scores as of one month earlier against actual outcomes."""
    return backtest.run_churn_backtest(read_transaction_log(spark, data_dir))


def clv_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest CLV predictions as of one month earlier against actual spend."""
    customers, report = backtest.clv_backtest(read_transaction_log(spark, data_dir))
    table = Snapshot(spark, scratch_folder(spark, "backtest"))
    table.replace(customers, note=report)
    return table.read()


def basket_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert basket totals in one batch per load month and return the stored table."""
    job_dir = scratch_folder(spark, "job")
    lines = load_table(spark, data_dir, "transaction_lines")
    store = incremental.BasketStore(spark, f"{job_dir}/baskets")
    store.apply_loads(incremental.partition_by_load_month(lines, f"{job_dir}/loads"))
    return store.read().withColumn("basket", col("basket").cast("double"))


def profile_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build profiles as of a week before the last load, then refresh them with that week's data."""
    lines = load_table(spark, data_dir, "transaction_lines")
    (last_loaded_at,) = lines.agg(F.max("loaded_at")).first()
    is_new = col("loaded_at") > expr(timestamp_ntz_literal(last_loaded_at)) - lit(
        REFRESH_INTERVAL
    )
    store = incremental.ProfileStore(spark, scratch_folder(spark, "profiles"))
    store.build(build_transaction_log(lines.filter(~is_new)))
    store.refresh(
        build_transaction_log(lines), build_transaction_log(lines.filter(is_new))
    )
    return store.read()
