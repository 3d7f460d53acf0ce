"""Synthetic data with a known signal for testing the model training jobs."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from patronage.frames import create_local_df
from patronage.sources.tables import COMPONENT_COLUMNS

HEADER = "Customer_no,Transaction_date,Basket_id,item_net_amount,item_text"
MATRIX_SCHEMA = (
    "target_name string, split_name string, customer_no bigint, features array<double>, "
    "label_value double"
)


def generate_transaction_lines(num_customers: int = 260) -> list[tuple]:
    """Generate five months of transaction lines. Infrequent shoppers churn more; spend is stable."""
    rng = random.Random(7)
    start_date = datetime(2024, 1, 1)
    rows = []
    for customer_no in range(num_customers):
        mean_gap_days = rng.choice([2, 5, 12, 16])
        mean_amount = rng.uniform(5, 60)
        day = rng.uniform(0, 5)
        while day < 150:
            timestamp = (start_date + timedelta(days=day)).isoformat(" ", "seconds")
            basket_id = len(rows)
            for _ in range(rng.randint(1, 2)):
                rows.append(
                    (
                        customer_no,
                        timestamp,
                        basket_id,
                        round(rng.gauss(mean_amount, 4), 2),
                    )
                )
            day += rng.expovariate(1 / mean_gap_days)
    return rows


def write_export(folder: Path, rows: list[tuple], files: int = 2) -> str:
    """Write transaction lines to CSV exports, each ending in two deliberately malformed lines."""
    folder.mkdir(parents=True)
    for file_index in range(files):
        lines = [",".join(map(str, row)) + ",tea" for row in rows[file_index::files]]
        malformed_lines = ["GUEST,2024-01-02,1,1.00,tea", "1,31/01/2024,1,1.00,tea"]
        (folder / f"till_{file_index}.csv").write_text(
            "\n".join([HEADER, *lines, "", *malformed_lines])
        )
    return str(folder)


def write_partner_export(folder: Path, rows: list[tuple]) -> str:
    """Write a partner CSV with string IDs, day-first dates and a quoted comma before the role columns."""
    folder.mkdir(parents=True)
    lines = (
        f'"tea, green",T{basket_id:06d},{datetime.fromisoformat(timestamp):%d/%m/%Y %X},K{customer_no},{amount}'
        for customer_no, timestamp, basket_id, amount in rows
    )
    header = "item_text,Basket_id,Transaction_date,Customer_no,item_net_amount"
    (folder / "partner.csv").write_text("\n".join([header, *lines]))
    return str(folder)


def generate_matrix_rows(split_sizes: dict[str, int], seed: int = 0) -> pd.DataFrame:
    """Generate feature matrices where churn depends on feature 0 and CLV on features 1 and 2.

    Each split includes a row with a NaN feature, an unlabelled row and rows with identical features.
    """
    rng, split_pdfs = np.random.default_rng(seed), []
    for target in ("churn", "clv"):
        for split_index, (split, size) in enumerate(split_sizes.items()):
            features = rng.normal(size=(size, len(COMPONENT_COLUMNS)))
            features[2:5] = 0.25
            noise = rng.normal(size=size)
            if target == "churn":
                labels = (2 * features[:, 0] + 0.8 + noise > 0).astype(float)
            else:
                labels = (
                    100 + 20 * features[:, 1] + 15 * (features[:, 2] > 0) + 3 * noise
                )
            features[0, 3], labels[1] = math.nan, math.nan
            columns = {
                "target_name": target,
                "split_name": split,
                "customer_no": 10_000 * split_index + rng.permutation(size),
                "features": list(features),
                "label_value": math.nan if split == "pred" else labels,
            }
            split_pdfs.append(pd.DataFrame(columns))
    return pd.concat(split_pdfs, ignore_index=True)


def to_dataframe(spark, pdf: pd.DataFrame):
    """Convert ``generate_matrix_rows`` output to a Spark DataFrame."""
    return create_local_df(spark, pdf.itertuples(index=False), MATRIX_SCHEMA)


def to_arrow_table(pdf: pd.DataFrame) -> pa.Table:
    """Convert ``generate_matrix_rows`` output to an Arrow table in the ``model_datasets`` format."""
    features_pdf = pd.DataFrame(np.stack(pdf.features), columns=COMPONENT_COLUMNS)
    return pa.Table.from_pandas(pdf.drop(columns="features").join(features_pdf))


def get_inputs_and_labels(
    pdf: pd.DataFrame, target: str, split: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return a split's features and labels sorted by customer number, dropping non-finite rows."""
    split_pdf = pdf[
        (pdf.target_name == target) & (pdf.split_name == split)
    ].sort_values("customer_no")
    features = np.stack(split_pdf.features)
    labels = split_pdf.label_value.to_numpy()
    is_valid = np.isfinite(features).all(axis=1) & np.isfinite(labels)
    return features[is_valid], labels[is_valid]
