"""Configuration shared by all jobs, from ingestion to scoring."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date
from pathlib import Path
from typing import Any

from patronage.config import (
    CLV_BOOSTING,
    DEEP_CHURN_BOOSTING,
    SHALLOW_CHURN_BOOSTING,
    BoostingParams,
    ColumnRoles,
    DatasetConfig,
)
from patronage.operators.pairs import PAIRINGS
from patronage.sources.export import ExportLayout

INPUT_FORMATS = ("csv", "archive", "inferred_csv", "table")
CHURN_BOOSTING_PRESETS = {
    "shallow": SHALLOW_CHURN_BOOSTING,
    "deep": DEEP_CHURN_BOOSTING,
}


@dataclass(frozen=True)
class JobConfig:
    """Input, output, dataset and model settings for the batch jobs.

    Attributes:
        input_path: file, directory or glob containing the transaction log.
        output_path: root directory for all job outputs.
        input_format: ``csv`` for export files in the declared ``layout``, ``archive`` for a Parquet
            table of raw export lines, ``inferred_csv`` for files whose schema is inferred from
            their content, or ``table`` for an already typed Parquet log.
        layout: the export's format options and column roles.
        strict: whether an unparseable date fails the load instead of being quarantined.
        number_lines: whether to add line numbers to ``csv`` input, at the cost of an extra pass.
            Can be disabled only if the layout declares its columns.
        setting: horizon, lag, churn definition and dimensionality reduction.
        pairing: how customers are paired to train the ranker, either ``cyclic`` or ``all``.
        boosting: hyperparameters for the CLV regressor.
        churn_boosting: hyperparameters for the boosted churn classifier.
        release: release date under which trained models are saved; defaults to today.
    """

    input_path: str
    output_path: str
    input_format: str = "csv"
    layout: ExportLayout = ExportLayout()
    strict: bool = False
    number_lines: bool = True
    setting: DatasetConfig = DatasetConfig()
    pairing: str = "cyclic"
    boosting: BoostingParams = CLV_BOOSTING
    churn_boosting: BoostingParams = SHALLOW_CHURN_BOOSTING
    release: date | None = None

    def __post_init__(self) -> None:
        if self.input_format not in INPUT_FORMATS:
            raise ValueError(
                f"input_format is one of {INPUT_FORMATS}, not {self.input_format!r}"
            )
        if self.pairing not in PAIRINGS:
            raise ValueError(f"pairing is one of {PAIRINGS}, not {self.pairing!r}")
        if not (self.number_lines or self.layout.columns):
            raise ValueError(
                "finding each file's header takes number_lines, or declare columns"
            )

    def path(self, *names: str) -> str:
        """Return a path under ``output_path``, e.g. ``path("models", "clv")``."""
        return "/".join([self.output_path.rstrip("/"), *names])

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> JobConfig:
        """Build a configuration from a mapping, using defaults for missing keys."""
        values = dict(values)
        roles = ColumnRoles(**values.pop("roles", {}))
        columns = tuple(values.pop("columns", ()))
        layout_options = {
            key: values.pop(key) for key in vars(ExportLayout()) if key in values
        }
        values["layout"] = ExportLayout(roles, columns, **layout_options)
        values["setting"] = DatasetConfig(**values.get("setting", {}))
        values["boosting"] = replace(CLV_BOOSTING, **values.get("boosting", {}))
        churn_overrides = dict(values.get("churn_boosting", {}))
        if (
            preset := churn_overrides.pop("trees", "shallow")
        ) not in CHURN_BOOSTING_PRESETS:
            raise ValueError(
                f"trees is one of {tuple(CHURN_BOOSTING_PRESETS)}, not {preset!r}"
            )
        values["churn_boosting"] = replace(
            CHURN_BOOSTING_PRESETS[preset], **churn_overrides
        )
        if values.get("release"):
            values["release"] = date.fromisoformat(str(values["release"]))
        return cls(**values)

    @classmethod
    def from_file(cls, path: str) -> JobConfig:
        """Load a configuration from a JSON file or, if PyYAML is installed, a YAML file."""
        text = Path(path).read_text(encoding="utf-8")
        if path.endswith(".json"):
            return cls.from_mapping(json.loads(text))
        try:
            import yaml
        except ImportError as error:
            raise RuntimeError(
                f"reading {path} needs PyYAML; a .json file does not"
            ) from error
        return cls.from_mapping(yaml.safe_load(text))
