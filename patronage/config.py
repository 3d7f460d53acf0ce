"""Configuration for features, labels and models."""

from __future__ import annotations

from dataclasses import dataclass
from numbers import Integral


@dataclass(frozen=True)
class ColumnRoles:
    """Input column names for the customer ID, timestamp, basket ID and line amount."""

    customer: str = "Customer_no"
    date: str = "Transaction_date"
    basket: str = "Basket_id"
    amount: str = "item_net_amount"


@dataclass(frozen=True)
class DatasetConfig:
    """Configuration for building model matrices from a transaction log.

    Attributes:
        name: Identifier that distinguishes the outputs of different configurations.
        months: Prediction horizon, i.e. the length of the label window in months.
        lag: Lookback window in months for the two lagged features.
        churn_days: Days of inactivity after which a customer is considered churned.
        components: Number of principal components to keep; ``None`` disables PCA.
        standardize: Whether to scale features to zero mean and unit standard deviation.
        keep_idle: Whether to include customers with no recent purchases, labelled as churned.
        smooth: Whether the ``ewma`` features use exponential smoothing instead of the last value.
        test_share: Fraction of labelled customers held out for testing.
        seed: Random seed for assigning customers to splits.
    """

    name: str = "standard"
    months: int = 1
    lag: int = 1
    churn_days: int = 14
    components: int | None = 8
    standardize: bool = True
    keep_idle: bool = False
    smooth: bool = False
    test_share: float = 0.3
    seed: int = 1

    def __post_init__(self) -> None:
        int_fields = {
            "months": self.months,
            "lag": self.lag,
            "churn_days": self.churn_days,
        }
        if self.components is not None:
            int_fields["components"] = self.components
        for field, value in int_fields.items():
            if not isinstance(value, Integral):
                raise TypeError(
                    f"setting {self.name!r}: {field} must be whole, not {value!r}"
                )
            if value < 1:
                raise ValueError(
                    f"setting {self.name!r}: {field} must be positive, not {value}"
                )
        for field in ("standardize", "keep_idle", "smooth"):
            if not isinstance(getattr(self, field), bool):
                raise TypeError(f"setting {self.name!r}: {field} must be true or false")


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for a gradient-boosted tree ensemble.

    Attributes:
        loss: ``squared`` for regression or ``logistic`` for 0/1 labels.
        learning_rate: Shrinkage factor applied to each tree's output.
        max_depth: Maximum number of splits from the root to a leaf.
        row_share: Fraction of training rows sampled to choose each tree's splits.
        feature_share: Fraction of features considered for a split.
        max_rounds: Maximum number of trees.
        patience: Early stopping threshold, in rounds with no improvement in validation loss.
        rounds_per_pass: Number of trees whose splits are chosen in the same scans. Their leaf
            values are still fitted sequentially.
        min_leaf_rows: Minimum number of training rows per leaf.
        max_bins: Maximum number of candidate thresholds per feature.
        seed: Random seed for row and feature sampling.
    """

    loss: str
    learning_rate: float
    max_depth: int
    row_share: float
    feature_share: float
    max_rounds: int
    patience: int
    rounds_per_pass: int = 50
    min_leaf_rows: int = 20
    max_bins: int = 64
    seed: int = 42

    def __post_init__(self) -> None:
        if self.loss not in ("squared", "logistic"):
            raise ValueError(f"unknown loss {self.loss!r}")
        if not 0 < self.learning_rate * self.rounds_per_pass <= 1:
            raise ValueError(
                "the trees of one pass must add up to a step above 0 and at most 1"
            )


# Default hyperparameters for the spend regressor and the two churn classifiers.
CLV_BOOSTING = BoostingParams(
    loss="squared",
    learning_rate=0.01,
    max_depth=8,
    row_share=0.7,
    feature_share=0.9,
    max_rounds=5000,
    patience=1000,
    max_bins=512,
)
SHALLOW_CHURN_BOOSTING = BoostingParams(
    loss="logistic",
    learning_rate=0.01,
    max_depth=4,
    row_share=0.6,
    feature_share=0.6,
    max_rounds=15000,
    patience=100,
    min_leaf_rows=5,
)
DEEP_CHURN_BOOSTING = BoostingParams(
    loss="logistic",
    learning_rate=0.001,
    max_depth=6,
    row_share=1.0,
    feature_share=0.6,
    max_rounds=15000,
    patience=100,
    rounds_per_pass=100,
)
