"""DuckDB SQL equivalents of the queries in ``metrics``."""

from __future__ import annotations

CHURN_PREDICTIONS = """(
    SELECT * FROM prediction_log
    WHERE target_name = 'churn' AND isfinite(score) AND score BETWEEN 0 AND 1 AND outcome IN (0, 1)
)"""

_CLIPPED_SCORE = "least(greatest(score, 1e-7), 1 - 1e-7)"
LOG_LOSS_EXPR = f"avg(-ln(if(outcome = 1, {_CLIPPED_SCORE}, 1 - {_CLIPPED_SCORE})))"
ACCURACY_EXPR = "avg(((score > 0.5) = (outcome = 1))::INT)"


def build_auc_sql(scores_sql: str, group_by: str) -> str:
    """Build a subquery computing AUC from the rank sum of positives, averaging ranks for ties."""
    return f"""(
        SELECT {group_by},
            count(*) FILTER (outcome = 1) AS positives, count(*) FILTER (outcome = 0) AS negatives,
            (sum(mid_rank) FILTER (outcome = 1) - positives * (positives + 1) / 2)
                / nullif(positives * negatives, 0) AS auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score)
                + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS mid_rank
            FROM {scores_sql}
        )
        GROUP BY {group_by}
    )"""


ROC_AUC_SQL = f"SELECT * FROM {build_auc_sql(CHURN_PREDICTIONS, 'model_name')}"

_BINNED_SCORES = f"""(
    SELECT * REPLACE (len([k FOR k IN range(1, 199) IF score > k / 199]) AS score) FROM {CHURN_PREDICTIONS}
)"""

ROC_AUC_BINNED_SQL = f"""
SELECT model_name, positives + negatives AS row_count, auc FROM {build_auc_sql(_BINNED_SCORES, "model_name")}
"""

ROC_CURVE_SQL = f"""
SELECT DISTINCT model_name, score AS threshold,
    count(*) FILTER (outcome = 1) OVER above AS true_positives,
    count(*) FILTER (outcome = 0) OVER above AS false_positives,
    true_positives / nullif(count(*) FILTER (outcome = 1) OVER model, 0) AS tpr,
    false_positives / nullif(count(*) FILTER (outcome = 0) OVER model, 0) AS fpr
FROM {CHURN_PREDICTIONS}
WINDOW model AS (PARTITION BY model_name), above AS (PARTITION BY model_name ORDER BY score DESC)
"""

LOG_LOSS_SQL = f"""
SELECT model_name, count(*) AS row_count, {LOG_LOSS_EXPR} AS log_loss
FROM {CHURN_PREDICTIONS} GROUP BY model_name
"""

ACCURACY_SQL = f"""
SELECT model_name,
    count(*) FILTER (score > 0.5 AND outcome = 1) AS true_positives,
    count(*) FILTER (score > 0.5 AND outcome = 0) AS false_positives,
    count(*) FILTER (score <= 0.5 AND outcome = 0) AS true_negatives,
    count(*) FILTER (score <= 0.5 AND outcome = 1) AS false_negatives,
    {ACCURACY_EXPR} AS accuracy
FROM {CHURN_PREDICTIONS} GROUP BY model_name
"""

REGRESSION_ERROR_SQL = """
SELECT model_name, count(*) AS row_count, avg((outcome - score) ** 2) AS mse, sqrt(mse) AS rmse
FROM prediction_log WHERE target_name = 'clv' AND isfinite(score) AND isfinite(outcome)
GROUP BY model_name
"""

SCORE_DECILES_SQL = f"""
WITH placed AS (
    SELECT *, (1 + 10 * (rank() OVER (PARTITION BY model_name ORDER BY score) - 1)
        // count(*) OVER (PARTITION BY model_name))::INT AS decile
    FROM {CHURN_PREDICTIONS}
)
SELECT model_name, decile, count(*) AS row_count, avg(score) AS mean_score,
    avg(outcome) AS mean_outcome,
    sum(sum(1 - outcome)) OVER (PARTITION BY model_name ORDER BY decile)
        / nullif(sum(sum(1 - outcome)) OVER (PARTITION BY model_name), 0) AS lapsed_captured
FROM placed GROUP BY model_name, decile
"""
