"""DuckDB SQL equivalents of the queries in ``models``. Pairwise queries enumerate every pair."""

from __future__ import annotations

from patronage.queries.metrics_sql import build_auc_sql
from patronage.sources.tables import COMPONENT_COLUMNS

MODEL_INPUTS = f"""(
    SELECT *, [{", ".join(COMPONENT_COLUMNS)}] AS features FROM model_datasets
    WHERE {" AND ".join(f"isfinite({name})" for name in COMPONENT_COLUMNS)}
)"""
LATEST_RELEASE = "(SELECT max(release_date) FROM saved_scorers)"

_MARGIN = " + ".join(["bias", *(f"w_{i} * pc_{i}" for i in range(1, 9))])

CHURN_SCORES = f"""(
    SELECT release_date, model_kind, split_name, customer_no, label_value AS outcome,
        1 / (1 + exp(-({_MARGIN}))) AS score
    FROM {MODEL_INPUTS} JOIN (SELECT *, 'churn' AS target_name FROM saved_scorers) USING (target_name)
    WHERE model_kind IN ('pointwise', 'pairwise')
)"""


def build_tree_outputs_sql(predicate: str) -> str:
    """Build a subquery of each saved tree's output for the CLV rows matching ``predicate``."""
    return f"""(
        WITH RECURSIVE walk AS (
            SELECT release_date, tree_no, split_name, customer_no, label_value, features,
                1::BIGINT AS node_no
            FROM (SELECT * FROM {MODEL_INPUTS} WHERE {predicate})
            JOIN (SELECT DISTINCT release_date, tree_no, 'clv' AS target_name FROM saved_trees)
                USING (target_name)
            UNION ALL
            SELECT release_date, tree_no, split_name, customer_no, label_value, features,
                2 * node_no + if(features[feature_no] <= node_value, 0, 1)
            FROM walk JOIN saved_trees USING (release_date, tree_no, node_no)
            WHERE feature_no BETWEEN 1 AND 8
        )
        SELECT release_date, tree_no, split_name, customer_no, label_value,
            coalesce(node_value, 0) AS output
        FROM walk LEFT JOIN saved_trees USING (release_date, tree_no, node_no)
        WHERE coalesce(feature_no, 0) NOT BETWEEN 1 AND 8
    )"""


def build_clv_scores_sql(predicate: str) -> str:
    """Build a subquery scoring the CLV rows matching ``predicate`` with each saved regressor."""
    return f"""(
        SELECT release_date, split_name, customer_no, label_value, sum(output) AS score
        FROM {build_tree_outputs_sql(predicate)} GROUP BY ALL
    )"""


_CLASS_POSITIONS = f"""(
    SELECT *, row_number() OVER (PARTITION BY split_name, label_value ORDER BY customer_no) - 1
            AS class_position,
        count(*) FILTER (label_value = 0) OVER (PARTITION BY split_name) AS p,
        count(*) FILTER (label_value = 1) OVER (PARTITION BY split_name) AS n
    FROM {MODEL_INPUTS}
    WHERE target_name = 'churn' AND label_value IN (0, 1) AND split_name IN ('train', 'val')
    QUALIFY p > 0 AND n > 0
)"""

CLASS_PAIRS_SQL = f"""
SELECT split_name, customer_no, label_value, class_position,
    class_position % gcd(p, n) AS pair_group,
    if(label_value = 0, n, p) // gcd(p, n) AS partners, gcd(p, n) AS weight
FROM {_CLASS_POSITIONS}
"""

CLASS_PAIRS_BUDGET_SQL = f"""
WITH train AS (SELECT * FROM {_CLASS_POSITIONS} WHERE split_name = 'train'),
    numbers AS (
        SELECT p, n, unnest(range(least(p * n, 20 * greatest(p, n)))) AS pair_no
        FROM (SELECT DISTINCT p, n FROM train)
    )
SELECT pair_no, a.customer_no AS key_a, a.features AS features_a,
    b.customer_no AS key_b, b.features AS features_b, 1 AS pair_label
FROM numbers
JOIN train a ON a.label_value = 0 AND a.class_position = pair_no % numbers.p
JOIN train b ON b.label_value = 1 AND b.class_position = pair_no % numbers.n
"""


def _build_pair_metric_sql(metric_name: str, pair_expr: str) -> str:
    return f"""
    WITH scored AS (
        SELECT *, unnest(['all', 'cyclic']) AS pairing,
            unnest([0, class_position % gcd(p, n)]) AS cell
        FROM {_CLASS_POSITIONS} JOIN {CHURN_SCORES} USING (split_name, customer_no)
        WHERE model_kind = 'pairwise'
    )
    SELECT release_date, split_name, pairing, max(a.p * a.n) AS pairs, avg({pair_expr}) AS {metric_name}
    FROM scored a JOIN scored b USING (release_date, split_name, pairing, cell)
    WHERE a.label_value = 0 AND b.label_value = 1
    GROUP BY release_date, split_name, pairing
    """


PAIR_ACCURACY_SQL = _build_pair_metric_sql("accuracy", "(a.score > b.score)::INT")

PAIR_LOG_LOSS_SQL = _build_pair_metric_sql(
    "pair_loss", "ln(1 + exp(b.score - a.score))"
)

EARLY_STOPPING_CURVE_SQL = f"""
WITH errors AS (
    SELECT release_date, tree_no, split_name, label_value - sum(output) OVER (
        PARTITION BY release_date, split_name, customer_no ORDER BY tree_no
    ) AS error
    FROM {build_tree_outputs_sql("split_name IN ('train', 'val') AND isfinite(label_value)")}
), curve AS (
    SELECT release_date, tree_no,
        sqrt(avg(error ** 2) FILTER (split_name = 'train')) AS train_rmse,
        sqrt(avg(error ** 2) FILTER (split_name = 'val')) AS val_rmse
    FROM (SELECT DISTINCT release_date, tree_no FROM saved_trees)
    LEFT JOIN errors USING (release_date, tree_no) GROUP BY release_date, tree_no
), gains AS (
    SELECT *, row_number() OVER trees AS place,
        place = 1 OR val_rmse < min(val_rmse) OVER (
            trees ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS gain
    FROM curve WINDOW trees AS (PARTITION BY release_date ORDER BY tree_no)
), waits AS (
    SELECT *,
        place - max(place) FILTER (gain) OVER (PARTITION BY release_date ORDER BY place) AS wait
    FROM gains
), cut AS (
    SELECT *, coalesce(
        place <= min(place) FILTER (wait >= 100) OVER (PARTITION BY release_date), true
    ) AS reached
    FROM waits
)
SELECT release_date, tree_no, train_rmse, val_rmse, reached,
    place = max(place) FILTER (gain AND reached) OVER (PARTITION BY release_date) AS is_best
FROM cut
"""

_TEST_SCORES = (
    f"(SELECT * FROM {CHURN_SCORES} WHERE split_name = 'test' AND outcome IN (0, 1))"
)

HOLDOUT_REPORT_SQL = f"""
WITH areas AS (
    SELECT release_date, model_kind, auc, coalesce(positives + negatives, 0) AS test_rows
    FROM saved_scorers
    LEFT JOIN {build_auc_sql(_TEST_SCORES, "release_date, model_kind")} USING (release_date, model_kind)
    WHERE model_kind IN ('pointwise', 'pairwise')
)
SELECT release_date, model_kind, 'auc' AS metric_name, auc AS metric_value, test_rows FROM areas
UNION ALL
SELECT release_date, model_kind, 'auc_lapsed', 1 - auc, test_rows
FROM areas WHERE model_kind = 'pairwise'
UNION ALL
SELECT release_date, 'clv', 'mse', avg((label_value - score) ** 2), count(score)
FROM (SELECT DISTINCT release_date FROM saved_trees)
LEFT JOIN {build_clv_scores_sql("split_name = 'test' AND isfinite(label_value)")} USING (release_date)
GROUP BY release_date
"""

CUSTOMER_SCORES_SQL = f"""
WITH customers AS (
    SELECT DISTINCT customer_no, {LATEST_RELEASE} AS release_date FROM {MODEL_INPUTS}
    WHERE split_name = 'pred' AND target_name IN ('churn', 'clv')
), churn AS (
    SELECT customer_no, release_date,
        max(score) FILTER (model_kind = 'pointwise') AS p_active,
        max(score) FILTER (model_kind = 'pairwise') AS lapse_score
    FROM {CHURN_SCORES} WHERE split_name = 'pred' GROUP BY customer_no, release_date
)
SELECT customer_no, release_date, p_active, lapse_score, score AS predicted_clv
FROM customers
LEFT JOIN churn USING (customer_no, release_date)
LEFT JOIN {build_clv_scores_sql("split_name = 'pred'")} USING (customer_no, release_date)
"""

VALUE_AT_RISK_SQL = f"""
SELECT row_number() OVER (ORDER BY round(value_at_risk, 6) DESC, customer_no)::INT AS rank_no, *
FROM (
    SELECT customer_no, p_active, predicted_clv, (1 - p_active) * predicted_clv AS value_at_risk
    FROM ({CUSTOMER_SCORES_SQL})
)
WHERE value_at_risk IS NOT NULL QUALIFY rank_no <= 100
"""
