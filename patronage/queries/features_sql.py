"""DuckDB reference SQL for the queries in ``features``."""

from __future__ import annotations

from patronage.queries.baskets_sql import (
    MAX_TRANSACTION_DATE,
    TRANSACTION_LOG,
    TOTAL_SPEND,
    WINDOW_LINES_SQL,
    build_baskets_sql,
    days_between,
    build_gaps_sql,
    build_latest_trends_sql,
    build_statistics_sql,
    build_visits_sql,
)


def _build_window_sql(window_flag: str) -> str:
    return f"(SELECT * FROM ({WINDOW_LINES_SQL}) WHERE {window_flag})"


def _build_profile_sql(series: str, column: str, smooth: bool) -> str:
    slow_ewma, fast_ewma = (
        ("smoothed05", "smoothed09") if smooth else ("latest", "latest")
    )
    return f"""(
        SELECT s.*, {slow_ewma} AS ewma05_{column}, {fast_ewma} AS ewma09_{column},
            ma3 AS ma3_{column}, ma5 AS ma5_{column}
        FROM {build_statistics_sql(series, "customer_no", column, column)} s
        JOIN {build_latest_trends_sql(series, column)} USING (customer_no)
    )"""


def _build_behaviour_sql(transactions: str, smooth: bool) -> str:
    return f"""(
        SELECT * FROM {_build_profile_sql(build_baskets_sql(transactions), "basket", smooth)}
        JOIN {_build_profile_sql(build_gaps_sql(transactions), "visits", smooth)} USING (customer_no)
    )"""


def _build_complete_behaviour_sql(smooth: bool) -> str:
    return f"""
    WITH train_lines AS MATERIALIZED {_build_window_sql("in_train")},
        predict_lines AS MATERIALIZED {_build_window_sql("in_predict")}
    SELECT * FROM (
        SELECT 'train' AS set_name, * FROM {_build_behaviour_sql("train_lines", smooth)}
        UNION ALL
        SELECT 'predict', * FROM {_build_behaviour_sql("predict_lines", smooth)}
    )
    WHERE COLUMNS(*) IS NOT NULL
    """


BASKET_PROFILE_SQL = f"SELECT * FROM {_build_profile_sql(build_baskets_sql(TRANSACTION_LOG), 'basket', smooth=False)}"

BEHAVIOUR_FEATURES_SQL = (
    f"SELECT * FROM {_build_behaviour_sql(TRANSACTION_LOG, smooth=False)}"
)

TRAIN_PREDICT_FEATURES_SQL = _build_complete_behaviour_sql(smooth=False)

LAGGED_FEATURES_SQL = f"""
SELECT set_name, customer_no, count(DISTINCT basket_id) AS events_lag1,
    {TOTAL_SPEND}::DOUBLE AS amount_lag1
FROM (
    SELECT 'train' AS set_name, * FROM {_build_window_sql("in_train_lag")}
    UNION ALL
    SELECT 'predict', * FROM {_build_window_sql("in_predict_lag")}
)
GROUP BY ALL
"""

LABEL_TABLE_SQL = f"""
SELECT customer_no, last_day, last_pur, if(last_pur >= 14, 0, 1) AS churn, clv
FROM (
    SELECT customer_no, max(transaction_date) AS last_day, {TOTAL_SPEND}::DOUBLE AS clv,
        {days_between("max(transaction_date)", MAX_TRANSACTION_DATE)} AS last_pur
    FROM {_build_window_sql("in_label")} GROUP BY customer_no
)
"""


def _build_model_sets_sql(smooth: bool) -> str:
    return f"""
    SELECT f.*, events_lag1, amount_lag1, churn, clv
    FROM ({_build_complete_behaviour_sql(smooth)}) f
    JOIN ({LAGGED_FEATURES_SQL}) USING (set_name, customer_no)
    LEFT JOIN (SELECT 'train' AS set_name, * FROM ({LABEL_TABLE_SQL})) USING (set_name, customer_no)
    WHERE f.set_name = 'predict' OR churn IS NOT NULL
    """


MODEL_SETS_SQL = _build_model_sets_sql(smooth=False)

MODEL_SETS_SMOOTHED_SQL = _build_model_sets_sql(smooth=True)

MODEL_SETS_WITH_LAPSED_SQL = f"""
SELECT f.*, coalesce(events_lag1, 0) AS events_lag1, coalesce(amount_lag1, 0) AS amount_lag1,
    if(f.set_name = 'train', coalesce(l.churn, 0), NULL) AS churn,
    if(f.set_name = 'train', coalesce(l.clv, 0), NULL) AS clv
FROM ({TRAIN_PREDICT_FEATURES_SQL}) f
LEFT JOIN ({LAGGED_FEATURES_SQL}) USING (set_name, customer_no)
LEFT JOIN ({LABEL_TABLE_SQL}) l USING (customer_no)
"""

CUSTOMER_ELIGIBILITY_SQL = f"""
WITH visits AS (
    SELECT customer_no, count(*) AS n FROM {build_visits_sql(_build_window_sql("in_train"))} GROUP BY customer_no
)
SELECT customer_no, coalesce(max(n), 0) AS train_visits,
    CASE WHEN NOT bool_or(in_train) THEN 'no_history'
        WHEN train_visits < 6 THEN 'few_visits'
        WHEN NOT bool_or(in_train_lag) THEN 'idle_in_lag'
        WHEN NOT bool_or(in_label) THEN 'no_label'
        ELSE 'kept' END AS status
FROM ({WINDOW_LINES_SQL}) LEFT JOIN visits USING (customer_no)
GROUP BY customer_no
"""

_FEATURE_VALUES = f"""(
    UNPIVOT (
        SELECT set_name, COLUMNS(* EXCLUDE (set_name, customer_no))::DOUBLE FROM ({MODEL_SETS_SQL})
    )
    ON COLUMNS(* EXCLUDE (set_name, churn, clv)) INTO NAME feature_name VALUE x
)"""

FEATURE_DRIFT_SQL = f"""
SELECT feature_name,
    avg(x) FILTER (set_name = 'train') AS train_mean,
    stddev_pop(x) FILTER (set_name = 'train') AS train_std,
    avg(x) FILTER (set_name = 'predict') AS predict_mean,
    stddev_pop(x) FILTER (set_name = 'predict') AS predict_std,
    (predict_mean - train_mean)
        / if(count(DISTINCT x) FILTER (set_name = 'train') = 1, 1, train_std) AS mean_shift
FROM {_FEATURE_VALUES} GROUP BY feature_name
"""

FEATURE_LABEL_CORRELATIONS_SQL = f"""
SELECT feature_name, target_name, count(*) AS customers,
    if(min(x) < max(x) AND min(y) < max(y), abs(corr(x, y)), NULL) AS abs_corr
FROM (UNPIVOT {_FEATURE_VALUES} ON churn, clv INTO NAME target_name VALUE y)
WHERE set_name = 'train' GROUP BY feature_name, target_name
"""
