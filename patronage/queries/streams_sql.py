"""DuckDB SQL for the final results of the queries in ``streams`` after all input is processed."""

from patronage.queries.baskets_sql import (
    MAX_TRANSACTION_DATE,
    TRANSACTION_LOG,
    TOTAL_SPEND,
    build_baskets_sql,
    days_between,
)
from patronage.queries.jobs_sql import CLASSIFIED_LINES
from patronage.queries.metrics_sql import (
    CHURN_PREDICTIONS,
    ACCURACY_EXPR,
    LOG_LOSS_EXPR,
)
from patronage.queries.models_sql import (
    CHURN_SCORES,
    LATEST_RELEASE,
    build_clv_scores_sql,
)

FILE_RECEIPTS_SQL = f"""
SELECT file_name,
    count(*) FILTER (verdict = 'accepted') AS accepted,
    count(*) FILTER (verdict NOT IN ('accepted', 'skipped')) AS rejected,
    count(*) FILTER (verdict = 'skipped') AS skipped,
    coalesce(sum(item_net_amount) FILTER (verdict = 'accepted'), 0)::DOUBLE AS amount,
    min(transaction_date) FILTER (verdict = 'accepted') AS first_date,
    max(transaction_date) FILTER (verdict = 'accepted') AS last_date
FROM {CLASSIFIED_LINES} GROUP BY file_name
"""

BASKET_STATISTICS_SQL = f"""
SELECT customer_no, count(*) AS baskets, sum(basket)::DOUBLE AS sum_basket,
    avg(basket) AS mean_basket, min(basket)::DOUBLE AS min_basket,
    max(basket)::DOUBLE AS max_basket, stddev_samp(basket) AS std_basket
FROM {build_baskets_sql(TRANSACTION_LOG)} GROUP BY customer_no
"""

CUSTOMER_STATUS_SQL = f"""
SELECT customer_no, max(transaction_date) AS last_day,
    {days_between("max(transaction_date)", "max(hi)")} AS last_pur,
    if(last_pur >= 14, 0, 1) AS churn,
    coalesce(sum(item_net_amount) FILTER (transaction_date > hi - INTERVAL 1 MONTH), 0)::DOUBLE
        AS clv
FROM (SELECT *, {MAX_TRANSACTION_DATE} AS hi FROM {TRANSACTION_LOG}) GROUP BY customer_no
"""

MONTHLY_ACTIVITY_SQL = f"""
SELECT customer_no, date_trunc('month', transaction_date)::DATE AS month_start,
    count(DISTINCT basket_id) AS baskets, {TOTAL_SPEND}::DOUBLE AS amount
FROM {TRANSACTION_LOG} GROUP BY 1, 2
"""

ACTIVITY_SPELLS_SQL = f"""
WITH marked AS (
    SELECT *, transaction_date >= INTERVAL 14 DAY
        + lag(transaction_date) OVER (PARTITION BY customer_no ORDER BY transaction_date) AS opens
    FROM {TRANSACTION_LOG}
), numbered AS (
    SELECT *,
        count(*) FILTER (opens) OVER (PARTITION BY customer_no ORDER BY transaction_date) AS spell
    FROM marked
)
SELECT customer_no, min(transaction_date) AS spell_start, max(transaction_date) AS spell_end,
    count(*) AS line_count, {TOTAL_SPEND}::DOUBLE AS amount,
    {MAX_TRANSACTION_DATE} >= max(transaction_date) + INTERVAL 14 DAY AS lapsed
FROM numbered GROUP BY customer_no, spell
"""

LATEST_PREDICTIONS_SQL = f"""
SELECT model_kind, split_name, customer_no, score AS prediction
FROM {CHURN_SCORES} WHERE release_date = {LATEST_RELEASE}
UNION ALL
SELECT 'clv', split_name, customer_no, score
FROM {build_clv_scores_sql("true")} WHERE release_date = {LATEST_RELEASE}
"""

WEEKLY_METRICS_SQL = f"""
SELECT model_name, date_trunc('week', scored_at)::DATE AS week_start, count(*) AS row_count,
    {ACCURACY_EXPR} AS accuracy, {LOG_LOSS_EXPR} AS log_loss
FROM {CHURN_PREDICTIONS} GROUP BY 1, 2
"""
