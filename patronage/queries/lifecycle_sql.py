"""DuckDB SQL equivalents of the queries in ``lifecycle``."""

from patronage.queries.baskets_sql import (
    MIN_TRANSACTION_DATE,
    MAX_TRANSACTION_DATE,
    TRANSACTION_LOG,
    TOTAL_SPEND,
    days_between,
)

LABELS_BY_SETTING_SQL = f"""
WITH present AS (
    SELECT setting_name, customer_no, {TOTAL_SPEND} AS clv,
        {days_between("max(transaction_date)", MAX_TRANSACTION_DATE)} < max(churn_days) AS active
    FROM (SELECT *, {MAX_TRANSACTION_DATE} - to_months(months_to_predict) AS cutoff FROM run_settings)
    JOIN {TRANSACTION_LOG} ON transaction_date > cutoff
    GROUP BY setting_name, customer_no
)
SELECT setting_name,
    count(*) FILTER (active) AS active_count,
    count(*) FILTER (NOT active) AS lapsed_count,
    (SELECT count(DISTINCT customer_no) FROM {TRANSACTION_LOG}) - count(customer_no) AS absent_count,
    coalesce(sum(clv) FILTER (active), 0)::DOUBLE AS active_clv,
    coalesce(sum(clv) FILTER (NOT active), 0)::DOUBLE AS lapsed_clv
FROM run_settings LEFT JOIN present USING (setting_name)
GROUP BY setting_name
"""

_PERIODS = f"""(
    SELECT k::INT AS months_back,
        {MAX_TRANSACTION_DATE} - to_months(k::INT + 1) AS opens, {MAX_TRANSACTION_DATE} - to_months(k::INT) AS closes
    FROM (SELECT unnest(range(date_diff('month', {MIN_TRANSACTION_DATE}, {MAX_TRANSACTION_DATE}) + 1)) AS k)
)"""

ROLLING_SNAPSHOTS_SQL = f"""
WITH activity AS (
    SELECT months_back, customer_no, closes, count(DISTINCT basket_id) AS events,
        {TOTAL_SPEND}::DOUBLE AS amount, bool_or(transaction_date > closes - INTERVAL 14 DAY) AS active
    FROM {TRANSACTION_LOG} JOIN {_PERIODS} ON transaction_date > opens AND transaction_date <= closes
    GROUP BY months_back, customer_no, closes
)
SELECT a.months_back, a.customer_no, a.closes AS cutoff, a.events AS events_lag1,
    a.amount AS amount_lag1, if(b.active, 1, 0) AS churn, coalesce(b.amount, 0) AS clv
FROM activity a
LEFT JOIN activity b ON b.customer_no = a.customer_no AND b.months_back = a.months_back - 1
WHERE a.months_back >= 1
"""

STATUS_TRANSITIONS_SQL = f"""
SELECT months_back,
    CASE WHEN earlier IS NULL THEN 'unseen'
        WHEN earlier > opens - INTERVAL 14 DAY THEN 'active' ELSE 'lapsed' END AS from_status,
    if(latest > closes - INTERVAL 14 DAY, 'active', 'lapsed') AS to_status,
    closes AS checked_at, count(*) AS customers
FROM (
    SELECT months_back, opens, closes, customer_no, max(transaction_date) AS latest,
        max(transaction_date) FILTER (transaction_date <= opens) AS earlier
    FROM {TRANSACTION_LOG} JOIN {_PERIODS} ON transaction_date <= closes
    GROUP BY months_back, opens, closes, customer_no
)
GROUP BY ALL
"""

COHORT_VALUE_SQL = f"""
WITH members AS (
    SELECT customer_no, date_trunc('month', min(transaction_date))::DATE AS cohort_month
    FROM {TRANSACTION_LOG} GROUP BY customer_no
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY cohort_month
), months AS (
    SELECT cohort_month,
        date_diff('month', cohort_month, transaction_date::DATE)::INT AS months_since,
        count(DISTINCT customer_no) AS buyers, {TOTAL_SPEND} AS spend
    FROM {TRANSACTION_LOG} JOIN members USING (customer_no) GROUP BY 1, 2
)
SELECT cohort_month, months_since, cohort_size, buyers, buyers / cohort_size AS retention,
    spend::DOUBLE AS amount,
    (sum(spend) OVER (PARTITION BY cohort_month ORDER BY months_since))::DOUBLE / cohort_size
        AS value_per_customer
FROM months JOIN sizes USING (cohort_month)
"""
