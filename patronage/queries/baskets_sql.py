"""DuckDB reference SQL for the queries in ``baskets``, plus shared SQL fragments."""

from __future__ import annotations

TRANSACTION_LOG = """(
    SELECT * FROM transaction_lines
    WHERE customer_no IS NOT NULL AND transaction_date IS NOT NULL AND basket_id IS NOT NULL
)"""
MIN_TRANSACTION_DATE = f"(SELECT min(transaction_date) FROM {TRANSACTION_LOG})"
MAX_TRANSACTION_DATE = f"(SELECT max(transaction_date) FROM {TRANSACTION_LOG})"
TOTAL_SPEND = "coalesce(sum(item_net_amount), 0)"
CUSTOMER_WINDOW_ASC = "PARTITION BY customer_no ORDER BY transaction_date, basket_id"
CUSTOMER_WINDOW_DESC = (
    "PARTITION BY customer_no ORDER BY transaction_date DESC, basket_id DESC"
)


def days_between(start: str, end: str) -> str:
    """Return SQL that counts the whole 24-hour periods between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) // 86400000000)"


def build_baskets_sql(transactions: str) -> str:
    """Return SQL that aggregates line items into basket totals, as decimals."""
    return f"""(
        SELECT customer_no, transaction_date, basket_id, {TOTAL_SPEND} AS basket FROM {transactions} GROUP BY ALL
    )"""


def build_visits_sql(transactions: str) -> str:
    """Return SQL that deduplicates by basket ID, keeping the earliest line item."""
    return f"""(
        SELECT basket_id, customer_no, transaction_date FROM {transactions}
        QUALIFY
            row_number() OVER (PARTITION BY basket_id ORDER BY transaction_date, customer_no) = 1
    )"""


def build_gaps_sql(transactions: str) -> str:
    """Return SQL for the number of whole days between each customer's consecutive visits."""
    return f"""(
        SELECT *, {days_between("previous_visit", "transaction_date")} AS visits
        FROM (
            SELECT *, lag(transaction_date) OVER ({CUSTOMER_WINDOW_ASC}) AS previous_visit FROM {build_visits_sql(transactions)}
        )
        WHERE previous_visit IS NOT NULL
    )"""


def build_statistics_sql(
    relation: str, group_key: str, column: str, suffix: str
) -> str:
    """Return SQL for the ten summary statistics of ``column``, grouped by ``group_key``."""
    is_constant = f"min({column}) = max({column})"
    return f"""(
        SELECT {group_key},
            avg({column}) AS mean_{suffix},
            median({column}::DOUBLE) AS median_{suffix},
            stddev_samp({column}) AS std_{suffix},
            min({column})::DOUBLE AS min_{suffix},
            max({column})::DOUBLE AS max_{suffix},
            sum({column})::DOUBLE AS sum_{suffix},
            if({is_constant}, 0, avg(d ** 3) / avg(d ** 2) ** 1.5) AS skew_{suffix},
            if({is_constant}, 0, avg(d ** 4) / avg(d ** 2) ** 2) - 3 AS kurtosis_{suffix},
            first({column} ORDER BY copies DESC, {column})::DOUBLE AS mode_{suffix},
            count(DISTINCT {column}) AS unique_{suffix}
        FROM (
            SELECT *, {column} - avg({column}) OVER (PARTITION BY {group_key}) AS d,
                count(*) OVER (PARTITION BY {group_key}, {column}) AS copies
            FROM {relation}
        )
        GROUP BY {group_key}
    )"""


def build_latest_trends_sql(series: str, column: str) -> str:
    """Return SQL for each customer's series length, latest value and latest moving averages."""
    return f"""(
        SELECT customer_no, '{column}' AS series_name, count(*) AS points,
            arg_min({column}, age)::DOUBLE AS latest,
            if(count(*) >= 3, avg({column}) FILTER (age < 3), NULL) AS ma3,
            if(count(*) >= 5, avg({column}) FILTER (age < 5), NULL) AS ma5,
            sum({column} * 0.5 ** age) / sum(0.5 ** age) AS smoothed05,
            sum({column} * 0.1 ** age) / sum(0.1 ** age) AS smoothed09
        FROM (SELECT *, row_number() OVER ({CUSTOMER_WINDOW_DESC}) - 1 AS age FROM {series})
        GROUP BY customer_no
    )"""


WINDOW_BOUNDS_SQL = f"""
WITH cutoffs AS (
    SELECT setting_name, {MAX_TRANSACTION_DATE} AS max_date, {MIN_TRANSACTION_DATE} AS min_date,
        {MAX_TRANSACTION_DATE} - to_months(months_to_predict) AS label_cutoff,
        {MIN_TRANSACTION_DATE} + to_months(months_to_predict) AS predict_start,
        {MAX_TRANSACTION_DATE} - to_months(months_to_predict + lag_months) AS train_lag_cutoff,
        {MAX_TRANSACTION_DATE} - to_months(lag_months) AS predict_lag_cutoff
    FROM run_settings
)
SELECT *,
    (SELECT count(*) FROM {TRANSACTION_LOG} WHERE transaction_date <= label_cutoff) AS train_lines,
    (SELECT count(*) FROM {TRANSACTION_LOG} WHERE transaction_date > label_cutoff) AS label_lines,
    (SELECT count(*) FROM {TRANSACTION_LOG} WHERE transaction_date >= predict_start) AS predict_lines
FROM cutoffs
"""

WINDOW_LINES_SQL = f"""
SELECT customer_no, transaction_date, basket_id, item_net_amount,
    transaction_date <= hi - INTERVAL 1 MONTH AS in_train,
    NOT in_train AS in_label,
    transaction_date >= lo + INTERVAL 1 MONTH AS in_predict,
    in_train AND transaction_date > hi - INTERVAL 2 MONTH AS in_train_lag,
    in_predict AND transaction_date > hi - INTERVAL 1 MONTH AS in_predict_lag
FROM (SELECT *, {MIN_TRANSACTION_DATE} AS lo, {MAX_TRANSACTION_DATE} AS hi FROM {TRANSACTION_LOG})
"""

BASKET_TOTALS_SQL = f"SELECT * REPLACE (basket::DOUBLE AS basket) FROM {build_baskets_sql(TRANSACTION_LOG)}"

DISTINCT_BASKETS_SQL = f"SELECT * FROM {build_visits_sql(TRANSACTION_LOG)}"

VISIT_GAPS_SQL = f"SELECT * FROM {build_gaps_sql(TRANSACTION_LOG)}"

BASKET_CONFLICTS_SQL = f"""
SELECT basket_id,
    count(DISTINCT (customer_no, transaction_date)) AS combinations,
    count(DISTINCT customer_no) AS customers,
    count(*) AS line_count,
    min(transaction_date) AS first_date,
    max(transaction_date) AS last_date,
    first(customer_no ORDER BY transaction_date, customer_no) AS owner_no,
    {TOTAL_SPEND}::DOUBLE AS amount
FROM {TRANSACTION_LOG} GROUP BY basket_id HAVING combinations > 1
"""

ROLLING_MEAN_SQL = f"""
SELECT * REPLACE (basket::DOUBLE AS basket),
    if(row_number() OVER ({CUSTOMER_WINDOW_ASC}) >= 3,
        avg(basket) OVER ({CUSTOMER_WINDOW_ASC} ROWS 2 PRECEDING), NULL) AS ma3,
    if(row_number() OVER ({CUSTOMER_WINDOW_ASC}) >= 5,
        avg(basket) OVER ({CUSTOMER_WINDOW_ASC} ROWS 4 PRECEDING), NULL) AS ma5
FROM {build_baskets_sql(TRANSACTION_LOG)}
"""

# Limit the window to 150 preceding rows: older weights are below 1e-45, which is negligible
# in a double-precision sum.
EWMA_SERIES_SQL = f"""
WITH recent AS (
    SELECT *, list_reverse(list(basket::DOUBLE) OVER ({CUSTOMER_WINDOW_ASC} ROWS 150 PRECEDING)) AS past
    FROM {build_baskets_sql(TRANSACTION_LOG)}
), weighted AS (
    SELECT *, [0.5 ** i FOR i IN range(len(past))] AS slow,
        [0.1 ** i FOR i IN range(len(past))] AS fast
    FROM recent
)
SELECT customer_no, transaction_date, basket_id, basket::DOUBLE AS basket,
    list_dot_product(past, slow) / list_sum(slow) AS ewma05,
    list_dot_product(past, fast) / list_sum(fast) AS ewma09
FROM weighted
"""

LATEST_TRENDS_SQL = f"""
SELECT * FROM {build_latest_trends_sql(build_baskets_sql(TRANSACTION_LOG), "basket")}
UNION ALL
SELECT * FROM {build_latest_trends_sql(build_gaps_sql(TRANSACTION_LOG), "visits")}
"""

_STORE_LINES = """(
    SELECT * FROM transaction_lines WHERE store_code IS NOT NULL AND item_net_amount IS NOT NULL
)"""

STORE_AMOUNT_STATS_SQL = f"SELECT * FROM {build_statistics_sql(_STORE_LINES, 'store_code', 'item_net_amount', 'amount')}"
