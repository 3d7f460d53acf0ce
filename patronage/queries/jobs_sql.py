"""DuckDB SQL equivalents of the queries in ``jobs``."""

from patronage.queries.baskets_sql import TRANSACTION_LOG, TOTAL_SPEND
from patronage.queries.features_sql import BASKET_PROFILE_SQL
from patronage.sources.tables import COMPONENT_COLUMNS

_NULL_MARKERS = "('', 'NA', 'NaN', 'NULL')"

CLASSIFIED_LINES = rf"""(
    SELECT file_name, line_no, raw_line,
        try_cast(f[1] AS BIGINT) AS customer_no, try_cast(f[2] AS TIMESTAMP) AS transaction_date,
        try_cast(f[3] AS BIGINT) AS basket_id, try_cast(f[4] AS DECIMAL(12, 2)) AS item_net_amount,
        CASE WHEN trim(raw_line, ' ') = '' OR f[1] = 'Customer_no' THEN 'skipped'
            WHEN len(f) < 4 THEN 'too_few_fields'
            WHEN f[1] IN {_NULL_MARKERS} THEN 'missing_customer'
            WHEN NOT regexp_full_match(f[1], '\d{{1,18}}') THEN 'bad_customer'
            WHEN f[2] IN {_NULL_MARKERS} THEN 'missing_date'
            WHEN NOT regexp_full_match(f[2], '\d{{4}}-\d\d-\d\d([ T]\d\d:[0-5]\d:[0-5]\d)?')
                OR f[2] < '0001' OR f[2][12:13] > '23' OR transaction_date IS NULL THEN 'bad_date'
            WHEN f[3] IN {_NULL_MARKERS} THEN 'missing_basket'
            WHEN NOT regexp_full_match(f[3], '\d{{1,18}}') THEN 'bad_basket'
            WHEN f[4] IN {_NULL_MARKERS} OR regexp_full_match(f[4], '-?\d{{1,10}}(\.\d\d?)?')
                THEN 'accepted'
            ELSE 'bad_amount' END AS verdict
    FROM (
        SELECT *,
            [regexp_replace(trim(x, ' '), '^"(.*)"$', '\1')
                FOR x IN string_split(raw_line, ',')] AS f
        FROM transaction_export
    )
)"""

TYPED_LOG_SQL = f"""
SELECT * EXCLUDE (raw_line, verdict) FROM {CLASSIFIED_LINES} WHERE verdict = 'accepted'
"""

REJECTED_LINES_SQL = f"""
SELECT file_name, line_no, raw_line, verdict AS reason
FROM {CLASSIFIED_LINES} WHERE verdict NOT IN ('accepted', 'skipped')
"""

STORED_BUNDLE_SQL = f"""
SELECT target_name, split_name, customer_no, {", ".join(COMPONENT_COLUMNS)}, label_value
FROM model_datasets
WHERE target_name IN ('churn', 'clv') AND split_name IN ('train', 'val', 'test', 'pred')
"""

STORED_BASKETS_SQL = f"""
SELECT customer_no, transaction_date, basket_id, {TOTAL_SPEND}::DOUBLE AS basket,
    count(*) AS line_count, max(loaded_at) AS last_loaded_at
FROM {TRANSACTION_LOG} GROUP BY customer_no, transaction_date, basket_id
"""

REFRESHED_PROFILES_SQL = f"""
SELECT *, customer_no IN (
    SELECT customer_no FROM {TRANSACTION_LOG}
    WHERE loaded_at > (SELECT max(loaded_at) FROM transaction_lines) - INTERVAL 7 DAY
) AS refreshed
FROM ({BASKET_PROFILE_SQL})
"""
