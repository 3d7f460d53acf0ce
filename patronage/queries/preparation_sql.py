"""DuckDB SQL equivalents of the queries in ``preparation``."""

from patronage.sources.tables import MEASURE_COLUMNS

_FEATURE_ARRAY = f"[{', '.join(MEASURE_COLUMNS)}]"
_ALL_FEATURES_FINITE = " AND ".join(f"isfinite({name})" for name in MEASURE_COLUMNS)
_FINITE_COLUMNS = ", ".join(
    f"if(isfinite({name}), {name}, NULL) AS {name}" for name in MEASURE_COLUMNS
)

TARGET_FRAMES_SQL = f"""
WITH complete AS (SELECT *, {_FEATURE_ARRAY} AS features FROM customer_frame WHERE {_ALL_FEATURES_FINITE})
SELECT 'churn' AS target_name, set_name, customer_no, features,
    if(set_name = 'train', churn::DOUBLE, NULL) AS label_value
FROM complete WHERE set_name = 'predict' OR (set_name = 'train' AND churn IN (0, 1))
UNION ALL
SELECT 'clv', set_name, customer_no, features, if(set_name = 'train', clv, NULL)
FROM complete WHERE set_name = 'predict' OR (set_name = 'train' AND isfinite(clv))
"""

_SCALED_COLUMNS = ", ".join(
    f"""({name} - (SELECT avg({name}) FROM train))
        / (SELECT if(min({name}) = max({name}), 1, stddev_pop({name})) FROM train) AS {name}"""
    for name in MEASURE_COLUMNS
)

STANDARDIZE_SQL = f"""
WITH finite AS (SELECT set_name, customer_no, {_FINITE_COLUMNS} FROM customer_frame),
    train AS MATERIALIZED (SELECT * FROM finite WHERE set_name = 'train')
SELECT set_name, customer_no, {_SCALED_COLUMNS} FROM finite
"""

ABS_CORRELATIONS_SQL = f"""
WITH cells AS (
    SELECT customer_no, unnest({list(MEASURE_COLUMNS)}) AS feature, unnest({_FEATURE_ARRAY}) AS x
    FROM (SELECT customer_no, {_FINITE_COLUMNS} FROM customer_frame WHERE set_name = 'train')
), paired AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b,
        if(b.x IS NULL, NULL, a.x) AS x, if(a.x IS NULL, NULL, b.x) AS y
    FROM cells a JOIN cells b USING (customer_no)
)
SELECT feature_a, feature_b, count(x) AS pair_rows,
    if(min(x) < max(x) AND min(y) < max(y), abs(corr(x, y)), NULL) AS abs_corr
FROM paired GROUP BY feature_a, feature_b
"""

NONREDUNDANT_CORRELATIONS_SQL = f"""
SELECT * FROM ({ABS_CORRELATIONS_SQL}) WHERE feature_a < feature_b
"""

TOP_CORRELATIONS_SQL = f"""
SELECT row_number() OVER (ORDER BY round(abs_corr, 9) DESC NULLS LAST, feature_a, feature_b)::INT
        AS rank_no,
    feature_a, feature_b, abs_corr
FROM ({NONREDUNDANT_CORRELATIONS_SQL}) QUALIFY rank_no <= 5
"""
