"""DuckDB SQL equivalents of the `profiling` jobs."""

from riskframe.plans.shared_sql import HISTORY_CTE, TEXT_FIELDS, union
from riskframe.schema import FIELDS, MONEY_COLUMNS, HIGH_CARDINALITY_IDS

TABLE_OVERVIEW = """
SELECT column_name, (row_number() OVER ())::INT AS column_no,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE 'double' END AS data_type,
    column_type <> 'VARCHAR' AS is_numeric,
    (SELECT count(*) FROM raw_transactions) AS row_count, (count(*) OVER ())::INT AS column_count
FROM (DESCRIBE SELECT * EXCLUDE (row_order) FROM raw_transactions)"""

HEAD_ROWS = f"WITH {HISTORY_CTE} SELECT * FROM history ORDER BY row_order LIMIT 5"

SELECT_COLUMNS = f"""
WITH {HISTORY_CTE}
SELECT row_order, customer_id, transaction_start_time, product_category, amount, fraud_result FROM history"""

_SUMMARY_TEMPLATE = """
    SELECT '@' AS column_name, count(@) AS value_count, favg(@) AS mean_value, stddev_samp(@) AS std_value,
        min(@) AS min_value, quantile_cont(@, 0.25) AS q1, quantile_cont(@, 0.5) AS q2,
        quantile_cont(@, 0.75) AS q3, max(@) AS max_value
    FROM history"""
NUMERIC_SUMMARY = f"WITH {HISTORY_CTE} {union(_SUMMARY_TEMPLATE, MONEY_COLUMNS)}"

_TOP_FIVE_TEMPLATE = """
    SELECT '@' AS column_name, (row_number() OVER (ORDER BY count(*) DESC, @))::INT AS place, @ AS category,
        count(*) AS row_count, count(*) OVER () AS distinct_count
    FROM raw_transactions WHERE @ IS NOT NULL GROUP BY @ QUALIFY place <= 5"""
CATEGORICAL_SUMMARY = union(
    _TOP_FIVE_TEMPLATE,
    [name for name in TEXT_FIELDS if name not in HIGH_CARDINALITY_IDS],
)

_MISSING_VALUES_TEMPLATE = """
    SELECT '@' AS column_name, count(*) - count(@) AS missing_count,
        100 * missing_count / nullif(count(*), 0) AS missing_pct
    FROM history"""
MISSING_VALUES = f"WITH {HISTORY_CTE} {union(_MISSING_VALUES_TEMPLATE, FIELDS)}"

DUPLICATE_COUNTS = f"""
WITH {HISTORY_CTE}
SELECT compared_on, distinct_rows, (SELECT count(*) FROM history) - distinct_rows AS duplicate_rows
FROM (
    SELECT 'all_fields' AS compared_on, count(*) AS distinct_rows
    FROM (SELECT DISTINCT * EXCLUDE (row_order) FROM history)
    UNION ALL SELECT 'transaction_id', count(*) FROM (SELECT DISTINCT transaction_id FROM history)
    UNION ALL SELECT 'customer_id', count(*) FROM (SELECT DISTINCT customer_id FROM history))"""

COLUMN_CARDINALITY = f"""
WITH {HISTORY_CTE}
SELECT *, (row_number() OVER (ORDER BY distinct_count, column_name))::INT AS place
FROM ({union("SELECT '@' AS column_name, count(DISTINCT @) AS distinct_count FROM history", FIELDS)})"""

PROFILE_REPORT = f"""
WITH overview AS ({TABLE_OVERVIEW}),
figures AS (
    SELECT '*' AS column_name, unnest(['rows', 'columns', 'duplicate_rows']) AS statistic,
        unnest([distinct_rows + duplicate_rows, {len(FIELDS)}, duplicate_rows])::DOUBLE AS figure
    FROM ({DUPLICATE_COUNTS}) WHERE compared_on = 'all_fields'
    UNION ALL
    SELECT column_name, unnest(['missing', 'missing_pct']), unnest([missing_count, missing_pct])
    FROM ({MISSING_VALUES})
    UNION ALL SELECT column_name, 'distinct', distinct_count FROM ({COLUMN_CARDINALITY})
    UNION ALL
    SELECT column_name, unnest(['count', 'mean', 'std', 'min', 'q1', 'median', 'q3', 'max']),
        unnest([value_count, mean_value, std_value, min_value, q1, q2, q3, max_value])
    FROM ({NUMERIC_SUMMARY}))
SELECT column_name, statistic, NULL AS detail, figure FROM figures
UNION ALL SELECT column_name, 'kind', IF(is_numeric, 'numeric', 'text'), NULL FROM overview
UNION ALL SELECT column_name, 'top_' || place, category, row_count FROM ({CATEGORICAL_SUMMARY})"""
