"""DuckDB SQL reference queries for the `datasets` jobs that do not use random sampling."""

from riskframe.plans.shared_sql import HISTORY_CTE

FIRST_ROW_PER_CUSTOMER = f"""
WITH {HISTORY_CTE} SELECT * FROM history QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_order) = 1"""

CLASS_BALANCE = """
SELECT is_high_risk, count(*) AS row_count, row_count / sum(row_count) OVER () AS class_share,
    (row_number() OVER (ORDER BY row_count DESC, is_high_risk))::INT AS place
FROM training_customers WHERE is_high_risk IS NOT NULL GROUP BY is_high_risk"""

STRATIFIED_FOLDS = """
SELECT customer_id, is_high_risk,
    (5 * (row_number() OVER (class ORDER BY customer_id) - 1) // count(*) OVER class)::INT AS fold_no
FROM training_customers WHERE is_high_risk IS NOT NULL WINDOW class AS (PARTITION BY is_high_risk)"""
