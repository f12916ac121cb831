"""DuckDB reference queries for the final output of the transaction streaming jobs."""

from riskframe.plans.scoring_sql import SCORE_NEW_TRANSACTIONS
from riskframe.plans.shared_sql import (
    CLEANED_CTES,
    FEED_CTE,
    is_outlier_expr,
    parsed_time_subquery,
)

STREAM_CLEAN_TRANSACTIONS = f"""
WITH {CLEANED_CTES}, {FEED_CTE}
SELECT row_order, transaction_id,
    CASE WHEN {is_outlier_expr("amount", "amount_fences")} THEN 'amount_outlier'
        WHEN {is_outlier_expr("transaction_value", "value_fences")} THEN 'value_outlier' ELSE 'kept' END AS status
FROM feed"""

STREAM_SCORE_TRANSACTIONS = f"""
SELECT row_order, transaction_id, scores.customer_id, risk_probability, prediction
FROM ({SCORE_NEW_TRANSACTIONS}) AS scores JOIN transaction_feed USING (row_order)"""

STREAM_CUSTOMER_RFM = f"""
WITH {FEED_CTE},
counted AS (
    SELECT * FROM {parsed_time_subquery("feed")} WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrived_at DESC, row_order DESC) = 1)
SELECT customer_id, max(started_at) AS last_time,
    1 + epoch_us((SELECT max(started_at) FROM counted) - last_time) // 86400000000 AS recency,
    count(*) AS frequency, coalesce(fsum(amount) FILTER (amount > 0), 0) AS monetary
FROM counted WHERE customer_id IS NOT NULL GROUP BY customer_id"""
