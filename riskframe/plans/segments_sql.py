"""DuckDB SQL equivalents of the `segments` jobs that require no model fitting."""

from riskframe.plans.shared_sql import HISTORY_CTE, each, parsed_time_subquery, union

_RFM_EXPRS = """
    count(transaction_id) AS frequency, coalesce(fsum(amount) FILTER (amount > 0), 0) AS monetary,
    epoch_us(snapshot_time - max(started_at)) // 86400000000 AS recency"""

_RFM_CTES = f"""{HISTORY_CTE},
rfm AS (
    SELECT customer_id, snapshot_time, {_RFM_EXPRS}
    FROM (SELECT *, max(started_at) OVER () + INTERVAL 1 DAY AS snapshot_time FROM {parsed_time_subquery("history")})
    WHERE customer_id IS NOT NULL GROUP BY customer_id, snapshot_time)"""

CUSTOMER_RFM = f"WITH {_RFM_CTES} SELECT customer_id, recency, frequency, monetary, snapshot_time FROM rfm"


def _mean_rank(measure: str) -> str:
    tie_count = f"count(*) OVER (PARTITION BY {measure})"
    return f"IF({measure} IS NULL, NULL, rank() OVER (ORDER BY {measure} NULLS LAST) + ({tie_count} - 1) / 2)"


_RANKED_CTES = f"""{_RFM_CTES},
ranked AS (
    SELECT *, {_mean_rank("-recency")} AS recency_rank, {_mean_rank("frequency")} AS frequency_rank,
        {_mean_rank("round(monetary * 100)")} AS monetary_rank,
        recency_rank + frequency_rank + monetary_rank AS rfm_score
    FROM rfm)"""

RFM_SCORE = f"WITH {_RANKED_CTES} SELECT customer_id, recency_rank, frequency_rank, monetary_rank, rfm_score FROM ranked"

LEAST_ENGAGED_CUSTOMERS = f"""
WITH {_RANKED_CTES}
SELECT (row_number() OVER (ORDER BY rfm_score, customer_id))::INT AS place,
    customer_id, recency, frequency, monetary, rfm_score
FROM ranked WHERE rfm_score IS NOT NULL QUALIFY place <= 100"""

_SQUARED_DISTANCE_EXPR = each(
    "pow((@ - @_centre) / @_spread, 2)", ["recency", "frequency", "monetary"], " + "
)
_NEAREST_CLUSTER_SUBQUERY = f"(SELECT cluster_id FROM saved_centroids WHERE recency IS NOT NULL ORDER BY {_SQUARED_DISTANCE_EXPR}, 1 LIMIT 1)"
_HIGH_RISK_CLUSTER_SUBQUERY = "(SELECT cluster_id FROM saved_centroids ORDER BY frequency_centre + monetary_centre, 1 LIMIT 1)"

ASSIGN_SAVED_SEGMENTS = f"""
WITH {_RFM_CTES}
SELECT *, (cluster_id = {_HIGH_RISK_CLUSTER_SUBQUERY})::INT AS is_high_risk,
    ['Low Risk', 'High Risk'][1 + (cluster_id = {_HIGH_RISK_CLUSTER_SUBQUERY})::INT] AS cluster_label
FROM (SELECT customer_id, recency, frequency, monetary, {_NEAREST_CLUSTER_SUBQUERY} AS cluster_id FROM rfm)"""

SEGMENT_PROFILE = f"""
SELECT cluster_id, count(*) AS customers, avg(recency) AS mean_recency, avg(frequency) AS mean_frequency,
    avg(monetary) AS mean_monetary, mean_frequency + mean_monetary AS engagement_score,
    row_number() OVER (ORDER BY engagement_score, cluster_id) = 1 AS is_least_engaged
FROM ({ASSIGN_SAVED_SEGMENTS}) WHERE cluster_id IS NOT NULL GROUP BY cluster_id"""

MONTHLY_SEGMENT_MIGRATION = f"""
WITH {HISTORY_CTE},
dated AS (SELECT * FROM {parsed_time_subquery("history")} WHERE started_at IS NOT NULL),
months AS (
    SELECT date_trunc('month', started_at)::DATE AS month_start, max(started_at) AS latest,
        latest + INTERVAL 1 DAY AS snapshot_time
    FROM dated GROUP BY 1),
rfm AS (
    SELECT month_start, customer_id, {_RFM_EXPRS}
    FROM months JOIN dated ON started_at <= latest
    WHERE customer_id IS NOT NULL GROUP BY month_start, customer_id, snapshot_time),
moves AS (
    SELECT month_start, lag(to_cluster, 1, -1) OVER (PARTITION BY customer_id ORDER BY month_start) AS from_cluster,
        to_cluster
    FROM (SELECT *, {_NEAREST_CLUSTER_SUBQUERY} AS to_cluster FROM rfm))
SELECT *, count(*) AS customers FROM moves GROUP BY ALL"""

_UNPIVOT_TEMPLATE = "SELECT customer_id, '@' AS column_name, @::VARCHAR AS category FROM raw_transactions WHERE @ IS NOT NULL"
HIGH_RISK_SHARE_BY_CATEGORY = f"""
SELECT column_name, category, count(*) AS row_count, count(DISTINCT customer_id) AS customers,
    count(DISTINCT customer_id) FILTER (is_high_risk = 1) AS high_risk_customers,
    high_risk_customers / customers AS high_risk_share
FROM ({union(_UNPIVOT_TEMPLATE, ["product_category", "channel_id", "pricing_strategy"])})
JOIN ({ASSIGN_SAVED_SEGMENTS}) USING (customer_id)
WHERE cluster_id IS NOT NULL GROUP BY column_name, category"""

VALIDATE_PROXY_AGAINST_DEFAULTS = f"""
WITH loans AS (
    SELECT customer_id, max(has_defaulted) AS defaulted FROM loan_outcomes GROUP BY ALL),
classes AS (
    SELECT is_high_risk, count(*) AS customers, count(defaulted) AS borrowers,
        count(*) FILTER (defaulted = 1) AS defaulters, nullif(borrowers, 0) AS n, defaulters / n AS p,
        1.959964::DOUBLE AS z, z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) AS reach
    FROM ({ASSIGN_SAVED_SEGMENTS}) LEFT JOIN loans USING (customer_id)
    WHERE is_high_risk IS NOT NULL GROUP BY is_high_risk)
SELECT is_high_risk, customers, borrowers, defaulters, borrowers / customers AS coverage, p AS default_rate,
    (p + z * z / (2 * n) - reach) / (1 + z * z / n) AS rate_low,
    (p + z * z / (2 * n) + reach) / (1 + z * z / n) AS rate_high,
    p * sum(borrowers) OVER () / nullif(sum(defaulters) OVER (), 0) AS lift,
    defaulters / nullif(sum(defaulters) OVER (), 0) AS defaulter_share
FROM classes"""
