"""DuckDB reference queries for the final output of the request streaming jobs."""

from riskframe.plans.shared_sql import (
    PREDICTION_EXPRS,
    REQUESTS_CTES,
    tree_scores_subquery,
)

_SCORED_CTES = f"""{REQUESTS_CTES},
scored AS (SELECT * FROM parsed LEFT JOIN {tree_scores_subquery("random_forest", "valid", "request_id")} USING (request_id))"""

SCORE_REQUESTS_STREAM = f"""
WITH {_SCORED_CTES}
SELECT request_id, IF(leaf_mean IS NULL, 'rejected', 'scored') AS status,
    IF(leaf_mean IS NULL, NULL, customer_id) AS customer_id, {PREDICTION_EXPRS}
FROM scored"""

STREAM_LATEST_RISK = f"""
WITH {_SCORED_CTES}
SELECT customer_id, request_id, received_at, leaf_mean AS risk_probability FROM scored WHERE leaf_mean IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY received_at DESC, request_id DESC) = 1"""

STREAM_REQUEST_HEALTH = f"""
WITH {_SCORED_CTES}
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS request_count,
    count(*) - count(leaf_mean) AS rejected_count, count(*) FILTER (leaf_mean > 0.5) AS high_risk_count,
    avg(leaf_mean) AS mean_probability
FROM scored GROUP BY ALL"""
