"""DuckDB SQL equivalents of the `scoring` jobs."""

from riskframe.plans.shared_sql import (
    FEED_CTE,
    HISTORY_CTE,
    PREDICTION_EXPRS,
    REQUESTS_CTES,
    features,
    tree_scores_subquery,
)
from riskframe.schema import FEATURES, JSON_NAMES

_INVALID_FIELD_EXPRS = ", ".join(
    f"IF({column} IS NULL, '{json_key}', NULL)"
    for column, json_key in {"customer_id": "CustomerId", **JSON_NAMES}.items()
)
VALIDATE_SCORING_REQUESTS = f"""
WITH {REQUESTS_CTES}
SELECT request_id, bad = [] AS is_valid, len(bad)::INT AS bad_count,
    coalesce(array_to_string(bad, ','), '') AS bad_fields
FROM (SELECT *, IF(body IS NULL, ['body'], [name FOR name IN [{_INVALID_FIELD_EXPRS}] IF name IS NOT NULL]) AS bad FROM parsed)"""

SCORE_REQUESTS_BATCH = f"""
WITH {REQUESTS_CTES}
SELECT request_id, customer_id, {PREDICTION_EXPRS}
FROM valid JOIN {tree_scores_subquery("random_forest", "valid", "request_id")} USING (request_id)"""

_CONTRIBUTIONS_CTE = f"""contributions AS (
    SELECT request_id, customer_id, feature, x * weight AS contribution
    FROM (UNPIVOT valid ON {", ".join(FEATURES)} INTO NAME feature VALUE x)
    JOIN saved_coefficients ON term = feature)"""

SHADOW_SCORE_MODELS = f"""
WITH {REQUESTS_CTES}, {_CONTRIBUTIONS_CTE},
scores AS (
    SELECT request_id, customer_id,
        1 / (1 + exp(-total - (SELECT weight FROM saved_coefficients WHERE term = 'intercept')))
            AS logistic_probability,
        forest.leaf_mean AS forest_probability, 1 / (1 + exp(-boosting.leaf_sum)) AS boosting_probability
    FROM (SELECT request_id, customer_id, sum(contribution) AS total FROM contributions GROUP BY ALL)
    JOIN {tree_scores_subquery("random_forest", "valid", "request_id")} AS forest USING (request_id)
    JOIN {tree_scores_subquery("gradient_boosting", "valid", "request_id")} AS boosting USING (request_id))
SELECT *, (logistic_probability > 0.5)::INT + (forest_probability > 0.5)::INT + (boosting_probability > 0.5)::INT
    IN (0, 3) AS models_agree
FROM scores"""

SCORE_NEW_TRANSACTIONS = f"""
WITH {HISTORY_CTE}, {FEED_CTE}, {features("history", "feed")}
SELECT row_order, customer_id, {PREDICTION_EXPRS}
FROM features JOIN {tree_scores_subquery("random_forest", "features", "row_order")} USING (row_order)"""

LOGISTIC_REASON_CODES = f"""
WITH {REQUESTS_CTES}, {_CONTRIBUTIONS_CTE}
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY contribution DESC, feature))::INT AS place,
    customer_id, feature, contribution
FROM contributions WHERE contribution > 0 QUALIFY place <= 3"""

FOREST_ICE_CURVES = f"""
WITH varied AS (
    SELECT * EXCLUDE (transaction_count), unnest([1, 2, 3, 4, 5]) AS point_no,
        unnest([-0.5, 0, 0.5, 1, 2])::DOUBLE AS transaction_count
    FROM training_customers)
SELECT customer_id, point_no, transaction_count AS point_value, leaf_mean AS risk_probability,
    avg(leaf_mean) OVER (PARTITION BY point_no) AS mean_probability
FROM varied JOIN {tree_scores_subquery("random_forest", "varied", "customer_id, point_no")} USING (customer_id, point_no)"""
