"""DuckDB SQL equivalents of the `features` jobs."""

from riskframe.plans.shared_sql import (
    FEED_CTE,
    HISTORY_CTE,
    amount_statistics_query,
    psi_term_expr,
    each,
    woe_joins,
    features,
    parsed_time_subquery,
    union,
)
from riskframe.schema import CATEGORICAL_COLUMNS, FEATURES, MONEY_COLUMNS

CUSTOMER_STATS = f"WITH {HISTORY_CTE} {amount_statistics_query('history')}"

DEBIT_CREDIT_TOTALS = f"""
WITH {HISTORY_CTE}
SELECT customer_id,
    count(*) FILTER (amount > 0) AS debit_count, coalesce(sum(amount) FILTER (amount > 0), 0) AS debit_total,
    count(*) FILTER (amount < 0) AS credit_count, coalesce(sum(-amount) FILTER (amount < 0), 0) AS credit_total
FROM history WHERE customer_id IS NOT NULL GROUP BY ALL"""

ATTACH_CUSTOMER_STATS = f"""
SELECT row_order, customer_id, {each("coalesce(@, 0) AS @", FEATURES[7:11])}
FROM transaction_feed LEFT JOIN ({CUSTOMER_STATS}) USING (customer_id)"""

DATETIME_PARTS = f"""
SELECT row_order,
    CASE WHEN transaction_start_time IS NULL THEN 'missing' WHEN written IS NULL THEN 'unreadable' ELSE 'ok' END
        AS time_status,
    started_at, {each("@(written)::INT AS transaction_@", ["hour", "day", "month", "year"])}
FROM {parsed_time_subquery("raw_transactions")}"""

_MODE_TEMPLATE = "(SELECT @ FROM history WHERE @ IS NOT NULL GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1)"
IMPUTE_MODE = f"""
WITH {HISTORY_CTE}, {FEED_CTE}
SELECT row_order, customer_id, {each(f"coalesce(@, {_MODE_TEMPLATE}) AS @", FEATURES[:7])} FROM feed"""

WOE_ENCODE = f"""
SELECT row_order, {each("coalesce(by_@.weight, 0) AS @", CATEGORICAL_COLUMNS)}
FROM transaction_feed {woe_joins("raw_transactions", "transaction_feed")}"""

_STANDARD_SCALE_TEMPLATE = """
    (@ - (SELECT IF(min(@) = max(@), min(@), favg(@)) FROM history))
    / (SELECT IF(min(@) = max(@), 1, stddev_pop(@)) FROM history) AS @"""
STANDARD_SCALE = f"""
WITH {HISTORY_CTE}, {FEED_CTE}
SELECT row_order, customer_id, {each(_STANDARD_SCALE_TEMPLATE, ["country_code", "amount", "transaction_value", "pricing_strategy"])}
FROM feed"""

_SIGNED_LOG_TEMPLATE = "sign(@) * ln(1 + abs(@))"
_IQR_TEMPLATE = f"quantile_cont({_SIGNED_LOG_TEMPLATE}, 0.75) - quantile_cont({_SIGNED_LOG_TEMPLATE}, 0.25)"
_ROBUST_SCALE_TEMPLATE = f"({_SIGNED_LOG_TEMPLATE} - (SELECT median({_SIGNED_LOG_TEMPLATE}) FROM history)) / (SELECT IF({_IQR_TEMPLATE} = 0, 1, {_IQR_TEMPLATE}) FROM history) AS @"
ROBUST_SCALE_MONEY = f"WITH {HISTORY_CTE}, {FEED_CTE} SELECT row_order, customer_id, {each(_ROBUST_SCALE_TEMPLATE, MONEY_COLUMNS)} FROM feed"

APPLY_FITTED_FEATURES = f"WITH {HISTORY_CTE}, {FEED_CTE}, {features('history', 'feed')} SELECT * FROM features"


def _woe_query(source_query: str) -> str:
    """Build the weight of evidence query over a source with `feature`, `category` and `target` columns."""
    return f"""
SELECT *, ln((good_share + 1e-10) / (bad_share + 1e-10)) AS woe, {psi_term_expr("good_share", "bad_share")} AS iv
FROM (
    SELECT feature, category, count(*) AS total_count,
        count(*) FILTER (target = 1) AS bad_count, count(*) FILTER (target = 0) AS good_count,
        good_count / nullif(sum(good_count) OVER (PARTITION BY feature), 0) AS good_share,
        bad_count / nullif(sum(bad_count) OVER (PARTITION BY feature), 0) AS bad_share
    FROM ({source_query}) WHERE category IS NOT NULL AND target IN (0, 1) GROUP BY feature, category)"""


_WOE_COLUMNS = [*CATEGORICAL_COLUMNS, "provider_id", "product_id"]
WOE_TABLE = _woe_query(
    union(
        "SELECT '@' AS feature, @::VARCHAR AS category, fraud_result AS target FROM raw_transactions",
        _WOE_COLUMNS,
    )
)

INFORMATION_VALUE = f"""
SELECT feature, count(category) AS categories, coalesce(sum(iv), 0) AS information_value
FROM (SELECT unnest({_WOE_COLUMNS}) AS feature) LEFT JOIN ({WOE_TABLE}) USING (feature) GROUP BY feature"""

_DECILES_TEMPLATE = """
    SELECT '@' AS feature, 10 * (rank() OVER (ORDER BY @) - 1) // count(*) OVER () AS category,
        is_high_risk AS target
    FROM training_customers WHERE is_high_risk IS NOT NULL"""
BINNED_INFORMATION_VALUE = f"""
SELECT feature, count(category)::INT AS bins, coalesce(sum(iv), 0) AS information_value
FROM (SELECT unnest({list(FEATURES)}) AS feature) LEFT JOIN ({_woe_query(union(_DECILES_TEMPLATE, FEATURES))}) USING (feature)
GROUP BY feature"""
