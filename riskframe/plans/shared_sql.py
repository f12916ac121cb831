"""Common table expressions shared by the DuckDB queries. They favour readability over performance."""

from collections.abc import Iterable

from riskframe.schema import (
    CATEGORICAL_COLUMNS,
    FEATURES,
    FIELD_TYPES,
    FIELDS,
    JSON_NAMES,
    MONEY_COLUMNS,
    TEXT,
)

TEXT_FIELDS = [name for name, dtype in FIELD_TYPES.items() if dtype == TEXT]
NUMERIC_FIELDS = [name for name in FIELDS if name not in TEXT_FIELDS]


def each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for `@` in `template` and join the results with `separator`."""
    return separator.join(template.replace("@", name) for name in names)


def union(template: str, names: Iterable[str]) -> str:
    return each(f"({template})", names, " UNION ALL ")


def parse_decimal_expr(expr: str) -> str:
    is_decimal = rf"regexp_full_match({expr}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    return f"CASE WHEN {is_decimal} AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"


def psi_term_expr(share: str, other_share: str) -> str:
    return (
        f"({share} - {other_share}) * ln(({share} + 1e-10) / ({other_share} + 1e-10))"
    )


_NAN_TO_NULL_PROJECTION = (
    f"* REPLACE ({each('IF(isnan(@), NULL, @) AS @', MONEY_COLUMNS)})"
)
HISTORY_CTE = f"history AS (SELECT {_NAN_TO_NULL_PROJECTION} FROM raw_transactions)"
FEED_CTE = f"feed AS (SELECT {_NAN_TO_NULL_PROJECTION} FROM transaction_feed)"


def parsed_time_subquery(source: str) -> str:
    """Build a subquery that parses the start time in `source` into `written` (local time) and `started_at` (UTC)."""
    return rf"""(
    SELECT *, written - to_minutes(coalesce(TRY_CAST(transaction_start_time[20:22] AS INT) * 60
        + TRY_CAST(transaction_start_time[20] || transaction_start_time[24:25] AS INT), 0)) AS started_at
    FROM (
        SELECT *, CASE WHEN transaction_start_time NOT LIKE '0000%' AND regexp_full_match(transaction_start_time,
                '\d{{4}}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
            THEN TRY_CAST(transaction_start_time[:19] AS TIMESTAMP) END AS written
        FROM {source}))"""


def amount_statistics_query(source: str) -> str:
    return f"""
    SELECT customer_id,
        coalesce(fsum(amount), 0) AS total_transaction_amount,
        coalesce(favg(amount), 0) AS average_transaction_amount,
        count(amount) AS transaction_count,
        coalesce(stddev_samp(amount), 0) AS std_dev_transaction_amount
    FROM {source} WHERE customer_id IS NOT NULL GROUP BY ALL"""


def fences(column: str, source: str) -> str:
    return f"""(
    SELECT q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM (SELECT quantile_cont({column}, 0.25) AS q1, quantile_cont({column}, 0.75) AS q3 FROM {source}))"""


def is_outlier_expr(column: str, bounds: str) -> str:
    lower = f"(SELECT lower_fence FROM {bounds})"
    upper = f"(SELECT upper_fence FROM {bounds})"
    return f"coalesce({column} < {lower} OR {column} > {upper}, false)"


CLEANED_CTES = f"""{HISTORY_CTE},
amount_fences AS {fences("amount", "history")},
after_amount AS (SELECT * FROM history WHERE NOT {is_outlier_expr("amount", "amount_fences")}),
value_fences AS {fences("transaction_value", "after_amount")},
cleaned AS (SELECT * FROM after_amount WHERE NOT {is_outlier_expr("transaction_value", "value_fences")})"""


def woe_joins(fit_source: str, target: str) -> str:
    """Build joins that add each categorical column's weight of evidence (WoE) to `target` as `by_COLUMN.weight`."""
    join_template = f"""
LEFT JOIN (
    SELECT @ AS category, count(*) FILTER (fraud_result = 1) AS p, count(*) FILTER (fraud_result = 0) AS q,
        IF(p + q < 2, 0, ln(((p + 1) / (sum(p) OVER () + 2)) / ((q + 1) / (sum(q) OVER () + 2)))) AS weight
    FROM {fit_source} GROUP BY @) AS by_@ ON by_@.category IS NOT DISTINCT FROM {target}.@"""
    return each(join_template, CATEGORICAL_COLUMNS, "")


def features(fit_source: str, target: str) -> str:
    """Build CTEs that fit the feature pipeline on `fit_source` and apply it to `target`, ending in `features`."""
    mode = "(SELECT @ FROM derived WHERE teaches AND @ IS NOT NULL GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1)"
    mean = "(SELECT IF(min(@) = max(@), min(@), favg(@)) FROM encoded WHERE teaches)"
    scale = "(SELECT IF(min(@) = max(@), 1, stddev_pop(@)) FROM encoded WHERE teaches)"
    return f"""
derived AS MATERIALIZED (
    SELECT rows.*, {each("coalesce(@, 0) AS @", FEATURES[7:11])},
        {each("@(written) AS transaction_@", ["hour", "day", "month", "year"])}
    FROM (SELECT true AS teaches, * FROM {parsed_time_subquery(fit_source)}
        UNION ALL BY NAME SELECT false AS teaches, * FROM {parsed_time_subquery(target)}) AS rows
    LEFT JOIN ({amount_statistics_query(fit_source)}) USING (customer_id)),
filled AS (SELECT * REPLACE ({each(f"coalesce(@, {mode}) AS @", FEATURES)}) FROM derived),
encoded AS MATERIALIZED (
    SELECT filled.* REPLACE ({each("IF(@ IS NULL, NULL, coalesce(by_@.weight, 0)) AS @", CATEGORICAL_COLUMNS)})
    FROM filled {woe_joins("filled WHERE teaches", "filled")}),
features AS MATERIALIZED (
    SELECT row_order, customer_id, {each(f"coalesce((@ - {mean}) / {scale}, 0) AS @", FEATURES)}
    FROM encoded WHERE NOT teaches)"""


def _request_field(json_name: str, value_expr: str) -> str:
    return f"last({value_expr} ORDER BY field.id) FILTER (field.key = '{json_name}')"


_NUMERIC_VALUE_EXPR = parse_decimal_expr("(field.value ->> '$')")
_FEATURE_FIELD_EXPRS = ", ".join(
    f"{_request_field(key, _NUMERIC_VALUE_EXPR)} AS {name}"
    for name, key in JSON_NAMES.items()
)

REQUESTS_CTES = f"""
delivered AS (
    SELECT DISTINCT request_id, received_at,
        CASE WHEN json_valid(body) THEN IF(json_type(body) = 'OBJECT', body, NULL) END AS body
    FROM scoring_requests),
parsed AS MATERIALIZED (
    SELECT * FROM delivered LEFT JOIN (
        SELECT request_id,
            {_request_field("CustomerId", "IF(field.type = 'VARCHAR', field.value ->> '$', NULL)")} AS customer_id,
            {_FEATURE_FIELD_EXPRS}
        FROM delivered, json_each(body) AS field GROUP BY request_id) USING (request_id)),
valid AS (SELECT * FROM parsed WHERE {each("@ IS NOT NULL", ["customer_id", *FEATURES], " AND ")})"""


def tree_scores_subquery(model_name: str, source: str, key: str) -> str:
    """Build a subquery that traverses the saved trees and returns `leaf_mean` and `leaf_sum` per `key` in `source`."""
    return f"""(
    WITH RECURSIVE
    vectors AS MATERIALIZED (SELECT {key}, [{", ".join(FEATURES)}] AS cells FROM {source}),
    splits AS MATERIALIZED (
        SELECT *, list_position({list(FEATURES)}, feature) AS place FROM saved_tree_nodes WHERE NOT is_leaf),
    walk AS (
        SELECT {key}, unnest((SELECT list(node_id) FROM saved_tree_nodes
            WHERE is_root AND model_name = '{model_name}')) AS node_id
        FROM {source}
        UNION ALL
        SELECT {key}, IF(cells[place] <= threshold, left_id, right_id)
        FROM walk JOIN splits USING (node_id) JOIN vectors USING ({key}))
    SELECT {key}, avg(leaf_value) AS leaf_mean, sum(leaf_value) AS leaf_sum
    FROM walk JOIN saved_tree_nodes USING (node_id) WHERE is_leaf GROUP BY ALL)"""


PREDICTION_EXPRS = "leaf_mean AS risk_probability, (leaf_mean > 0.5)::INT AS prediction"
