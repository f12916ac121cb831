"""DuckDB SQL equivalents of the `exploration` jobs."""

from riskframe.plans.shared_sql import (
    CLEANED_CTES,
    HISTORY_CTE,
    NUMERIC_FIELDS,
    TEXT_FIELDS,
    fences,
    is_outlier_expr,
    union,
)

_UNPIVOT_TEMPLATE = "SELECT row_order, '@' AS column_name, @::DOUBLE AS x FROM history WHERE @ IS NOT NULL"
_UNPIVOTED_CTES = (
    f"{HISTORY_CTE}, cells AS ({union(_UNPIVOT_TEMPLATE, NUMERIC_FIELDS)})"
)

NUMERIC_HISTOGRAMS = f"""
WITH {_UNPIVOTED_CTES},
ranges AS (
    SELECT column_name, IF(min(x) = max(x), 0.5, 0) AS pad, min(x) - pad AS lo, max(x) + pad AS hi
    FROM cells GROUP BY column_name),
filled AS (
    SELECT column_name, least(30, 1 + floor(30 * (x - lo) / (hi - lo))) AS bin_no, count(*) AS n
    FROM cells JOIN ranges USING (column_name) GROUP BY ALL)
SELECT column_name, bin_no::INT AS bin_no, lo + (bin_no - 1) * (hi - lo) / 30 AS bin_low,
    lo + bin_no * (hi - lo) / 30 AS bin_high, coalesce(n, 0) AS row_count
FROM (SELECT *, unnest(range(1, 31)) AS bin_no FROM ranges) LEFT JOIN filled USING (column_name, bin_no)"""

KERNEL_DENSITY = f"""
WITH {_UNPIVOTED_CTES},
shapes AS (
    SELECT column_name, count(*) AS n, min(x) AS lo, max(x) AS hi, stddev_samp(x) * pow(count(*), -0.2) AS h
    FROM cells GROUP BY column_name HAVING lo < hi),
points AS (
    SELECT *, lo + (point_no - 1) * (hi - lo) / 199 AS point_value
    FROM (SELECT *, unnest(range(1, 201))::INT AS point_no FROM shapes)),
curves AS (
    SELECT column_name, point_no, point_value,
        avg(exp(-pow((point_value - x) / h, 2) / 2) / (h * sqrt(2 * pi())) * n * (hi - lo) / 30) AS height
    FROM points JOIN cells USING (column_name) GROUP BY ALL)
SELECT * REPLACE (IF(height < 1e-12, 0, height) AS height) FROM curves"""

_CATEGORY_COUNTS_TEMPLATE = """
    SELECT '@' AS column_name, @ AS category, count(*) AS row_count
    FROM raw_transactions WHERE @ IS NOT NULL GROUP BY @ QUALIFY count(*) OVER () <= 30"""
CATEGORY_COUNTS = union(_CATEGORY_COUNTS_TEMPLATE, TEXT_FIELDS)

BOX_STATS = f"""
WITH {_UNPIVOTED_CTES},
boxes AS (
    SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3,
        q3 - q1 AS iqr, q1 - 1.5 * iqr AS lower_fence, q3 + 1.5 * iqr AS upper_fence
    FROM cells GROUP BY column_name)
SELECT boxes.*, min(least(x, q1)) FILTER (x >= lower_fence) AS lower_whisker,
    max(greatest(x, q3)) FILTER (x <= upper_fence) AS upper_whisker,
    count(*) FILTER (x < lower_fence) AS low_outliers, count(*) FILTER (x > upper_fence) AS high_outliers
FROM boxes JOIN cells USING (column_name) GROUP BY ALL"""

_CORRELATIONS = f"""
WITH {_UNPIVOTED_CTES},
pairs AS (
    SELECT column_name AS column_a, unnest(names) AS column_b
    FROM (SELECT column_name, list(column_name) OVER () AS names FROM cells GROUP BY column_name)),
measured AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) AS n,
        IF(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
    FROM cells a JOIN cells b USING (row_order) GROUP BY ALL)
SELECT column_a, column_b, coalesce(n, 0) AS pair_rows, correlation
FROM pairs LEFT JOIN measured USING (column_a, column_b)"""
CORRELATION_MATRIX = f"SELECT * FROM ({_CORRELATIONS}) QUALIFY count(*) OVER () > 1"

EDA_REPORT = f"""
SELECT column_name, 'category' AS statistic, category AS item, row_count::DOUBLE AS figure FROM ({CATEGORY_COUNTS})
UNION ALL SELECT column_name, 'bin', bin_no::VARCHAR, row_count FROM ({NUMERIC_HISTOGRAMS})
UNION ALL SELECT column_name, 'density', point_no::VARCHAR, height FROM ({KERNEL_DENSITY})
UNION ALL SELECT column_a, 'correlation', column_b, correlation FROM ({_CORRELATIONS})
UNION ALL
SELECT column_name,
    unnest(['q1', 'median', 'q3', 'lower_fence', 'upper_fence', 'lower_whisker', 'upper_whisker', 'outliers']), '',
    unnest([q1, q2, q3, lower_fence, upper_fence, lower_whisker, upper_whisker, low_outliers + high_outliers])
FROM ({BOX_STATS})"""

OUTLIER_FLAGS = f"""
WITH {HISTORY_CTE}
SELECT row_order, {is_outlier_expr("amount", fences("amount", "history"))} AS amount_outlier,
    {is_outlier_expr("transaction_value", fences("transaction_value", "history"))} AS value_outlier
FROM history"""

OUTLIER_REMOVAL_REPORT = f"""
WITH {CLEANED_CTES},
steps AS (
    SELECT 1 AS step_no, 'amount' AS column_name, *,
        (SELECT count(*) FROM history) AS rows_in, (SELECT count(*) FROM after_amount) AS rows_left
    FROM amount_fences
    UNION ALL
    SELECT 2, 'transaction_value', *, (SELECT count(*) FROM after_amount), (SELECT count(*) FROM cleaned)
    FROM value_fences)
SELECT * EXCLUDE (rows_left), rows_in - rows_left AS rows_removed,
    100 * rows_removed / nullif(rows_in, 0) AS removed_pct, rows_left
FROM steps"""
