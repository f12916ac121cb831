"""DuckDB SQL equivalents of the `evaluation` jobs."""

from riskframe.plans.shared_sql import REQUESTS_CTES, psi_term_expr, union
from riskframe.schema import FEATURES

_VALID_SCORES_CTE = """usable AS (
    SELECT *, logged_score AS s, is_high_risk AS y, least(10, 1 + floor(10 * logged_score)) AS band,
        date_trunc('month', scored_at)::DATE AS month_start
    FROM holdout_scores WHERE NOT isnan(logged_score) AND is_high_risk IS NOT NULL)"""
_METRIC_COLUMNS = "accuracy, precision_score, recall_score, f1_score"


def _metrics_subquery(group_by: str, source: str = "usable") -> str:
    """Build a subquery of all metrics per group, deriving ROC AUC from the rank sum of the positive class."""
    return f"""(
    SELECT {group_by}, count(*) AS row_count, avg(s) AS mean_score, avg(y) AS observed_rate,
        count(*) FILTER (y = 1) AS positives, count(*) FILTER (y = 0) AS negatives,
        count(*) FILTER (y = 1 AND s > 0.5) AS true_pos, count(*) FILTER (y = 0 AND s > 0.5) AS false_pos,
        positives - true_pos AS false_neg, negatives - false_pos AS true_neg,
        (true_pos + true_neg) / row_count AS accuracy,
        true_pos / greatest(1, true_pos + false_pos) AS precision_score,
        true_pos / greatest(1, positives) AS recall_score,
        2 * true_pos / greatest(1, 2 * true_pos + false_pos + false_neg) AS f1_score,
        (sum(y * mean_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY s)
            + (count(*) OVER (PARTITION BY {group_by}, s) - 1) / 2 AS mean_rank
        FROM {source})
    GROUP BY {group_by})"""


CLASSIFICATION_METRICS = f"""
WITH {_VALID_SCORES_CTE} SELECT run_id, true_pos, false_pos, false_neg, true_neg, {_METRIC_COLUMNS} FROM {_metrics_subquery("run_id")}"""

ROC_AUC = f"WITH {_VALID_SCORES_CTE} SELECT run_id, positives, negatives, roc_auc FROM {_metrics_subquery('run_id')}"

_SEGMENT_TEMPLATE = (
    "SELECT *, '@' AS column_name, @ AS category FROM usable WHERE @ IS NOT NULL"
)
METRICS_BY_SEGMENT = f"""
WITH {_VALID_SCORES_CTE}, segments AS ({union(_SEGMENT_TEMPLATE, ["channel_id", "product_category"])})
SELECT run_id, column_name, category, row_count, {_METRIC_COLUMNS}, roc_auc
FROM {_metrics_subquery("run_id, column_name, category", "segments")}"""

CALIBRATION_TABLE = f"""
WITH {_VALID_SCORES_CTE}
SELECT run_id, band::INT AS band_no, count(*) AS row_count, avg(s) AS mean_score, avg(y) AS observed_rate,
    avg(pow(s - y, 2)) AS brier_score
FROM usable GROUP BY ALL"""

APPROVAL_CUTOFFS = f"""
WITH {_VALID_SCORES_CTE}
SELECT run_id, cutoff, count(*) FILTER (s <= cutoff) AS approved, avg((s <= cutoff)::INT) AS approval_rate,
    avg(y) FILTER (s <= cutoff) AS approved_bad_rate, avg((s > cutoff)::INT) FILTER (y = 1) AS bads_declined,
    avg((s > cutoff)::INT) FILTER (y = 0) AS goods_declined
FROM (SELECT *, unnest(range(1, 10)) / 10 AS cutoff FROM usable) GROUP BY ALL"""

MONTHLY_MODEL_STABILITY = f"""
WITH {_VALID_SCORES_CTE},
months AS {_metrics_subquery("run_id, month_start", "usable WHERE scored_at IS NOT NULL")},
bands AS (
    SELECT run_id, month_start, coalesce(n, 0) / row_count AS share,
        first(share) OVER (PARTITION BY run_id, band ORDER BY month_start) AS first_share
    FROM (SELECT *, unnest(range(1, 11)) AS band FROM months)
    LEFT JOIN (SELECT run_id, month_start, band, count(*) AS n FROM usable GROUP BY ALL)
        USING (run_id, month_start, band))
SELECT run_id, month_start, row_count, mean_score, observed_rate, roc_auc,
    sum({psi_term_expr("share", "first_share")}) AS psi
FROM months JOIN bands USING (run_id, month_start) GROUP BY ALL"""

MODEL_LEADERBOARD = f"""
WITH {_VALID_SCORES_CTE}
SELECT model_name, run_id, {_METRIC_COLUMNS}, roc_auc,
    roc_auc IS NOT NULL AND row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, trained_at, run_id) = 1 AS is_best
FROM (SELECT * FROM model_runs QUALIFY version_no = max(version_no) OVER (PARTITION BY model_name))
LEFT JOIN {_metrics_subquery("run_id")} USING (run_id)"""

PROMOTE_BEST_MODEL = f"""
SELECT runs.run_id, model_name, version_no, model_stage AS old_stage,
    CASE WHEN runs.run_id = winner.run_id THEN 'Production'
        WHEN winner.is_best AND model_stage = 'Production' THEN 'Archived' ELSE model_stage END AS new_stage
FROM model_runs AS runs LEFT JOIN (SELECT * FROM ({MODEL_LEADERBOARD}) WHERE is_best) AS winner USING (model_name)"""

FEATURE_DRIFT = f"""
WITH {REQUESTS_CTES},
cells AS (
    UNPIVOT (SELECT true AS is_training, {", ".join(FEATURES)} FROM training_customers
        UNION ALL SELECT false, {", ".join(FEATURES)} FROM valid)
    ON {", ".join(FEATURES)} INTO NAME feature VALUE x),
cuts AS (
    SELECT feature, [sorted[ceil(k * len(sorted) / 10)::BIGINT] FOR k IN range(1, 10)] AS cuts
    FROM (SELECT feature, list(x ORDER BY x) AS sorted FROM cells WHERE is_training GROUP BY feature)),
bins AS (
    SELECT feature, len([cut FOR cut IN cuts IF cut < x]) AS bin,
        count(*) FILTER (is_training) / nullif((SELECT count(*) FROM training_customers), 0) AS expected,
        count(*) FILTER (NOT is_training) / nullif((SELECT count(*) FROM valid), 0) AS actual
    FROM cells JOIN cuts USING (feature) GROUP BY feature, bin)
SELECT feature, (SELECT count(*) FROM training_customers) AS train_rows,
    (SELECT count(*) FROM valid) AS request_rows, sum({psi_term_expr("actual", "expected")}) AS psi
FROM (SELECT unnest({list(FEATURES)}) AS feature) LEFT JOIN bins USING (feature) GROUP BY feature"""

PRECISION_RECALL_CURVE = f"""
WITH {_VALID_SCORES_CTE},
points AS (
    SELECT run_id, row_number() OVER falling AS point_no, s AS threshold, sum(y) AS gained,
        (sum(sum(y)) OVER falling)::BIGINT AS true_pos, (sum(sum(1 - y)) OVER falling)::BIGINT AS false_pos,
        sum(sum(y)) OVER (PARTITION BY run_id) AS positives
    FROM usable GROUP BY run_id, s WINDOW falling AS (PARTITION BY run_id ORDER BY s DESC))
SELECT run_id, point_no, threshold, true_pos, false_pos, true_pos / (true_pos + false_pos) AS precision_score,
    true_pos / greatest(1, positives) AS recall_score, 2 * true_pos / (true_pos + false_pos + positives) AS f1_score,
    sum(precision_score * gained / greatest(1, positives)) OVER (PARTITION BY run_id) AS average_precision,
    row_number() OVER (PARTITION BY run_id ORDER BY f1_score DESC, threshold DESC) = 1 AS is_best
FROM points"""
