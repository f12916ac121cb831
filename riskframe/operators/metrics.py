"""Binary classification metrics for any number of groups at once. Rows missing a score or label are ignored."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    struct,
)

from riskframe.functions.numbers import to_double
from riskframe.functions.scores import DECISION_THRESHOLD, ratio_or_zero, score_band
from riskframe.functions.sql import double
from riskframe.operators.joins import lookup_join
from riskframe.operators.ranking import partition_by_range, with_running_totals
from riskframe.schema import LABEL, PROBABILITY
from riskframe.sources.workspace import materialize

THRESHOLD_METRICS = ("accuracy", "precision_score", "recall_score", "f1_score")
METRICS = (*THRESHOLD_METRICS, "roc_auc")

# SQL for each confusion matrix cell, given the `positives` and `negatives` counts at a `score`.
_CONFUSION_MATRIX_SQL = {
    "true_pos": f"IF(score > {DECISION_THRESHOLD}D, positives, 0)",
    "false_pos": f"IF(score > {DECISION_THRESHOLD}D, negatives, 0)",
    "false_neg": f"IF(score > {DECISION_THRESHOLD}D, 0, positives)",
    "true_neg": f"IF(score > {DECISION_THRESHOLD}D, 0, negatives)",
}


def to_outcome_counts(
    rows: DataFrame, groups: Sequence[str], score: str, label: str
) -> DataFrame:
    """Project valid rows to `groups`, `score` and the 0/1 indicators `positives` and `negatives`."""
    is_positive = col(label).cast("long")
    return rows.select(
        *groups,
        to_double(score).alias("score"),
        is_positive.alias("positives"),
        (1 - is_positive).alias("negatives"),
    ).filter("score IS NOT NULL AND positives IN (0, 1)")


def _count_outcomes_by_score(
    rows: DataFrame, groups: Sequence[str], score: str, label: str
) -> DataFrame:
    by_score = to_outcome_counts(rows, groups, score, label).groupBy(*groups, "score")
    return by_score.agg(
        F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
    )


def _with_threshold_metrics(confusion_counts: DataFrame) -> DataFrame:
    true_pos, false_pos, false_neg, true_neg = map(col, _CONFUSION_MATRIX_SQL)
    return confusion_counts.withColumns(
        {
            "accuracy": ratio_or_zero(
                true_pos + true_neg, true_pos + false_pos + false_neg + true_neg
            ),
            "precision_score": ratio_or_zero(true_pos, true_pos + false_pos),
            "recall_score": ratio_or_zero(true_pos, true_pos + false_neg),
            "f1_score": ratio_or_zero(
                2 * true_pos, 2 * true_pos + false_pos + false_neg
            ),
        }
    )


def threshold_metrics(
    rows: DataFrame,
    groups: Sequence[str] = (),
    score: str = PROBABILITY,
    label: str = LABEL,
) -> DataFrame:
    """Compute confusion counts, accuracy, and class 1 precision, recall and F1. A zero denominator gives 0."""
    aggregates = [
        expr(f"sum({sql}) AS {name}") for name, sql in _CONFUSION_MATRIX_SQL.items()
    ]
    return _with_threshold_metrics(
        to_outcome_counts(rows, groups, score, label).groupBy(*groups).agg(*aggregates)
    )


def area_under_roc(
    rows: DataFrame,
    groups: Sequence[str] = (),
    score: str = PROBABILITY,
    label: str = LABEL,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute `positives`, `negatives` and exact `roc_auc` per group. Ties count half; AUC is null if a class is absent.

    Distinct scores are range-partitioned to spread large groups across all tasks. Pairs within a range are counted
    locally, and pairs across ranges are derived from the range totals. `totals` holds additional expressions over
    `score`, `positives` and `negatives` to sum in the same pass.
    """
    totals = {
        "positives": col("positives"),
        "negatives": col("negatives"),
        **(totals or {}),
    }

    def count_concordant_pairs(partition_by: Sequence[str], order_by: str) -> Column:
        preceding = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return col("positives").cast("double") * coalesce(
            F.sum("negatives").over(preceding), lit(0)
        )

    by_range = (
        partition_by_range(
            _count_outcomes_by_score(rows, groups, score, label), *groups, "score"
        )
        .withColumn(
            "wins",
            count_concordant_pairs([*groups, "range_no"], "score")
            + expr("positives * (negatives / 2)"),
        )
        .groupBy(*groups, "range_no")
        .agg(
            F.sum("wins").alias("wins"),
            *[F.sum(total).alias(name) for name, total in totals.items()],
        )
    )
    return (
        by_range.withColumn(
            "wins", col("wins") + count_concordant_pairs(groups, "range_no")
        )
        .groupBy(*groups)
        .agg(*[F.sum(name).alias(name) for name in (*totals, "wins")])
        .withColumn("roc_auc", expr("try_divide(wins, DOUBLE(positives) * negatives)"))
        .drop("wins")
    )


def evaluate(
    rows: DataFrame,
    groups: Sequence[str] = (),
    score: str = PROBABILITY,
    label: str = LABEL,
) -> DataFrame:
    """Compute `row_count` and all `METRICS` per group in a single scan."""
    auc_df = area_under_roc(
        rows,
        groups,
        score,
        label,
        {name: expr(sql) for name, sql in _CONFUSION_MATRIX_SQL.items()},
    )
    return _with_threshold_metrics(auc_df).select(
        *groups, expr("positives + negatives AS row_count"), *METRICS
    )


def compute_precision_recall_curve(
    rows: DataFrame, group: str, score: str = PROBABILITY, label: str = LABEL
) -> DataFrame:
    """Compute the exact precision-recall curve per group, using each distinct score as an inclusive threshold.

    `average_precision` weights each point's precision by its increase in recall. `is_best` flags the highest F1,
    with ties going to the higher threshold. Recall is 0 for groups with no positives.
    """
    score_counts = _count_outcomes_by_score(rows, [group], score, label).selectExpr(
        "*",
        "-score AS descent",
        "1L AS point_no",
        "positives AS true_pos",
        "negatives AS false_pos",
    )
    points = materialize(
        with_running_totals(
            score_counts, group, ["descent"], ["point_no", "true_pos", "false_pos"]
        )
    )
    precision = expr("true_pos / (true_pos + false_pos)")
    totals = points.groupBy(group).agg(
        F.sum("positives").alias("all_positives"),
        ratio_or_zero(F.sum(precision * col("positives")), F.sum("positives")).alias(
            "average_precision"
        ),
    )
    curve = lookup_join(points, materialize(totals), group)
    curve = curve.withColumn(
        "f1_score", expr("2 * true_pos / (true_pos + false_pos + all_positives)")
    )
    best_points = curve.groupBy(group).agg(
        max_by("point_no", struct("f1_score", "score")).alias("best_no")
    )
    return lookup_join(curve, materialize(best_points), group).select(
        group,
        "point_no",
        col("score").alias("threshold"),
        "true_pos",
        "false_pos",
        precision.alias("precision_score"),
        ratio_or_zero(col("true_pos"), col("all_positives")).alias("recall_score"),
        "f1_score",
        "average_precision",
        expr("point_no = best_no AS is_best"),
    )


def estimated_area_under_roc(
    rows: DataFrame,
    groups: Sequence[str] = (),
    score: str = PROBABILITY,
    label: str = LABEL,
    markers: int = 1000,
) -> DataFrame:
    """Estimate `area_under_roc` to within 1.5 / `markers`, shuffling only quantile sketches.

    Each class is summarised by `markers` evenly spaced quantiles, which adapt to tightly clustered scores. The
    estimate is the exact AUC of those two sets of quantiles.
    """
    percentiles_sql = (
        f"array({', '.join(double((k + 0.5) / markers) for k in range(markers))})"
    )
    by_score = (
        to_outcome_counts(rows, groups, score, label)
        .groupBy(*groups, expr("positives = 1 AS is_positive"))
        .agg(
            expr("count(*) AS size"),
            expr(
                f"percentile_approx(score, {percentiles_sql}, {10 * markers}) AS marks"
            ),
        )
        .select(*groups, "is_positive", "size", explode("marks").alias("score"))
        .groupBy(*groups, "score")
        .agg(
            expr("count_if(is_positive) AS high"),
            expr("count_if(NOT is_positive) AS low"),
            expr("max(IF(is_positive, size, 0)) AS positives"),
            expr("max(IF(is_positive, 0, size)) AS negatives"),
        )
    )
    # Window partitions are small: at most 2 * `markers` rows.
    negatives_below = (
        F.sum("low").over(Window.partitionBy(*groups).orderBy("score")) - col("low") / 2
    )
    return (
        by_score.withColumn("wins", col("high") * negatives_below)
        .groupBy(*groups)
        .agg(
            F.max("positives").alias("positives"),
            F.max("negatives").alias("negatives"),
            expr("try_divide(sum(wins), sum(high) * sum(low)) AS auc_estimate"),
        )
    )


def calibration(
    rows: DataFrame,
    groups: Sequence[str] = (),
    score: str = PROBABILITY,
    label: str = LABEL,
) -> DataFrame:
    """Compute the mean score, observed positive rate and Brier score per group and score band."""
    return (
        to_outcome_counts(rows, groups, score, label)
        .groupBy(*groups, score_band("score").alias("band_no"))
        .agg(
            count("*").alias("row_count"),
            avg("score").alias("mean_score"),
            avg("positives").alias("observed_rate"),
            expr("avg(pow(score - positives, 2)) AS brier_score"),
        )
    )


def cutoff_table(
    rows: DataFrame,
    cutoffs: Sequence[float],
    groups: Sequence[str] = (),
    score: str = PROBABILITY,
    label: str = LABEL,
) -> DataFrame:
    """Compute approval statistics per group and cutoff, approving scores at or below the cutoff.

    `approved_bad_rate` is the fraction of approved rows in class 1. `bads_declined` and `goods_declined` are the
    declined fractions of class 1 and class 0; the Kolmogorov-Smirnov optimal cutoff maximises their difference.
    """
    cutoff_structs = ", ".join(
        f"({cutoff}, sum(IF(score <= {cutoff}, positives, 0)), sum(IF(score <= {cutoff}, negatives, 0)))"
        for cutoff in map(double, cutoffs)
    )
    return (
        to_outcome_counts(rows, groups, score, label)
        .groupBy(*groups)
        .agg(
            expr(f"array({cutoff_structs}) AS cuts"),
            F.sum("positives").alias("bads"),
            F.sum("negatives").alias("goods"),
        )
        .selectExpr("*", "inline(cuts) AS (cutoff, approved_bads, approved_goods)")
        .selectExpr(
            *groups,
            "cutoff",
            "approved_bads + approved_goods AS approved",
            "(approved_bads + approved_goods) / (bads + goods) AS approval_rate",
            "try_divide(approved_bads, approved_bads + approved_goods) AS approved_bad_rate",
            "try_divide(bads - approved_bads, bads) AS bads_declined",
            "try_divide(goods - approved_goods, goods) AS goods_declined",
        )
    )
