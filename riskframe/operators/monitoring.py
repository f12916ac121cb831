"""Model monitoring: stability over time, feature drift, and proxy label validation against observed outcomes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    first,
    lit,
    sqrt,
    try_divide,
    when,
    zip_with,
)

from riskframe.functions.scores import SCORE_BANDS, divergence, score_band
from riskframe.functions.timestamps import month_start
from riskframe.operators.evidence import bin_columns, labelled
from riskframe.operators.metrics import area_under_roc
from riskframe.operators.quantiles import equal_frequency_cuts
from riskframe.schema import CUSTOMER_ID, FEATURES, LABEL, require_columns
from riskframe.sources.tables import create_small_df

# Standard normal quantile for a two-sided 95% confidence interval.
_Z_SCORE_95 = 1.959964


def monthly_stability(
    df: DataFrame, model_col: str, time_col: str, score: str, label: str = LABEL
) -> DataFrame:
    """Compute ROC AUC, calibration and score band `psi` per model and month, with its first month as the baseline."""
    row_count = col("positives") + col("negatives")
    band = score_band("score")
    band_counts = {
        f"band_{band_no}": when(band == band_no, row_count).otherwise(0)
        for band_no in range(1, SCORE_BANDS + 1)
    }
    dated_rows = df.filter(col(time_col).isNotNull()).withColumn(
        "month_start", month_start(col(time_col))
    )
    monthly_metrics = area_under_roc(
        dated_rows,
        [model_col, "month_start"],
        score,
        label,
        {"row_count": row_count, "score_sum": col("score") * row_count, **band_counts},
    ).withColumn(
        "shares",
        expr(f"transform(array({', '.join(band_counts)}), n -> n / row_count)"),
    )
    # Window partitions are small: one row per month.
    baseline_shares = first("shares").over(
        Window.partitionBy(model_col).orderBy("month_start")
    )
    psi_terms = zip_with("shares", "first_shares", divergence)
    return monthly_metrics.withColumn("first_shares", baseline_shares).select(
        model_col,
        "month_start",
        "row_count",
        expr("score_sum / row_count AS mean_score"),
        expr("positives / row_count AS observed_rate"),
        "roc_auc",
        aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term).alias("psi"),
    )


def population_stability(
    training: DataFrame, requests: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's `psi` between `training` and `requests` over training deciles; null if either is empty."""
    bin_edges = equal_frequency_cuts(training, features)
    combined = training.selectExpr(*features, "true AS is_training").union(
        requests.selectExpr(*features, "false")
    )
    counts = (
        bin_columns(combined, bin_edges)
        .unpivot("is_training", list(features), "feature", "bin")
        .groupBy("feature", "bin")
        .agg(
            expr("count_if(is_training) AS expected"),
            expr("count_if(NOT is_training) AS actual"),
        )
    )
    zero_counts = create_small_df(
        training.sparkSession, [(name, 0, 0, 0) for name in features], counts.schema
    )
    # Window partitions are small: one row per bin.
    by_feature = Window.partitionBy("feature")
    psi_term = divergence(
        try_divide("actual", "request_rows"), try_divide("expected", "train_rows")
    )
    return (
        counts.unionByName(zero_counts)
        .withColumns(
            {
                "train_rows": F.sum("expected").over(by_feature),
                "request_rows": F.sum("actual").over(by_feature),
            }
        )
        .groupBy("feature", "train_rows", "request_rows")
        .agg(F.sum(psi_term).alias("psi"))
    )


def default_rates_by_proxy_label(
    labels: DataFrame, loans: DataFrame, outcome_col: str = "has_defaulted"
) -> DataFrame:
    """Compute the observed default rate for each proxy label class.

    `labels` has one row per customer and `loans` may have many; a customer with any defaulted loan is a defaulter.
    `coverage` is the fraction of the class with a known outcome, `rate_low` and `rate_high` bound the default rate
    (95% Wilson interval), `lift` is its ratio to the overall rate, and `defaulter_share` is the class's share of
    all defaulters. The data supports the proxy if the high-risk interval lies above the other class's interval.
    """
    require_columns(loans, [CUSTOMER_ID, outcome_col], "the loan outcomes")
    borrowers = (
        labelled(loans, outcome_col)
        .groupBy(CUSTOMER_ID)
        .agg(F.max(outcome_col).alias("defaulted"))
    )
    class_counts = (
        labelled(labels, LABEL)
        .join(borrowers, CUSTOMER_ID, "left")
        .groupBy(LABEL)
        .agg(
            F.count("*").alias("customers"),
            F.count("defaulted").alias("borrowers"),
            expr("count_if(defaulted = 1) AS defaulters"),
        )
    )
    sample_size = col("borrowers")
    defaulters = col("defaulters")
    rate = try_divide(defaulters, sample_size)
    midpoint = (defaulters + _Z_SCORE_95**2 / 2) / (sample_size + _Z_SCORE_95**2)
    margin = (
        _Z_SCORE_95
        * sqrt(defaulters * (1 - rate) + _Z_SCORE_95**2 / 4)
        / (sample_size + _Z_SCORE_95**2)
    )
    # The unpartitioned window is safe: there is only one row per class.
    total_borrowers, total_defaulters = (
        F.sum(count).over(Window.partitionBy()) for count in (sample_size, defaulters)
    )
    return class_counts.withColumns(
        {
            "coverage": sample_size / col("customers"),
            "default_rate": rate,
            "rate_low": midpoint - margin,
            "rate_high": midpoint + margin,
            "lift": try_divide(rate * total_borrowers, total_defaulters),
            "defaulter_share": try_divide(defaulters, total_defaulters),
        }
    )
