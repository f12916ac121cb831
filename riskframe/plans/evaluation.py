"""Model evaluation on logged holdout scores, model promotion and drift monitoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskframe.models.register import Register, leaderboard
from riskframe.operators import metrics, monitoring
from riskframe.operators.columns import unpivot_categorical
from riskframe.operators.requests import once_per_request
from riskframe.plans.inputs import read_valid_requests
from riskframe.schema import LABEL
from riskframe.sources.outputs import JobOutput
from riskframe.sources.tables import read_table

_RUN, _SCORE = "run_id", "logged_score"
_CUTOFFS = tuple(tenths / 10 for tenths in range(1, 10))


def _read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix and accuracy, plus precision, recall and F1 for the high-risk class."""
    return metrics.threshold_metrics(
        _read_holdout_scores(spark, data_dir), [_RUN], _SCORE
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact area under the ROC curve."""
    return metrics.area_under_roc(_read_holdout_scores(spark, data_dir), [_RUN], _SCORE)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's area under the ROC curve from quantile sketches, without sorting the scores."""
    return metrics.estimated_area_under_roc(
        _read_holdout_scores(spark, data_dir), [_RUN], _SCORE
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact precision-recall curve, average precision and F1-optimal threshold."""
    return metrics.compute_precision_recall_curve(
        _read_holdout_scores(spark, data_dir), _RUN, _SCORE
    )


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's holdout metrics by channel and by product category."""
    segments_df = unpivot_categorical(
        _read_holdout_scores(spark, data_dir),
        ["channel_id", "product_category"],
        [_RUN, _SCORE, LABEL],
    )
    return metrics.evaluate(segments_df, [_RUN, "column_name", "category"], _SCORE)


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's predicted probabilities with the observed high-risk rates, in ten score bins."""
    return metrics.calibration(_read_holdout_scores(spark, data_dir), [_RUN], _SCORE)


def approval_cutoffs(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[float] = _CUTOFFS
) -> DataFrame:
    """Compute the count and risk of the customers who would be approved, for each run and score cutoff."""
    return metrics.cutoff_table(
        _read_holdout_scores(spark, data_dir), cutoffs, [_RUN], _SCORE
    )


def monthly_model_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each run's discriminatory power, calibration and score distribution by month."""
    return monitoring.monthly_stability(
        _read_holdout_scores(spark, data_dir), _RUN, "scored_at", _SCORE
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the training data and the valid requests."""
    requests_df = once_per_request(read_valid_requests(spark, data_dir))
    return monitoring.population_stability(
        read_table(spark, data_dir, "training_customers"), requests_df
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest version of each model on five holdout metrics, and flag the best."""
    return leaderboard(
        read_table(spark, data_dir, "model_runs"),
        _read_holdout_scores(spark, data_dir),
        _SCORE,
    )


def promote_best_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Promote the best model's latest version to production in a persisted copy of the model registry (`register`).

    Returns each run's old and new stage. Runs missing from the copy are inserted. The job is idempotent.
    """
    output = JobOutput(spark, "promote_best_model", output_dir)
    runs_df = read_table(spark, data_dir, "model_runs")
    registry = Register(spark, output.path("register"))
    registry.add_runs(runs_df)
    if (
        best_run := leaderboard(runs_df, _read_holdout_scores(spark, data_dir), _SCORE)
        .filter("is_best")
        .first()
    ):
        registry.promote(best_run.model_name, best_run.run_id)
    old_stages_df = runs_df.select(
        _RUN, "model_name", "version_no", col("model_stage").alias("old_stage")
    )
    return old_stages_df.join(
        registry.table.read().select(_RUN, col("model_stage").alias("new_stage")), _RUN
    )
