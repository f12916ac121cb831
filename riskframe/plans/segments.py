"""Customer RFM (recency, frequency, monetary) metrics, and the segments and risk labels derived from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskframe.functions.timestamps import time_literal
from riskframe.operators import segments
from riskframe.operators.customers import (
    RFM_MEASURES,
    RFM_RANKS,
    compute_rfm,
    with_rfm_score,
)
from riskframe.operators.monitoring import default_rates_by_proxy_label
from riskframe.operators.ranking import with_estimated_ranks
from riskframe.operators.rows import top_n_rows
from riskframe.plans.inputs import read_saved_segmentation
from riskframe.schema import CUSTOMER_ID, LABEL
from riskframe.sources.outputs import JobOutput
from riskframe.sources.tables import read_table, read_transactions, create_small_df

_BIAS_COLUMNS = ("product_category", "channel_id", "pricing_strategy")


def _load_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    rfm, _ = compute_rfm(read_transactions(spark, data_dir))
    return rfm


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value as of a single snapshot time."""
    rfm, snapshot = compute_rfm(read_transactions(spark, data_dir))
    return rfm.withColumn("snapshot_time", time_literal(snapshot))


def rfm_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers on each RFM measure and sum the ranks into an RFM score."""
    return with_rfm_score(_load_rfm(spark, data_dir)).select(
        CUSTOMER_ID, *RFM_RANKS, "rfm_score"
    )


def approx_rfm_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each customer's ranks and RFM score with quantile sketches, avoiding a global sort."""
    return with_rfm_score(_load_rfm(spark, data_dir), with_estimated_ranks).select(
        CUSTOMER_ID, *RFM_RANKS, "rfm_score"
    )


def least_engaged_customers(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the `count` customers with the lowest RFM scores."""
    scored = with_rfm_score(_load_rfm(spark, data_dir)).filter("rfm_score IS NOT NULL")
    return top_n_rows(scored, count, "rfm_score", CUSTOMER_ID).select(
        "place", CUSTOMER_ID, *RFM_MEASURES, "rfm_score"
    )


def kmeans_segments(spark: SparkSession, data_dir: str, clusters: int = 3) -> DataFrame:
    """Cluster customers on standardised RFM measures and label the least engaged cluster as high risk."""
    rfm = segments.filter_valid_recency(_load_rfm(spark, data_dir))
    labelled = segments.fit_segmentation(rfm, clusters).label(rfm)
    return labelled.select(
        CUSTOMER_ID,
        *RFM_MEASURES,
        col("cluster_id").cast("int").alias("cluster_no"),
        LABEL
    )


def cluster_count_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    counts: Sequence[int] = (2, 3, 4, 5),
) -> DataFrame:
    """Fit a segmentation for each k in `counts` and report its squared error and cluster sizes for comparison."""
    rfm = _load_rfm(spark, data_dir)
    models = [
        model
        for k, model in segments.fit_segmentations(rfm, counts).items()
        if len(model.segments) == k
    ]
    summary = [
        {
            "k": len(model.segments),
            "squared_error": model.error,
            "sizes": [seg.customers for seg in model.segments],
        }
        for model in models
    ]
    JobOutput(spark, "cluster_count_sweep", output_dir).report(
        "cluster_counts", summary
    )
    return segments.compare_segmentations(rfm, models)


def refit_saved_centroids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit the saved segmentation on current data, warm-starting from its centroids to keep cluster IDs stable."""
    refitted = read_saved_segmentation(spark, data_dir).refit(
        _load_rfm(spark, data_dir)
    )
    JobOutput(spark, "refit_saved_centroids", output_dir).table(
        "saved_centroids", refitted.to_table(spark)
    )
    return create_small_df(
        spark,
        [
            (segment.cluster_id, segment.customers, *segment.mean)
            for segment in refitted.segments
        ],
        "cluster_id long, customers long, recency_centre double, frequency_centre double, monetary_centre double",
    )


def assign_saved_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label customers as high or low risk using the saved segmentation, without refitting."""
    return read_saved_segmentation(spark, data_dir).label(_load_rfm(spark, data_dir))


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the current customers in each saved segment and flag the least engaged segment."""
    return segments.profile_segments(
        _load_rfm(spark, data_dir), read_saved_segmentation(spark, data_dir)
    )


def monthly_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month customer transitions between segments to measure segment stability."""
    return segments.monthly_migration(
        read_transactions(spark, data_dir), read_saved_segmentation(spark, data_dir)
    )


def high_risk_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for proxy label bias: the high-risk customer share by product category, channel and pricing strategy."""
    transactions = read_transactions(spark, data_dir)
    rfm, _ = compute_rfm(transactions)
    return segments.high_risk_shares(
        transactions, read_saved_segmentation(spark, data_dir).label(rfm), _BIAS_COLUMNS
    )


def validate_proxy_against_defaults(
    spark: SparkSession, data_dir: str, outcomes_path: str | None = None
) -> DataFrame:
    """Validate the proxy risk label against the observed default rate of borrowers in each class.

    Outcomes come from `loan_outcomes`, or from a Parquet table of `customer_id` and `has_defaulted` at `outcomes_path`.
    """
    loans = (
        spark.read.parquet(outcomes_path)
        if outcomes_path
        else read_table(spark, data_dir, "loan_outcomes")
    )
    return default_rates_by_proxy_label(assign_saved_segments(spark, data_dir), loans)
