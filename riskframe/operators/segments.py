"""Customer segmentation by recency, frequency and monetary value (RFM), and the derived proxy risk label.

The data has no credit default labels, so the least engaged segment serves as a proxy for high risk. Engagement
is frequency plus monetary value in unscaled units, so monetary value dominates and recency is ignored.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    get,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from riskframe import SEED
from riskframe.functions.sql import constant
from riskframe.functions.timestamps import month_start, full_days_between
from riskframe.operators import kmeans
from riskframe.operators.columns import unpivot_categorical
from riskframe.operators.customers import (
    RFM_MEASURES,
    aggregate_activity,
    events,
    filter_known_customers,
    snapshot,
)
from riskframe.operators.moments import column_moments
from riskframe.schema import CUSTOMER_ID, LABEL, TABLE_SCHEMAS
from riskframe.sources.tables import create_small_df
from riskframe.sources.workspace import materialize

HIGH_RISK, LOW_RISK = "High Risk", "Low Risk"
# Sentinel `from_cluster` value for a customer with no prior transactions.
NOT_YET_A_CUSTOMER = -1


@dataclass(frozen=True)
class Segment:
    """A cluster. Assignment uses the nearest `centre`; `mean` and `customers` describe its members at fit time."""

    cluster_id: int
    centre: tuple[float, ...]
    mean: tuple[float, ...]
    customers: int | None = None

    @property
    def engagement(self) -> float:
        _, frequency, monetary = self.mean
        return frequency + monetary


@dataclass(frozen=True)
class Segmentation:
    """A fitted model: segments ordered by id, the feature scales used for distances, and the squared error."""

    segments: tuple[Segment, ...] = ()
    spreads: tuple[float, ...] = (1.0, 1.0, 1.0)
    error: float | None = None

    @classmethod
    def from_table(cls, centroids_df: DataFrame) -> "Segmentation":
        """Load a segmentation from a table with the `saved_centroids` schema and one row per cluster."""
        rows = sorted(
            centroids_df.select(TABLE_SCHEMAS["saved_centroids"].names).collect()
        )
        if not rows:
            raise ValueError("the saved segmentation has no centres")
        return cls(
            tuple(Segment(row[0], row[1:4], row[1:4]) for row in rows), rows[0][4:]
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        records = [
            (segment.cluster_id, *segment.mean, *self.spreads)
            for segment in self.segments
        ]
        return create_small_df(spark, records, TABLE_SCHEMAS["saved_centroids"])

    @property
    def space(self) -> kmeans.FeatureSpace:
        return kmeans.FeatureSpace(RFM_MEASURES, self.spreads)

    @property
    def high_risk_id(self) -> int | None:
        """The id of the least engaged segment. Ties go to the smaller id."""
        return (
            min(self.segments, key=lambda segment: segment.engagement).cluster_id
            if self.segments
            else None
        )

    def cluster_id(self) -> Column:
        """Return the nearest segment's id, or null if recency is null. Ties go to the smaller id."""
        cluster_ids = constant(
            [segment.cluster_id for segment in self.segments], "array<long>"
        )
        return get(
            cluster_ids,
            self.space.nearest([segment.centre for segment in self.segments]),
        )

    def label(self, rfm: DataFrame) -> DataFrame:
        """Add `cluster_id`, `is_high_risk` and `cluster_label`."""
        is_high_risk = col("cluster_id") == lit(self.high_risk_id)
        cluster_label = when(is_high_risk, HIGH_RISK).when(~is_high_risk, LOW_RISK)
        assigned_df = rfm.withColumn("cluster_id", self.cluster_id())
        return assigned_df.withColumns(
            {LABEL: is_high_risk.cast("int"), "cluster_label": cluster_label}
        )

    def refit(self, rfm: DataFrame) -> "Segmentation":
        """Warm-start k-means from the current centroids until no assignment changes, preserving ids and `spreads`."""
        initial_centroids = np.array([segment.centre for segment in self.segments])
        (clustering,) = kmeans.refine(
            filter_valid_recency(rfm),
            self.space,
            [initial_centroids],
            kmeans.NO_MOVEMENT,
        )
        cluster_ids = [segment.cluster_id for segment in self.segments]
        return Segmentation(
            _build_segments(cluster_ids, clustering), self.spreads, clustering.error
        )


def _build_segments(
    cluster_ids: Sequence[int], clustering: kmeans.Clustering
) -> tuple[Segment, ...]:
    clusters = zip(
        cluster_ids,
        clustering.centres.tolist(),
        clustering.means.tolist(),
        clustering.sizes.tolist(),
    )
    return tuple(
        Segment(cluster_id, tuple(centroid), tuple(mean), size)
        for cluster_id, centroid, mean, size in clusters
    )


def filter_valid_recency(rfm: DataFrame) -> DataFrame:
    """Keep customers with a non-null recency. Those without a valid timestamp cannot be segmented."""
    return rfm.filter(col("recency").isNotNull())


def fit_segmentations(
    rfm: DataFrame, cluster_counts: Sequence[int], starts: int = 10, seed: int = SEED
) -> dict[int, Segmentation]:
    """Fit k-means on the standardised measures for each cluster count, with ids from 0 by ascending engagement."""
    features_df = filter_valid_recency(rfm).select(CUSTOMER_ID, *RFM_MEASURES)
    moments_by_column = column_moments(features_df, RFM_MEASURES)
    if not moments_by_column:
        return dict.fromkeys(cluster_counts, Segmentation())
    moments = {name: moments_by_column[name] for name in RFM_MEASURES}
    spreads = tuple(stats.spread for stats in moments.values())
    segmentations = {}
    for k, clustering in kmeans.fit_best_clusterings(
        features_df, CUSTOMER_ID, moments, cluster_counts, starts, seed
    ).items():
        sorted_segments = sorted(
            _build_segments(range(k), clustering),
            key=lambda segment: segment.engagement,
        )
        renumbered_segments = tuple(
            replace(segment, cluster_id=index)
            for index, segment in enumerate(sorted_segments)
        )
        segmentations[k] = Segmentation(renumbered_segments, spreads, clustering.error)
    return segmentations


def fit_segmentation(
    rfm: DataFrame, clusters: int = 3, starts: int = 10, seed: int = SEED
) -> Segmentation:
    return fit_segmentations(rfm, [clusters], starts, seed)[clusters]


def compare_segmentations(rfm: DataFrame, models: Sequence[Segmentation]) -> DataFrame:
    """Return `k`, `cluster_no` and squared distance to the cluster mean per customer and model fitted on `rfm`."""
    space = (models[0] if models else Segmentation()).space
    centroids = [[segment.centre for segment in model.segments] for model in models]
    means = constant(
        [[segment.mean for segment in model.segments] for model in models],
        "array<array<array<double>>>",
    )
    distance_sql = space.distance_sql(
        [f"means[slot][{axis}]" for axis in range(len(RFM_MEASURES))]
    )
    return (
        space.assign_to_each(filter_valid_recency(rfm), centroids)
        .withColumn("means", get(means, "set_no"))
        .selectExpr(
            "array_size(means) AS k",
            CUSTOMER_ID,
            "slot AS cluster_no",
            f"{distance_sql} AS squared_distance",
        )
    )


def profile_segments(rfm: DataFrame, segmentation: Segmentation) -> DataFrame:
    """Compute each segment's size, RFM means and engagement from its current members, and flag the least engaged."""
    # The unpartitioned window is safe because there is only one row per segment.
    engagement_rank = row_number().over(
        Window.orderBy("engagement_score", "cluster_id")
    )
    return (
        filter_valid_recency(rfm)
        .groupBy(segmentation.cluster_id().alias("cluster_id"))
        .agg(
            count("*").alias("customers"),
            *[avg(name).alias(f"mean_{name}") for name in RFM_MEASURES],
        )
        .withColumn("engagement_score", col("mean_frequency") + col("mean_monetary"))
        .withColumn("is_least_engaged", engagement_rank == 1)
    )


def monthly_migration(
    transactions_df: DataFrame, segmentation: Segmentation
) -> DataFrame:
    """Count customers by previous and current month-end segment, for each month with transactions.

    Transactions are scanned once and aggregated to one row per customer and active month. Running totals are
    computed over only those rows, then forward-filled through the customer's inactive months.
    """
    activity_df = aggregate_activity(
        events(transactions_df),
        CUSTOMER_ID,
        month_start(col("last_time")).alias("month_start"),
    )
    monthly_activity_df = materialize(activity_df).filter(
        col("month_start").isNotNull()
    )
    # Safe to broadcast: one row per calendar month, regardless of transaction volume.
    months_df = broadcast(
        monthly_activity_df.groupBy("month_start")
        .agg(snapshot().alias("snapshot"))
        .withColumn("month_no", row_number().over(Window.orderBy("month_start")))
        .withColumn("last_month_no", count("*").over(Window.partitionBy()))
    )
    customer_window = Window.partitionBy(CUSTOMER_ID).orderBy("month_no")
    valid_to_month = coalesce(
        lead("month_no").over(customer_window) - 1, "last_month_no"
    )
    running_totals_df = (
        filter_known_customers(monthly_activity_df)
        .join(months_df, "month_start")
        .select(
            CUSTOMER_ID,
            "last_time",
            F.sum("frequency").over(customer_window).alias("frequency"),
            F.sum("monetary").over(customer_window).alias("monetary"),
            sequence("month_no", valid_to_month).alias("valid_in"),
        )
    )
    return (
        running_totals_df.withColumn("month_no", explode("valid_in"))
        .join(months_df, "month_no")
        .withColumn("recency", full_days_between(col("last_time"), col("snapshot")))
        .withColumn("to_cluster", segmentation.cluster_id())
        .withColumn(
            "from_cluster",
            lag("to_cluster", 1, NOT_YET_A_CUSTOMER).over(customer_window),
        )
        .groupBy("month_start", "from_cluster", "to_cluster")
        .agg(count("*").alias("customers"))
    )


def high_risk_shares(
    transactions_df: DataFrame, labels_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute each category's row count, customer count and high-risk share over labelled customers.

    Transactions are pre-aggregated to one row per customer and category to avoid a skewed join.
    """
    category_counts_df = (
        unpivot_categorical(
            filter_known_customers(transactions_df), columns, keep=[CUSTOMER_ID]
        )
        .groupBy("column_name", "category", CUSTOMER_ID)
        .agg(count("*").alias("row_count"))
    )
    known_labels_df = labels_df.select(CUSTOMER_ID, LABEL).filter(
        col(LABEL).isNotNull()
    )
    return (
        category_counts_df.join(known_labels_df, CUSTOMER_ID)
        .groupBy("column_name", "category")
        .agg(
            F.sum("row_count").alias("row_count"),
            count("*").alias("customers"),
            F.sum(LABEL).alias("high_risk_customers"),
        )
        .withColumn("high_risk_share", col("high_risk_customers") / col("customers"))
    )
