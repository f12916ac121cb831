"""Backtest for target leakage between the features and the proxy label.

The standard pipeline derives both from the same transactions, so the label can leak into the model's inputs. The
backtest splits history into three periods and trains two models on the customers and features of the first:

- `same_period` follows the standard pipeline, with labels from the first period;
- `next_period` uses those customers' labels from the second period and excludes the month and year features.

Each model is evaluated on held-out customers against its own label, and then out of time, using second-period
features and third-period labels. The drop in `same_period` performance between the two measures the leakage.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from riskframe.concurrency import run_concurrently
from riskframe.features.aggregates import CustomerStats
from riskframe.features.engineering import INPUT_COLUMNS, FeatureBuilder, FeatureModel
from riskframe.features.screening import OutlierFilter
from riskframe.functions.timestamps import time_literal, parse_utc_timestamp
from riskframe.models.fitting import TrainingSet
from riskframe.operators.customers import (
    activity,
    filter_known_customers,
    snapshot_time,
    with_recency,
)
from riskframe.operators.metrics import METRICS, evaluate
from riskframe.operators.quantiles import equal_frequency_cuts
from riskframe.operators.rows import first_per_key
from riskframe.operators.segments import Segmentation, fit_segmentation
from riskframe.operators.splits import (
    TEST,
    TRAIN,
    filter_by_split,
    with_train_test_split,
)
from riskframe.schema import (
    CUSTOMER_ID,
    FEATURES,
    LABEL,
    ORDER,
    PROBABILITY,
    START_TIME,
)
from riskframe.sources.workspace import materialize

_EPOCH = datetime(1970, 1, 1)
# Month and year only identify the period, so they do not generalize to later periods.
_BACKTEST_FEATURES = [
    name for name in FEATURES if name not in ("transaction_month", "transaction_year")
]


def backtest(
    transactions: DataFrame, model_name: str, cutoffs: Sequence[datetime] | None = None
) -> DataFrame:
    """Return the five metrics for each `training_label` and `evaluation`, along with the two cutoffs.

    `cutoffs` are the inclusive end times of the first two periods, in UTC; by default each period gets a third of the
    transactions. Outlier bounds, feature transformations and segmentations are fitted once, never on the third period.
    """
    spark = transactions.sparkSession
    event_time = parse_utc_timestamp(transactions.schema[START_TIME])
    first_end, second_end = map(
        time_literal, cutoffs or _compute_tertile_cutoffs(transactions, event_time)
    )
    outlier_filter = OutlierFilter().fit(transactions.filter(event_time <= first_end))
    periods = [
        outlier_filter.transform(transactions).filter(in_period)
        for in_period in (
            event_time <= first_end,
            (event_time > first_end) & (event_time <= second_end),
            event_time > second_end,
        )
    ]
    (features, out_of_time_features), (
        same_period_labels,
        next_period_labels,
        out_of_time_labels,
    ) = run_concurrently(
        spark,
        [
            partial(_build_period_features, *periods[:2]),
            partial(_build_period_labels, periods),
        ],
    )

    def train_and_score(
        training_label: str, labels: DataFrame, feature_cols: Sequence[str]
    ) -> DataFrame:
        split_df = with_train_test_split(
            materialize(features.join(labels, CUSTOMER_ID))
        )
        model = TrainingSet(
            filter_by_split(split_df, TRAIN), features=feature_cols
        ).fit(model_name)
        held_out = filter_by_split(split_df, TEST).withColumn(
            "evaluation", lit("held_out")
        )
        out_of_time = out_of_time_features.join(
            out_of_time_labels, CUSTOMER_ID
        ).withColumn("evaluation", lit("out_of_time"))
        return model.transform(
            held_out.unionByName(out_of_time, allowMissingColumns=True)
        ).select(
            lit(training_label).alias("training_label"),
            "evaluation",
            LABEL,
            PROBABILITY,
        )

    training_configs = [
        ("same_period", same_period_labels, FEATURES),
        ("next_period", next_period_labels, _BACKTEST_FEATURES),
    ]
    predictions = run_concurrently(
        spark, [partial(train_and_score, *config) for config in training_configs]
    )
    return evaluate(
        reduce(DataFrame.union, predictions), ["training_label", "evaluation"]
    ).select(
        "training_label",
        "evaluation",
        first_end.alias("first_cutoff"),
        second_end.alias("second_cutoff"),
        col("row_count").alias("customers"),
        *METRICS,
    )


def _compute_tertile_cutoffs(
    transactions: DataFrame, event_time: Column
) -> list[datetime]:
    epoch_seconds = transactions.select(
        (event_time - time_literal(_EPOCH)).cast("long").alias("seconds")
    )
    cuts = equal_frequency_cuts(epoch_seconds, ["seconds"], bins=3)["seconds"]
    if len(set(cuts)) < 2:
        raise ValueError(
            "the readable transaction times do not spread over three periods"
        )
    return [_EPOCH + timedelta(seconds=cut) for cut in cuts]


def _build_period_features(
    first: DataFrame, second: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build features from each customer's first row in each period. Only the customer statistics are refitted."""

    def build_customer_features(model: FeatureModel, period: DataFrame) -> DataFrame:
        first_rows = first_per_key(
            filter_known_customers(period).select(ORDER, *INPUT_COLUMNS),
            CUSTOMER_ID,
            col(ORDER),
        )
        return materialize(model.feature_table(first_rows, keep=()))

    feature_model = FeatureBuilder().fit(first)
    return build_customer_features(feature_model, first), build_customer_features(
        replace(feature_model, customers=CustomerStats().fit(second)), second
    )


def _build_period_labels(
    periods: Sequence[DataFrame],
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return labels for period 1 customers in periods 1 and 2, and for period 2 customers in period 3."""
    spark = periods[0].sparkSession
    first_activity, second_activity, third_activity = run_concurrently(
        spark, [partial(materialize, activity(period)) for period in periods]
    )
    same_period_rfm = with_recency(first_activity, snapshot_time(first_activity))
    next_period_rfm = _next_period_rfm(first_activity, second_activity)
    same_period_model, next_period_model = run_concurrently(
        spark,
        [partial(fit_segmentation, rfm) for rfm in (same_period_rfm, next_period_rfm)],
    )

    def assign_labels(segmentation: Segmentation, rfm: DataFrame) -> DataFrame:
        return segmentation.label(rfm).select(CUSTOMER_ID, LABEL)

    return (
        assign_labels(same_period_model, same_period_rfm),
        assign_labels(next_period_model, next_period_rfm),
        assign_labels(
            next_period_model, _next_period_rfm(second_activity, third_activity)
        ),
    )


def _next_period_rfm(
    current_activity: DataFrame, next_activity: DataFrame
) -> DataFrame:
    """Compute next-period RFM for current customers, keeping inactive ones with zero frequency and monetary value."""
    customers = filter_known_customers(current_activity).select(
        CUSTOMER_ID, col("last_time").alias("last_seen")
    )
    joined = customers.join(next_activity, CUSTOMER_ID, "left").withColumn(
        "last_time", coalesce("last_time", "last_seen")
    )
    return materialize(
        with_recency(
            joined.fillna(0, ["frequency", "monetary"]), snapshot_time(next_activity)
        )
    )
