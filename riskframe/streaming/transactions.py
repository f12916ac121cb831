"""Structured Streaming jobs for the transaction feed."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from riskframe.features.base import Step
from riskframe.features.screening import OutlierFilter
from riskframe.operators.customers import activity, snapshot_time, with_recency
from riskframe.operators.ledger import BUCKETS, CustomerView, Ledger
from riskframe.plans.inputs import load_or_fit_feature_model, read_serving_model
from riskframe.schema import (
    CUSTOMER_ID,
    DOUBLE,
    INT,
    LONG,
    ORDER,
    START_TIME,
    TEXT,
    TRANSACTION_ID,
    struct_of,
)
from riskframe.sources.outputs import JobOutput
from riskframe.sources.tables import read_transactions
from riskframe.sources.versioned import AppendTable
from riskframe.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run

_SCORES = struct_of(
    row_order=LONG,
    transaction_id=TEXT,
    customer_id=TEXT,
    risk_probability=DOUBLE,
    prediction=INT,
)


def _load_or_create_step(
    output: JobOutput, name: str, create_step: Callable[[], Step]
) -> Step:
    """Load the saved transformer, creating it on the first run, so restarts stay consistent as historical data grows."""
    try:
        return Step.load(output.model_path(name))
    except FileNotFoundError:
        return Step.load(output.model(name, create_step()))


def stream_clean_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append incoming transactions to `clean` or `quarantine`, using outlier bounds fitted on historical data."""
    output = JobOutput(spark, "stream_clean_transactions", output_dir)
    amount_filter, value_filter = _load_or_create_step(
        output,
        "fences",
        lambda: OutlierFilter().fit(read_transactions(spark, data_dir)),
    ).steps
    status = (
        when(amount_filter.is_outlier(), "amount_outlier")
        .when(value_filter.is_outlier(), "value_outlier")
        .otherwise("kept")
    )
    stream_df = read_stream(spark, data_dir, "transaction_feed", pace).withColumn(
        "status", status
    )
    clean, quarantine = (
        AppendTable(spark, output.path(name), stream_df.schema)
        for name in ("clean", "quarantine")
    )

    def write_batch(batch_df: DataFrame, batch_number: int) -> None:
        clean.append(batch_df.filter("status = 'kept'"), batch_number)
        quarantine.append(batch_df.filter("status != 'kept'"), batch_number)

    run(stream_df, write_batch, output, pace)
    return clean.read().union(quarantine.read()).select(ORDER, TRANSACTION_ID, "status")


def stream_score_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    features_path: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Score incoming transactions with the saved feature model and random forest, appending to `scores`.

    `features_path` and `model_path` override these models, e.g. with those saved by `raw_to_risk_scores`.
    """
    output = JobOutput(spark, "stream_score_transactions", output_dir)
    model = read_serving_model(spark, data_dir, model_path)
    feature_model = _load_or_create_step(
        output,
        "features",
        lambda: load_or_fit_feature_model(spark, data_dir, features_path),
    )
    scores = AppendTable(spark, output.path("scores"), _SCORES)

    def write_batch(batch_df: DataFrame, batch_number: int) -> None:
        features_df = replace(
            feature_model, customers=feature_model.customers.narrowed_to(batch_df)
        ).transform(batch_df)
        scores.append(model.transform(features_df), batch_number)

    feed_df = read_stream(spark, data_dir, "transaction_feed", pace)
    run(
        feed_df.select(ORDER, TRANSACTION_ID, *feature_model.inputs),
        write_batch,
        output,
        pace,
    )
    return scores.read()


def stream_customer_rfm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Incrementally update the RFM metrics in `customers` as transactions, redeliveries and corrections arrive.

    A correction can retract a customer's latest timestamp, which a running aggregate cannot handle. Batches are
    therefore merged into a ledger, and the affected customers are recomputed from it. A new transaction can change
    every customer's recency, so recency is computed at read time rather than stored.
    """
    output = JobOutput(spark, "stream_customer_rfm", output_dir)
    ledger = Ledger(
        spark, output.path("events"), [CUSTOMER_ID, "amount", START_TIME], buckets
    )
    customer_view = CustomerView(ledger, output.path("customers"), activity)

    def write_batch(batch_df: DataFrame, batch_number: int) -> None:
        ledger.merge(batch_df, version=batch_number)
        customer_view.refresh()

    run(
        read_stream(spark, data_dir, "transaction_feed", pace),
        write_batch,
        output,
        pace,
    )
    activity_df = customer_view.table.read()
    return with_recency(activity_df, snapshot_time(activity_df))
