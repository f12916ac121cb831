"""Structured Streaming jobs for scoring requests.

Each job scores with the saved random forest, or with the trained model at `model_path`, loaded once at startup.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    count_if,
    struct,
    when,
    window,
)

from riskframe.functions.scores import predicted_class
from riskframe.operators import requests
from riskframe.operators.requests import REQUEST
from riskframe.operators.rows import last_per_key
from riskframe.plans.inputs import read_serving_model
from riskframe.schema import CUSTOMER_ID, FEATURES, PROBABILITY
from riskframe.sources.outputs import JobOutput
from riskframe.sources.versioned import AppendTable, KeyedTable
from riskframe.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run


def _read_validated_request_stream(
    spark: SparkSession, data_dir: str, pace: Pace
) -> DataFrame:
    """Read the request stream, deduplicate within each Arrow batch, and add validation results.

    Streaming deduplication has no map-side step, so a heavily duplicated request would otherwise skew one task.
    Only the request IDs are sent to the Python UDF.
    """

    @arrow_udf("boolean")
    def is_first_occurrence(ids: pa.Array) -> pa.Array:
        mask = np.zeros(len(ids), bool)
        mask[np.unique(ids.to_numpy(zero_copy_only=False), return_index=True)[1]] = True
        return pa.array(mask)

    requests_df = read_stream(spark, data_dir, "scoring_requests", pace)
    return requests.validate(
        requests_df.filter(is_first_occurrence.asNondeterministic()(REQUEST))
    )


def _upsert_stream(
    updates_df: DataFrame, name: str, key: str, output: JobOutput, pace: Pace
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into a stored table, and return that table."""
    table = KeyedTable(
        updates_df.sparkSession, output.path(name), updates_df.schema, key
    )
    run(updates_df, table.upsert, output, pace, mode="update")
    return table.read()


def score_requests_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    model_path: str | None = None,
) -> DataFrame:
    """Validate and score requests as they arrive, appending each once to `predictions` or to `quarantine`."""
    output = JobOutput(spark, "score_requests_stream", output_dir)
    model = read_serving_model(spark, data_dir, model_path)
    stream_df = requests.once_per_request(
        _read_validated_request_stream(spark, data_dir, pace)
    )

    def score_valid_requests(df: DataFrame) -> DataFrame:
        return model.transform(requests.accepted(df)).select(
            REQUEST, CUSTOMER_ID, PROBABILITY, "prediction"
        )

    predictions = AppendTable(
        spark, output.path("predictions"), score_valid_requests(stream_df).schema
    )
    quarantine = AppendTable(
        spark, output.path("quarantine"), requests.rejected(stream_df).schema
    )

    def write_batch(batch_df: DataFrame, batch_number: int) -> None:
        predictions.append(score_valid_requests(batch_df), batch_number)
        quarantine.append(requests.rejected(batch_df), batch_number)

    run(stream_df, write_batch, output, pace)
    scored_df = predictions.read().selectExpr(
        REQUEST, "'scored' AS status", CUSTOMER_ID, PROBABILITY, "prediction"
    )
    return scored_df.unionByName(
        quarantine.read().selectExpr(REQUEST, "'rejected' AS status"),
        allowMissingColumns=True,
    )


def stream_latest_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    model_path: str | None = None,
) -> DataFrame:
    """Upsert each customer's latest risk score into `latest_risk`; older requests never overwrite newer ones."""
    model = read_serving_model(spark, data_dir, model_path)
    scored_df = model.transform(
        requests.accepted(_read_validated_request_stream(spark, data_dir, pace))
    )
    latest_df = last_per_key(
        scored_df.select(CUSTOMER_ID, REQUEST, "received_at", PROBABILITY),
        CUSTOMER_ID,
        struct("received_at", REQUEST),
    )
    return _upsert_stream(
        latest_df,
        "latest_risk",
        CUSTOMER_ID,
        JobOutput(spark, "stream_latest_risk", output_dir),
        pace,
    )


def stream_request_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    model_path: str | None = None,
) -> DataFrame:
    """Upsert hourly volume, rejection and risk metrics into `hourly`, updating past windows for late requests."""
    model = read_serving_model(spark, data_dir, model_path)
    deduplicated_df = requests.once_per_request(
        _read_validated_request_stream(spark, data_dir, pace).drop("body")
    )
    # Invalid requests are counted but not scored: the model skips rows whose features are null.
    features = {name: when(col("is_valid"), col(name)) for name in FEATURES}
    hourly_df = (
        model.transform(deduplicated_df.withColumns(features))
        .groupBy(window("received_at", "1 hour").start.alias("hour_start"))
        .agg(
            count("*").alias("request_count"),
            count_if(~col("is_valid")).alias("rejected_count"),
            count_if(predicted_class(PROBABILITY) == 1).alias("high_risk_count"),
            avg(PROBABILITY).alias("mean_probability"),
        )
    )
    return _upsert_stream(
        hourly_df,
        "hourly",
        "hour_start",
        JobOutput(spark, "stream_request_health", output_dir),
        pace,
    )
