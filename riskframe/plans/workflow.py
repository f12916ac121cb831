"""Pipeline stages from raw transactions to risk scores, available as standalone jobs or as one resumable run.

raw -> clean -+-> features -+-> training table -> forest -> scores
              +-> labelled -+
"""

import hashlib
import json
from collections.abc import Callable
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnull

from riskframe import SEED
from riskframe.concurrency import run_concurrently
from riskframe.features.engineering import FeatureBuilder
from riskframe.models.fitting import MAX_FOREST_ROWS, RiskModel, TrainingSet
from riskframe.models.trees import FOREST
from riskframe.operators import outliers
from riskframe.operators.customers import (
    activity_totals,
    events,
    snapshot_time,
    with_recency,
)
from riskframe.operators.joins import lookup_join
from riskframe.operators.segments import HIGH_RISK, LOW_RISK, fit_segmentation
from riskframe.operators.splits import (
    SIDE,
    TRAIN,
    UNLABELLED,
    filter_by_split,
    training_table,
    with_train_test_split,
)
from riskframe.schema import CUSTOMER_ID, LABEL, MONEY_COLUMNS, PROBABILITY
from riskframe.sources import files
from riskframe.sources.outputs import JobOutput
from riskframe.sources.tables import repartition_if_small, read_transactions, table_path
from riskframe.sources.workspace import materialize


def _run_cleaning_stage(transactions: DataFrame, output: JobOutput) -> DataFrame:
    """Remove outliers, deriving both steps' IQR fences and the report from value counts built in a single scan."""
    value_counts = materialize(transactions.groupBy(*MONEY_COLUMNS).count())
    fences = outliers.fit_sequential_fences(value_counts, weight="count")
    report = outliers.removal_report(value_counts, fences, weight="count")
    output.report("outlier_removal", [row.asDict() for row in report.collect()])
    return outliers.remove_outliers(transactions, fences)


def _run_feature_stage(cleaned: DataFrame, output: JobOutput) -> DataFrame:
    feature_model = FeatureBuilder().fit(cleaned)
    output.model("features", feature_model)
    return feature_model.feature_table(repartition_if_small(cleaned))


def _run_labelling_stage(
    cleaned: DataFrame, output: JobOutput, seed: int = SEED
) -> DataFrame:
    customers = materialize(
        events(cleaned)
        .groupBy(CUSTOMER_ID)
        .agg(*activity_totals(), count("*").alias("rows"))
    )
    snapshot = snapshot_time(customers)
    rfm = with_recency(customers, snapshot)
    segmentation = fit_segmentation(rfm, seed=seed)
    metadata = {
        "snapshot_time": snapshot,
        "high_risk_cluster": segmentation.high_risk_id,
    }
    output.report("segmentation", {**metadata, **asdict(segmentation)})
    labels = segmentation.label(rfm)
    all_customers = labels.unionByName(
        customers.filter(isnull(CUSTOMER_ID)), allowMissingColumns=True
    )
    _report_label_counts(
        "rows_per_label", all_customers.groupBy(LABEL).sum("rows"), output
    )
    return lookup_join(
        repartition_if_small(cleaned),
        labels.select(CUSTOMER_ID, LABEL, "cluster_label"),
        CUSTOMER_ID,
    )


def _join_for_training(
    features: DataFrame, labelled: DataFrame, output: JobOutput
) -> DataFrame:
    joined = materialize(training_table(features, labelled))
    count_columns = {"features": "feature_rows", "labelled": "labelled_rows"}
    duplicates = joined.selectExpr(
        *[f"ifnull(sum({col} - 1), 0) AS {name}" for name, col in count_columns.items()]
    )
    output.report("repeated_customer_ids", duplicates.first().asDict())
    return joined.drop(*count_columns.values())


def _export_table(output: JobOutput, name: str, rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet, then export CSV from the stored copy to avoid recomputation."""
    stored = output.table(name, rows)
    output.csv(name, stored)
    return stored


def _report_label_counts(name: str, label_counts: DataFrame, output: JobOutput) -> None:
    counts = dict(label_counts.collect())
    output.report(
        name,
        {
            HIGH_RISK: counts.get(1, 0),
            LOW_RISK: counts.get(0, 0),
            UNLABELLED: counts.get(None, 0),
        },
    )


def clean_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove amount outliers, then value outliers, and write the `clean` table as Parquet and CSV."""
    output = JobOutput(spark, "clean_transactions", output_dir)
    return _export_table(
        output,
        "clean",
        repartition_if_small(
            _run_cleaning_stage(read_transactions(spark, data_dir), output)
        ),
    )


def engineer_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the 15 model features for each cleaned transaction and write `features` as Parquet and CSV."""
    output = JobOutput(spark, "engineer_features", output_dir)
    return _export_table(
        output,
        "features",
        _run_feature_stage(
            _run_cleaning_stage(read_transactions(spark, data_dir), output), output
        ),
    )


def label_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the customer's proxy risk label to each cleaned transaction and write `labelled` as Parquet and CSV."""
    output = JobOutput(spark, "label_transactions", output_dir)
    return _export_table(
        output,
        "labelled",
        _run_labelling_stage(
            _run_cleaning_stage(read_transactions(spark, data_dir), output), output
        ),
    )


def build_training_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each customer's first feature row to the proxy label and write `training` as CSV."""
    run = ResumableRun(
        spark, data_dir, JobOutput(spark, "build_training_table", output_dir)
    )
    training = run.training_table()
    run.output.csv("training", training)
    _report_label_counts(
        "customers_per_label", training.groupBy(LABEL).count(), run.output
    )
    return training


def raw_to_risk_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    max_forest_rows: int = MAX_FOREST_ROWS,
) -> DataFrame:
    """Run the full pipeline from raw transactions to a saved random forest and a risk score for each customer.

    The forest is fitted on the entire training split unless capped by `max_forest_rows`.
    Rerunning with the same `output_dir`, input and settings resumes after the last completed stage.
    """
    output = JobOutput(spark, "raw_to_risk_scores", output_dir)
    run = ResumableRun(spark, data_dir, output, seed, max_forest_rows=max_forest_rows)
    split_df = with_train_test_split(run.training_table(), seed=seed)

    def train() -> None:
        train_set = TrainingSet(
            filter_by_split(split_df, TRAIN), seed=seed, max_forest_rows=max_forest_rows
        )
        output.report(
            "rows",
            {"train_rows": train_set.size, "fitted_rows": train_set.rows_used(FOREST)},
        )
        output.model(FOREST, train_set.fit(FOREST))

    def score() -> DataFrame:
        scored = RiskModel.load(output.model_path(FOREST)).transform(split_df)
        return scored.select(CUSTOMER_ID, LABEL, SIDE, PROBABILITY, "prediction")

    run.once(output.model_path(FOREST), train)
    scores = run.table("scores", score)
    snapshot = output.read_report("segmentation")["snapshot_time"]
    output.report(
        "run", {**run.identity, "snapshot_time": snapshot, "rows": run.row_counts()}
    )
    return scores


class ResumableRun:
    """Runs pipeline stages that each write one directory, skipping those already completed.

    A stage is complete once its directory contains a marker file, written last and named with a hash of the input
    metadata and settings. This prevents reading partial output or reusing output from a different input.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output: JobOutput,
        seed: int = SEED,
        **settings: int,
    ):
        self.spark = spark
        self.output = output
        self.seed = seed
        self.transactions = read_transactions(spark, data_dir)
        input_metadata = files.get_path_metadata(
            spark, table_path(data_dir, "raw_transactions")
        )
        self.identity = {"input": input_metadata, "seed": seed, **settings}
        self._marker = (
            "_FINISHED_"
            + hashlib.sha256(json.dumps(self.identity).encode()).hexdigest()[:16]
        )
        self._tables: dict[str, DataFrame] = {}

    def once(self, stage_dir: str, write: Callable[[], object]) -> None:
        """Call `write` to overwrite `stage_dir`, unless it already contains the completion marker."""
        if not files.exists(self.spark, f"{stage_dir}/{self._marker}"):
            write()
            files.mark(self.spark, f"{stage_dir}/{self._marker}")

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read a stage's Parquet table, building it first if the stage is not complete."""
        stage_dir = table_path(self.output.folder, name)
        self.once(stage_dir, lambda: self.output.table(name, build()))
        self._tables[name] = self.spark.read.parquet(stage_dir)
        return self._tables[name]

    def training_table(self) -> DataFrame:
        """Write the cleaned, feature and labelled tables, then build the training table from the stored copies."""
        cleaned = self.table(
            "clean",
            lambda: repartition_if_small(
                _run_cleaning_stage(self.transactions, self.output)
            ),
        )
        features, labelled = run_concurrently(
            self.spark,
            [
                lambda: self.table(
                    "features", partial(_run_feature_stage, cleaned, self.output)
                ),
                lambda: self.table(
                    "labelled",
                    partial(_run_labelling_stage, cleaned, self.output, self.seed),
                ),
            ],
        )
        return self.table(
            "training_customers",
            partial(_join_for_training, features, labelled, self.output),
        )

    def row_counts(self) -> dict[str, int]:
        return dict(
            zip(
                self._tables,
                run_concurrently(
                    self.spark, [table.count for table in self._tables.values()]
                ),
            )
        )
