"""Training data preparation: deduplication by customer, class counts, splits, folds, scaling and resampling."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskframe import SEED
from riskframe.concurrency import run_concurrently
from riskframe.features.scaler import Standardizer
from riskframe.operators import profiling
from riskframe.operators.evidence import labelled
from riskframe.operators.rebalancing import repeated, with_class_balancing
from riskframe.operators.rows import first_per_key
from riskframe.operators.splits import (
    SIDE,
    TRAIN,
    filter_by_split,
    with_folds,
    with_train_test_split,
)
from riskframe.plans.inputs import read_labelled_customers
from riskframe.schema import CUSTOMER_ID, FEATURES, FIELDS, FRAUD, LABEL, ORDER
from riskframe.sources.outputs import JobOutput
from riskframe.sources.tables import read_table, read_transactions


def first_row_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first transaction in export order, with all columns."""
    return first_per_key(read_transactions(spark, data_dir), CUSTOMER_ID, col(ORDER))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training customers in each class."""
    return profiling.class_balance(
        read_table(spark, data_dir, "training_customers"), LABEL
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a random, stratified 80/20 train/test split of the labelled customers, with exact sizes."""
    return with_train_test_split(
        read_labelled_customers(spark, data_dir).select(CUSTOMER_ID, LABEL)
    )


def scale_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the training and test sets with a scaler fitted on the training set only."""
    split_df = with_train_test_split(read_labelled_customers(spark, data_dir))
    scaler = Standardizer(FEATURES).fit(filter_by_split(split_df, TRAIN))
    return scaler.transform(split_df).select(CUSTOMER_ID, LABEL, SIDE, *FEATURES)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled customers to five stratified folds in customer id order."""
    return with_folds(
        read_labelled_customers(spark, data_dir).select(CUSTOMER_ID, LABEL)
    )


def rebalance_fraud_classes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = FRAUD,
    seed: int = SEED,
) -> DataFrame:
    """Rebalance the minority fraud class for training, writing `undersampled` and `oversampled` tables.

    Returns each labelled transaction's class weight and its number of copies in each table.
    """
    output = JobOutput(spark, "rebalance_fraud_classes", output_dir)

    def count_by_class(df: DataFrame) -> dict[int, int]:
        return dict(sorted(df.groupBy(target).count().collect()))

    def write_resampled(table_name: str, copies_col: str) -> dict[int, int]:
        return count_by_class(
            output.table(table_name, repeated(balanced_df, copies_col).select(*FIELDS))
        )

    transactions_df = labelled(read_transactions(spark, data_dir), target)
    original_counts = count_by_class(transactions_df)
    balanced_df = with_class_balancing(
        transactions_df, target, ORDER, original_counts, seed
    )
    copies_col_by_table = {"undersampled": "under_copies", "oversampled": "over_copies"}
    resampled_counts = run_concurrently(
        spark, [partial(write_resampled, *args) for args in copies_col_by_table.items()]
    )
    output.report(
        "rows_per_class",
        {"before": original_counts, **dict(zip(copies_col_by_table, resampled_counts))},
    )
    return balanced_df.select(
        ORDER, target, "class_weight", *copies_col_by_table.values()
    )
