"""Transaction profiling jobs: shape, summary statistics, missing values, duplicates and cardinality."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import profiling, sketches
from riskframe.operators.columns import drop_id_columns, keep_columns, text_columns
from riskframe.operators.rows import head
from riskframe.schema import (
    CUSTOMER_ID,
    FRAUD,
    MONEY_COLUMNS,
    ORDER,
    START_TIME,
    TRANSACTION_ID,
    HIGH_CARDINALITY_IDS,
)
from riskframe.sources.outputs import JobOutput
from riskframe.sources.tables import (
    read_unvalidated_table,
    read_fields,
    read_transactions,
)

_EXTRACT_COLUMNS = (ORDER, CUSTOMER_ID, START_TIME, "product_category", "amount", FRAUD)


def _descriptive_columns(fields: DataFrame) -> list[str]:
    return text_columns(fields.drop(*HIGH_CARDINALITY_IDS))


def profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a long-format profile of the transactions and write the first five rows to a separate report."""
    transactions_df = read_unvalidated_table(spark, data_dir, "raw_transactions")
    first_rows = [row.asDict() for row in head(transactions_df).collect()]
    JobOutput(spark, "profile_report", output_dir).report("first_rows", first_rows)
    df = transactions_df.drop(ORDER)
    return profiling.profile(
        df, summarised=MONEY_COLUMNS, listed=_descriptive_columns(df)
    )


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table's shape, each column's data type and whether the column is numeric."""
    return profiling.overview(read_fields(spark, data_dir))


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five transactions in export order."""
    return head(read_transactions(spark, data_dir))


def select_columns(
    spark: SparkSession, data_dir: str, columns: tuple[str, ...] = _EXTRACT_COLUMNS
) -> DataFrame:
    """Drop the technical ID columns and select `columns` in the given order."""
    return keep_columns(
        drop_id_columns(read_unvalidated_table(spark, data_dir, "raw_transactions")),
        columns,
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the monetary columns with count, mean, standard deviation, min, max and exact quartiles."""
    return profiling.numeric_summary(read_fields(spark, data_dir), MONEY_COLUMNS)


def categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each string column's distinct count and five most frequent values, skipping high-cardinality IDs."""
    df = read_fields(spark, data_dir)
    return profiling.categorical_summary(df, _descriptive_columns(df))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of missing values in each column."""
    return profiling.missing_values(read_fields(spark, data_dir))


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows by all columns, by transaction ID and by customer ID."""
    df = read_fields(spark, data_dir)
    key_sets = {
        "all_fields": df.columns,
        TRANSACTION_ID: [TRANSACTION_ID],
        CUSTOMER_ID: [CUSTOMER_ID],
    }
    return profiling.duplicate_counts(df, key_sets)


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's exact distinct count and rank the columns by it."""
    return profiling.cardinality(read_fields(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count in a single scan, without shuffling the values."""
    df = read_fields(spark, data_dir)
    return sketches.estimate_cardinality(df, df.columns)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values with a frequency of at least 1% in each string column, including IDs, in a single scan."""
    df = read_fields(spark, data_dir)
    return sketches.frequent_values(df, text_columns(df))
