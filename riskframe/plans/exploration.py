"""Exploratory data analysis jobs: transaction distributions and outlier detection."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import distributions, outliers
from riskframe.operators.distributions import NumericDistributions
from riskframe.operators.sketches import estimate_iqr_fences
from riskframe.schema import MONEY_COLUMNS, ORDER
from riskframe.sources.outputs import JobOutput
from riskframe.sources.tables import read_fields, read_transactions


def eda_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the statistics for all EDA charts and report the skipped high-cardinality string columns."""
    report_df, skipped_columns = distributions.exploration_report(
        read_fields(spark, data_dir)
    )
    JobOutput(spark, "eda_report", output_dir).report(
        "skipped_text_fields", skipped_columns
    )
    return report_df


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 30 equal-width bins for each numeric column."""
    return NumericDistributions(read_fields(spark, data_dir)).histograms()


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kernel density estimate to overlay on each numeric column's histogram."""
    return NumericDistributions(read_fields(spark, data_dir)).densities()


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, IQR fences, whiskers and outlier counts for each numeric column."""
    return NumericDistributions(read_fields(spark, data_dir)).boxes()


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for each string column whose cardinality is low enough to chart."""
    counts_df, _ = distributions.chartable_categories(read_fields(spark, data_dir))
    return counts_df


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of numeric columns, returning no rows if fewer than two have values."""
    return distributions.correlations(read_fields(spark, data_dir), min_columns=2)


def outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions whose amount or value is outside that column's IQR fences, without dropping rows."""
    transactions_df = read_transactions(spark, data_dir)
    amount_fences, value_fences = outliers.fit_fences(transactions_df, MONEY_COLUMNS)
    return transactions_df.select(
        ORDER,
        amount_fences.is_outlier().alias("amount_outlier"),
        value_fences.is_outlier().alias("value_outlier"),
    )


def outlier_removal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the IQR fences and dropped row counts when removing outliers by amount and then by value."""
    transactions_df = read_transactions(spark, data_dir)
    return outliers.removal_report(
        transactions_df, outliers.fit_sequential_fences(transactions_df)
    )


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monetary columns' quartiles and IQR fences in a single scan, within 0.1% rank error."""
    return estimate_iqr_fences(read_fields(spark, data_dir), MONEY_COLUMNS)
