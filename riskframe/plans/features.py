"""Jobs that screen features, or fit feature stages or the full pipeline on history and apply them to the feed."""

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession

from riskframe.features.aggregates import CustomerStats, CustomerStatsModel
from riskframe.features.calendar_fields import CalendarFieldExtractor, with_parsed_time
from riskframe.features.engineering import FeatureBuilder, FeatureModel
from riskframe.features.imputer import ModeImputer
from riskframe.features.scaler import MedianScaler, SignedLogTransformer, Standardizer
from riskframe.features.woe import WoeEncoder
from riskframe.operators import customers, evidence
from riskframe.schema import (
    CATEGORICAL_COLUMNS,
    CUSTOMER_ID,
    FEATURES,
    FIELDS,
    FRAUD,
    LABEL,
    MONEY_COLUMNS,
    ORDER,
    START_TIME,
)
from riskframe.sources.outputs import JobOutput
from riskframe.sources.tables import read_feed, read_table, read_transactions

_IMPUTED = [name for name in FEATURES if name in FIELDS]
_SCALED = ["country_code", "amount", "transaction_value", "pricing_strategy"]
_SCREENED = [*CATEGORICAL_COLUMNS, "provider_id", "product_id"]


def customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, mean, count and standard deviation of each customer's amounts."""
    return customers.summarise_amounts(read_transactions(spark, data_dir))


def debit_credit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate debit and credit counts and totals per customer."""
    return customers.aggregate_debits_and_credits(read_transactions(spark, data_dir))


def attach_customer_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save historical customer statistics and join them to the feed, with zeros for unseen customers."""
    output = JobOutput(spark, "attach_customer_stats", output_dir)
    model_path = output.model(
        "customer_stats", CustomerStats().fit(read_transactions(spark, data_dir))
    )
    return CustomerStatsModel.load(model_path).transform(
        read_feed(spark, data_dir).select(ORDER, CUSTOMER_ID)
    )


def datetime_parts(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse the transaction time into a timestamp and calendar fields; `strict` fails on unparseable values."""
    start_times_df = read_transactions(spark, data_dir).select(ORDER, START_TIME)
    return CalendarFieldExtractor(strict=strict).transform(
        with_parsed_time(start_times_df, strict=strict)
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the feed's missing values with each column's historical mode."""
    imputer = ModeImputer(_IMPUTED).fit(read_transactions(spark, data_dir))
    return imputer.transform(
        read_feed(spark, data_dir).select(ORDER, CUSTOMER_ID, *_IMPUTED)
    )


def woe_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the feed's categories with smoothed weight of evidence (WoE) fitted on historical fraud labels."""
    encoder = WoeEncoder().fit(read_transactions(spark, data_dir))
    return encoder.transform(
        read_feed(spark, data_dir).select(ORDER, *CATEGORICAL_COLUMNS)
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the feed's numeric columns using historical means and standard deviations."""
    scaler = Standardizer(_SCALED).fit(read_transactions(spark, data_dir))
    return scaler.transform(
        read_feed(spark, data_dir).select(ORDER, CUSTOMER_ID, *_SCALED)
    )


def robust_scale_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a signed log and median/IQR scaling, fitted on history, to the feed's heavy-tailed monetary columns."""
    pipeline_model = Pipeline(
        stages=[SignedLogTransformer(MONEY_COLUMNS), MedianScaler(MONEY_COLUMNS)]
    ).fit(read_transactions(spark, data_dir))
    return pipeline_model.transform(
        read_feed(spark, data_dir).select(ORDER, CUSTOMER_ID, *MONEY_COLUMNS)
    )


def apply_fitted_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the feature pipeline on history, save it, and transform the feed with the reloaded model."""
    output = JobOutput(spark, "apply_fitted_features", output_dir)
    feed_df = read_feed(spark, data_dir)
    model_path = output.model(
        "features", FeatureBuilder().fit(read_transactions(spark, data_dir))
    )
    return FeatureModel.load(model_path).feature_table(feed_df)


def woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute good and bad counts, WoE and information value terms per category, with fraud as the target."""
    return evidence.compute_woe_table(
        read_transactions(spark, data_dir), _SCREENED, FRAUD
    )


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each categorical column's information value, with fraud as the target."""
    return evidence.information_values(
        read_transactions(spark, data_dir), _SCREENED, FRAUD
    )


def binned_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the 15 model features into deciles and compute their information value for the risk label."""
    return evidence.binned_information_values(
        read_table(spark, data_dir, "training_customers"), FEATURES, LABEL
    )
