"""End-to-end feature pipeline that transforms transactions into the 15 model features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from riskframe.concurrency import run_concurrently
from riskframe.features.aggregates import CustomerStatsModel
from riskframe.features.base import Learner, Step
from riskframe.features.calendar_fields import CALENDAR_FIELDS, CalendarFieldExtractor
from riskframe.features.imputer import ModeImputer, ModeImputerModel
from riskframe.features.scaler import ScalerModel
from riskframe.features.woe import WoeEncoder, WoeEncoderModel
from riskframe.operators.columns import keep_columns, unpivot_numeric, value_counts
from riskframe.operators.customers import (
    AMOUNT_STATISTICS,
    amount_statistics,
    select_customer_amounts,
    filter_known_customers,
)
from riskframe.operators.moments import weighted_moments
from riskframe.schema import (
    CATEGORICAL_COLUMNS,
    CUSTOMER_ID,
    FEATURES,
    FRAUD,
    MONEY_COLUMNS,
    ORDER,
    START_TIME,
    require_columns,
)
from riskframe.sources.workspace import materialize

INPUT_COLUMNS = (CUSTOMER_ID, *CATEGORICAL_COLUMNS, *MONEY_COLUMNS, START_TIME)


@dataclass(eq=False)
class FeatureModel(Step):
    """Transforms the input columns into non-null features. Other columns pass through."""

    customers: CustomerStatsModel
    imputer: ModeImputerModel
    encoder: WoeEncoderModel
    scaler: ScalerModel
    inputs: Sequence[str] = INPUT_COLUMNS
    features: Sequence[str] = FEATURES
    time: str = START_TIME

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.inputs, "the transaction table")
        for stage in (
            self.customers,
            CalendarFieldExtractor(self.time),
            self.imputer,
            self.encoder,
            self.scaler,
        ):
            df = stage.transform(df)
        return df

    def feature_table(self, df: DataFrame, keep: Sequence[str] = (ORDER,)) -> DataFrame:
        """Return the `keep` columns, the customer key and the features in model order, without other ids or the target."""
        input_df = keep_columns(df, [*keep, *self.inputs])
        return self.transform(input_df).select(
            *keep, self.customers.key, *self.features
        )


@dataclass(eq=False)
class FeatureBuilder(Learner):
    """Fits customer statistics, mode imputation, weight-of-evidence encoding against `target`, and scaling.

    The features are the statistics of `amount` per `key`, the calendar fields of `time`, the `categories`,
    `amount` itself and the other numeric columns in `numbers`. The defaults produce the 15 model features.

    The result is equivalent to fitting the stages sequentially, which would take four scans and a join. Instead,
    the transactions are scanned twice and never joined: once for customer aggregates and once for value counts.
    All remaining statistics are weighted aggregates over those two summaries.
    """

    target: str = FRAUD
    key: str = CUSTOMER_ID
    amount: str = "amount"
    time: str = START_TIME
    categories: Sequence[str] = CATEGORICAL_COLUMNS
    numbers: Sequence[str] = ("transaction_value",)

    def _fit(self, df: DataFrame) -> FeatureModel:
        input_columns = (
            self.key,
            *self.categories,
            self.amount,
            *self.numbers,
            self.time,
        )
        require_columns(df, [*input_columns, self.target], "the transaction table")
        (customer_model, customer_values_df), (imputer, encoder, row_values_df) = (
            run_concurrently(
                df.sparkSession,
                [lambda: self._fit_customers(df), lambda: self._fit_row_features(df)],
            )
        )
        moments = weighted_moments(customer_values_df.unionByName(row_values_df))
        generated_columns = (*self._row_features(), *AMOUNT_STATISTICS)
        feature_columns = [
            name
            for name in dict.fromkeys((*FEATURES, *generated_columns))
            if name in generated_columns
        ]
        scaler = ScalerModel.from_moments(feature_columns, moments, missing=0.0)
        return FeatureModel(
            customer_model,
            imputer,
            encoder,
            scaler,
            input_columns,
            feature_columns,
            self.time,
        )

    def _row_features(self) -> tuple[str, ...]:
        return (*self.categories, self.amount, *self.numbers, *CALENDAR_FIELDS)

    def _fit_customers(self, df: DataFrame) -> tuple[CustomerStatsModel, DataFrame]:
        """Return the fitted customer statistics model and the transaction count for each value of each statistic."""
        grouped = select_customer_amounts(df, self.key, self.amount).groupBy(self.key)
        stats_df = materialize(
            grouped.agg(*amount_statistics(), count("*").alias("row_count"))
        )
        values_df = unpivot_numeric(
            stats_df, AMOUNT_STATISTICS, keep=[self.key, "row_count"]
        ).selectExpr(
            "column_name", f"IF({self.key} IS NULL, 0, value) AS value", "row_count"
        )
        return (
            CustomerStatsModel(
                filter_known_customers(stats_df, self.key).drop("row_count"), self.key
            ),
            values_df,
        )

    def _fit_row_features(
        self, df: DataFrame
    ) -> tuple[ModeImputerModel, WoeEncoderModel, DataFrame]:
        """Return the fitted imputer and encoder, and the transaction count for each transformed feature value."""
        counts_df = materialize(
            value_counts(
                CalendarFieldExtractor(self.time).transform(df),
                self._row_features(),
                self.target,
            )
        )
        imputer = ModeImputer(self._row_features()).fit_counts(counts_df)
        imputed_counts_df = imputer.fill_counts(counts_df)
        encoder = WoeEncoder(self.categories, self.target)
        weights_df = encoder.weigh(imputed_counts_df)
        numeric_counts_df = imputed_counts_df.filter(
            ~col("column_name").isin(*self.categories)
        )
        values_df = numeric_counts_df.selectExpr(
            "column_name", "number AS value", "row_count"
        ).unionByName(
            weights_df.selectExpr("column_name", "weight AS value", "row_count")
        )
        return imputer, encoder.fit_weights(weights_df), values_df
