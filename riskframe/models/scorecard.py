"""An auditable scorecard: equal-frequency binning, weight of evidence (WoE) encoding and logistic regression."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, struct

from riskframe.features.base import Learner, Step
from riskframe.functions.scores import smoothed_woe
from riskframe.functions.sql import constant
from riskframe.models.families import LOGISTIC
from riskframe.models.fitting import TrainingSet
from riskframe.models.linear import INTERCEPT, LinearScorer
from riskframe.operators.evidence import bin_columns, class_counts, labelled
from riskframe.operators.quantiles import equal_frequency_cuts
from riskframe.schema import CUSTOMER_ID, FEATURES, LABEL, PROBABILITY
from riskframe.sources.tables import create_small_df


def _encode(
    df: DataFrame, cuts: dict[str, list[float]], woe_by_feature: dict[str, list[float]]
) -> DataFrame:
    woe_columns = {
        name: get(constant(values, "array<double>"), name)
        for name, values in woe_by_feature.items()
    }
    return bin_columns(df, cuts).withColumns(woe_columns)


@dataclass(eq=False)
class ScorecardModel(Step):
    """Adds `risk_probability`. A value falls in bin k if it exceeds exactly k of its feature's `cuts`."""

    cuts: dict[str, list[float]]
    evidence: dict[str, list[float]]
    coefficients: dict[str, float]
    intercept: float

    def _transform(self, df: DataFrame) -> DataFrame:
        encoded_df = _encode(
            df.select(struct("*").alias("original"), *self.cuts),
            self.cuts,
            self.evidence,
        )
        probability = LinearScorer(self.intercept, self.coefficients).probability()
        return encoded_df.select("original.*", probability.alias(PROBABILITY))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the scorecard as a table. A score is the sum of `log_odds` for the intercept and one bin per feature.

        Each bin covers the interval (`above`, `up_to`]; null means unbounded on that side.
        """
        records = [(INTERCEPT, None, None, None, None, self.intercept, self.intercept)]
        for name, cuts in self.cuts.items():
            coefficient = self.coefficients[name]
            for bin_no, (lower, upper, woe) in enumerate(
                zip([None, *cuts], [*cuts, None], self.evidence[name])
            ):
                records.append(
                    (name, bin_no, lower, upper, woe, coefficient, woe * coefficient)
                )
        schema = "term string, bin_no int, above double, up_to double, woe double, coefficient double, log_odds double"
        return create_small_df(spark, records, schema)


@dataclass(eq=False)
class Scorecard(Learner):
    """Fits a scorecard on the labelled rows. Scores are invariant to strictly increasing feature transforms."""

    label: str = LABEL
    key: str = CUSTOMER_ID
    features: Sequence[str] = FEATURES
    bins: int = 10

    def _fit(self, df: DataFrame) -> ScorecardModel:
        df = labelled(df, self.label)
        cuts = equal_frequency_cuts(df, self.features, self.bins)
        bads = col("bad_count")
        goods = col("good_count")
        # The window runs over aggregated counts, with one row per bin.
        feature_window = Window.partitionBy("feature")
        woe = smoothed_woe(
            bads,
            goods,
            F.sum(bads).over(feature_window),
            F.sum(goods).over(feature_window),
        )
        woe_df = class_counts(bin_columns(df, cuts), self.features, self.label).select(
            "feature", "category", woe
        )
        woe_by_feature = {
            name: [0.0] * (len(feature_cuts) + 1) for name, feature_cuts in cuts.items()
        }
        for name, bin_no, value in woe_df.collect():
            woe_by_feature[name][int(bin_no)] = value

        train_set = TrainingSet(
            _encode(df, cuts, woe_by_feature),
            self.label,
            self.key,
            self.features,
            standardise=False,
        )
        scorer = train_set.fit(LOGISTIC).scorer
        return ScorecardModel(cuts, woe_by_feature, scorer.weights, scorer.intercept)
