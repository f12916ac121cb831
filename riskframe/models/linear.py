"""A logistic model given by its coefficients, scored and explained with plain expressions."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from riskframe.functions.scores import predicted_class, sigmoid
from riskframe.functions.sql import double, name_literal, quoted
from riskframe.schema import PROBABILITY

INTERCEPT = "intercept"


@dataclass(frozen=True)
class LinearScorer:
    intercept: float
    weights: dict[str, float]

    @classmethod
    def from_terms(cls, terms: Mapping[str, float]) -> "LinearScorer":
        """Take the weight of each feature, and of the intercept, by name."""
        if INTERCEPT not in terms:
            raise LookupError(
                "the saved logistic model is absent: there is no intercept among its terms"
            )
        return cls(
            terms[INTERCEPT],
            {name: weight for name, weight in terms.items() if name != INTERCEPT},
        )

    @classmethod
    def from_table(cls, coefficients: DataFrame) -> "LinearScorer":
        """Load a table of one row per term, in the form of `saved_coefficients`."""
        return cls.from_terms(
            dict(sorted(coefficients.select("term", "weight").collect()))
        )

    def probability(self) -> Column:
        return sigmoid(
            expr(" + ".join([double(self.intercept), *self._contributions().values()]))
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add `risk_probability` and `prediction`."""
        return rows.withColumn(PROBABILITY, self.probability()).withColumn(
            "prediction", predicted_class(PROBABILITY)
        )

    def reason_codes(self, rows: DataFrame, count: int = 3) -> DataFrame:
        """Up to `count` rows per row, with the `place`, `feature` and `contribution` of what raises risk most.

        Only strictly positive contributions count, and ties go to the smaller feature name.
        """
        reasons = ", ".join(
            f"named_struct('relief', -({term}), 'feature', {name_literal(name)})"
            for name, term in self._contributions().items()
        )
        return (
            rows.selectExpr(
                "*",
                f"posexplode(slice(sort_array(array({reasons})), 1, {count})) AS (index, reason)",
            )
            .filter("reason.relief < 0")
            .selectExpr(
                *rows.columns,
                "index + 1 AS place",
                "reason.feature",
                "-reason.relief AS contribution",
            )
        )

    def _contributions(self) -> dict[str, str]:
        return {
            name: f"{quoted(name)} * {double(weight)}"
            for name, weight in self.weights.items()
        }
