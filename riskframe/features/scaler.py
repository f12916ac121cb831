"""Scalers for named columns. MLlib's scalers use vectors, the sample standard deviation and approximate quartiles."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, log1p, signum

from riskframe.features.base import Learner, Step
from riskframe.functions.numbers import to_double
from riskframe.functions.sql import double, quoted
from riskframe.operators.columns import unpivot_numeric, numeric_columns
from riskframe.operators.moments import Moments, column_moments
from riskframe.operators.quantiles import quantiles
from riskframe.schema import require_columns
from riskframe.sources.tables import nan_as_null


@dataclass(eq=False)
class ScalerModel(Step):
    """Scales each column to (value - centre) / spread.

    Missing values are replaced with `missing`, as is every value of a column that had no values during fitting.
    """

    scales: dict[str, Sequence[float] | None]
    missing: float | None = None

    @classmethod
    def from_moments(
        cls,
        columns: Sequence[str],
        moments: Mapping[str, Moments],
        missing: float | None = None,
    ) -> "ScalerModel":
        scales = {name: (stats.centre, stats.spread) for name, stats in moments.items()}
        return cls({name: scales.get(name) for name in columns}, missing)

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.scales)
        return nan_as_null(df, self.scales).withColumns(
            {name: self._scaled(name) for name in self.scales}
        )

    def _scaled(self, name: str) -> Column:
        fallback = "DOUBLE(NULL)" if self.missing is None else double(self.missing)
        if self.scales[name] is None:
            return expr(fallback)
        centre, spread = map(double, self.scales[name])
        return expr(f"coalesce(({quoted(name)} - {centre}) / {spread}, {fallback})")


@dataclass(eq=False)
class Standardizer(Learner):
    """Fits the mean and population standard deviation of `columns` (default: all numeric), skipping `exclude`.

    Constant columns are centred but not scaled.
    """

    columns: Sequence[str] | None = None
    exclude: Sequence[str] = ()

    def _fit(self, df: DataFrame) -> ScalerModel:
        columns = [
            name
            for name in self.columns or numeric_columns(df)
            if name not in self.exclude
        ]
        require_columns(df, columns)
        return ScalerModel.from_moments(columns, column_moments(df, columns))


@dataclass(eq=False)
class MedianScaler(Learner):
    """Fits the exact median and interquartile range (IQR) of `columns`, which are robust to outliers.

    Columns with an IQR of zero are centred but not scaled.
    """

    columns: Sequence[str]

    def _fit(self, df: DataFrame) -> ScalerModel:
        require_columns(df, self.columns)
        quartiles = quantiles(unpivot_numeric(df, self.columns))
        scales = {
            name: (median, q3 - q1 or 1.0)
            for name, (q1, median, q3) in quartiles.items()
        }
        return ScalerModel({name: scales.get(name) for name in self.columns})


@dataclass(eq=False)
class SignedLogTransformer(Step):
    """Compresses both tails of `columns` with log(1 + |value|), keeping the sign to distinguish debits from credits."""

    columns: Sequence[str]

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.columns)
        values = {name: to_double(name) for name in self.columns}
        return df.withColumns(
            {
                name: signum(value) * log1p(F.abs(value))
                for name, value in values.items()
            }
        )
