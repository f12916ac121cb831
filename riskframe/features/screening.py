"""Outlier removal as a pipeline stage, so new rows can be filtered using fences fitted on historical data."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from riskframe.features.base import Learner, Step
from riskframe.operators.outliers import Fences, fit_sequential_fences, remove_outliers
from riskframe.schema import MONEY_COLUMNS, require_columns


@dataclass(eq=False)
class OutlierFilterModel(Step):
    """Drops rows that fall outside any of the fitted outlier fences."""

    bounds: list[dict]

    @property
    def steps(self) -> list[Fences]:
        return [Fences(**column_bounds) for column_bounds in self.bounds]

    def _transform(self, df: DataFrame) -> DataFrame:
        return remove_outliers(df, self.steps)


@dataclass(eq=False)
class OutlierFilter(Learner):
    """Fits outlier fences one column at a time, using only the rows within the previous columns' fences."""

    columns: Sequence[str] = MONEY_COLUMNS

    def _fit(self, df: DataFrame) -> OutlierFilterModel:
        require_columns(df, self.columns)
        return OutlierFilterModel(
            [asdict(fences) for fences in fit_sequential_fences(df, self.columns)]
        )
