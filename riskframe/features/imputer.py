"""Mode imputation for missing values. MLlib's imputer does not support string columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from riskframe.features.base import Learner, Step
from riskframe.functions.sql import constant, quoted
from riskframe.operators.columns import value_counts
from riskframe.schema import require_columns
from riskframe.sources.tables import nan_as_null

_IS_PRESENT = "text IS NOT NULL OR number IS NOT NULL"


@dataclass(eq=False)
class ModeImputerModel(Step):
    """Replaces null and NaN with `modes`, each stored as a `text`/`number` pair as in `value_counts`.

    If a column had no values during fitting, its missing values are output as null.
    """

    modes: dict[str, dict[str, str | float | None]]

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.modes)
        dtypes, imputed_columns = dict(df.dtypes), {}
        for name, mode in self.modes.items():
            fill_value = mode["number"] if mode["text"] is None else mode["text"]
            imputed_columns[name] = coalesce(
                quoted(name), lit(fill_value).cast(dtypes[name])
            )
        return nan_as_null(df, self.modes).withColumns(imputed_columns)

    def fill_counts(self, counts_df: DataFrame) -> DataFrame:
        """Apply the imputation to `value_counts` output. A column's mode may then appear in two rows."""
        mode = constant(
            self.modes, "map<string, struct<text: string, number: double>>"
        )[col("column_name")]
        imputed_columns = {
            field: when(expr(_IS_PRESENT), col(field)).otherwise(mode[field])
            for field in ("text", "number")
        }
        return counts_df.withColumns(imputed_columns).filter(_IS_PRESENT)


@dataclass(eq=False)
class ModeImputer(Learner):
    """Computes the mode of each column, breaking ties by the smallest value."""

    columns: Sequence[str]

    def _fit(self, df: DataFrame) -> ModeImputerModel:
        require_columns(df, self.columns)
        return self.fit_counts(value_counts(df, self.columns))

    def fit_counts(self, counts_df: DataFrame) -> ModeImputerModel:
        """Fit from `value_counts` output. Spark's `mode` would hold all of a column's values in a single task."""
        modes_df = (
            counts_df.filter(_IS_PRESENT)
            .groupBy("column_name")
            .agg(expr("min(struct(-row_count, number, text))"))
        )
        modes = {
            name: {"text": text, "number": number}
            for name, (_, number, text) in modes_df.collect()
        }
        return ModeImputerModel(
            {
                name: modes.get(name, {"text": None, "number": None})
                for name in self.columns
            }
        )
