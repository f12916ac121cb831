"""Outlier detection using the interquartile range (IQR) rule. Missing values are never outliers."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, inline, lit, struct, when

from riskframe.functions.numbers import to_double
from riskframe.operators.columns import unpivot_numeric
from riskframe.operators.quantiles import quantiles
from riskframe.schema import MONEY_COLUMNS

# Distance from the quartiles to the fences, in multiples of the IQR.
IQR_MULTIPLIER = 1.5


@dataclass(frozen=True)
class Fences:
    """Tukey fences (outlier bounds) for a column. Both bounds are None if the column had no values."""

    column: str
    lower: float | None = None
    upper: float | None = None

    @classmethod
    def around(cls, column: str, q1: float, q3: float) -> "Fences":
        return cls(
            column, q1 - IQR_MULTIPLIER * (q3 - q1), q3 + IQR_MULTIPLIER * (q3 - q1)
        )

    def is_outlier(self) -> Column:
        """Return a non-null boolean column that is true for values strictly outside the fences."""
        if self.lower is None:
            return lit(False)
        return coalesce(
            ~to_double(self.column).between(self.lower, self.upper), lit(False)
        )


def fit_fences(
    df: DataFrame, columns: Sequence[str] = MONEY_COLUMNS, weight: str | None = None
) -> list[Fences]:
    """Fit each column's fences from its exact quartiles over all rows, optionally weighted by the `weight` column."""
    quartiles = quantiles(
        unpivot_numeric(df, columns, [weight] if weight else []), (0.25, 0.75), weight
    )
    return [
        Fences.around(name, *quartiles[name]) if name in quartiles else Fences(name)
        for name in columns
    ]


def fit_sequential_fences(
    df: DataFrame, columns: Sequence[str] = MONEY_COLUMNS, weight: str | None = None
) -> list[Fences]:
    """Fit fences one column at a time, each after removing the outliers of the previous columns."""
    steps: list[Fences] = []
    for name in columns:
        steps += fit_fences(remove_outliers(df, steps), [name], weight)
    return steps


def remove_outliers(df: DataFrame, steps: Sequence[Fences]) -> DataFrame:
    for fences in steps:
        df = df.filter(~fences.is_outlier())
    return df


def removal_step_number(steps: Sequence[Fences]) -> Column:
    """Return the 1-based number of the step that removes each row, or null if the row is retained."""
    return coalesce(
        *[
            when(fences.is_outlier(), step_no)
            for step_no, fences in enumerate(steps, start=1)
        ]
    )


def removal_report(
    df: DataFrame, steps: Sequence[Fences], weight: str | None = None
) -> DataFrame:
    """Report each step's fences and its input, removed and remaining row counts in a single scan."""
    step_structs = [
        struct(
            lit(step_no).alias("step_no"),
            lit(fences.column).alias("column_name"),
            lit(fences.lower).cast("double").alias("lower_fence"),
            lit(fences.upper).cast("double").alias("upper_fence"),
            expr(f"ifnull(sum(IF(step < {step_no}, 0, copies)), 0) AS rows_in"),
            expr(f"ifnull(sum(IF(step = {step_no}, copies, 0)), 0) AS rows_removed"),
        )
        for step_no, fences in enumerate(steps, start=1)
    ]
    return (
        df.select(
            removal_step_number(steps).alias("step"),
            (col(weight) if weight else lit(1)).alias("copies"),
        )
        .agg(array(*step_structs).alias("steps"))
        .select(inline("steps"))
        .selectExpr(
            "*",
            "try_divide(100D * rows_removed, rows_in) AS removed_pct",
            "rows_in - rows_removed AS rows_left",
        )
    )
