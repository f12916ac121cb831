"""Count, mean, variance and range of numeric columns."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, var_pop

from riskframe.functions.sql import double, name_literal
from riskframe.operators.columns import unpivot_numeric


class Moments(NamedTuple):
    size: int
    mean: float
    variance: float
    low: float
    high: float

    @property
    def is_constant(self) -> bool:
        """Whether min equals max. Variance is unreliable: rounding makes it slightly positive for a constant like 0.1."""
        return self.low == self.high

    @property
    def centre(self) -> float:
        return self.low if self.is_constant else self.mean

    @property
    def spread(self) -> float:
        """Scale factor for standardisation: the population standard deviation, or 1 for a constant column."""
        return (
            1.0 if self.is_constant or self.variance == 0 else math.sqrt(self.variance)
        )

    @property
    def sample_deviation(self) -> float:
        return math.sqrt(self.variance * self.size / (self.size - 1))


def column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute each column's moments in a single scan, omitting columns with no values."""
    aggregates = [agg_func("value") for agg_func in (count, avg, var_pop, F.min, F.max)]
    stats_df = unpivot_numeric(df, columns).groupBy("column_name").agg(*aggregates)
    return {name: Moments(*stats) for name, *stats in stats_df.collect()}


def weighted_moments(counts: DataFrame) -> dict[str, Moments]:
    """Compute moments from materialized (`column_name`, `value`, `row_count`) value counts.

    Variance is computed around the mean in a second scan to avoid catastrophic cancellation in sums of squares.
    """
    mean = expr("sum(value * row_count) / sum(row_count)").alias("mean")
    first_pass = (
        counts.groupBy("column_name")
        .agg(F.sum("row_count"), mean, F.min("value"), F.max("value"))
        .collect()
    )
    if not first_pass:
        return {}
    mean_cases = " ".join(
        f"WHEN {name_literal(row.column_name)} THEN {double(row.mean)}"
        for row in first_pass
    )
    variance = expr(
        f"sum(pow(value - CASE column_name {mean_cases} END, 2) * row_count) / sum(row_count)"
    )
    variances = dict(counts.groupBy("column_name").agg(variance).collect())
    return {
        name: Moments(size, mean, variances[name], low, high)
        for name, size, mean, low, high in first_pass
    }
