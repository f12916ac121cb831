"""Exact quantiles without sorting or shuffling the rows.

The first scan builds a coarse logarithmic histogram to locate the cell that contains each target position.
Later scans subdivide only those cells until each position resolves to a cell's minimum or maximum. Each scan
is a map-side aggregation into a bounded number of cells, so it is robust to both row count and skew; monetary
columns take one to three scans. Spark's built-in `percentile` would instead collect every distinct value in a
single task.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from riskframe.functions.sql import double
from riskframe.operators.columns import unpivot_numeric

QUARTILES = (0.25, 0.5, 0.75)
# 32 cells per power of two, starting below the smallest positive double (2^-1074). Zero gets its own cell.
_COARSE_CELL = (
    "ifnull(BIGINT(signum(value)) * floor(32 * (log2(abs(value)) + 1075)), 0)"
)
_SUBDIVISIONS = 1024

PositionSelector = Callable[[Mapping[Hashable, int]], Mapping[Hashable, Iterable[int]]]


class _Cell(NamedTuple):
    """A histogram cell with values from `low` to `high`, covering sorted positions `first` to `last`."""

    low: float
    high: float
    first: int
    last: int

    def value_at(self, position: int) -> float | None:
        if position == self.first or self.low == self.high:
            return self.low
        return self.high if position == self.last else None


class OrderStatistics(NamedTuple):
    """A group's value count and its value at each requested zero-based sorted position."""

    size: int
    at: dict[int, float]


def order_statistics(
    df: DataFrame,
    select_positions: PositionSelector,
    group: str = "column_name",
    weight: str | None = None,
) -> dict[Hashable, OrderStatistics]:
    """Compute exact order statistics for a small number of groups.

    `df` must have the `group` column and a finite double `value`; `weight` names an optional frequency column.
    `select_positions` takes the group sizes and returns the sorted positions to look up in each group.
    """
    coarse_histograms = _count_cells(df, group, expr(_COARSE_CELL), weight)
    cells = {
        name: _assign_cell_positions(histogram, 0)
        for name, histogram in coarse_histograms.items()
    }
    stats = {
        name: OrderStatistics(group_cells[-1].last + 1, {})
        for name, group_cells in cells.items()
    }
    targets = {
        name: set(positions)
        for name, positions in select_positions(
            {n: s.size for n, s in stats.items()}
        ).items()
    }
    while True:
        unresolved = defaultdict(set)
        for name, positions in targets.items():
            for position in positions - stats[name].at.keys():
                cell = next(
                    cell for cell in cells[name] if cell.first <= position <= cell.last
                )
                if (value := cell.value_at(position)) is None:
                    unresolved[name].add(cell)
                else:
                    stats[name].at[position] = value
        if not unresolved:
            return stats
        cells = _subdivide(df, group, unresolved, weight)


def quantiles(
    df: DataFrame, probabilities: Sequence[float] = QUARTILES, weight: str | None = None
) -> dict[str, list[float]]:
    """Compute quantiles per `column_name`, interpolating linearly at zero-based position (n - 1) * probability.

    `df` must be in the long format returned by `unpivot_numeric`. Columns with no values are omitted.
    """

    def get_bounding_positions(size: int) -> list[int]:
        return [
            round_fn((size - 1) * p)
            for p in probabilities
            for round_fn in (math.floor, math.ceil)
        ]

    def interpolate(stats: OrderStatistics, probability: float) -> float:
        position = (stats.size - 1) * probability
        lower = stats.at[math.floor(position)]
        upper = stats.at[math.ceil(position)]
        return lower + (upper - lower) * (position - math.floor(position))

    stats_by_column = order_statistics(
        df,
        lambda sizes: {
            name: get_bounding_positions(size) for name, size in sizes.items()
        },
        weight=weight,
    )
    return {
        name: [interpolate(stats, p) for p in probabilities]
        for name, stats in stats_by_column.items()
    }


def equal_frequency_cuts(
    df: DataFrame, columns: Sequence[str], bins: int = 10
) -> dict[str, list[float]]:
    """Compute equal-frequency cut points for each column.

    The cut points are the distinct values at one-based sorted positions ceil(k * n / bins), for k from 1 to
    bins - 1. A value with m smaller values lies strictly above floor(bins * m / n) of those positions, so the
    cuts bin a column by rank without ranking its rows. A column with no values has no cut points.
    """

    def get_cut_positions(size: int) -> list[int]:
        return [(k * size - 1) // bins for k in range(1, bins)]

    stats_by_column = order_statistics(
        unpivot_numeric(df, columns),
        lambda sizes: {name: get_cut_positions(size) for name, size in sizes.items()},
    )
    cuts = {
        name: sorted(set(stats.at.values())) for name, stats in stats_by_column.items()
    }
    return {name: cuts.get(name, []) for name in columns}


def _count_cells(
    df: DataFrame, group: str, cell_expr: Column, weight: str | None
) -> dict[Hashable, list]:
    """Return each group's histogram as one (min, max, count) entry per cell, in ascending order."""
    histogram_df = (
        df.withColumn("cell", cell_expr)
        .groupBy(group, "cell")
        .agg(F.min("value"), F.max("value"), F.sum(weight) if weight else F.count("*"))
    )
    histograms = defaultdict(list)
    for name, cell_id, *cell_stats in histogram_df.collect():
        if cell_id is not None:
            histograms[name].append(cell_stats)
    return {name: sorted(histogram) for name, histogram in histograms.items()}


def _assign_cell_positions(histogram: Iterable[Sequence], offset: int) -> list[_Cell]:
    cells = []
    for low, high, count in histogram:
        cells.append(_Cell(low, high, offset, offset + count - 1))
        offset += count
    return cells


def _subdivide(
    df: DataFrame,
    group: str,
    parents: Mapping[Hashable, set[_Cell]],
    weight: str | None,
) -> dict[Hashable, list[_Cell]]:
    cell_expr = lit(None)
    for name, group_cells in parents.items():
        branches = " ".join(
            f"WHEN value >= {double(low)} AND value <= {double(high)} THEN {index * (_SUBDIVISIONS + 1)}"
            f" + floor((value - {double(low)}) / {double(high - low)} * {_SUBDIVISIONS})"
            for index, (low, high, _, _) in enumerate(group_cells)
        )
        cell_expr = when(col(group) == name, expr(f"CASE {branches} END")).otherwise(
            cell_expr
        )
    histograms = _count_cells(df, group, cell_expr, weight)
    children = defaultdict(list)
    for name, group_cells in parents.items():
        for parent in group_cells:
            child_stats = [
                cell_stats
                for cell_stats in histograms[name]
                if parent.low <= cell_stats[0] <= parent.high
            ]
            children[name] += _assign_cell_positions(child_stats, parent.first)
    return children
