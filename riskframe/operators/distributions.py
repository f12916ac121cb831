"""Statistics for exploratory charts: histograms, densities, box plots, bar charts and correlations."""

import math
from collections import Counter
from collections.abc import Sequence
from functools import cached_property, partial, reduce
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, when

from riskframe.concurrency import run_concurrently
from riskframe.functions.numbers import to_double
from riskframe.functions.sql import quoted
from riskframe.operators.columns import unpivot_numeric, numeric_columns, text_columns
from riskframe.operators.moments import Moments, weighted_moments
from riskframe.operators.outliers import Fences
from riskframe.operators.profiling import count_categories
from riskframe.operators.quantiles import quantiles
from riskframe.operators.sketches import estimate_cardinality
from riskframe.sources.tables import create_small_df
from riskframe.sources.workspace import materialize

HISTOGRAM_BINS = 30
DENSITY_POINTS = 200
MAX_CHART_CATEGORIES = 30
# Density heights below this threshold are reported as 0.
MIN_DENSITY = 1e-12
# Cutoff in bandwidths. Beyond it a kernel is below 1e-55 of its peak, far under the precision of any height.
_KERNEL_RADIUS = 16


class NumericDistributions:
    """Distribution statistics for a table's numeric columns.

    The table is scanned once to count each distinct value; all charts are computed from those counts.
    """

    def __init__(self, rows: DataFrame, columns: Sequence[str] | None = None):
        values_df = unpivot_numeric(
            rows, numeric_columns(rows) if columns is None else columns
        )
        self.counts = materialize(
            values_df.groupBy("column_name", "value").agg(
                F.count("*").alias("row_count")
            )
        )

    @cached_property
    def moments(self) -> dict[str, Moments]:
        return weighted_moments(self.counts)

    def histograms(self, bins: int = HISTOGRAM_BINS) -> DataFrame:
        """Count rows in equal-width bins from min to max, including empty bins. Constant columns span value +- 0.5."""
        ranges_df = self._per_column(
            "low double, high double",
            {
                name: (
                    (stats.low - 0.5, stats.high + 0.5)
                    if stats.is_constant
                    else (stats.low, stats.high)
                )
                for name, stats in self.moments.items()
            },
        )
        offset = f"ifnull(floor(try_divide({bins} * (value - low), high - low)), {bins // 2})"
        bin_counts_df = (
            self.counts.join(broadcast(ranges_df), "column_name")
            .groupBy("column_name", expr(f"INT(least({bins}, 1 + {offset})) AS bin_no"))
            .agg(F.sum("row_count").alias("row_count"))
        )
        return (
            ranges_df.selectExpr("*", f"explode(sequence(1, {bins})) AS bin_no")
            .join(bin_counts_df, ["column_name", "bin_no"], "left")
            .selectExpr(
                "column_name",
                "bin_no",
                f"low + (bin_no - 1) * (high - low) / {bins} AS bin_low",
                f"low + bin_no * (high - low) / {bins} AS bin_high",
                "ifnull(row_count, 0) AS row_count",
            )
        )

    def densities(
        self, points: int = DENSITY_POINTS, bins: int = HISTOGRAM_BINS
    ) -> DataFrame:
        """Estimate Gaussian kernel densities with Scott's bandwidth, scaled to overlay a histogram of `bins` bins.

        Each distinct value contributes only to grid points within the kernel radius. Constant columns are skipped.
        """
        grids_df = self._per_column(
            "low double, width double, bandwidth double",
            {
                name: (
                    stats.low,
                    stats.high - stats.low,
                    stats.sample_deviation * stats.size**-0.2,
                )
                for name, stats in self.moments.items()
                if not stats.is_constant
            },
        )
        max_step = points - 1
        point = f"(low + step * width / {max_step})"
        start_step = f"greatest(0, floor((value - {_KERNEL_RADIUS} * bandwidth - low) / width * {max_step}))"
        end_step = f"least({max_step}, ceil((value + {_KERNEL_RADIUS} * bandwidth - low) / width * {max_step}))"
        kernel_sums_df = (
            self.counts.join(broadcast(grids_df), "column_name")
            .selectExpr(
                "*", f"explode(sequence(INT({start_step}), INT({end_step}))) AS step"
            )
            .groupBy("column_name", "step")
            .agg(
                expr(
                    f"sum(row_count * exp(-pow(({point} - value) / bandwidth, 2) / 2)) AS mass"
                )
            )
        )
        height = (
            col("mass")
            * col("width")
            / (col("bandwidth") * bins * math.sqrt(2 * math.pi))
        )
        return (
            grids_df.selectExpr("*", f"explode(sequence(0, {max_step})) AS step")
            .join(kernel_sums_df, ["column_name", "step"], "left")
            .select(
                "column_name",
                (col("step") + 1).alias("point_no"),
                expr(point).alias("point_value"),
                when(height >= MIN_DENSITY, height).otherwise(0.0).alias("height"),
            )
        )

    def boxes(self) -> DataFrame:
        """Compute exact quartiles, fences, whiskers (never inside the box) and outlier counts beyond each fence."""
        box_stats = {}
        for name, (q1, q2, q3) in quantiles(self.counts, weight="row_count").items():
            fences = Fences.around(name, q1, q3)
            box_stats[name] = (q1, q2, q3, q3 - q1, fences.lower, fences.upper)
        boxes_df = self._per_column(
            "q1 double, q2 double, q3 double, iqr double, lower_fence double, upper_fence double",
            box_stats,
        )
        return (
            self.counts.join(broadcast(boxes_df), "column_name")
            .groupBy(boxes_df.columns)
            .agg(
                expr(
                    "least(q1, min(value) FILTER (WHERE value >= lower_fence)) AS lower_whisker"
                ),
                expr(
                    "greatest(q3, max(value) FILTER (WHERE value <= upper_fence)) AS upper_whisker"
                ),
                expr("sum(IF(value < lower_fence, row_count, 0)) AS low_outliers"),
                expr("sum(IF(value > upper_fence, row_count, 0)) AS high_outliers"),
            )
        )

    def _per_column(self, schema: str, stats_by_column: dict[str, tuple]) -> DataFrame:
        """Build a DataFrame with one row per column, which is small enough to broadcast."""
        records = [(name, *stats) for name, stats in stats_by_column.items()]
        return create_small_df(
            self.counts.sparkSession, records, f"column_name string, {schema}"
        )


def chartable_categories(
    rows: DataFrame, limit: int = MAX_CHART_CATEGORIES
) -> tuple[DataFrame, list[str]]:
    """Return value counts for text columns with at most `limit` distinct values, and the names of those skipped.

    A cardinality sketch first excludes columns far above the limit, so ID columns are never shuffled. The rest
    are checked against exact counts, which are bounded by about twice the limit in rows per column.
    """
    columns = text_columns(rows)
    estimates = estimate_cardinality(rows, columns).collect() if columns else []
    candidates = [
        row.column_name for row in estimates if row.distinct_estimate <= 2 * limit
    ]
    counts_df = count_categories(rows, candidates)
    category_counts = counts_df.collect()
    cardinality = Counter(row.column_name for row in category_counts)
    skipped = [
        name for name in columns if name not in candidates or cardinality[name] > limit
    ]
    chartable_counts = [
        row for row in category_counts if row.column_name not in skipped
    ]
    return (
        create_small_df(rows.sparkSession, chartable_counts, counts_df.schema),
        skipped,
    )


def correlations(rows: DataFrame, min_columns: int = 1) -> DataFrame:
    """Compute the Pearson correlation of each ordered pair of numeric columns over pairwise-complete rows.

    The correlation is null unless both columns vary on those rows. All pairs are computed in one scan. Columns
    with no values are excluded, and the result is empty if fewer than `min_columns` remain.
    """
    schema = "column_a string, column_b string, pair_rows long, correlation double"
    columns = numeric_columns(rows)
    if not columns:
        return create_small_df(rows.sparkSession, [], schema)
    pairs = list(combinations_with_replacement(columns, 2))
    stack_args = ", ".join(
        f"{index}, {quoted(a)}, {quoted(b)}" for index, (a, b) in enumerate(pairs)
    )
    pearson = "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"
    pair_stats_df = (
        rows.select([to_double(name).alias(name) for name in columns])
        .selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)")
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("pair")
        .agg(
            F.count("*"),
            expr(f"IF(min(a) < max(a) AND min(b) < max(b), {pearson}, NULL)"),
        )
    )
    stats_by_pair = {}
    for index, count, correlation in pair_stats_df.collect():
        a, b = pairs[index]
        if correlation is not None:
            correlation = 1.0 if a == b else max(-1.0, min(1.0, correlation))
        stats_by_pair[a, b] = stats_by_pair[b, a] = (count, correlation)
    non_empty_columns = [name for name in columns if (name, name) in stats_by_pair]
    matrix = [
        (a, b, *stats_by_pair.get((a, b), (0, None)))
        for a in non_empty_columns
        for b in non_empty_columns
    ]
    return create_small_df(
        rows.sparkSession,
        matrix if len(non_empty_columns) >= min_columns else [],
        schema,
    )


def exploration_report(rows: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return all chart data as (`column_name`, `statistic`, `item`, `figure`) rows, and the skipped text columns."""

    def compute_numeric_charts() -> tuple[DataFrame, DataFrame, DataFrame]:
        distributions = NumericDistributions(rows)
        return (
            distributions.histograms(),
            distributions.densities(),
            distributions.boxes(),
        )

    (
        (histograms_df, densities_df, boxes_df),
        (categories_df, skipped),
        correlations_df,
    ) = run_concurrently(
        rows.sparkSession,
        [
            compute_numeric_charts,
            partial(chartable_categories, rows),
            partial(correlations, rows),
        ],
    )
    boxes_df = (
        boxes_df.withColumns(
            {
                "median": col("q2"),
                "outliers": col("low_outliers") + col("high_outliers"),
            }
        )
        .drop("q2", "iqr", "low_outliers", "high_outliers")
        .unpivot("column_name", None, "statistic", "figure")
    )
    sections = [
        boxes_df.selectExpr("column_name", "statistic", "'' AS item", "figure"),
        categories_df.selectExpr(
            "column_name", "'category'", "category", "DOUBLE(row_count)"
        ),
        histograms_df.selectExpr(
            "column_name", "'bin'", "STRING(bin_no)", "DOUBLE(row_count)"
        ),
        densities_df.selectExpr(
            "column_name", "'density'", "STRING(point_no)", "height"
        ),
        correlations_df.selectExpr(
            "column_a", "'correlation'", "column_b", "correlation"
        ),
    ]
    return reduce(DataFrame.union, sections), skipped
