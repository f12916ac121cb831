"""Global positions and ranks, computed without moving the table to a single partition."""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
    when,
)

from riskframe.functions.sql import double
from riskframe.operators.columns import unpivot_numeric
from riskframe.operators.joins import (
    BYTES_PER_CELL,
    get_broadcast_threshold,
    lookup_join,
)
from riskframe.sources.tables import nan_as_null
from riskframe.sources.workspace import materialize


def partition_by_range(rows: DataFrame, *order_cols: str) -> DataFrame:
    """Range-partition `rows` into similarly sized partitions, adding a `range_no` that increases with `order_cols`.

    Each action resamples the partition boundaries, so read the result only once or materialize it.
    """
    return rows.repartitionByRange(*order_cols).withColumn(
        "range_no", spark_partition_id()
    )


def with_positions(
    rows: DataFrame, group_col: str, order_col: str, weight_col: str | None = None
) -> DataFrame:
    """Add `position` (cumulative weight of the group's preceding rows) and `group_size` (the group's total weight).

    `order_col` must be unique within a group. The running sum is computed per range partition and offset by the
    totals of the preceding partitions, so even a very large group is distributed across tasks.
    """
    row_weight = col(weight_col) if weight_col else lit(1)
    partitioned_df = materialize(partition_by_range(rows, group_col, order_col))
    group_window = Window.partitionBy(group_col)
    offsets_df = (
        partitioned_df.groupBy(group_col, "range_no")
        .agg(F.sum(row_weight).alias("size"))
        .select(
            group_col,
            "range_no",
            (F.sum("size").over(group_window.orderBy("range_no")) - col("size")).alias(
                "range_start"
            ),
            F.sum("size").over(group_window).alias("group_size"),
        )
    )
    running_window = (
        Window.partitionBy(group_col, "range_no")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.withColumn(
            "in_range", F.sum(row_weight).over(running_window) - row_weight
        )
        .join(offsets_df, [group_col, "range_no"])
        .select(
            *rows.columns,
            (col("range_start") + col("in_range")).alias("position"),
            "group_size",
        )
    )


def with_running_totals(
    rows: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
    max_cols: Sequence[str] = (),
) -> DataFrame:
    """Replace `sum_cols` and `max_cols` with their running sum and maximum per group, including the current row.

    Rows are range-partitioned by group and `order_cols`, so even a very large group is distributed across tasks.
    Only a partition's first group can start in an earlier one, so there is at most one carry-over row per partition.
    """
    agg_fns = dict.fromkeys(sum_cols, F.sum) | dict.fromkeys(max_cols, F.max)
    partitioned_df = materialize(partition_by_range(rows, group_col, *order_cols))
    preceding_window = (
        Window.partitionBy(group_col)
        .orderBy("range_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals = struct(
        *[
            agg_fn(name).over(preceding_window).alias(name)
            for name, agg_fn in agg_fns.items()
        ]
    )
    carryover_df = (
        partitioned_df.groupBy(group_col, "range_no")
        .agg(*[agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()])
        .select(
            group_col,
            "range_no",
            when(count("*").over(preceding_window) > 0, preceding_totals).alias(
                "carried"
            ),
        )
        .filter(isnotnull("carried"))
    )
    running_window = (
        Window.partitionBy(group_col, "range_no")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.withColumns(
            {
                name: agg_fn(name).over(running_window)
                for name, agg_fn in agg_fns.items()
            }
        )
        .join(broadcast(carryover_df), [group_col, "range_no"], "left")
        .withColumns(
            {
                name: col(name) + coalesce(col("carried")[name], lit(0))
                for name in sum_cols
            }
        )
        .withColumns({name: greatest(name, col("carried")[name]) for name in max_cols})
        .select(rows.columns)
    )


def _with_normalized_measures(
    rows: DataFrame, measures: Mapping[str, Column]
) -> DataFrame:
    """Add the measures as doubles, normalizing NaN to null and -0.0 to 0.0."""
    double_exprs = {
        name: measure.cast("double") + 0.0 for name, measure in measures.items()
    }
    return nan_as_null(rows.withColumns(double_exprs), measures)


def with_average_ranks(rows: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Add a one-based ascending rank column named after each measure. Ties get their average rank; nulls stay null.

    Only distinct values are sorted, in a single shuffle for all measures. `rows` is scanned more than once.
    """
    ranked_df = _with_normalized_measures(rows, measures)
    counts_df = (
        unpivot_numeric(ranked_df, list(measures))
        .groupBy("column_name", "value")
        .agg(count("*").alias("ties"))
    )
    value_ranks_df = materialize(
        with_positions(counts_df, "column_name", "value", "ties").selectExpr(
            "column_name", "value", "position + (ties + 1) / 2 AS mean_rank"
        )
    )
    for name, distinct_count in sorted(
        value_ranks_df.groupBy("column_name").count().collect()
    ):
        lookup_df = value_ranks_df.filter(col("column_name") == name).select(
            col("value").alias(name), "mean_rank"
        )
        is_small = distinct_count * len(
            lookup_df.columns
        ) * BYTES_PER_CELL <= get_broadcast_threshold(rows.sparkSession)
        ranked_df = (
            lookup_join(ranked_df, lookup_df, name, is_small=is_small)
            .drop(name)
            .withColumnRenamed("mean_rank", name)
        )
    return ranked_df.select(*rows.columns, *measures)


def with_estimated_ranks(
    rows: DataFrame, measures: Mapping[str, Column], markers: int = 500
) -> DataFrame:
    """Approximate `with_average_ranks` to within about n / `markers`, without shuffling the rows.

    A sketch provides `markers` evenly spaced quantiles, and a value's rank is estimated from how many are below
    it and how many equal it. Estimates are monotonic, and equal values get equal estimates.
    """
    ranked_df = _with_normalized_measures(rows, measures)
    probabilities_sql = (
        f"array({', '.join(double((k + 0.5) / markers) for k in range(markers))})"
    )
    sketches = ranked_df.selectExpr(
        *[
            f"struct(count({name}), percentile_approx({name}, {probabilities_sql}, {20 * markers}))"
            for name in measures
        ]
    ).first()
    for name, (value_count, quantiles) in zip(measures, sketches):
        if value_count == 0:
            continue
        # Use one bucket for each quantile value and one for each interval between adjacent quantiles.
        edges = sorted(
            {
                -math.inf,
                *quantiles,
                *(math.nextafter(quantile, math.inf) for quantile in quantiles),
            }
        )
        midpoints = [
            (bisect_left(quantiles, edge) + bisect_right(quantiles, edge))
            / (2 * markers)
            for edge in edges
        ]
        ranks_sql = ", ".join(
            double(min(value_count, max(1, value_count * midpoint + 0.5)))
            for midpoint in midpoints
        )
        bucketizer = Bucketizer(
            splits=[*edges, math.inf],
            inputCol=name,
            outputCol="bucket",
            handleInvalid="keep",
        )
        estimated_rank = expr(f"get(array({ranks_sql}), INT(bucket))")
        ranked_df = (
            bucketizer.transform(ranked_df)
            .withColumn(name, estimated_rank)
            .drop("bucket")
        )
    return ranked_df
