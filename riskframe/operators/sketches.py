"""Approximate statistics from fixed-size sketches. Each takes one scan and shuffles only the sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from riskframe.functions.sql import name_literal, quoted
from riskframe.operators.outliers import IQR_MULTIPLIER
from riskframe.sources.tables import nan_as_null

# 2^14 HyperLogLog registers give a standard error of 0.8% and near-exact counts up to a few hundred distinct values.
_REGISTER_BITS = 14
# Merge fan-in: the number of per-partition sketches combined by a single task.
MERGE_WIDTH = 1000


def _per_column(
    rows: DataFrame,
    columns: Sequence[str],
    sketch_template: str,
    merge_template: str | None = None,
) -> DataFrame:
    """Return `column_name`, the exact `value_count` and a `sketch` for each column.

    `sketch_template` is a SQL aggregate with `{0}` as the column placeholder. If `merge_template` is given, it
    merges the sketches in a two-level tree aggregation, so no single task receives a sketch from every task of
    a very large scan.
    """
    rows = nan_as_null(rows)
    count_exprs = [f"count({quoted(name)})" for name in columns]
    sketch_exprs = [sketch_template.format(quoted(name)) for name in columns]
    if merge_template:
        # The merge can fail on empty input, so append an all-null row, which does not affect the counts.
        rows = rows.unionByName(
            rows.sparkSession.range(1, numPartitions=1).select(),
            allowMissingColumns=True,
        )
        rows = rows.groupBy(expr(f"spark_partition_id() div {MERGE_WIDTH}")).agg(
            *[
                expr(f"{count} AS count_{index}")
                for index, count in enumerate(count_exprs)
            ],
            *[
                expr(f"{sketch} AS sketch_{index}")
                for index, sketch in enumerate(sketch_exprs)
            ],
        )
        count_exprs = [f"sum(count_{index})" for index in range(len(columns))]
        sketch_exprs = [
            merge_template.format(f"sketch_{index}") for index in range(len(columns))
        ]
    entries = [
        f"({name_literal(name)}, {count}, {sketch})"
        for name, count, sketch in zip(columns, count_exprs, sketch_exprs)
    ]
    summary_df = rows.selectExpr(f"array({', '.join(entries)}) AS entries")
    return summary_df.selectExpr(
        "inline(entries) AS (column_name, value_count, sketch)"
    )


def estimate_cardinality(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count."""
    # Hash first so that the sketch accepts any type and does not skip empty strings.
    hash_template = "IF({0} IS NULL, NULL, xxhash64({0}))"
    sketch_template = f"hll_sketch_agg({hash_template}, {_REGISTER_BITS})"
    merge_template = "hll_sketch_estimate(hll_union_agg({0}))"
    return _per_column(
        rows, columns, sketch_template, merge_template
    ).withColumnRenamed("sketch", "distinct_estimate")


def estimate_iqr_fences(
    rows: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Estimate each column's quartiles to within a relative rank error of `rank_error`, and derive its IQR fences."""
    accuracy = int(4 / rank_error)
    sketch_template = (
        f"percentile_approx(DOUBLE({{0}}), array(0.25D, 0.5D, 0.75D), {accuracy})"
    )
    q1, q2, q3 = (col("sketch")[index] for index in range(3))
    return _per_column(rows, columns, sketch_template).select(
        "column_name",
        "value_count",
        q1.alias("q1"),
        q2.alias("q2"),
        q3.alias("q3"),
        (q1 - IQR_MULTIPLIER * (q3 - q1)).alias("lower_fence"),
        (q3 + IQR_MULTIPLIER * (q3 - q1)).alias("upper_fence"),
    )


def frequent_values(
    rows: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Return each string column's values with a relative frequency of at least `min_support`, with estimated counts.

    The count error is less than 0.1 * `min_support` times the column's non-null count, so the result includes
    every frequent value and none with a frequency below 0.8 * `min_support`.
    """
    max_items_tracked = int(50 / min_support)
    merge_template = f"approx_top_k_estimate(approx_top_k_combine({{0}}, {max_items_tracked}), {int(2 / min_support)})"
    return (
        _per_column(
            rows,
            columns,
            f"approx_top_k_accumulate({{0}}, {max_items_tracked})",
            merge_template,
        )
        .selectExpr(
            "column_name", "value_count", "inline(sketch) AS (category, count_estimate)"
        )
        .filter(
            col("category").isNotNull()
            & (col("count_estimate") >= 0.9 * min_support * col("value_count"))
        )
        .drop("value_count")
    )
