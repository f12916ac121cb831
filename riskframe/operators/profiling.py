"""Exact data profiling for flat tables: shape, summary statistics, missing values, duplicates and distinct counts."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    row_number,
    when,
)

from riskframe.concurrency import run_concurrently
from riskframe.functions.sql import name_literal, quoted
from riskframe.operators.columns import (
    unpivot_categorical,
    unpivot_numeric,
    numeric_columns,
    value_counts,
)
from riskframe.operators.moments import weighted_moments
from riskframe.operators.quantiles import quantiles
from riskframe.operators.rows import top_n_rows
from riskframe.sources.tables import nan_as_null, create_small_df
from riskframe.sources.workspace import materialize


def overview(df: DataFrame) -> DataFrame:
    """Return one row per column with its position and data type, plus the table's row and column counts."""
    numeric_names = numeric_columns(df)
    column_structs = ", ".join(
        f"({name_literal(name)}, {position}, '{dtype}', {name in numeric_names})"
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    )
    return df.selectExpr("count(*) AS row_count").selectExpr(
        f"inline(array({column_structs})) AS (column_name, column_no, data_type, is_numeric)",
        "row_count",
        f"{len(df.columns)} AS column_count",
    )


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles for the `columns` present in `df`."""
    columns = [name for name in columns if name in df.columns]
    counts = (
        unpivot_numeric(df, columns)
        .groupBy("column_name", "value")
        .agg(count("*").alias("row_count"))
    )
    return _summarise_counts(materialize(counts), columns)


def _summarise_counts(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build the numeric summary from materialized (`column_name`, `value`, `row_count`) value counts."""
    quartiles, moments = run_concurrently(
        counts.sparkSession,
        [
            lambda: quantiles(counts, weight="row_count"),
            lambda: weighted_moments(counts),
        ],
    )
    summaries = {}
    for name, stats in moments.items():
        stddev = (
            None
            if stats.size == 1
            else 0.0 if stats.is_constant else stats.sample_deviation
        )
        summaries[name] = (
            stats.size,
            stats.centre,
            stddev,
            stats.low,
            *quartiles[name],
            stats.high,
        )
    return create_small_df(
        counts.sparkSession,
        [(name, *summaries.get(name, (0, *[None] * 7))) for name in columns],
        "column_name string, value_count long, mean_value double, std_value double,"
        " min_value double, q1 double, q2 double, q3 double, max_value double",
    )


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the `row_count` for each non-null `category` in each column."""
    unpivoted = unpivot_categorical(df, columns)
    return unpivoted.groupBy("column_name", "category").agg(
        count("*").alias("row_count")
    )


def top_values(category_counts: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each column's `top_n` values from `count_categories`, ranked in `place`; ties sort by category.

    Spark applies the limit within each task before the window shuffle.
    """
    by_frequency = Window.partitionBy("column_name").orderBy(
        desc("row_count"), "category"
    )
    return category_counts.withColumn("place", row_number().over(by_frequency)).filter(
        col("place") <= top_n
    )


def categorical_summary(
    df: DataFrame, columns: Sequence[str], top_n: int = 5
) -> DataFrame:
    """Return each column's most frequent values along with its distinct count."""
    category_counts = count_categories(df, columns)
    # Referencing `row_count` keeps the aggregate identical in both branches, so they reuse one scan and shuffle.
    distinct_counts = category_counts.groupBy("column_name").agg(
        expr("count_if(row_count > 0) AS distinct_count")
    )
    return (
        top_values(category_counts, top_n)
        .join(distinct_counts, "column_name")
        .select("column_name", "place", "category", "row_count", "distinct_count")
    )


def missing_values(df: DataFrame) -> DataFrame:
    """Return the count and percentage of null or NaN values per column."""
    map_entries = ", ".join(
        f"{name_literal(name)}, count(*) - count({quoted(name)})" for name in df.columns
    )
    return (
        nan_as_null(df)
        .selectExpr("count(*) AS row_count", f"map({map_entries}) AS missing")
        .selectExpr("row_count", "explode(missing) AS (column_name, missing_count)")
        .selectExpr(
            "column_name",
            "missing_count",
            "try_divide(100D * missing_count, row_count) AS missing_pct",
        )
    )


def duplicate_counts(
    df: DataFrame, column_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count distinct and duplicate rows for each named set of columns. Missing values compare as equal."""
    df = nan_as_null(df)
    counts = [
        df.groupBy(*map(quoted, columns))
        .agg(count("*").alias("copies"))
        .selectExpr(
            f"{name_literal(name)} AS compared_on",
            "count(*) AS distinct_rows",
            "ifnull(sum(copies - 1), 0) AS duplicate_rows",
        )
        for name, columns in column_sets.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def _column_counts(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Aggregate `value_counts` to `row_count`, `missing_count` and `distinct_count` per column, even for empty input."""
    zero_counts = create_small_df(
        counts.sparkSession, [(name, None, None, 0) for name in columns], counts.schema
    )
    is_missing = col("text").isNull() & col("number").isNull()
    return (
        counts.unionByName(zero_counts)
        .groupBy("column_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum(when(is_missing, col("row_count"))).alias("missing_count"),
            count_if(~is_missing).alias("distinct_count"),
        )
    )


def cardinality(df: DataFrame) -> DataFrame:
    """Return each column's exact distinct count and its ascending rank (`place`)."""
    counts = _column_counts(value_counts(df, df.columns), df.columns).select(
        "column_name", "distinct_count"
    )
    return top_n_rows(counts, len(df.columns), "distinct_count", "column_name")


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Return each non-null class's row count, share and rank by descending size (`place`)."""
    counts = (
        df.filter(col(label).isNotNull())
        .groupBy(label)
        .agg(count("*").alias("row_count"))
    )
    # The unpartitioned windows are safe: there is only one row per class.
    return counts.withColumns(
        {
            "class_share": col("row_count")
            / F.sum("row_count").over(Window.partitionBy()),
            "place": row_number().over(Window.orderBy(desc("row_count"), label)),
        }
    )


def profile(
    df: DataFrame, summarised: Sequence[str], listed: Sequence[str]
) -> DataFrame:
    """Build the full profile as a long-format table of `column_name`, `statistic`, `detail` and `figure`.

    Reports the type and the missing and distinct counts of every column, summary statistics for `summarised` columns,
    and top values for `listed` text columns. Table-level statistics use the column name `*`. The input is scanned
    twice: once for duplicates, and once for the value counts from which all other statistics are derived.
    """
    numeric_names = numeric_columns(df)
    frequencies = materialize(value_counts(df, df.columns))
    table_stats = duplicate_counts(df, {"*": df.columns}).selectExpr(
        "compared_on AS column_name",
        "distinct_rows + duplicate_rows AS `rows`",
        f"{len(df.columns)}D AS `columns`",
        "duplicate_rows",
    )
    column_stats = _column_counts(frequencies, df.columns).selectExpr(
        "column_name",
        "missing_count AS missing",
        "try_divide(100D * missing_count, row_count) AS missing_pct",
        "distinct_count AS `distinct`",
    )
    summarised = [name for name in summarised if name in df.columns]
    numeric_counts = frequencies.filter(
        col("column_name").isin(summarised) & isnotnull("number")
    )
    numeric_counts = materialize(
        numeric_counts.selectExpr("column_name", "number AS value", "row_count")
    )
    numeric_stats = _summarise_counts(numeric_counts, summarised).toDF(
        "column_name", "count", "mean", "std", "min", "q1", "median", "q3", "max"
    )
    column_types = create_small_df(
        df.sparkSession,
        [
            (name, "kind", "numeric" if name in numeric_names else "text", None)
            for name in df.columns
        ],
        "column_name string, statistic string, detail string, figure double",
    )
    category_counts = frequencies.filter(
        col("column_name").isin(list(listed)) & isnotnull("text")
    )
    top_categories = top_values(
        category_counts.withColumnRenamed("text", "category")
    ).selectExpr(
        "column_name",
        "'top_' || place AS statistic",
        "category AS detail",
        "DOUBLE(row_count) AS figure",
    )
    report = column_types.unionByName(top_categories)
    for section in (table_stats, column_stats, numeric_stats):
        unpivoted = section.unpivot("column_name", None, "statistic", "figure")
        report = report.unionByName(unpivoted, allowMissingColumns=True)
    return report
