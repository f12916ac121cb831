"""Top-N selection and deduplication with an explicit sort order, since DataFrames are unordered."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import max_by, min_by, row_number, struct

from riskframe.functions.sql import quoted
from riskframe.schema import ORDER


def head(df: DataFrame, n: int = 5, order_col: str = ORDER) -> DataFrame:
    return df.orderBy(order_col).limit(n)


def top_n_rows(df: DataFrame, n: int, *order_cols: Column | str) -> DataFrame:
    """Return the first `n` rows by `order_cols`, with a one-based `place`. Only those rows move to one partition."""
    return (
        df.orderBy(*order_cols)
        .limit(n)
        .withColumn("place", row_number().over(Window.orderBy(*order_cols)))
    )


def first_per_key(df: DataFrame, key: str, order_col: Column) -> DataFrame:
    """Return the row with the smallest `order_col` per key, preserving null fields. Null keys form one group."""
    return _deduplicate_by_key(df, key, order_col, min_by)


def last_per_key(df: DataFrame, key: str, order_col: Column) -> DataFrame:
    """Return the row with the largest `order_col` per key, preserving null fields. Null keys form one group."""
    return _deduplicate_by_key(df, key, order_col, max_by)


def _deduplicate_by_key(
    df: DataFrame, key: str, order_col: Column, agg_fn: Callable[..., Column]
) -> DataFrame:
    # Map-side aggregation shuffles only one row per key per task, even for skewed keys.
    non_key_struct = struct(*[quoted(name) for name in df.columns if name != key])
    deduplicated_df = df.groupBy(key).agg(
        agg_fn(non_key_struct, order_col).alias("picked")
    )
    return deduplicated_df.select(key, "picked.*").selectExpr(*map(quoted, df.columns))
