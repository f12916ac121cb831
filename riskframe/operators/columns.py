"""Column selection, and unpivoting so that a single aggregation can cover many columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr
from pyspark.sql.types import DecimalType, LongType, NumericType, StructField

from riskframe.functions.sql import name_literal, quoted
from riskframe.schema import TECHNICAL_IDS, require_columns

_CAST_TO_STRING_SQL = "CAST({} AS STRING)"
_CAST_TO_DOUBLE_SQL = "nanvl(CAST({} AS DOUBLE), NULL)"


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of numeric columns, including integer-coded categories."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of all non-numeric columns."""
    return [
        field.name for field in df.schema if not isinstance(field.dataType, NumericType)
    ]


def drop_id_columns(
    df: DataFrame, id_columns: Sequence[str] = TECHNICAL_IDS
) -> DataFrame:
    """Drop any technical ID columns that are present. The customer ID is kept."""
    return df.drop(*id_columns)


def keep_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    require_columns(df, columns)
    return df.selectExpr(*map(quoted, columns))


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to the `keep` columns, `column_name` and a double `value`, dropping null and NaN values."""
    return _unpivot(df, columns, keep, _CAST_TO_DOUBLE_SQL, "value")


def unpivot_categorical(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to the `keep` columns, `column_name` and a string `category`, dropping null values."""
    return _unpivot(df, columns, keep, _CAST_TO_STRING_SQL, "category")


def _unpivot(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str],
    cast_sql: str,
    value_column: str,
) -> DataFrame:
    if not columns:
        return df.selectExpr(
            *keep, "'' AS column_name", f"{cast_sql.format('NULL')} AS {value_column}"
        ).limit(0)
    # Use `stack` because `unpivot` would prevent two branches of a query from sharing the underlying scan.
    stack_args = ", ".join(
        f"{name_literal(name)}, {cast_sql.format(quoted(name))}" for name in columns
    )
    stacked_df = df.selectExpr(
        *keep, f"stack({len(columns)}, {stack_args}) AS (column_name, {value_column})"
    )
    return stacked_df.filter(f"{value_column} IS NOT NULL")


def value_key(field: StructField) -> tuple[str, str]:
    """Return the field's key column in `value_counts` (`text` or `number`) and the matching SQL cast.

    Numeric types that could lose precision as doubles are keyed by their string representation.
    """
    if isinstance(field.dataType, NumericType) and not isinstance(
        field.dataType, (LongType, DecimalType)
    ):
        return "number", _CAST_TO_DOUBLE_SQL.format(quoted(field.name))
    return "text", _CAST_TO_STRING_SQL.format(quoted(field.name))


def value_counts(
    df: DataFrame, columns: Sequence[str], target: str | None = None
) -> DataFrame:
    """Compute `row_count` per `column_name` and value, for columns of any type, in a single shuffle.

    Each value is a (`number`, `text`) pair that preserves the source column's sort order; both are null for
    missing values. If `target` is given, `bad_count` and `good_count` count the rows where it is 1 and 0.
    """
    numeric_names = numeric_columns(df)
    stack_args = []
    for name in columns:
        key_column, _ = value_key(df.schema[name])
        text_sql = _CAST_TO_STRING_SQL.format(
            quoted(name) if key_column == "text" else "NULL"
        )
        number_sql = _CAST_TO_DOUBLE_SQL.format(
            quoted(name) if name in numeric_names else "NULL"
        )
        stack_args.append(f"{name_literal(name)}, {text_sql}, {number_sql}")
    select_exprs = [
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, text, number)"
    ]
    count_exprs = [count("*").alias("row_count")]
    if target:
        select_exprs.append(f"{quoted(target)} AS target")
        count_exprs += [
            expr("count_if(target = 1) AS bad_count"),
            expr("count_if(target = 0) AS good_count"),
        ]
    return (
        df.selectExpr(*select_exprs)
        .groupBy("column_name", "text", "number")
        .agg(*count_exprs)
    )
