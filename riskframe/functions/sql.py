"""Helpers for building expressions: SQL identifiers, SQL literals and constant columns.

Expressions that span many columns are written as SQL, since the Column API costs a JVM round trip for every
operator. String values from the data are never interpolated into SQL.
"""

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, from_json, inline, lit, struct


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def name_literal(name: str) -> str:
    """Format a column name as an escaped SQL string literal."""
    return "'" + name.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float) -> str:
    """Format a value as a SQL double constant with full precision."""
    value = float(value)
    return f"({value!r}D)" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"


def constant(value: list | dict, data_type: str) -> Column:
    """Build one `data_type` constant from nested lists and dicts. `F.lit` would send each element to the JVM separately."""
    return from_json(lit(json.dumps(value)), data_type)


def with_computed_columns(df: DataFrame, *columns: Column) -> DataFrame:
    """Append named columns that are evaluated once per row, however often they are referenced downstream.

    Catalyst pushes a filter through a plain projection by inlining the projected expressions, which repeats
    an expensive parse for each reference. Using a generator prevents this pushdown.
    """
    return df.select("*", inline(array(struct(*columns))))
