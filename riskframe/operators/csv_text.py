"""Parse CSV lines into typed columns, recording the reason when a line is rejected.

Spark's CSV parser silently repairs broken quoting. An export with a stray quote must be quarantined instead,
so lines are split strictly: a field either contains no quotes or is fully quoted with inner quotes doubled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import IntegralType, NumericType, StructType

from riskframe.functions.numbers import parse_double, parse_integer, null_if_missing
from riskframe.functions.sql import quoted, with_computed_columns
from riskframe.schema import (
    DOUBLE,
    EXPORT_HEADER,
    FIELDS,
    LONG,
    TEXT,
    TRANSACTION_SCHEMA,
    struct_of,
)
from riskframe.sources.tables import create_small_df

_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_VALUE_KINDS = ("missing", "integer", "decimal", "text")


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def split_lines(
    lines: DataFrame, columns: Sequence[str] = FIELDS, header: str = EXPORT_HEADER
) -> DataFrame:
    """Split `line_text` into string `columns` and add `is_well_formed`, dropping headers and empty lines."""
    line = col("line_text")
    is_valid_csv = line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(columns) - 1}}}\z"
    )
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    fields = when(~line.contains('"'), split(line, ",")).when(
        is_valid_csv, transform(raw_fields, _unquote)
    )
    split_df = with_computed_columns(
        lines.filter(~line.isin("", header)), fields.alias("fields")
    )
    return split_df.selectExpr(
        *lines.columns,
        f"array_size(fields) <=> {len(columns)} AS is_well_formed",
        *[
            f"get(fields, {index}) AS {quoted(name)}"
            for index, name in enumerate(columns)
        ],
    )


def parse_lines(
    lines: DataFrame,
    schema: StructType = TRANSACTION_SCHEMA,
    header: str = EXPORT_HEADER,
) -> DataFrame:
    """Add a `status` and the typed columns of `schema`, which are all null unless the status is `loaded`.

    The status is `malformed` if the quoting or field count is wrong, and `bad_number` if a numeric field is
    neither a missing-value token nor a number that fits its type.
    """
    numeric_fields = [
        field for field in schema if isinstance(field.dataType, NumericType)
    ]
    text_df = split_lines(lines, schema.names, header).withColumns(
        {n: null_if_missing(n) for n in schema.names}
    )
    parsed_df = with_computed_columns(
        text_df,
        *[
            parse_double(field.name).alias(f"number_{index}")
            for index, field in enumerate(numeric_fields)
        ],
    )
    typed_exprs = {name: quoted(name) for name in schema.names}
    for index, field in enumerate(numeric_fields):
        cast = f"TRY_CAST(number_{index} AS {field.dataType.simpleString()})"
        is_integral = isinstance(field.dataType, IntegralType)
        typed_exprs[field.name] = (
            f"IF(number_{index} = rint(number_{index}), {cast}, NULL)"
            if is_integral
            else cast
        )
    failures = [
        f"{quoted(field.name)} IS NOT NULL AND {typed_exprs[field.name]} IS NULL"
        for field in numeric_fields
    ]
    status = (
        when(~col("is_well_formed"), "malformed")
        .when(F.expr(" OR ".join(["false", *failures])), "bad_number")
        .otherwise("loaded")
    )
    return parsed_df.withColumn("status", status).selectExpr(
        *lines.columns,
        "status",
        *[
            f"IF(status = 'loaded', {expr}, NULL) AS {quoted(name)}"
            for name, expr in typed_exprs.items()
        ],
    )


def count_value_types(df: DataFrame) -> DataFrame:
    """Count the missing, integer, decimal and text values in each string column, and infer its type."""
    kind = (
        when(null_if_missing("cell").isNull(), "missing")
        .when(parse_double("cell").isNull(), "text")
        .when(parse_integer("cell").isNull(), "decimal")
        .otherwise("integer")
    )
    unpivoted_df = df.unpivot(
        [], [quoted(name) for name in df.columns], "column_name", "cell"
    )
    counts_df = unpivoted_df.groupBy("column_name", kind.alias("kind")).count()
    zero_counts_df = create_small_df(
        df.sparkSession, [(name, "missing", 0) for name in df.columns], counts_df.schema
    )
    inferred_type = (
        when(col("text_count") > 0, "string")
        .when((col("integer_count") > 0) & (col("decimal_count") == 0), "bigint")
        .otherwise("double")
    )
    return (
        counts_df.unionByName(zero_counts_df)
        .groupBy("column_name")
        .agg(
            *[
                F.expr(f"sum(IF(kind = '{name}', count, 0)) AS {name}_count")
                for name in _VALUE_KINDS
            ]
        )
        .withColumn("inferred_type", inferred_type)
    )


def infer_schema(df: DataFrame) -> StructType:
    """Infer the narrowest type (bigint, double or string) that fits every value of each string column."""
    types = {"bigint": LONG, "double": DOUBLE, "string": TEXT}
    inferred_types = dict(
        count_value_types(df).select("column_name", "inferred_type").collect()
    )
    return struct_of(**{name: types[inferred_types[name]] for name in df.columns})


def coerce_to_numbers(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse all columns except `keep` as doubles (null on failure), dropping those that end up entirely null."""
    columns = [name for name in df.columns if name not in keep]
    parsed_df = df.withColumns({name: parse_double(name) for name in columns})
    non_null_counts = parsed_df.selectExpr(
        *[f"count({quoted(name)})" for name in columns]
    ).first()
    return parsed_df.drop(
        *[name for name, count in zip(columns, non_null_counts) if count == 0]
    )
