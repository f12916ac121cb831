"""Read and write CSV directories with a header row, escaping embedded quotes by doubling them."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id
from pyspark.sql.types import StructType

from riskframe.functions.numbers import null_if_missing
from riskframe.functions.sql import quoted
from riskframe.operators.csv_text import infer_schema
from riskframe.schema import TEXT, struct_of
from riskframe.sources.tables import nan_as_null
from riskframe.sources.workspace import materialize

_DIALECT = {
    "header": True,
    "escape": '"',
    # If unset, this defaults to the NUL character, which the reader would then drop from the data.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite `path` with CSV part files. Nulls are written as unquoted empty fields."""
    nan_as_null(df).write.mode("overwrite").options(**_DIALECT).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    missing_tokens: bool = True,
) -> DataFrame:
    """Read CSV files, failing on any header or record that does not match `schema`.

    Without a schema, types are inferred from all values. If `missing_tokens` is true, tokens such as `NA` become
    null; otherwise strings written by `write_csv` round-trip unchanged. Multiline fields are supported, so each
    file is read by a single task; use `read_lines` to split large files across tasks.
    """
    # Spark reads both an unquoted empty field and the `nullValue` string as null. Setting `nullValue` to a random
    # sentinel preserves quoted empty fields as empty strings.
    reader = spark.read.options(
        **_DIALECT,
        multiLine=True,
        nullValue=uuid.uuid4().hex,
        enforceSchema=False,
        mode="FAILFAST"
    )
    if schema is None:
        raw_df = reader.csv(path)
        schema = infer_schema(raw_df)
    else:
        raw_df = reader.schema(struct_of(**dict.fromkeys(schema.names, TEXT))).csv(path)
    columns = []
    for field in schema:
        keep_raw = field.dataType == TEXT and not missing_tokens
        value = col(quoted(field.name)) if keep_raw else null_if_missing(field.name)
        columns.append(value.cast(field.dataType).alias(field.name))
    return raw_df.select(columns)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into the `transaction_csv_lines` schema, with `line_id` sequential across files sorted by name.

    Large files are split into blocks and read in parallel. Each line number is the line's position within its
    block plus the line count of all preceding blocks.
    """
    block_keys = ["file_name", "block_start"]
    lines = materialize(
        spark.read.text(path).select(
            monotonically_increasing_id().alias("place"),
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block_start"),
            col("value").alias("line_text"),
        )
    )

    def compute_offset(window: WindowSpec) -> Column:
        return F.sum("lines").over(window) - col("lines") + 1 - col("first_place")

    # Both windows process only one row per block.
    offsets = (
        lines.groupBy(block_keys)
        .agg(F.min("place").alias("first_place"), count("*").alias("lines"))
        .withColumn("overall", compute_offset(Window.orderBy(block_keys)))
        .withColumn(
            "in_file",
            compute_offset(Window.partitionBy("file_name").orderBy("block_start")),
        )
    )
    return lines.join(offsets, block_keys).selectExpr(
        "place + overall AS line_id",
        "file_name",
        "INT(place + in_file) AS line_no",
        "line_text",
    )
