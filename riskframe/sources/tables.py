"""Read and write tables stored as `NAME.parquet` (a single file or a directory) under a data directory."""

from collections.abc import Container, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.functions.sql import quoted
from riskframe.functions.timestamps import parse_utc_timestamp
from riskframe.schema import ORDER, TABLE_SCHEMAS, require_schema
from riskframe.sources import files


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def nan_as_null(df: DataFrame, columns: Container[str] | None = None) -> DataFrame:
    """Replace NaN with null. Spark includes NaN in counts, propagates it through sums and sorts it last."""
    return df.withColumns(
        {
            name: expr(f"nanvl({quoted(name)}, CAST(NULL AS {dtype}))")
            for name, dtype in df.dtypes
            if dtype in ("float", "double") and (columns is None or name in columns)
        }
    )


def read_unvalidated_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table without schema validation, converting NaN to null and timestamps to timezone-naive UTC."""
    path = table_path(data_dir, name)
    if not files.exists(spark, path):
        raise FileNotFoundError(
            f"the table {name} is absent: nothing is stored at {path}"
        )
    df = nan_as_null(spark.read.parquet(path))
    return df.withColumns(
        {
            name: parse_utc_timestamp(df.schema[name])
            for name, dtype in df.dtypes
            if dtype == "timestamp"
        }
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and validate it against its declared schema."""
    df = read_unvalidated_table(spark, data_dir, name)
    require_schema(df, TABLE_SCHEMAS[name], name)
    return df


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transaction history: `row_order` and the 16 transaction fields."""
    return read_table(spark, data_dir, "raw_transactions")


def read_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unvalidated transaction history for profiling, dropping `row_order` since it is only a row index."""
    return read_unvalidated_table(spark, data_dir, "raw_transactions").drop(ORDER)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transactions received since the history was exported."""
    return read_table(spark, data_dir, "transaction_feed")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame with too few partitions so that expensive per-row work uses all cores.

    A large table already has enough partitions and is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with `df` as Parquet and return the stored copy."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_small_df(
    spark: SparkSession, records: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few driver-side records, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        dict(zip(struct_type.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )
