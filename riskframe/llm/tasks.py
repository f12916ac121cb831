"""Helpers for running Arrow batch functions on Spark executors."""

import ctypes
import io
import sys
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.functions.sql import quoted
from riskframe.llm.arrays import CHUNK_SIZE, chunk_slices
from riskframe.sources import files
from riskframe.sources.workspace import unique_shared_path

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_contexts = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they do not need it installed.

    Skipped if the package was loaded from an archive, since `--py-files` has already distributed it.
    """
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{unique_shared_path(spark, 'library')}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at `CHUNK_SIZE` bytes, unless the session already sets a limit.

    Spark's default is much larger. Each batch is held twice in off-heap memory and is split into chunks anyway.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, str(CHUNK_SIZE))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. It must yield each output batch as columns in `schema` order."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_arrays(
                _to_typed_arrays(columns, arrow_schema), schema=arrow_schema
            )
        release_memory()

    return df.mapInArrow(map_batches, schema)


def append_arrow_columns(
    df: DataFrame, input_col: Column, func: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Append the columns in `schema`, replacing existing columns with the same names.

    `func` computes them from the strings or arrays in `input_col`, one size-limited chunk at a time. No other column
    leaves the JVM.
    """
    ship_package(df.sparkSession)
    struct = StructType.fromDDL(schema)
    fields = to_arrow_schema(struct)

    @arrow_udf(struct)
    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in chunk_slices(values):
                yield pa.StructArray.from_arrays(
                    _to_typed_arrays(func(values[chunk]), fields), fields=list(fields)
                )
        release_memory()

    # The `inline` generator blocks predicate pushdown, which would evaluate the UDF twice.
    return df.select(
        *map(quoted, df.drop(*struct.names).columns),
        inline(array(map_chunks(input_col))),
    )


def text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks limited by the size of their `text` column."""
    return (batch[chunk] for batch in batches for chunk in chunk_slices(batch["text"]))


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks and would otherwise idle at peak memory usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _to_typed_arrays(columns: Sequence, schema: pa.Schema) -> list[pa.Array]:
    return [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
