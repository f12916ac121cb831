"""Shared streaming utilities: the file source, trigger configuration and `foreachBatch` runner."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskframe.schema import TABLE_SCHEMAS
from riskframe.sources import files
from riskframe.sources.outputs import JobOutput
from riskframe.sources.tables import nan_as_null, read_table, table_path
from riskframe.sources.workspace import cached

# These jobs accept arbitrarily late data, so state is never evicted and must be stored off-heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger settings. By default, process all available files, at most `max_files` per micro-batch, then stop.

    If `every` is set (e.g. "30 seconds"), poll for new files at that interval until the query is stopped.
    """

    max_files: int = 1000
    every: str | None = None


AVAILABLE_NOW = Pace()


def read_stream(
    spark: SparkSession, data_dir: str, table_name: str, trigger_config: Pace
) -> DataFrame:
    """Read an input table as a Parquet file stream using its declared schema."""
    path = table_path(data_dir, table_name)
    if not files.exists(spark, path) or files.get_path_metadata(spark, path)["bytes"]:
        # A streaming read fills missing columns with nulls, so validate existing files with a batch read.
        read_table(spark, data_dir, table_name)
    if files.is_file(spark, path):
        # The file source accepts a directory or a glob pattern, but not a single file.
        path = table_path(data_dir, f"{{{table_name}}}")
    return nan_as_null(
        spark.readStream.schema(TABLE_SCHEMAS[table_name])
        .option("maxFilesPerTrigger", trigger_config.max_files)
        .parquet(path)
    )


def run(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output: JobOutput,
    trigger_config: Pace,
    mode: str = "append",
) -> None:
    """Run the query, calling `write_batch` with each non-empty micro-batch and its 1-based batch number.

    On restart, an uncommitted batch is replayed with the same number, so `write_batch` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # count() materializes the whole batch, which commits its state even if `write_batch` is a no-op.
            if batch_df.count():
                write_batch(batch_df, batch_id + 1)

    trigger_options = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(mode)
        .trigger(**trigger_options)
        .foreachBatch(process_batch)
    )
    with _use_state_store_defaults(stream_df.sparkSession):
        query = writer.option("checkpointLocation", output.path("checkpoint")).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. Queries started in the block retain them."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, _STATE_SETTINGS[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
