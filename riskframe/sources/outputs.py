"""Manage the output directory for a job's tables, models and reports."""

import logging
from typing import Any

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from riskframe.sources import files
from riskframe.sources.csv_files import write_csv
from riskframe.sources.tables import table_path, write_table
from riskframe.sources.workspace import unique_shared_path

log = logging.getLogger("riskframe")


class JobOutput:
    """Writes a job's outputs under `output_dir`, which defaults to a unique path in the cluster's shared directory.

    Each write overwrites any existing output of the same name, so reruns are idempotent.
    """

    def __init__(self, spark: SparkSession, job: str, output_dir: str | None = None):
        self.spark = spark
        self.job = job
        self.folder = (
            str(output_dir).rstrip("/")
            if output_dir
            else unique_shared_path(spark, job)
        )
        log.info("%s writes to %s", job, self.folder)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` to `NAME.parquet`, following the input table naming convention, and return the stored copy."""
        return write_table(df, table_path(self.folder, name))

    def csv(self, name: str, df: DataFrame) -> None:
        write_csv(df, self.path(f"{name}.csv"))

    def model_path(self, name: str) -> str:
        return self.path(f"models/{name}")

    def model(self, name: str, model: MLWritable) -> str:
        """Save a fitted model under `name` and return its path."""
        model.write().overwrite().save(self.model_path(name))
        return self.model_path(name)

    def report(self, name: str, content: Any) -> None:
        """Log a small report and save it as JSON."""
        log.info("%s %s: %s", self.job, name, content)
        files.write_json(self.spark, self.path(f"reports/{name}.json"), content)

    def read_report(self, name: str) -> Any:
        return files.read_json(self.spark, self.path(f"reports/{name}.json"))
