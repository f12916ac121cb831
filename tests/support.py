"""Helpers that several test modules share."""

import json
import os
import re
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from riskframe.schema import TABLE_SCHEMAS


def sample_dir(size: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], size)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the tables of a data folder."""
    with duckdb.connect(config={"memory_limit": "4GB"}) as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """The same columns, types and rows in any order; doubles may differ by rounding."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    exact_first = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    order = [(field.name, "ascending") for field in exact_first]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for field in actual.schema:
        ours = actual[field.name]
        theirs = expected[field.name]
        if pa.types.is_floating(field.type):
            assert ours.is_null().equals(
                theirs.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                ours.to_numpy(), theirs.to_numpy(), 1e-9, 1e-10, err_msg=field.name
            )
        else:
            assert ours.to_pylist() == theirs.to_pylist(), field.name


def run_jobs_concurrently(
    spark: SparkSession,
    data_dir: str,
    jobs: dict[Callable, dict],
    folders: pytest.TempPathFactory,
) -> Callable:
    """Run slow jobs at once, each with its arguments; the result looks up a job's rows and output folder."""

    def run(job: Callable):
        output = folders.mktemp(job.__name__)
        return job(spark, data_dir, str(output), **jobs[job]).toPandas(), output

    with ThreadPoolExecutor(6) as pool:
        futures = {job: pool.submit(run, job) for job in jobs}
    return lambda job: futures[job].result()


def read_report(output_dir: Path, name: str):
    return json.loads(Path(output_dir, "reports", f"{name}.json").read_text())


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def count_scans(spark: SparkSession, path: str, work: Callable[[], object]) -> int:
    """How many scans of `path` the final plans of all queries hold that `work` runs."""
    bus = spark.sparkContext._jsc.sc().listenerBus()
    store = spark._jsparkSession.sharedState().statusStore()
    spark.range(1).collect()
    bus.waitUntilEmpty()
    before = store.executionsList().last().executionId()
    work()
    bus.waitUntilEmpty()
    scans = 0
    for number in range(before + 1, store.executionsList().last().executionId() + 1):
        tree, _, details = (
            store.execution(number).get().physicalPlanDescription().partition("\n\n")
        )
        for node in set(
            re.findall(
                r"Scan parquet +\((\d+)\)", tree.partition("== Initial Plan ==")[0]
            )
        ):
            scans += (
                path
                in details.partition(f"({node}) Scan parquet")[2].partition("\n\n")[0]
            )
    return scans


def measure_shuffle_bytes(spark: SparkSession, work: Callable[[], object]) -> int:
    """How many bytes the tasks of `work` write to shuffles, in a local session."""
    context = spark.sparkContext._jsc.sc()

    def so_far() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    before = so_far()
    work()
    return so_far() - before


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def forbid_mllib_fit(monkeypatch: pytest.MonkeyPatch, *estimators: type) -> None:
    """Fail the test if one of these MLlib estimators is fitted, which builds every tree node on the driver."""

    def refuse(estimator, *_):
        raise AssertionError(f"{type(estimator).__name__} was fitted")

    for estimator in estimators:
        monkeypatch.setattr(estimator, "fit", refuse)
