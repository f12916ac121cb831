"""Concurrent submission of independent Spark jobs to reduce executor idle time."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], Any]], max_workers: int = 8
) -> list[Any]:
    """Run `jobs` in threads that inherit the caller's job group and tags, and return their results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        return list(
            pool.map(
                lambda job: job(),
                [inheritable_thread_target(spark)(job) for job in jobs],
            )
        )
