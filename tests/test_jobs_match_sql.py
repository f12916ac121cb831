"""Compare each job that has a reference SQL query against it on sample, edge-case and empty tables."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from riskframe.cli import discover_jobs
from tests.made_up import write_empty_tables
from tests.support import assert_same_rows, get_executed_plan, run_sql, settings

# Simulate large tables by disabling auto-broadcast and partition coalescing. The time zone observes DST.
STRESS_SESSION_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "America/St_Johns",
}


def _get_reference_sql(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job.__name__.upper(), None
    )


JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if _get_reference_sql(job)
}


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def outcomes(request, spark, small_dir, odd_dir, tmp_path_factory):
    """Return the data directory and a (rows, plan) future per job. Jobs run concurrently for speed."""
    data_dirs = {"sample": small_dir, "odd": odd_dir}
    data_dir = data_dirs.get(request.param) or write_empty_tables(
        tmp_path_factory.mktemp("empty")
    )

    def run_job(job):
        result_df = job(spark, data_dir)
        return result_df.toArrow(), get_executed_plan(result_df)

    with settings(
        spark, STRESS_SESSION_SETTINGS if request.param == "odd" else {}
    ), ThreadPoolExecutor(6) as pool:
        return data_dir, {
            name: pool.submit(run_job, job) for name, job in JOBS_WITH_SQL.items()
        }


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_without_cross_joins_or_row_udfs(outcomes, name):
    data_dir, futures = outcomes
    actual, plan = futures[name].result()
    assert_same_rows(actual, run_sql(_get_reference_sql(JOBS_WITH_SQL[name]), data_dir))
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]
