"""Check that approximate jobs match the exact results within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from riskframe.operators import sketches
from riskframe.plans import (
    evaluation,
    evaluation_sql,
    exploration,
    profiling,
    segments,
    segments_sql,
)
from tests.made_up import write_empty_tables
from tests.support import run_sql, sample_dir


@pytest.fixture(params=["large", "odd"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd" else sample_dir("sf0.1")


@pytest.fixture(autouse=True)
def every_task_sketches_alone(monkeypatch):
    monkeypatch.setattr(sketches, "MERGE_WIDTH", 1)


@pytest.fixture
def fields(data_dir):
    return pd.read_parquet(f"{data_dir}/raw_transactions.parquet").drop(
        columns="row_order"
    )


def test_approx_column_cardinality_is_within_tolerance(spark, data_dir, fields):
    actual = profiling.approx_column_cardinality(spark, data_dir).collect()
    assert [row.column_name for row in actual] == list(fields)
    for name, non_null_count, estimate in actual:
        assert non_null_count == fields[name].count()
        assert estimate == pytest.approx(fields[name].nunique(), rel=0.03)


def test_approx_frequent_values_are_within_tolerance(spark, data_dir, fields):
    actual = profiling.approx_frequent_values(spark, data_dir).toPandas()
    for name in fields.select_dtypes(object):
        counts = fields[name].value_counts()
        non_null_count = fields[name].count()
        estimates = (
            actual[actual.column_name == name].set_index("category").count_estimate
        )
        assert set(counts[counts >= 0.01 * non_null_count].index) <= set(
            estimates.index
        )
        assert (counts[estimates.index] >= 0.008 * non_null_count).all()
        assert (
            abs(counts[estimates.index] - estimates) <= 0.001 * non_null_count
        ).all()


def test_approx_iqr_fences_are_within_tolerance(spark, data_dir, fields):
    for name, non_null_count, q1, q2, q3, lower, upper in exploration.approx_iqr_fences(
        spark, data_dir
    ).collect():
        values = fields[name].dropna()
        assert non_null_count == len(values)
        for level, estimate in ((0.25, q1), (0.5, q2), (0.75, q3)):
            assert (values < estimate).sum() <= (level + 0.001) * non_null_count + 1
            assert (values <= estimate).sum() >= (level - 0.001) * non_null_count - 1
        assert (lower, upper) == (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))


def test_approx_rfm_score_is_within_tolerance(spark, data_dir):
    exact = (
        run_sql(segments_sql.RFM_SCORE, data_dir)
        .to_pandas()
        .set_index("customer_id")
        .sort_index()
    )
    actual = (
        segments.approx_rfm_score(spark, data_dir)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    assert list(actual.index) == list(exact.index)
    np.testing.assert_allclose(
        actual.iloc[:, :3], exact.iloc[:, :3], atol=0.005 * len(exact) + 1
    )
    np.testing.assert_allclose(
        actual.rfm_score, actual.iloc[:, :3].sum(axis=1, skipna=False)
    )


def test_approx_roc_auc_is_within_tolerance(spark, data_dir):
    exact = run_sql(evaluation_sql.ROC_AUC, data_dir).to_pandas().sort_values("run_id")
    actual = evaluation.approx_roc_auc(spark, data_dir).toPandas().sort_values("run_id")
    np.testing.assert_allclose(actual, exact, rtol=0, atol=0.0015)


def test_approx_jobs_handle_empty_tables(spark, tmp_path):
    empty_dir = write_empty_tables(tmp_path)
    assert {
        row[1:]
        for row in profiling.approx_column_cardinality(spark, empty_dir).collect()
    } == {(0, 0)}
    assert {
        row[1:] for row in exploration.approx_iqr_fences(spark, empty_dir).collect()
    } == {(0, *[None] * 5)}
    for job in (
        profiling.approx_frequent_values,
        segments.approx_rfm_score,
        evaluation.approx_roc_auc,
    ):
        assert job(spark, empty_dir).collect() == []
