import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from riskframe.operators import metrics
from riskframe.operators.monitoring import default_rates_by_proxy_label
from riskframe.operators.ranking import with_average_ranks, with_estimated_ranks
from riskframe.sources.tables import create_small_df
from tests.brute_force import auc
from tests.support import get_executed_plan, settings


@pytest.fixture(autouse=True)
def several_ranges(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="module")
def measures():
    rng, size = np.random.default_rng(2), 6000
    spent = np.where(rng.random(size) < 0.34, 0.0, rng.lognormal(5, 2, size).round(1))
    return pd.DataFrame(
        {
            "spent": spent,
            "days": np.where(rng.random(size) < 0.1, np.nan, rng.integers(1, 9, size)),
        }
    )


def _compute_ranks(spark, measures, add_ranks):
    rank_exprs = {"spent_rank": col("spent"), "days_rank": -col("days")}
    return add_ranks(spark.createDataFrame(measures), rank_exprs)


def test_ranks_are_exact_when_rank_table_is_too_large_to_broadcast(spark, measures):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        ranked_df = _compute_ranks(spark, measures, with_average_ranks)
        actual = ranked_df.toPandas()
    assert len(actual) == len(measures)
    np.testing.assert_array_equal(actual.spent_rank, actual.spent.rank())
    np.testing.assert_array_equal(actual.days_rank, actual.days.rank(ascending=False))
    assert "SortMergeJoin" in get_executed_plan(
        ranked_df
    ) and "SinglePartition" not in get_executed_plan(ranked_df)


def test_estimated_ranks_are_within_tolerance_and_preserve_order_and_ties(
    spark, measures
):
    actual = (
        _compute_ranks(spark, measures, with_estimated_ranks)
        .toPandas()
        .sort_values("spent")
    )
    np.testing.assert_allclose(
        actual.spent_rank, actual.spent.rank(), atol=len(actual) / 400
    )
    np.testing.assert_allclose(
        actual.days_rank, actual.days.rank(ascending=False), atol=len(actual) / 400
    )
    assert actual.spent_rank.is_monotonic_increasing
    assert actual.groupby("spent").spent_rank.nunique().max() == 1


@pytest.fixture(scope="module")
def scores():
    rng, size = np.random.default_rng(3), 4000
    labels = rng.integers(0, 2, size)
    signal = 1 / (1 + np.exp(-rng.normal(labels)))
    clustered_scores = np.concatenate([[0, 1], 0.5 + signal[2:] * 1e-9])
    scores_by_run = {
        "smooth": signal,
        "tied": signal.round(1),
        "crowded": clustered_scores,
        "constant": np.full(size, 0.5),
    }
    return pd.concat(
        pd.DataFrame(
            {"run": name, "risk_probability": run_scores, "is_high_risk": labels}
        )
        for name, run_scores in scores_by_run.items()
    )


@pytest.mark.parametrize(
    ("measure", "error"),
    [(metrics.area_under_roc, 1e-12), (metrics.estimated_area_under_roc, 0.0015)],
)
def test_roc_auc_matches_pairwise_reference(spark, scores, measure, error):
    actual = measure(spark.createDataFrame(scores), ["run"]).collect()
    assert len(actual) == scores.run.nunique()
    for run, positives, negatives, roc_auc in actual:
        run_scores = scores[scores.run == run]
        assert (positives, negatives) == (
            run_scores.is_high_risk.sum(),
            (1 - run_scores.is_high_risk).sum(),
        )
        assert roc_auc == pytest.approx(
            auc(run_scores.is_high_risk, run_scores.risk_probability), abs=error
        )


def test_metrics_match_worked_example_and_handle_single_class_group(spark):
    records = [
        ("a", 0.1, 0),
        ("a", 0.6, 0),
        ("a", 0.6, 1),
        ("a", 0.9, 1),
        ("a", None, 1),
        ("b", 0.5, 0),
    ]
    df = create_small_df(
        spark, records, "run string, risk_probability double, is_high_risk int"
    )
    both_classes, single_class = sorted(metrics.evaluate(df, ["run"]).collect())
    assert both_classes[1:] == pytest.approx((4, 0.75, 2 / 3, 1, 0.8, 0.875))
    assert single_class[1:] == (1, 1, 0, 0, 0, None)
    assert sorted(metrics.estimated_area_under_roc(df, ["run"]).collect()) == [
        ("a", 2, 2, 0.875),
        ("b", 0, 1, None),
    ]


def test_computes_borrower_default_rates_by_proxy_label(spark):
    # The loans are synthetic test data.
    labels = (
        [(f"h{n}", 1) for n in range(20)]
        + [(f"l{n}", 0) for n in range(10)]
        + [("unlabelled", None)]
    )
    loans = [(f"h{n}", int(n < 8)) for n in range(10)] + [
        (f"l{n}", int(n < 2)) for n in range(10)
    ]
    loans += [
        ("h0", 0),
        ("h0", 1),
        ("h15", None),
        ("unlabelled", 1),
        ("stranger", 1),
        (None, 1),
    ]
    report_df = default_rates_by_proxy_label(
        create_small_df(spark, labels, "customer_id string, is_high_risk int"),
        create_small_df(spark, loans, "customer_id string, has_defaulted int"),
    )
    low_risk, high_risk = sorted(report_df.collect())
    assert high_risk == pytest.approx(
        (1, 20, 10, 8, 0.5, 0.8, 0.4902, 0.9433, 1.6, 0.8), abs=1e-4
    )
    assert low_risk == pytest.approx(
        (0, 10, 10, 2, 1.0, 0.2, 0.0567, 0.5098, 0.4, 0.2), abs=1e-4
    )
