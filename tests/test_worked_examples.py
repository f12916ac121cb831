"""Test jobs on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime
from math import exp, log, pi, sqrt

import pytest
from pytest import approx

from riskframe.features.engineering import FeatureBuilder, FeatureModel
from riskframe.operators.customers import compute_rfm
from riskframe.operators.splits import training_table
from riskframe.plans import evaluation, exploration, profiling, segments
from riskframe.schema import FEATURES, TABLE_SCHEMAS
from riskframe.sources.tables import create_small_df
from tests.made_up import (
    START,
    append_parquet_file,
    make_transaction,
    make_request_body,
)


def make_records(table_name, *rows):
    return [
        dict(zip(TABLE_SCHEMAS[table_name].names, row, strict=True)) for row in rows
    ]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    transaction_rows = [
        ("a", 1.0, 4.0, "01-05"),
        ("a", 2.0, 3.0, "02-05"),
        ("b", 3.0, 2.0, "02-06"),
        ("a", 10.0, None, "02-07"),
    ]
    transactions = [
        make_transaction(
            i,
            customer,
            amount,
            f"2024-{day} 00:00:00",
            transaction_value=value,
            channel_id=customer * 2,
        )
        for i, (customer, amount, value, day) in enumerate(transaction_rows)
    ]
    append_parquet_file(data_dir, "raw_transactions", transactions)
    centroids = (0, 0.0, 1.0, 0.0, 1e9, 1.0, 1e9), (1, 0.0, 3.0, 0.0, 1e9, 1.0, 1e9)
    append_parquet_file(
        data_dir, "saved_centroids", make_records("saved_centroids", *centroids)
    )
    predictions = [
        (1, 0.15, 0),
        (1, 0.85, 1),
        (2, 0.15, 1),
        (2, 0.85, 1),
        (2, 0.85, 0),
        (2, 0.85, 1),
    ]
    scores = [
        (i, 1, "c", datetime(2024, month, 9), "", "", *score_and_label)
        for i, (month, *score_and_label) in enumerate(predictions)
    ]
    append_parquet_file(
        data_dir, "holdout_scores", make_records("holdout_scores", *scores)
    )
    default_features = dict.fromkeys(FEATURES, 0.25)
    customers = [
        {**default_features, "customer_id": customer, "amount": amount}
        for customer, amount in (("a", 0.0), ("b", 1.0))
    ]
    append_parquet_file(data_dir, "training_customers", customers)
    requests = [
        (i, START, make_request_body(Amount=amount))
        for i, amount in enumerate([0, 0, 0, 1])
    ]
    append_parquet_file(
        data_dir, "scoring_requests", make_records("scoring_requests", *requests)
    )
    nodes = [
        (1, "random_forest", 1, True, False, "transaction_count", 0.0, 2, 3, 0.0, 3),
        (2, "random_forest", 1, False, True, "", 0.0, 2, 2, 0.9, 1),
        (3, "random_forest", 1, False, False, "amount", 0.5, 4, 5, 0.0, 2),
        (4, "random_forest", 1, False, True, "", 0.0, 4, 4, 0.1, 1),
        (5, "random_forest", 1, False, True, "", 0.0, 5, 5, 0.5, 1),
    ]
    return append_parquet_file(
        data_dir, "saved_tree_nodes", make_records("saved_tree_nodes", *nodes)
    )


def test_profile(spark, tables):
    result = {
        row[:2]: row[2:] for row in profiling.profile_report(spark, tables).collect()
    }
    expected_stats = {
        "count": 4,
        "mean": 4,
        "std": sqrt(50 / 3),
        "min": 1,
        "q1": 1.75,
        "median": 2.5,
        "q3": 4.75,
        "max": 10,
    }
    assert {name: result["amount", name][1] for name in expected_stats} == approx(
        expected_stats
    )
    assert [
        result["transaction_value", name][1]
        for name in ("missing", "missing_pct", "distinct")
    ] == [1, 25, 3]
    assert [result["channel_id", name] for name in ("top_1", "top_2")] == [
        ("aa", 3),
        ("bb", 1),
    ]
    assert [result["*", name][1] for name in ("rows", "columns", "duplicate_rows")] == [
        4,
        16,
        0,
    ]


def test_box_plot_and_histogram(spark, tables):
    box_stats = (
        exploration.box_stats(spark, tables).filter("column_name = 'amount'").first()
    )
    assert box_stats[1:] == (1.75, 2.5, 4.75, 3, -2.75, 9.25, 1, 4.75, 0, 1)
    bins = sorted(
        exploration.numeric_histograms(spark, tables)
        .filter("column_name = 'amount'")
        .collect()
    )
    assert len(bins) == 30 and bins[3][2:4] == approx((1.9, 2.2))
    assert {row.bin_no: row.row_count for row in bins if row.row_count} == {
        1: 1,
        4: 1,
        7: 1,
        30: 1,
    }


def test_correlation_excludes_nulls_pairwise(spark, tables):
    result = sorted(exploration.correlation_matrix(spark, tables).collect())
    assert [row.pair_rows for row in result] == [4, 3, 3, 3]
    assert [row.correlation for row in result] == approx([1, -1, -1, 1])


def test_exploration_report(spark, tables):
    result = {
        row[:3]: row.figure for row in exploration.eda_report(spark, tables).collect()
    }
    # The values 2, 3 and 4 have a sample standard deviation of 1, and the first KDE grid point is at 2.
    bandwidth = 3**-0.2
    density = (
        sum(exp(-((distance / bandwidth) ** 2) / 2) for distance in (0, 1, 2))
        / (bandwidth * sqrt(2 * pi))
        * 2
        / 30
    )
    assert result["transaction_value", "density", "1"] == approx(density)
    assert result["amount", "correlation", "transaction_value"] == approx(-1)
    assert [
        result["amount", name, ""] for name in ("median", "upper_fence", "outliers")
    ] == [2.5, 9.25, 1]
    assert (result["amount", "bin", "7"], result["channel_id", "category", "aa"]) == (
        1,
        3,
    )


def test_segment_migration(spark, tables):
    # The centroids differ only in frequency. Customer a goes from one transaction to three, and b is new with one.
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    result_df = segments.monthly_segment_migration(spark, tables)
    assert sorted(result_df.collect()) == [
        (january, -1, 0, 1),
        (february, -1, 0, 1),
        (february, 0, 1, 1),
    ]


def test_monthly_stability(spark, tables):
    # February AUC: two positives tie with the only negative and the third ranks below it.
    # February PSI: the score bins hold 1/4 and 3/4 of the rows, against a baseline of 1/2 each.
    january, february = (
        row[2:]
        for row in sorted(evaluation.monthly_model_stability(spark, tables).collect())
    )
    assert january == approx((2, 0.5, 0.5, 1, 0))
    assert february == approx((4, 0.675, 0.75, 1 / 3, log(3) / 4))


def test_approval_cutoffs(spark, tables):
    result = {
        row.cutoff: row[2:]
        for row in evaluation.approval_cutoffs(spark, tables).collect()
    }
    assert result[0.1] == (0, 0, None, 1, 1)
    assert result[0.5] == approx((2, 1 / 3, 1 / 2, 3 / 4, 1 / 2))
    assert result[0.9] == approx((6, 1, 2 / 3, 0, 0))


def test_precision_recall(spark, tables):
    high_threshold_row, low_threshold_row = (
        row[1:]
        for row in sorted(evaluation.precision_recall_curve(spark, tables).collect())
    )
    average_precision = 3 / 4 * 3 / 4 + 2 / 3 * 1 / 4
    assert high_threshold_row == approx(
        (1, 0.85, 3, 1, 3 / 4, 3 / 4, 3 / 4, average_precision, False)
    )
    assert low_threshold_row == approx(
        (2, 0.15, 4, 2, 2 / 3, 1, 4 / 5, average_precision, True)
    )


def test_feature_drift(spark, tables):
    result = {
        row.feature: row[1:]
        for row in evaluation.feature_drift(spark, tables).collect()
    }
    assert result.pop("amount") == approx((2, 4, log(3) / 4))
    assert set(result.values()) == {(2, 4, 0)}


def test_custom_input_schema(spark, tmp_path):
    records = [
        (1, 7, 100.0, "2024-01-01 10:00:00", "food", 0),
        (2, 7, None, "2024-01-03 10:00:00", None, 1),
    ]
    records += [
        (3, 8, 300.0, "2024-01-02 10:00:00", "food", 0),
        (4, 8, 300.0, None, "fuel", 1),
    ]
    df = create_small_df(
        spark,
        records,
        "Line int, Client int, Paid double, At string, Kind string, Bad int",
    )
    builder = FeatureBuilder(
        target="Bad",
        key="Client",
        amount="Paid",
        time="At",
        categories=["Kind"],
        numbers=[],
    )
    builder.fit(df).save(str(tmp_path / "steps"))
    features_df = FeatureModel.load(str(tmp_path / "steps")).feature_table(
        df, keep=["Line"]
    )
    assert len(features_df.columns) == 12 and features_df.dropna().count() == 4
    # The null amount is imputed with the mode (300), giving a mean of 250 and a standard deviation of 50 * sqrt(3).
    training_rows = (
        training_table(features_df, df, key="Client", label="Bad", order="Line")
        .orderBy("Client")
        .collect()
    )
    assert [(row.Line, row.Bad, row.Paid) for row in training_rows] == [
        (1, 0, approx(-sqrt(3))),
        (3, 0, approx(1 / sqrt(3))),
    ]
    rfm_df, _ = compute_rfm(
        df, key="Client", transaction="Line", time="At", amount="Paid"
    )
    assert sorted(rfm_df.collect()) == [(7, 1, 2, 100), (8, 2, 2, 600)]
