import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from riskframe.cli import discover_jobs, main
from riskframe.plans import segments_sql, workflow, workflow_sql
from riskframe.schema import FEATURES, SchemaError
from riskframe.sources.csv_files import read_csv
from riskframe.sources.outputs import JobOutput
from tests import brute_force
from tests.made_up import append_parquet_file, as_arrow, make_transaction
from tests.support import assert_same_rows, read_report, run_sql


@pytest.fixture(scope="module")
def labelling(spark, odd_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("labelling")
    return workflow.label_transactions(spark, odd_dir, str(output_dir)), output_dir


def test_least_engaged_cluster_is_labelled_high_risk(
    spark, odd_dir, labelling, tmp_path
):
    labelled_df, output_dir = labelling
    cleaned = run_sql(workflow_sql.CLEAN_TRANSACTIONS, odd_dir)
    assert_same_rows(labelled_df.drop("is_high_risk", "cluster_label"), cleaned)
    assert_same_rows(
        read_csv(
            spark,
            str(output_dir / "labelled.csv"),
            labelled_df.schema,
            missing_tokens=False,
        ),
        labelled_df,
    )

    rfm = (
        run_sql(
            segments_sql.CUSTOMER_RFM,
            append_parquet_file(tmp_path, "raw_transactions", cleaned),
        )
        .to_pandas()
        .dropna()
    )
    report = read_report(output_dir, "segmentation")
    rfm_features = rfm[["recency", "frequency", "monetary"]]
    points = rfm_features.to_numpy(float) / rfm_features.std(ddof=0).to_numpy()
    initial_centroids = (
        np.array([segment["centre"] for segment in report["segments"]])
        / report["spreads"]
    )
    centroids, assignments = brute_force.lloyd_kmeans(points, initial_centroids)
    assert np.square(
        points - centroids[assignments]
    ).sum() <= 1.05 * brute_force.lowest_squared_error(points, 3)
    assert report["snapshot_time"] == str(rfm.snapshot_time.iloc[0])

    result = labelled_df.toPandas()
    is_least_engaged = (
        assignments
        == (rfm.frequency + rfm.monetary).groupby(assignments).mean().idxmin()
    )
    expected = result.customer_id.map(
        dict(zip(rfm.customer_id, is_least_engaged.astype(int)))
    )
    np.testing.assert_array_equal(result.is_high_risk, expected)
    cluster_labels = result.cluster_label.fillna("unlabelled")
    assert list(cluster_labels) == list(
        expected.map({1: "High Risk", 0: "Low Risk"}).fillna("unlabelled")
    )
    assert (
        read_report(output_dir, "rows_per_label")
        == cluster_labels.value_counts().to_dict()
    )


def test_training_table_keeps_first_features_and_label_per_customer(
    spark, odd_dir, labelling, tmp_path
):
    features = (
        run_sql(workflow_sql.ENGINEER_FEATURES, odd_dir)
        .to_pandas()
        .dropna()
        .sort_values("row_order")
    )
    labels = labelling[0].select("row_order", "is_high_risk").toPandas()
    expected = features.drop_duplicates("customer_id").merge(labels)
    result = workflow.build_training_table(spark, odd_dir, str(tmp_path)).toPandas()
    assert list(result) == ["customer_id", "row_order", *FEATURES, "is_high_risk"]
    pd.testing.assert_frame_equal(
        result.sort_values("row_order", ignore_index=True), expected[list(result)]
    )
    n_duplicates = len(features) - len(result)
    assert read_report(tmp_path, "repeated_customer_ids") == {
        "features": n_duplicates,
        "labelled": n_duplicates,
    }
    assert (
        read_report(tmp_path, "customers_per_label")["unlabelled"]
        == result.is_high_risk.isna().sum()
        > 0
    )


def test_stages_are_recomputed_when_input_or_seed_changes(spark, tmp_path):
    data_dir = append_parquet_file(
        tmp_path / "data", "raw_transactions", [make_transaction(1, "a", 1.0)]
    )

    def run_stage(n_rows, seed=42):
        run = workflow.ResumableRun(
            spark, data_dir, JobOutput(spark, "test", tmp_path / "output"), seed
        )
        return run.table("stage", lambda: spark.range(n_rows)).count()

    assert (run_stage(1), run_stage(2)) == (1, 1)
    append_parquet_file(
        tmp_path / "data", "raw_transactions", [make_transaction(2, "b", 1.0)]
    )
    assert (run_stage(3), run_stage(4, seed=7)) == (3, 4)


def test_input_is_validated_against_transaction_schema(spark, tmp_path):
    valid_table = as_arrow("raw_transactions", [make_transaction(1, "a", 1.0)])
    missing_column_table = valid_table.drop_columns("amount")
    with pytest.raises(
        SchemaError, match=r"raw_transactions lacks the column\(s\) amount"
    ):
        workflow.engineer_features(
            spark,
            append_parquet_file(
                tmp_path / "absent", "raw_transactions", missing_column_table
            ),
        )
    wrong_type_table = missing_column_table.append_column(
        "amount", valid_table["customer_id"]
    )
    with pytest.raises(SchemaError, match="amount is string, not double"):
        workflow.raw_to_risk_scores(
            spark,
            append_parquet_file(
                tmp_path / "mistyped", "raw_transactions", wrong_type_table
            ),
        )


def test_cli_runs_job(spark, odd_dir, tmp_path, capsys):
    main(["clean_transactions", "--data", odd_dir, "--output", str(tmp_path)])
    assert "row_order" in capsys.readouterr().out
    n_clean_rows = len(pd.read_parquet(tmp_path / "result.parquet"))
    assert read_report(tmp_path, "outlier_removal")[-1]["rows_left"] == n_clean_rows
    assert (
        sum(len(pd.read_csv(path)) for path in (tmp_path / "clean.csv").glob("*.csv"))
        == n_clean_rows
    )
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())
