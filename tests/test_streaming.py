"""Test that streaming results are independent of arrival order, batch size and restarts after a crash."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from riskframe.plans.inputs import read_saved_logistic
from riskframe.sources import files
from riskframe.streaming import requests, requests_sql, transactions, transactions_sql
from riskframe.streaming.runner import Pace, _use_state_store_defaults
from tests.made_up import (
    append_parquet_file,
    generate_edge_case_tables,
    make_transaction,
)
from tests.support import assert_same_rows, run_sql, settings

SQL_BY_STREAM = {
    requests.score_requests_stream: requests_sql.SCORE_REQUESTS_STREAM,
    requests.stream_latest_risk: requests_sql.STREAM_LATEST_RISK,
    requests.stream_request_health: requests_sql.STREAM_REQUEST_HEALTH,
    transactions.stream_clean_transactions: transactions_sql.STREAM_CLEAN_TRANSACTIONS,
    transactions.stream_score_transactions: transactions_sql.STREAM_SCORE_TRANSACTIONS,
    transactions.stream_customer_rfm: transactions_sql.STREAM_CUSTOMER_RFM,
}
SOURCES = ("scoring_requests", "transaction_feed")


@pytest.mark.parametrize("job", SQL_BY_STREAM)
def test_exactly_once_output_with_crashes_and_late_files(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    tables = generate_edge_case_tables()
    data_dir = tmp_path / "data"
    original_mark = files.mark
    for name, records in tables.items():
        for batch in [records[2::3], records[1::3]] if name in SOURCES else [records]:
            append_parquet_file(data_dir, name, batch)

    def run_stream():
        return job(spark, str(data_dir), str(tmp_path / "output"), Pace(max_files=1))

    def crash_before_commit(session, path):
        if "batch_no=2" in path:
            raise InterruptedError
        original_mark(session, path)

    def crash_after_commit(session, path):
        original_mark(session, path)
        raise InterruptedError

    for crash in (crash_before_commit, crash_after_commit):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(files, "mark", crash)
            run_stream()
    for name in SOURCES:
        append_parquet_file(data_dir, name, tables[name][::3])
    # Parameters fitted on the first run must be reused on restart, even if the historical data changes.
    append_parquet_file(
        data_dir,
        "raw_transactions",
        [make_transaction(10_000 + i, "hot", 1e8) for i in range(900)],
    )
    assert_same_rows(run_stream(), run_sql(SQL_BY_STREAM[job], odd_dir))


def test_requests_are_validated_and_deduplicated_before_scoring(
    spark, odd_dir, monkeypatch
):
    def spy_transform(df):
        seen_ids.extend([] if df.isStreaming else df.select("request_id").collect())
        return model.transform(df)

    model = read_saved_logistic(spark, odd_dir)
    seen_ids = []
    monkeypatch.setattr(
        requests,
        "read_serving_model",
        lambda *_: SimpleNamespace(transform=spy_transform),
    )
    scored_df = requests.score_requests_stream(spark, odd_dir).filter(
        "status = 'scored'"
    )
    assert seen_ids and sorted(seen_ids) == sorted(
        scored_df.select("request_id").collect()
    )


def test_state_store_defaults_do_not_set_shuffle_partitions(spark):
    conf_key = "spark.sql.shuffle.partitions"
    with settings(spark, {conf_key: "1"}):
        spark.conf.unset(conf_key)
        with _use_state_store_defaults(spark):
            assert spark.conf.get(conf_key, None) is None


def test_stream_starts_with_empty_source_directory(spark, tmp_path):
    (tmp_path / "transaction_feed.parquet").mkdir()
    output_dir = str(tmp_path / "output")
    assert (
        transactions.stream_customer_rfm(spark, str(tmp_path), output_dir).collect()
        == []
    )
    append_parquet_file(tmp_path, "transaction_feed", [make_transaction(1, "a", 2.0)])
    assert transactions.stream_customer_rfm(
        spark, str(tmp_path), output_dir
    ).collect() == [("a", None, None, 1, 2.0)]
