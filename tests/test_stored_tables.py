from datetime import timedelta
from types import SimpleNamespace

import pytest

from riskframe.operators.customers import summarise_amounts
from riskframe.operators.ledger import CustomerView, Ledger
from riskframe.plans import evaluation, ingest, ingest_sql
from riskframe.schema import LONG, TABLE_SCHEMAS, TEXT, struct_of
from riskframe.sources import files
from riskframe.sources.tables import read_feed, read_transactions
from riskframe.sources.workspace import get_shared_folder
from tests.made_up import (
    START,
    append_parquet_file,
    as_arrow,
    generate_edge_case_tables,
    make_transaction,
)
from tests.support import (
    assert_same_rows,
    count_scans,
    get_executed_plan,
    run_sql,
    settings,
    measure_shuffle_bytes,
)

SCHEMA = struct_of(name=TEXT, figure=LONG)
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Write synthetic transactions with a skewed customer key, missing values, duplicates and many updates."""
    data_dir = tmp_path_factory.mktemp("busy")
    history = [
        make_transaction(i, f"c{i % 1500}" if i % 5 else "dominant", i / 4)
        for i in range(3000)
    ]
    history += [
        make_transaction(3000, None, 1.0),
        make_transaction(3001, "", None),
        make_transaction(3002, "left empty", 2.0),
    ]
    history += [
        make_transaction(3003, "c1", 3.0, transaction_id=None),
        make_transaction(3004, "c2", 4.0, transaction_id="t7"),
    ]
    feed = [
        make_transaction(i, f"c{i % 1400}" if i % 5 else "dominant", 1.5)
        for i in range(2000, 3001)
    ]
    feed += [make_transaction(i, f"c{i % 1600}", 2.5) for i in range(4000, 5000)]
    feed += [
        make_transaction(3002, None, 5.0),
        make_transaction(5000, "", float("nan")),
        make_transaction(5001, "c3", None),
    ]
    feed += [make_transaction(5002, "c3", 6.0, transaction_id=None)]
    append_parquet_file(data_dir, "transaction_feed", feed + feed[-5:])
    return append_parquet_file(data_dir, "raw_transactions", history + history[-10:])


def test_out_of_order_and_replayed_batches_produce_same_ledger(
    spark, odd_dir, tmp_path
):
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    feed_df = read_feed(spark, odd_dir)
    customer_view = CustomerView(ledger, str(tmp_path / "customers"), summarise_amounts)
    ledger.load_history(read_transactions(spark, odd_dir))
    customer_view.refresh()
    for batch_filter in (
        "hour(arrived_at) = 3",
        "hour(arrived_at) < 3",
        "hour(arrived_at) = 1",
    ):
        ledger.merge(feed_df.filter(batch_filter))
    customer_view.refresh()
    assert_same_rows(ledger.read(), run_sql(ingest_sql.MERGE_TRANSACTION_FEED, odd_dir))
    assert_same_rows(
        customer_view.table.read(), run_sql(ingest_sql.REFRESH_CUSTOMER_STATS, odd_dir)
    )
    assert ledger.table.changes_since(3).count() == 0


def test_reassigning_transaction_updates_only_affected_customers(spark, tmp_path):
    def make_feed_df(*transactions):
        return spark.createDataFrame(
            as_arrow("transaction_feed", transactions),
            TABLE_SCHEMAS["transaction_feed"],
        )

    ledger = Ledger(spark, str(tmp_path / "ledger"))
    customer_view = CustomerView(ledger, str(tmp_path / "customers"), summarise_amounts)
    ledger.merge(
        make_feed_df(
            make_transaction(1, "mistaken", 5.0),
            make_transaction(2, "rightful", 1.0),
            make_transaction(3, "bystander", 2.0),
        )
    )
    customer_view.refresh()
    ledger.merge(
        make_feed_df(
            make_transaction(1, "rightful", 7.0, arrived_at=START + timedelta(days=1))
        )
    )
    customer_view.refresh()
    assert {row[0]: row[1] for row in customer_view.table.read().collect()} == {
        "rightful": 8.0,
        "bystander": 2.0,
    }
    changes_df = customer_view.table.changes_since(1).select(
        "customer_id", "is_removed"
    )
    assert dict(changes_df.collect()) == {"rightful": False, "mistaken": True}


@pytest.mark.parametrize(
    "job", [ingest.merge_transaction_feed, ingest.refresh_customer_stats]
)
def test_rerun_after_history_change_matches_fresh_run(spark, tmp_path, job):
    unchanged = make_transaction(1, "kept", 1.0)
    overridden = make_transaction(2, "overruled", 2.0)
    histories = {
        "before": [
            unchanged,
            overridden,
            make_transaction(3, "deleted", 3.0),
            make_transaction(4, None, 4.0),
        ],
        "after": [
            unchanged,
            {**overridden, "amount": 9.0},
            make_transaction(4, "corrected", 5.0),
            make_transaction(5, "added", 6.0),
        ],
    }
    for name, history in histories.items():
        append_parquet_file(
            tmp_path / name,
            "transaction_feed",
            [make_transaction(2, "from the feed", 7.0)],
        )
        data_dir = append_parquet_file(tmp_path / name, "raw_transactions", history)
        result_df = job(spark, data_dir, str(tmp_path / "output"))
    assert_same_rows(
        result_df, run_sql(getattr(ingest_sql, job.__name__.upper()), data_dir)
    )


def test_small_batch_reads_only_affected_buckets(spark, tmp_path):
    def make_feed_df(*transactions):
        return spark.createDataFrame(
            as_arrow("transaction_feed", transactions),
            TABLE_SCHEMAS["transaction_feed"],
        )

    ledger = Ledger(spark, str(tmp_path / "ledger"), ["amount"], buckets=8)
    customer_view = CustomerView(ledger, str(tmp_path / "customers"), summarise_amounts)
    ledger.merge(
        make_feed_df(*(make_transaction(i, f"c{i % 50}", 1.0) for i in range(100)))
    )
    customer_view.refresh()
    # Corrupt all unaffected buckets so that any attempt to read them fails.
    transaction_bucket, customer_bucket = spark.sql(
        "SELECT pmod(hash('t7'), 8), pmod(hash('c7'), 8)"
    ).first()
    for table, bucket in (
        ("ledger", transaction_bucket),
        ("customers/entries", customer_bucket),
    ):
        unaffected_files = [
            path
            for path in (tmp_path / table).rglob("part-*")
            if path.parent.name != f"bucket_no={bucket}"
        ]
        assert len(unaffected_files) == 7
        for path in unaffected_files:
            path.write_text("damaged")

    reopened_ledger = Ledger(spark, str(tmp_path / "ledger"), ["amount"])
    reopened_ledger.merge(
        make_feed_df(
            make_transaction(7, "c7", 5.0, arrived_at=START + timedelta(days=1))
        )
    )
    customer_view.refresh()
    totals = {row[0]: row[1] for row in customer_view.table.read().collect()}
    assert totals == {f"c{i}": 2.0 for i in range(50)} | {"c7": 6.0}


def test_interrupted_merge_is_atomic_and_completes_on_rerun(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_mark = files.mark

    def crash_before_committing_changes(session, path):
        if "/changes/" in path:
            raise InterruptedError
        original_mark(session, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "mark", crash_before_committing_changes)
        ingest.merge_transaction_feed(spark, odd_dir, str(tmp_path))
    assert list(tmp_path.glob("ledger/changes/*/*/part-*"))
    assert Ledger(spark, str(tmp_path / "ledger")).table.read().select(
        "origin"
    ).distinct().collect() == [("history",)]

    merged_df = ingest.merge_transaction_feed(spark, odd_dir, str(tmp_path))
    assert_same_rows(merged_df, run_sql(ingest_sql.MERGE_TRANSACTION_FEED, odd_dir))
    input_rows = (
        generate_edge_case_tables()["raw_transactions"]
        + generate_edge_case_tables()["transaction_feed"]
    )
    rows_missing_id = [row for row in input_rows if row.get("transaction_id") is None]
    assert spark.read.parquet(str(tmp_path / "quarantine.parquet")).count() == len(
        rows_missing_id
    )


def test_model_promotion_is_idempotent(spark, small_dir, tmp_path):
    first_result = evaluation.promote_best_model(
        spark, small_dir, str(tmp_path)
    ).toArrow()
    written_paths = sorted(tmp_path.rglob("*"))
    assert_same_rows(
        evaluation.promote_best_model(spark, small_dir, str(tmp_path)), first_result
    )
    assert (
        first_result["old_stage"] != first_result["new_stage"]
        and sorted(tmp_path.rglob("*")) == written_paths
    )


def test_cluster_session_requires_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    checkpoint_dirs = []
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_cluster_session({}))
    assert (
        [
            get_shared_folder(
                make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
            )
        ]
        == checkpoint_dirs
        == ["hdfs:///shared"]
    )


@pytest.mark.parametrize("key_list_bytes", [2**20, 0])
def test_load_merge_and_read_shuffle_history_only_once(
    spark, tmp_path, monkeypatch, key_list_bytes
):
    monkeypatch.setattr("riskframe.operators.ledger._KEY_LIST_BYTES", key_list_bytes)

    def make_transactions_df(ids_df, customer_expr):
        return ids_df.selectExpr(
            "STRING(id % 20000) AS transaction_id",
            f"{customer_expr} AS customer_id",
            "id AS row_order",
        )

    long_id_expr = "concat(sha2(STRING(id), 512), sha2(STRING(-id), 512))"
    history_df = make_transactions_df(spark.range(20_100), long_id_expr)
    ledger = Ledger(spark, str(tmp_path / "ledger"), [])
    feed_df = make_transactions_df(spark.range(50, 1550), "'corrected'").selectExpr(
        "*", "TIMESTAMP_NTZ '2024-01-01' AS arrived_at"
    )

    def run_merge():
        ledger.load_history(history_df)
        ledger.merge(feed_df)
        ledger.read().write.parquet(str(tmp_path / "merged"))

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        single_shuffle_bytes = measure_shuffle_bytes(
            spark,
            history_df.repartition("transaction_id")
            .write.format("noop")
            .mode("append")
            .save,
        )
        assert measure_shuffle_bytes(spark, run_merge) < 1.5 * single_shuffle_bytes
    retained_df = history_df.filter("row_order BETWEEN 1550 AND 20049")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "merged")).drop("origin"),
        retained_df.union(feed_df.drop("arrived_at")),
    )


def test_refreshing_many_customers_does_not_rescan_their_entries(
    spark, busy_dir, tmp_path
):
    def refresh():
        result_df = ingest.refresh_customer_stats(spark, busy_dir, str(tmp_path))
        assert_same_rows(
            result_df, run_sql(ingest_sql.REFRESH_CUSTOMER_STATS, busy_dir)
        )

    with settings(spark, {BROADCAST_THRESHOLD_KEY: "-1"}):
        assert count_scans(spark, "entries/snapshots", refresh) == 3


def test_small_refresh_applies_semi_join_before_aggregation(
    spark, odd_dir, tmp_path, monkeypatch
):
    ledger = Ledger(spark, str(tmp_path / "ledger"), ["amount"])
    plans = []
    customer_view = CustomerView(ledger, str(tmp_path / "customers"), summarise_amounts)
    ledger.load_history(read_transactions(spark, odd_dir))
    customer_view.refresh()
    ledger.merge(read_feed(spark, odd_dir))
    monkeypatch.setattr(
        customer_view.table,
        "upsert",
        lambda df, *_, **__: plans.append(get_executed_plan(df)),
    )
    customer_view.refresh()
    post_agg_plan, _, pre_agg_plan = plans[0].partition("partial_sum")
    assert "LeftSemi" in pre_agg_plan and "LeftSemi" not in post_agg_plan


@pytest.mark.parametrize(("key_list_bytes", "scans"), [(30_000, 1), (0, 2)])
def test_snapshot_scan_count_depends_only_on_updated_ids(
    spark, busy_dir, tmp_path, monkeypatch, key_list_bytes, scans
):
    # The larger limit fits the 1,000 updated IDs, but not the 1,000 inserted IDs as well.
    monkeypatch.setattr("riskframe.operators.ledger._KEY_LIST_BYTES", key_list_bytes)
    expected = run_sql(ingest_sql.MERGE_TRANSACTION_FEED, busy_dir)
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "-1"}):
        merged_df = ingest.merge_transaction_feed(spark, busy_dir, str(tmp_path))
        assert (
            count_scans(
                spark, "ledger/snapshots", lambda: assert_same_rows(merged_df, expected)
            )
            == scans
        )


def test_deleted_and_reinserted_id_is_counted_once(spark, tmp_path):
    def make_df(table_name, *transactions):
        return spark.createDataFrame(
            as_arrow(table_name, transactions), TABLE_SCHEMAS[table_name]
        )

    ledger = Ledger(spark, str(tmp_path / "ledger"), ["amount"])
    customer_view = CustomerView(ledger, str(tmp_path / "customers"), summarise_amounts)
    ledger.load_history(
        make_df(
            "raw_transactions",
            make_transaction(1, "c", 1.0),
            make_transaction(2, "c", 2.0),
        )
    )
    customer_view.refresh()
    ledger.load_history(
        make_df(
            "raw_transactions",
            make_transaction(1, "c", 1.0),
            make_transaction(3, "c", 4.0),
        )
    )
    ledger.merge(make_df("transaction_feed", make_transaction(2, "c", 8.0)))
    customer_view.refresh()
    assert sorted(ledger.read().select("transaction_id", "amount").collect()) == [
        ("t1", 1.0),
        ("t2", 8.0),
        ("t3", 4.0),
    ]
    assert [row[:2] for row in customer_view.table.read().collect()] == [("c", 13.0)]
