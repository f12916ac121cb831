from collections import Counter

import pandas as pd
import pytest

from riskframe.operators.rebalancing import repeated, with_class_balancing
from riskframe.plans.datasets import rebalance_fraud_classes
from riskframe.schema import FIELDS
from tests.made_up import append_parquet_file, make_transaction
from tests.support import read_report


def test_resampling_and_class_weights_balance_classes(spark, odd_dir, tmp_path):
    result = rebalance_fraud_classes(spark, odd_dir, str(tmp_path)).toPandas()
    history = pd.read_parquet(f"{odd_dir}/raw_transactions.parquet").set_index(
        "row_order"
    )
    n_majority, n_minority = (
        int((history.fraud_result == label).sum()) for label in (0, 1)
    )
    totals = result.groupby("fraud_result").sum()
    assert len(result) == n_majority + n_minority and result.row_order.is_unique
    assert list(totals.class_weight) == pytest.approx(
        [(n_majority + n_minority) / 2] * 2
    )
    assert list(totals.under_copies) == [n_minority, n_minority] and list(
        totals.over_copies
    ) == [n_majority, n_majority]
    assert set(result.over_copies) == {
        1,
        n_majority // n_minority,
        n_majority // n_minority + 1,
    } and set(result.under_copies) == {0, 1}
    for name, copies in (
        ("undersampled", result.under_copies),
        ("oversampled", result.over_copies),
    ):
        written = pd.read_parquet(tmp_path / f"{name}.parquet")
        expected = history.loc[result.row_order.repeat(copies)]
        assert list(written) == list(FIELDS) and Counter(
            written.transaction_id
        ) == Counter(expected.transaction_id)
    assert read_report(tmp_path, "rows_per_class") == {
        "before": {"0": n_majority, "1": n_minority},
        "undersampled": {"0": n_minority, "1": n_minority},
        "oversampled": {"0": n_majority, "1": n_majority},
    }


def test_undersampling_depends_on_seed_not_partitioning(spark):
    df = spark.range(1000).selectExpr("id", "INT(id >= 100) AS y")

    def sample_ids(input_df, seed):
        return {
            row.id
            for row in with_class_balancing(
                input_df, "y", "id", {0: 100, 1: 900}, seed
            ).collect()
            if row.under_copies
        }

    assert (
        set(range(100))
        < sample_ids(df, 1)
        == sample_ids(df.repartition(5), 1)
        != sample_ids(df, 2)
    )


@pytest.mark.parametrize("flags", [[], [1, 1, None], [0, 1]])
def test_single_class_or_balanced_input_is_not_resampled(spark, tmp_path, flags):
    transactions = [
        make_transaction(i, "a", 1.0, fraud_result=flag) for i, flag in enumerate(flags)
    ]
    result_df = rebalance_fraud_classes(
        spark, append_parquet_file(tmp_path, "raw_transactions", transactions)
    )
    assert sorted(result_df.collect()) == [
        (i, flag, 1.0, 1, 1) for i, flag in enumerate(flags) if flag is not None
    ]


def test_row_replication_handles_zero_and_large_copy_counts(spark):
    df = spark.sql("SELECT explode(array(0L, 1L, 10000L, 25001L)) AS copies")
    assert dict(repeated(df, "copies").groupBy("copies").count().collect()) == {
        1: 1,
        10_000: 10_000,
        25_001: 25_001,
    }
