import math

import numpy as np
import pandas as pd
import pytest

from riskframe.operators.splits import held_out_quotas, with_train_test_split
from riskframe.plans import datasets
from riskframe.schema import FEATURES
from tests import brute_force
from tests.support import assert_same_rows, get_executed_plan


@pytest.mark.parametrize(
    ("sizes", "share", "quotas"),
    [
        ({0: 10, 1: 5}, 0.2, {0: 2, 1: 1}),
        ({0: 9, 1: 7}, 0.2, {0: 2, 1: 2}),
        ({0: 98, 1: 2}, 0.2, {0: 20, 1: 0}),
    ],
)
def test_holdout_quotas_are_allocated_by_largest_remainder(sizes, share, quotas):
    assert held_out_quotas(sizes, share) == quotas


@pytest.mark.parametrize(
    ("sizes", "message"),
    [({0: 50, 1: 1}, "only one row"), ({0: 2, 1: 2}, "each hold 2 classes")],
)
def test_infeasible_splits_raise_value_error(sizes, message):
    with pytest.raises(ValueError, match=message):
        held_out_quotas(sizes, 0.2)


def test_split_is_exact_random_and_independent_of_partitioning(spark):
    df = spark.range(50_003).selectExpr(
        "id", "'c' || id AS customer_id", "IF(id % 50 = 0, NULL, id % 3) AS grade"
    )
    split_df = with_train_test_split(df, "grade")
    assert "Exchange" not in get_executed_plan(split_df)
    assert_same_rows(with_train_test_split(df.repartition(5), "grade"), split_df)
    result = split_df.toPandas()
    assert (result.grade.isna() == (result.side == "unlabelled")).all()
    quotas = held_out_quotas(result.grade.value_counts().to_dict(), 0.2)
    assert result[result.side == "test"].grade.value_counts().to_dict() == quotas
    assert abs(np.corrcoef(result.id, result.side == "test")[0, 1]) < 0.02
    assert (
        with_train_test_split(df, "grade", seed=1).toPandas().side != result.side
    ).mean() > 0.25


def test_train_and_test_sets_are_scaled_with_training_statistics(spark, odd_dir):
    customers = (
        pd.read_parquet(f"{odd_dir}/training_customers.parquet")
        .dropna()
        .set_index("customer_id")
    )
    splits = (
        datasets.stratified_split(spark, odd_dir)
        .toPandas()
        .set_index("customer_id")
        .side[customers.index]
    )
    scaled = (
        datasets.scale_train_test(spark, odd_dir).toPandas().set_index("customer_id")
    )
    assert (
        len(scaled) == len(customers) and (scaled.side[customers.index] == splits).all()
    )
    assert (splits == "test").sum() == math.ceil(len(customers) / 5)
    feature_matrix = customers[list(FEATURES)].to_numpy()
    expected = brute_force.standardise(
        feature_matrix, feature_matrix[splits == "train"]
    )
    np.testing.assert_allclose(
        scaled.loc[customers.index, list(FEATURES)], expected, atol=1e-12
    )
