import json
import math

import numpy as np
import pandas as pd
import pytest

from riskframe.models.families import get_model_family
from riskframe.models.fitting import TrainingSet
from riskframe.plans.inputs import read_labelled_customers
from riskframe.schema import FEATURES
from tests.support import read_report

SMALL_GRIDS = {
    "Logistic_Regression": {"c_value": [1e-6, 1.0]},
    "RANDOM_FOREST": {"tree_count": [2, 30], "max_depth": [1, 6]},
    "gradient_boosting": {"tree_count": [1, 8], "learning_rate": [0.3]},
}


def _read_customers(data_dir):
    return pd.read_parquet(f"{data_dir}/training_customers.parquet").set_index(
        "customer_id"
    )


def _to_feature_matrix(df):
    return df[list(FEATURES)].to_numpy()


def test_balanced_class_weights_offset_class_imbalance(spark):
    df = spark.range(100).selectExpr("id", "INT(id < 10) AS y", "DOUBLE(id % 2) AS x")
    training_set = TrainingSet(df, "y", "id", ["x"])
    for params, expected in (({}, 0.1), ({"class_weight": "balanced"}, 0.5)):
        scored_df = training_set.fit("logistic_regression", params).transform(df)
        assert scored_df.first().risk_probability == pytest.approx(expected)


def test_invalid_training_inputs_raise_value_error(spark, odd_dir):
    customers_df = read_labelled_customers(spark, odd_dir)
    with pytest.raises(ValueError, match="unknown model 'svm'"):
        get_model_family("svm")
    with pytest.raises(ValueError, match="no setting depth"):
        get_model_family("random_forest").settings({"depth": 3})
    with pytest.raises(ValueError, match="is_high_risk cannot be a feature"):
        TrainingSet(customers_df, features=["amount", "is_high_risk"])
    with pytest.raises(ValueError, match="nothing to train on"):
        TrainingSet(customers_df.limit(0))
    with pytest.raises(ValueError, match="missing values of amount"):
        TrainingSet(customers_df.replace(0.0, None, "amount"))
