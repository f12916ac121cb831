import random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor

from riskframe.models import trees
from riskframe.models.explain import shapley_values
from riskframe.models.fitting import TrainingSet
from riskframe.models.trees import BOOSTING, FOREST, TreeEnsemble, export_nodes
from riskframe.plans.inputs import read_labelled_customers, read_saved_trees
from riskframe.schema import FEATURES
from riskframe.sources.tables import read_table
from tests import brute_force
from tests.made_up import as_arrow, generate_edge_case_tables, generate_tree_nodes
from tests.support import assert_same_rows


@pytest.fixture
def vectors(spark, small_dir):
    customers_df = read_labelled_customers(spark, small_dir).withColumnRenamed(
        "is_high_risk", "label"
    )
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        customers_df
    )


def _export_ensemble(spark, model_name, model):
    return TreeEnsemble.from_table(export_nodes(spark, model, FEATURES), model_name)


def _assert_same_scores(model, probability_col, vectors_df):
    mllib_score_col = (
        vector_to_array("probability")[1]
        if model.hasParam("probabilityCol")
        else "prediction"
    )
    scores = (
        model.transform(vectors_df).select(mllib_score_col, probability_col).toPandas()
    )
    np.testing.assert_allclose(scores.iloc[:, 0], scores.iloc[:, 1], atol=1e-12)


def test_exported_forest_scores_match_mllib(spark, vectors):
    model = RandomForestRegressor(numTrees=7, maxDepth=30, seed=1).fit(vectors)
    _assert_same_scores(
        model, _export_ensemble(spark, FOREST, model).probability(), vectors
    )


def test_truncated_gbt_matches_fit_with_fewer_iterations(spark, vectors):
    small_model, full_model = (
        GBTClassifier(maxIter=max_iter, maxDepth=2, seed=1).fit(vectors)
        for max_iter in (3, 6)
    )
    ensemble = _export_ensemble(spark, BOOSTING, full_model)
    _assert_same_scores(full_model, ensemble.probability(), vectors)
    _assert_same_scores(small_model, ensemble.probability(trees=3), vectors)


def test_depth_limited_scores_match_shallower_fit(spark, vectors):
    estimator = RandomForestRegressor(numTrees=5, featureSubsetStrategy="all", seed=1)
    shallow_model, deep_model = (
        estimator.setMaxDepth(depth).fit(vectors) for depth in (2, 6)
    )
    _assert_same_scores(
        shallow_model,
        _export_ensemble(spark, FOREST, deep_model).probability(depth=2),
        vectors,
    )


def _make_noise_dataset(spark, n_rows):
    feature_exprs = [f"DOUBLE(pmod(xxhash64(id, {i}), 32)) AS x{i}" for i in range(4)]
    return spark.range(n_rows).selectExpr(
        "id", "INT(pmod(xxhash64(id), 4) = 0) AS y", *feature_exprs
    ), ["x0", "x1", "x2", "x3"]


def test_trees_grow_to_single_row_leaves_on_large_dataset(spark):
    df, features = _make_noise_dataset(spark, 70_000)
    nodes_df = (
        TrainingSet(df, "y", "id", features)
        .fit(FOREST, {"tree_count": 1, "bootstrap": False})
        .nodes
    )
    assert nodes_df.where("is_leaf").selectExpr(
        "min(train_rows)", "sum(train_rows)"
    ).first() == (1, 70_000)


def test_forest_subsampling_is_stratified_and_independent_of_parallelism(
    spark, monkeypatch
):
    def fit_models(input_df):
        training_set = TrainingSet(input_df, "y", "id", features, max_forest_rows=2000)
        return training_set.fit(
            FOREST, {"tree_count": 1, "max_depth": 0, "bootstrap": False}
        ), training_set.fit(FOREST, forest_params)

    (df, features), forest_params = _make_noise_dataset(spark, 40_000), {
        "tree_count": 2,
        "max_depth": 2,
    }
    single_leaf_model, forest = fit_models(df)
    positive_rate = pytest.approx(df.where("y = 1").count() / 40_000, abs=1 / 2000)
    assert single_leaf_model.nodes.select("train_rows", "leaf_value").collect() == [
        (2000, positive_rate)
    ]
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    assert_same_rows(fit_models(df.repartition(7))[1].nodes, forest.nodes)


def test_loading_trees_in_groups_preserves_scores(
    spark, small_dir, vectors, monkeypatch
):
    single_group_model = read_saved_trees(spark, small_dir)
    monkeypatch.setattr(trees, "GROUP_NODES", 2000)
    multi_group_model = read_saved_trees(spark, small_dir)
    assert len(single_group_model.groups) == 1 < len(multi_group_model.groups)
    for n_trees in (None, 60):
        assert (
            vectors.where(
                single_group_model.probability(n_trees)
                != multi_group_model.probability(n_trees)
            ).count()
            == 0
        )


def test_shapley_values_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(trees, "GROUP_NODES", 20)
    nodes = [
        node
        for node in generate_tree_nodes(random.Random(5), 4, 6, FEATURES[2:7])
        if node["model_name"] == BOOSTING
    ]
    customers = {
        row["customer_id"]: row
        for row in generate_edge_case_tables()["training_customers"][:25]
    }
    result = shapley_values(
        spark.createDataFrame(as_arrow("training_customers", customers.values())),
        "customer_id",
        TreeEnsemble.from_table(
            spark.createDataFrame(as_arrow("saved_tree_nodes", nodes)), BOOSTING
        ),
    ).collect()
    expected = {
        customer_id: brute_force.shapley_values(nodes, row)
        for customer_id, row in customers.items()
    }
    assert (
        len({row[:2] for row in result})
        == len(result)
        == len(customers) * len(FEATURES)
    )
    for customer_id, feature, value, base_value in result:
        expected_base, expected_values = expected[customer_id]
        assert (value, base_value) == pytest.approx(
            (expected_values.get(feature, 0), expected_base), abs=1e-12
        )
