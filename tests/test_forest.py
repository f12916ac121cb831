from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor

from riskframe.models import sifting, spread_forest
from riskframe.models.fitting import TrainingSet
from riskframe.models.histograms import BINS
from riskframe.models.trees import FOREST, TreeEnsemble
from tests.support import assert_same_rows, forbid_mllib_fit

WIDTH, SEED = 5, 7


def _make_blocks():
    rng = np.random.default_rng(0)
    bins = rng.integers(0, BINS, (3, WIDTH, 150), np.uint8)
    labels = (rng.random((3, 150)) < bins[:, 0] / 40).astype(np.uint8)
    return [((i, 0), block) for i, block in enumerate(zip(bins, labels))]


def _gini(labels):
    return 2 * labels.sum() * (1 - labels.mean()) if len(labels) else 0


def test_full_depth_forest_is_trained_on_executors(spark, monkeypatch):
    forbid_mllib_fit(monkeypatch, RandomForestRegressor)
    df = spark.range(600).selectExpr(
        "id", "INT(id % 20 < 5 OR id % 3 = 0) AS y", "id % 20 AS a", "id % 3 AS b"
    )
    model = TrainingSet(df, "y", "id", ["a", "b"]).fit(FOREST)
    assert (
        model.scorer.tree_count == 100
        and model.transform(df).filter("prediction != y").count() == 0
    )


def _make_noisy_df(spark):
    feature_exprs = [
        f"DOUBLE(pmod(xxhash64(id, '{name}'), 100)) AS {name}" for name in "abc"
    ]
    return (
        spark.range(900)
        .selectExpr("id", *feature_exprs)
        .selectExpr("*", "INT(pmod(xxhash64(id), 150) < a) AS y")
    )


def test_large_forest_scores_match_without_collecting_nodes_to_driver(
    spark, monkeypatch
):
    df = _make_noisy_df(spark)
    model = TrainingSet(df, "y", "id", list("abc")).fit(FOREST, {"tree_count": 4})
    scoring_df = df.union(df.filter("id < 50")).replace(7.0, None, "b")
    expected = model.transform(scoring_df).toArrow()
    assert expected["risk_probability"].null_count
    monkeypatch.setattr(spread_forest, "BROADCAST_NODES", 100)
    monkeypatch.setattr(spread_forest, "_TILE_ROWS", 500)
    monkeypatch.delattr(TreeEnsemble, "from_table")
    distributed_model = replace(model)
    assert_same_rows(distributed_model.transform(scoring_df), expected)
    assert distributed_model.transform(scoring_df.limit(0)).collect() == []


def test_forest_does_not_downsample_large_table_by_default(spark):
    df = spark.range(270_000).selectExpr("id", "INT(id % 4 = 0) AS y", "id % 8 AS a")
    nodes_df = (
        TrainingSet(df, "y", "id", ["a"])
        .fit(FOREST, {"tree_count": 1, "max_depth": 1})
        .nodes
    )
    assert nodes_df.filter("is_root").first().train_rows == pytest.approx(
        270_000, rel=0.01
    )


def test_shared_split_scoring_matches_row_by_row_traversal(spark):
    df = _make_noisy_df(spark)
    scorer = (
        TrainingSet(df, "y", "id", list("abc"), standardise=False)
        .fit(FOREST, {"tree_count": 6})
        .scorer
    )
    roots, levels, feature, threshold, children, value, _ = scorer.groups[0].value
    assert (
        sifting.find_shared_splits(roots, levels, feature, threshold, children)[0]
        == 8
        < levels
    )
    assert (
        sifting.find_shared_splits(
            roots, levels, feature, np.arange(len(feature)), children
        )[0]
        == 0
    )

    def traverse_tree(feature_values, node, depth):
        for _ in range(depth):
            node = children[node, int(feature_values[feature[node]] > threshold[node])]
        return float(value[node])

    depths = (0, 3, 8, 30)
    for row in df.select(
        *"abc", *[scorer.probability(depth=depth) for depth in depths]
    ).collect():
        assert list(row[3:]) == [
            np.cumsum([traverse_tree([*row], root, depth) for root in roots])[-1] / 6
            for depth in depths
        ]
