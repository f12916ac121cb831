import numpy as np
import pytest
from riskframe.models.fitting import TrainingSet
from riskframe.models.trees import BOOSTING

FEATURES = ["a", "b", "c"]
# Passing an MLlib parameter (here at its default value) delegates training to MLlib.
MLLIB_PARAMS = {"maxBins": 32}


@pytest.fixture(scope="module")
def rows(spark):
    feature_exprs = [
        f"pmod(xxhash64(id, '{name}'), {cardinality}) AS {name}"
        for name, cardinality in zip(FEATURES, (1000, 7, 50))
    ]
    label_expr = "INT(pmod(xxhash64(id), 2000) < a + 100 * b) AS y"
    return (
        spark.range(8000).selectExpr("id", *feature_exprs).selectExpr("*", label_expr)
    )


def test_gradient_boosting_scores_match_mllib(rows):
    training_set = TrainingSet(rows, "y", "id", FEATURES)
    base_params = {"tree_count": 22}
    actual, expected = (
        training_set.fit(BOOSTING, params).transform(rows).orderBy("id").toPandas()
        for params in (base_params, base_params | MLLIB_PARAMS)
    )
    np.testing.assert_allclose(
        actual.risk_probability, expected.risk_probability, atol=1e-9
    )
