"""The three classifier families: their hyperparameters, search grids and MLlib estimators."""

import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.regression import RandomForestRegressor

from riskframe.models.trees import BOOSTING, FOREST

LOGISTIC = "logistic_regression"
# MLlib's maximum tree depth, used in place of unlimited depth.
UNLIMITED_DEPTH = 30
# MLlib does serial work for every tree node, so a forest is trained as concurrent subforests of this many trees.
_TREES_PER_SUBFOREST = 50

Hyperparameters = Mapping[str, Any]


def _build_logistic_regression(
    settings: Hyperparameters, rows: int, seed: int
) -> list[Estimator]:
    # MLlib regularises the mean loss, whereas C weights the summed loss. The default tolerance leaves a 1e-4 error.
    reg_param = 1 / (settings["c_value"] * rows)
    return [
        LogisticRegression(
            regParam=reg_param, standardization=False, maxIter=1000, tol=5e-8
        )
    ]


def _forest(settings: Hyperparameters, rows: int, seed: int) -> list[Estimator]:
    """Build subforest estimators that fit Gini trees on bootstrap samples, with sqrt feature sampling per split.

    On a 0/1 label the variance is half the Gini impurity, so the regressor grows the same trees as MLlib's
    classifier. The classifier would then merge same-class leaves, which flattens the minority class probability.
    """
    rng = random.Random(seed)
    # Without cached node IDs, the whole forest would be serialised with every task at every level.
    return [
        RandomForestRegressor(
            numTrees=min(_TREES_PER_SUBFOREST, settings["tree_count"] - tree_offset),
            maxDepth=settings["max_depth"],
            featureSubsetStrategy="sqrt",
            cacheNodeIds=True,
            checkpointInterval=3,
            seed=rng.getrandbits(31),
        )
        for tree_offset in range(0, settings["tree_count"], _TREES_PER_SUBFOREST)
    ]


def _build_gradient_boosting(
    settings: Hyperparameters, rows: int, seed: int
) -> list[Estimator]:
    num_trees = settings["tree_count"]
    max_depth = settings["max_depth"]
    learning_rate = settings["learning_rate"]
    # Every job's lineage includes the trees trained since the last checkpoint.
    return [
        GBTClassifier(
            maxIter=num_trees,
            maxDepth=max_depth,
            stepSize=learning_rate,
            checkpointInterval=5,
            seed=seed,
        )
    ]


@dataclass(frozen=True, eq=False)
class ModelFamily:
    """A classifier type whose `build` function returns the estimators that make up one model.

    In addition to its `defaults`, a model accepts `class_weight="balanced"` and any parameter of its MLlib estimator
    by its MLlib name, such as `minInstancesPerNode`, `subsamplingRate`, `maxBins` or `elasticNetParam`.

    `nested` lists the hyperparameters for which a larger model contains every smaller one, such as a forest's tree
    count and depth. A grid search fits only the largest model and derives the others by truncating it.
    """

    name: str
    build: Callable[[Hyperparameters, int, int], list[Estimator]]
    defaults: Hyperparameters
    grid: Mapping[str, Sequence]
    nested: Sequence[str] = ()

    def settings(self, overrides: Hyperparameters | None = None) -> Hyperparameters:
        """Merge `overrides` into the defaults and validate the result. A `max_depth` of None means unlimited."""
        settings = {**self.defaults, **(overrides or {})}
        for name in self._passed_on(settings):
            if not self.build(self.defaults, 1, 0)[0].hasParam(name):
                supported = ", ".join([*self.defaults, "class_weight"])
                raise ValueError(
                    f"{self.name} has no setting {name}; it has {supported} and MLlib's parameters"
                )
        if settings.get("class_weight") not in (None, "balanced"):
            raise ValueError("class_weight must be None or 'balanced'")
        if settings.get("max_depth", 0) is None:
            settings["max_depth"] = UNLIMITED_DEPTH
        return settings

    def needs_mllib(self, settings: Hyperparameters) -> bool:
        """Return True if the built-in tree trainers do not support `settings`, so MLlib must fit or reject them."""
        is_supported = (
            settings.get("tree_count", 0) > 0
            and 0 < settings["max_depth"] <= UNLIMITED_DEPTH
            and 0 < settings.get("learning_rate", 1) <= 1
        )
        return not is_supported or bool(
            self._passed_on(settings) or settings.get("class_weight")
        )

    def estimators(
        self, settings: Hyperparameters, rows: int, seed: int
    ) -> list[Estimator]:
        """Build the estimators for `rows` training rows. If `class_weight` is set, that column supplies the weights."""
        weight_params = (
            {"weightCol": "class_weight"} if settings.get("class_weight") else {}
        )
        return [
            est.setParams(**self._passed_on(settings), **weight_params)
            for est in self.build(settings, rows, seed)
        ]

    def _passed_on(self, settings: Hyperparameters) -> Hyperparameters:
        return {
            name: value
            for name, value in settings.items()
            if name not in (*self.defaults, "class_weight")
        }


# Default hyperparameters and tuning grid for each model family.
MODEL_FAMILIES = (
    ModelFamily(
        LOGISTIC,
        _build_logistic_regression,
        defaults={"c_value": 1.0},
        grid={"c_value": (0.01, 0.1, 1.0, 10.0)},
    ),
    ModelFamily(
        FOREST,
        _forest,
        defaults={"tree_count": 100, "max_depth": UNLIMITED_DEPTH},
        grid={"tree_count": (100, 200), "max_depth": (5, 10, None)},
        nested=("tree_count", "max_depth"),
    ),
    ModelFamily(
        BOOSTING,
        _build_gradient_boosting,
        defaults={"tree_count": 100, "learning_rate": 0.1, "max_depth": 3},
        grid={
            "tree_count": (100, 200),
            "learning_rate": (0.01, 0.1),
            "max_depth": (3, 5),
        },
        nested=("tree_count",),
    ),
)


def get_model_family(name: str) -> ModelFamily:
    """Look up a model family by name (case-insensitive)."""
    for family in MODEL_FAMILIES:
        if family.name == name.lower():
            return family
    raise ValueError(
        f"unknown model {name!r}; choose from {', '.join(family.name for family in MODEL_FAMILIES)}"
    )
