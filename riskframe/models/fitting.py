"""Classifier training, and the resulting model, which bundles the classifier with its feature scaler."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import accumulate

import numpy as np
from pyspark import RDD
from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from riskframe import SEED
from riskframe.concurrency import run_concurrently
from riskframe.features.base import Step
from riskframe.features.scaler import ScalerModel
from riskframe.functions.scores import predicted_class, sigmoid
from riskframe.functions.sql import quoted
from riskframe.models import boosting
from riskframe.models.families import LOGISTIC, Hyperparameters, get_model_family
from riskframe.models.forest import grow_forest
from riskframe.models.histograms import (
    bin_edges,
    build_binned_blocks,
    build_node_table,
    sum_leaf_values,
)
from riskframe.models.linear import INTERCEPT, LinearScorer
from riskframe.models.spread_forest import SpreadForest
from riskframe.models.trees import BOOSTING, FOREST, TreeEnsemble, export_nodes
from riskframe.operators.evidence import labelled
from riskframe.operators.moments import column_moments
from riskframe.operators.splits import (
    FOLD,
    class_quotas,
    deterministic_uniform,
    with_folds,
    within_class_quota,
)
from riskframe.schema import CUSTOMER_ID, FEATURES, LABEL, PROBABILITY, require_columns
from riskframe.sources.workspace import cached_records, materialize

# No limit by default: forests train on all rows.
MAX_FOREST_ROWS = 0
# Every solver iteration and tree level runs a job over all partitions, so they should be moderately sized. The
# partition count depends only on the row count, because bootstrap samples are drawn per partition.
_MIN_PARTITION_ROWS = 15_000
_MAX_PARTITION_ROWS = 500_000
_AMPLE_PARTITIONS = 64
# Boosting makes one pass per tree level, so it uses one task per core, subject to these limits on rows per task.
_MIN_BOOSTING_ROWS = 5_000
_MAX_BOOSTING_ROWS = 250_000
# Tells MLlib that there are two classes, even if a sample contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(eq=False)
class RiskModel(Step):
    """Adds `risk_probability` and `prediction` to rows of unscaled features, leaving the features unchanged.

    The classifier is stored as `coefficients` or as a table of tree `nodes`, not as an MLlib object. This makes it
    explainable and auditable with SQL, and trees are broadcast once instead of being serialised with every
    task. A large forest is only broadcast when scoring a streaming DataFrame; see `SpreadForest`.
    """

    name: str
    settings: Hyperparameters
    features: Sequence[str]
    scaler: ScalerModel
    coefficients: dict[str, float] | None = None
    nodes: DataFrame | None = None

    @cached_property
    def scorer(self) -> LinearScorer | TreeEnsemble:
        """The underlying classifier, which expects scaled features."""
        if self.nodes is None:
            return LinearScorer.from_terms(self.coefficients)
        return TreeEnsemble.from_table(self.nodes, self.name, self.features)

    @cached_property
    def _spread(self) -> SpreadForest | None:
        return (
            SpreadForest.if_large(self.nodes, self.features)
            if self.name == FOREST
            else None
        )

    def _transform(self, rows: DataFrame) -> DataFrame:
        require_columns(rows, self.features)
        scaled_df = self.scaler.transform(
            rows.select(struct("*").alias("original"), *self.features)
        )
        if not rows.isStreaming and self._spread:
            scored_df = self._spread.with_probability(scaled_df).select(
                "original.*", PROBABILITY
            )
        else:
            scored_df = scaled_df.select(
                "original.*", self.scorer.probability().alias(PROBABILITY)
            )
        return scored_df.withColumn("prediction", predicted_class(PROBABILITY))


class TrainingSet:
    """Labelled rows, standardised and materialised once for reuse across fits. Only `features` are model inputs.

    Rows are partitioned and sorted by `key`, so seeded bootstrap samples do not depend on the input layout.
    If `folds` is set, each row is also assigned a stratified `fold_no`.

    Models train on all rows by default. For a smaller forest, set `max_forest_rows` to train it on a stratified
    sample of at most that many rows, selected by key hash. Its trees are still grown to full depth.
    """

    def __init__(
        self,
        rows: DataFrame,
        label: str = LABEL,
        key: str = CUSTOMER_ID,
        features: Sequence[str] = FEATURES,
        folds: int = 0,
        standardise: bool = True,
        seed: int = SEED,
        max_forest_rows: int | None = MAX_FOREST_ROWS,
    ):
        require_columns(rows, [key, label, *features], "the training table")
        if leaked_columns := {key, label} & set(features):
            raise ValueError(f"{leaked_columns.pop()} cannot be a feature")
        self.spark = rows.sparkSession
        self.features = tuple(features)
        self.folds = folds
        self.seed = seed
        self.max_forest_rows = max_forest_rows
        self._boosted: dict[tuple, tuple[list[np.ndarray], np.ndarray]] = {}
        rows = labelled(rows, label).select(key, label, *features)
        moments = column_moments(rows, [label, *features])
        if not moments:
            raise ValueError(
                f"there is nothing to train on: no row has a {label} of 0 or 1"
            )
        self.size = moments[label].size
        if incomplete_features := [
            name
            for name in features
            if name not in moments or moments[name].size < self.size
        ]:
            raise ValueError(
                f"fill the missing values of {', '.join(incomplete_features)} before training"
            )
        self.scaler = ScalerModel.from_moments(features if standardise else (), moments)

        rows = (
            with_folds(rows, label, key, folds)
            if folds
            else rows.withColumn(FOLD, lit(0))
        )
        sorted_df = rows.repartition(self._partitions(), key).sortWithinPartitions(key)
        target = (
            col(label).cast("double").alias("label", metadata=_BINARY_LABEL_METADATA)
        )
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        vector_df = assembler.transform(self.scaler.transform(sorted_df))
        self._rows = materialize(
            vector_df.select(
                target,
                "features",
                FOLD,
                deterministic_uniform(key, seed + 1).alias("draw"),
            )
        )
        counts = self._rows.groupBy(FOLD, "label").count().collect() if folds else []
        self.class_sizes = {(fold, int(value)): size for fold, value, size in counts}

    def fit(
        self,
        name: str,
        settings: Hyperparameters | None = None,
        holdout_fold: int | None = None,
        parallelism: int = 10,
    ) -> RiskModel:
        """Fit the named model, excluding `holdout_fold` if given, with up to `parallelism` concurrent estimators."""
        family = get_model_family(name)
        settings = family.settings(settings)
        make_model = partial(
            RiskModel, family.name, settings, self.features, self.scaler
        )
        if family.name == FOREST and not family.needs_mllib(settings):
            with self._forest(settings, holdout_fold) as (trees, edges):
                return make_model(
                    nodes=build_node_table(trees, edges, self.features, FOREST)
                )
        if self.boost_together(name, [settings], [holdout_fold]):
            return make_model(
                nodes=build_node_table(
                    *self._boosted_trees(settings, holdout_fold),
                    self.features,
                    BOOSTING,
                )
            )
        train_df, num_rows = self._training_rows(name, holdout_fold)
        if settings.get("class_weight"):
            num_positives = train_df.filter("label = 1").count()
            class_size = when(col("label") == 1, num_positives).otherwise(
                num_rows - num_positives
            )
            train_df = train_df.withColumn("class_weight", num_rows / (2 * class_size))
        estimators = family.estimators(settings, num_rows, self.seed)
        if family.name == LOGISTIC:
            lr_model = estimators[0].fit(train_df)
            weights = dict(zip(self.features, lr_model.coefficients.toArray().tolist()))
            return make_model(coefficients={INTERCEPT: lr_model.intercept, **weights})

        def fit_and_export(estimator: Estimator, first_tree: int) -> DataFrame:
            return export_nodes(
                self.spark, estimator.fit(train_df), self.features, first_tree
            )

        first_trees = accumulate(
            (est.getNumTrees() for est in estimators[:-1]), initial=1
        )
        node_dfs = run_concurrently(
            self.spark,
            [partial(fit_and_export, *args) for args in zip(estimators, first_trees)],
            parallelism,
        )
        return make_model(nodes=reduce(DataFrame.union, node_dfs))

    def boost_together(
        self,
        name: str,
        settings: Sequence[Hyperparameters],
        holdout_folds: Sequence[int | None],
    ) -> bool:
        """Train and cache boosted trees for all `settings` and holdout folds, sharing passes over the data.

        Cached models are reused. Return whether all of the settings can be fitted this way.
        """
        family = get_model_family(name)
        num_features = len(self.features)
        if family.name != BOOSTING:
            return False
        supported = [
            params
            for params in settings
            if not family.needs_mllib(params)
            and params["max_depth"] <= boosting.MAX_DEPTH
        ]
        fits = {
            key: boosting.Fit(
                fold_index,
                params["tree_count"],
                params["learning_rate"],
                params["max_depth"],
            )
            for params in sorted(supported, key=lambda params: params["tree_count"])
            for fold_index, key in enumerate(
                _boosting_key(params, fold) for fold in holdout_folds
            )
            if key not in self._boosted
            or len(self._boosted[key][0]) < params["tree_count"]
        }
        if fits:
            train_sets = [self._training_rows(BOOSTING, fold) for fold in holdout_folds]
            binning_tasks = [
                partial(bin_edges, _with_feature_arrays(df), size, num_features)
                for df, size in train_sets
            ]
            edges = run_concurrently(self.spark, binning_tasks)
            parallelism = min(
                self.spark.sparkContext.defaultParallelism,
                math.ceil(self.size / _MIN_BOOSTING_ROWS),
            )
            df = _with_feature_arrays(self._rows).repartition(
                max(parallelism, math.ceil(self.size / _MAX_BOOSTING_ROWS))
            )
            train_filters = [
                lit(True) if fold is None else col(FOLD) != fold
                for fold in holdout_folds
            ]
            ensembles = boosting.boost(
                boosting.binned_shares(df, train_filters, edges),
                self.size,
                num_features,
                [*fits.values()],
            )
            self._boosted |= {
                key: (trees, edges[fit.rows_no])
                for (key, fit), trees in zip(fits.items(), ensembles)
            }
        return len(supported) == len(settings)

    def held_out_scores(
        self,
        name: str,
        settings: Hyperparameters,
        fold: int,
        submodels: Sequence[Hyperparameters],
    ) -> DataFrame | None:
        """Fit with `fold` held out and score it with each submodel, returning `part_no`, `label` and `score`.

        A forest is scored directly from its training RDD, without being saved or loaded. Return None for models that
        require MLlib.
        """
        if (family := get_model_family(name)).name == FOREST and not family.needs_mllib(
            settings
        ):
            mean_score = (
                col("total")
                / lit([params["tree_count"] for params in submodels])[col("part_no")]
            )
            with self._forest(settings, fold) as (trees, edges):
                return self._score_fold(trees, edges, fold, submodels, mean_score)
        if not self.boost_together(name, [settings], [fold]):
            return None
        return self._score_fold(
            *self._boosted_trees(settings, fold), fold, submodels, sigmoid(col("total"))
        )

    def rows_used(self, name: str, available_rows: int | None = None) -> int:
        """Return how many of `available_rows` (default: all rows) the named model trains on."""
        available_rows = self.size if available_rows is None else available_rows
        has_row_limit = get_model_family(name).name == FOREST and self.max_forest_rows
        return (
            min(available_rows, self.max_forest_rows)
            if has_row_limit
            else available_rows
        )

    def fold(self, fold_no: int) -> DataFrame:
        """Return one fold's rows with `fold_no`, `label` and the scaled features."""
        fold_df = _with_feature_arrays(self._rows.filter(col(FOLD) == fold_no))
        feature_exprs = [
            f"features[{index}] AS {quoted(name)}"
            for index, name in enumerate(self.features)
        ]
        return fold_df.selectExpr(FOLD, "label", *feature_exprs)

    def _training_rows(
        self, name: str, holdout_fold: int | None
    ) -> tuple[DataFrame, int]:
        """Return the training DataFrame for the named model and its row count."""
        df = (
            self._rows
            if holdout_fold is None
            else self._rows.filter(col(FOLD) != holdout_fold)
        )
        num_rows = self.size - sum(
            self.class_sizes.get((holdout_fold, value), 0) for value in (0, 1)
        )
        if self.rows_used(name, num_rows) < num_rows:
            num_rows = self.max_forest_rows
            df = df.filter(
                within_class_quota(
                    df, "label", col("draw"), partial(class_quotas, places=num_rows)
                )
            )
        return df, num_rows

    @contextmanager
    def _forest(
        self, settings: Hyperparameters, holdout_fold: int | None
    ) -> Iterator[tuple[RDD, np.ndarray]]:
        """Train a forest and yield its trees and bin edges. Use the trees only inside the `with` block."""
        (train_df, num_rows), num_features = self._training_rows(
            FOREST, holdout_fold
        ), len(self.features)
        edges = bin_edges(_with_feature_arrays(train_df), num_rows, num_features)
        with cached_records(
            build_binned_blocks(_with_feature_arrays(train_df), edges)
        ) as blocks:
            trees = grow_forest(
                blocks,
                num_rows,
                num_features,
                settings["tree_count"],
                settings["max_depth"],
                self.seed,
            )
            yield trees, edges
            trees.cleanShuffleDependencies()

    def _boosted_trees(
        self, settings: Hyperparameters, holdout_fold: int | None
    ) -> tuple[RDD, np.ndarray]:
        trees, edges = self._boosted[_boosting_key(settings, holdout_fold)]
        return (
            self.spark.sparkContext.parallelize(
                list(enumerate(trees[: settings["tree_count"]])), 1
            ),
            edges,
        )

    def _score_fold(
        self,
        trees: RDD,
        edges: np.ndarray,
        fold: int,
        submodels: Sequence,
        score: Column,
    ) -> DataFrame:
        with cached_records(
            build_binned_blocks(
                _with_feature_arrays(self._rows.filter(col(FOLD) == fold)), edges
            )
        ) as blocks:
            blocks.count()
            coalesced = blocks.coalesce(
                math.ceil(self.size / self.folds / _MAX_PARTITION_ROWS)
            )
            totals_df = sum_leaf_values(
                trees,
                coalesced,
                [(params["tree_count"], params["max_depth"]) for params in submodels],
            )
            return totals_df.select("part_no", "label", score.alias("score"))

    def _partitions(self) -> int:
        parallelism = min(_AMPLE_PARTITIONS, math.ceil(self.size / _MIN_PARTITION_ROWS))
        return max(parallelism, math.ceil(self.size / _MAX_PARTITION_ROWS))


def _with_feature_arrays(rows: DataFrame) -> DataFrame:
    return rows.withColumn("features", vector_to_array("features"))


def _boosting_key(settings: Hyperparameters, holdout_fold: int | None) -> tuple:
    return settings["learning_rate"], settings["max_depth"], holdout_fold
