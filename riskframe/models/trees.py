"""Tree ensembles stored as a node table and scored on Arrow batches.

A hundred trees as nested CASE expressions would exceed JVM code size limits, and a join per tree level would
multiply the row count by the tree count. Instead, nodes are broadcast as arrays and traversal is vectorized per
batch. Trees are loaded and broadcast in groups, so model size is not bound by the limit on a single transfer.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, get, lit, when

from riskframe.functions.scores import predicted_class, sigmoid
from riskframe.functions.sql import constant, quoted
from riskframe.models.sifting import (
    compute_split_bitmasks,
    find_shared_splits,
    traverse_with_bitmasks,
)
from riskframe.schema import FEATURES, PROBABILITY
from riskframe.sources.workspace import unique_shared_path

FOREST = "random_forest"
BOOSTING = "gradient_boosting"
# Trees are loaded in groups of about this many nodes.
GROUP_NODES = 2**20


class Trees(NamedTuple):
    """Binary trees as arrays with one entry per node. A row goes left when its feature is <= the threshold.

    A leaf's child indices point to itself. `value` holds the prediction for a leaf, and the mean over the
    subtree's training rows for an internal node.
    """

    roots: np.ndarray
    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    train_rows: np.ndarray

    @classmethod
    def from_arrow(cls, table: pa.Table, features: Sequence[str]) -> "Trees":
        table = table.sort_by("node_id")
        arrays = {
            name: table[name].to_numpy()
            for name in table.column_names
            if name != "feature"
        }
        feature = (
            pc.index_in(table["feature"], pa.array(features)).fill_null(-1).to_numpy()
        )
        if (feature[~arrays["is_leaf"]] < 0).any():
            raise ValueError(
                "the model splits on a column that is not among the features"
            )
        children = np.searchsorted(
            arrays["node_id"], np.stack([arrays["left_id"], arrays["right_id"]], axis=1)
        )
        roots = np.flatnonzero(arrays["is_root"])
        roots = roots[np.argsort(arrays["tree_no"][roots])]

        levels, frontier = [], roots
        while len(splits := frontier[~arrays["is_leaf"][frontier]]):
            levels.append(splits)
            frontier = children[splits].ravel()
        value = arrays["leaf_value"].copy()
        row_counts = arrays["train_rows"]
        for splits in reversed(levels):
            value[splits] = (
                value[children[splits]] * row_counts[children[splits]]
            ).sum(axis=1) / row_counts[splits]
        return cls(
            roots,
            len(levels),
            np.maximum(feature, 0),
            arrays["threshold"],
            children,
            value,
            row_counts,
        )


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """A model whose `groups` are broadcast `Trees`. A forest averages probabilities; boosting sums log odds.

    `base_value` is the sum of the trees' means. Groups are serialized as plain tuples and the functions that read
    them as closures, so executors need NumPy and Arrow but not this package.
    """

    is_boosted: bool
    features: Sequence[str]
    tree_count: int
    base_value: float
    groups: Sequence[Broadcast]

    @classmethod
    def from_table(
        cls, nodes: DataFrame, model_name: str, features: Sequence[str] = FEATURES
    ) -> "TreeEnsemble":
        """Load one model from a table with the `saved_tree_nodes` schema."""
        model_df = nodes.filter(col("model_name") == model_name).drop("model_name")
        tree_sizes = sorted(model_df.groupBy("tree_no").count().collect())
        if not tree_sizes:
            raise LookupError(
                f"the saved model {model_name} is absent from the table of tree nodes"
            )
        tree_numbers, node_counts = np.array(tree_sizes).T
        group_ids = (np.cumsum(node_counts) - node_counts) // GROUP_NODES
        groups, base_value = [], 0.0
        for group_id in np.unique(group_ids):
            first, last = tree_numbers[group_ids == group_id][[0, -1]].tolist()
            trees = Trees.from_arrow(
                model_df.filter(col("tree_no").between(first, last)).toArrow(), features
            )
            groups.append(nodes.sparkSession.sparkContext.broadcast(tuple(trees)))
            base_value += float(trees.value[trees.roots].sum())
        return cls(
            model_name == BOOSTING, features, len(tree_numbers), base_value, groups
        )

    def inputs(self) -> list[Column]:
        return [expr(f"DOUBLE({quoted(name)})") for name in self.features]

    def probability(self, trees: int | None = None, depth: int | None = None) -> Column:
        """Return the probability of class 1, optionally using only the first `trees` trees, truncated at `depth`.

        Rows with a null feature skip traversal and get a null probability.
        """
        groups = self.groups
        num_trees = min(trees or self.tree_count, self.tree_count)
        # Each task populates its own copy of this cache and reuses it across batches.
        splits_by_group = {}

        @arrow_udf("double")
        def leaf_sum(*columns: pa.Array) -> pa.Array:
            is_complete = np.logical_and.reduce(
                [column.is_valid().to_numpy(False) for column in columns]
            )
            feature_matrix = np.stack(
                [column.to_numpy(False)[is_complete] for column in columns]
            )
            row_ids = np.arange(feature_matrix.shape[1])
            total = np.zeros(len(row_ids))
            remaining = num_trees
            for index, group in enumerate(groups):
                roots, levels, feature, threshold, children, value, _ = group.value
                levels = levels if depth is None else min(max(depth, 0), levels)
                if index not in splits_by_group:
                    splits_by_group[index] = find_shared_splits(
                        roots[:remaining], levels, feature, threshold, children
                    )
                mask_depth, splits, split_ids = splits_by_group[index]
                masks = compute_split_bitmasks(
                    feature_matrix, feature[splits], threshold[splits]
                )
                row_major = feature_matrix.T.ravel()
                row_offsets = row_ids * len(columns)
                for root in roots[:remaining]:
                    path_ends, paths = traverse_with_bitmasks(
                        masks, len(row_ids), split_ids, children, root, mask_depth
                    )
                    node = path_ends.take(paths) if mask_depth else root
                    for _ in range(levels - mask_depth):
                        goes_right = row_major.take(
                            row_offsets + feature.take(node)
                        ) > threshold.take(node)
                        node = children.take(2 * node + goes_right)
                    total += value.take(node)
                if (remaining := remaining - len(roots)) <= 0:
                    break
            return pc.replace_with_mask(
                pa.nulls(len(is_complete), pa.float64()), is_complete, pa.array(total)
            )

        total = leaf_sum(*self.inputs())
        return sigmoid(total) if self.is_boosted else total / num_trees

    def release(self) -> None:
        """Destroy the broadcasts. Call this only after all results that depend on them are materialized."""
        for group in self.groups:
            group.destroy()

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add `risk_probability` and `prediction`."""
        return rows.withColumn(PROBABILITY, self.probability()).withColumn(
            "prediction", predicted_class(PROBABILITY)
        )


def export_nodes(
    spark: SparkSession,
    model: RandomForestRegressionModel | GBTClassificationModel,
    features: Sequence[str],
    first_tree: int = 1,
) -> DataFrame:
    """Save an MLlib model and read its trees back as a table with the `saved_tree_nodes` schema.

    Trees are numbered from `first_tree`, so the tables for several parts of a model can be unioned.
    """
    model_path = unique_shared_path(spark, "exported-trees")
    model.save(model_path)
    model_name = FOREST
    leaf_value = col("prediction")
    if isinstance(model, GBTClassificationModel):
        # MLlib's margin is half the log odds.
        model_name = BOOSTING
        leaf_value = (
            2 * leaf_value * constant(model.treeWeights, "array<double>")[col("treeID")]
        )

    def node_id(id_column: str) -> Column:
        return expr(
            f"shiftleft(BIGINT(tree_no), 32) + IF(leftChild < 0, id, {id_column})"
        )

    is_leaf = col("leftChild") < 0
    feature = get(constant(list(features), "array<string>"), "split.featureIndex")
    return (
        spark.read.parquet(f"{model_path}/data")
        .selectExpr("treeID", f"treeID + {first_tree} AS tree_no", "nodeData.*")
        .select(
            node_id("id").alias("node_id"),
            lit(model_name).alias("model_name"),
            "tree_no",
            (col("id") == 0).alias("is_root"),
            is_leaf.alias("is_leaf"),
            coalesce(feature, lit("")).alias("feature"),
            expr("ifnull(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold"),
            node_id("leftChild").alias("left_id"),
            node_id("rightChild").alias("right_id"),
            when(is_leaf, leaf_value).otherwise(0.0).alias("leaf_value"),
            expr("BIGINT(impurityStats[0]) AS train_rows"),
        )
    )
