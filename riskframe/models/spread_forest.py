"""Distributed scoring for forests that are too large to broadcast.

A fully grown forest is many times larger than its training table. Its trees stay partitioned across the executors.
Each tile (partition) of trees is scored against each tile of rows in one task, and the partial scores are summed per
row. Nodes are never collected to the driver.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    forall,
    isnotnull,
    monotonically_increasing_id,
    struct,
)

from riskframe.functions.sql import quoted
from riskframe.models.histograms import VOTE_RESOLUTION, tile_pairs
from riskframe.models.trees import Trees
from riskframe.schema import PROBABILITY
from riskframe.sources.workspace import materialize

# Pickle these modules by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(sys.modules[Trees.__module__])

# Forests with at most this many nodes are broadcast instead.
BROADCAST_NODES = 2**18
# At these sizes, a tile of trees or rows takes tens of megabytes.
_TILE_NODES, _TILE_ROWS = 1_500_000, 250_000
# `number` holds the split threshold or the leaf value. A leaf's `children` point to itself.
_NODE = np.dtype([("children", "i4", 2), ("feature", "i4"), ("number", "f8")])


@dataclass(frozen=True, eq=False)
class SpreadForest:
    """A distributed forest, stored in `packed` as one serialised tree per row."""

    features: Sequence[str]
    tree_count: int
    packed: DataFrame

    @classmethod
    def if_large(
        cls, nodes: DataFrame, features: Sequence[str]
    ) -> "SpreadForest | None":
        """Build a distributed forest from a node table, or return None if it is small enough to broadcast."""
        node_count, tree_count = nodes.agg(count("*"), count_if("is_root")).first()
        if node_count <= BROADCAST_NODES:
            return None
        num_tiles = max(
            nodes.sparkSession.sparkContext.defaultParallelism,
            math.ceil(node_count / _TILE_NODES),
        )
        by_tree = (
            nodes.drop("model_name")
            .repartitionByRange(min(num_tiles, tree_count), "tree_no")
            .groupBy("tree_no")
        )
        packed_df = by_tree.applyInArrow(
            lambda table: _pack_tree(table, features), "root long, nodes binary"
        )
        return cls(features, tree_count, materialize(packed_df))

    def with_probability(self, rows: DataFrame) -> DataFrame:
        """Eagerly compute and add `risk_probability`, which is null for rows with any null feature."""
        inputs = array(
            [expr(f"DOUBLE({quoted(name)})") for name in self.features]
        ).alias("inputs")
        indexed_df = rows.select(
            monotonically_increasing_id().alias("id"), inputs, struct("*").alias("row")
        )
        materialized_df = materialize(indexed_df)
        non_null_df = materialized_df.select("id", "inputs").filter(
            forall("inputs", isnotnull)
        )
        repartitioned_df = non_null_df.repartition(
            math.ceil(materialized_df.count() / _TILE_ROWS) or 1
        )
        blocks_df = materialize(
            repartitioned_df.mapInArrow(_pack_rows, "ids binary, cells binary")
        )
        with tile_pairs(blocks_df.rdd.map(tuple), self.packed.rdd.map(tuple)) as pairs:
            partial_sums = pairs.flatMap(partial(_score_tile, len(self.features)))
            sums = partial_sums.reduceByKey(
                lambda acc, x: (acc[0], acc[1] + x[1]), blocks_df.rdd.getNumPartitions()
            )
            packed_df = (
                sums.values()
                .map(lambda pair: (pair[0], pair[1].tobytes()))
                .toDF("ids binary, totals binary")
            )
            totals_df = materialize(
                packed_df.mapInArrow(_unpack_rows, "id long, total double")
            )
        return materialized_df.join(totals_df, "id", "left").select(
            "row.*", (col("total") / self.tree_count).alias(PROBABILITY)
        )


def _pack_tree(table: pa.Table, features: Sequence[str]) -> pa.Table:
    tree = Trees.from_arrow(table, features)
    nodes = np.zeros(len(table), _NODE)
    nodes["children"], nodes["feature"] = tree.children, tree.feature
    nodes["number"] = np.where(
        tree.children[:, 0] == np.arange(len(table)), tree.value, tree.threshold
    )
    return pa.table({"root": tree.roots, "nodes": [nodes.tobytes()]})


def _pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        ids = batch["id"].to_numpy()
        feature_values = batch["inputs"].flatten().to_numpy()
        yield pa.record_batch(
            {"ids": [ids.tobytes()], "cells": [feature_values.tobytes()]}
        )


def _score_tile(width: int, pair: tuple[list, list]) -> Iterator[tuple]:
    """Sum each row's leaf values over a tile of trees, returning `(first row ID, (row IDs, totals))` per block."""
    blocks = [
        (ids, np.frombuffer(buffer), np.zeros(len(ids) // 8, np.int64))
        for ids, buffer in pair[0]
    ]
    for root, packed in pair[1]:
        nodes = np.frombuffer(packed, _NODE)
        children, feature, threshold_or_value = (
            nodes[name].copy() for name in _NODE.names
        )
        for _, feature_values, totals in blocks:
            offsets = np.arange(0, len(feature_values), width)
            node_indices = np.full(len(totals), root)
            while len(node_indices):
                for _ in range(4):
                    goes_right = feature_values.take(
                        offsets + feature.take(node_indices)
                    ) > threshold_or_value.take(node_indices)
                    node_indices = children.take(2 * node_indices + goes_right).astype(
                        np.intp
                    )
                is_leaf = children.take(2 * node_indices) == node_indices
                totals[offsets[is_leaf] // width] += np.rint(
                    threshold_or_value.take(node_indices[is_leaf]) / VOTE_RESOLUTION
                ).astype(np.int64)
                offsets = offsets[~is_leaf]
                node_indices = node_indices[~is_leaf]
    return (
        (int(np.frombuffer(ids, np.int64)[0]), (ids, totals))
        for ids, _, totals in blocks
    )


def _unpack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for packed in (row for batch in batches for row in batch.to_pylist()):
        ids, totals = (
            np.frombuffer(packed[name], np.int64) for name in ("ids", "totals")
        )
        yield pa.record_batch({"id": ids, "total": totals * VOTE_RESOLUTION})
